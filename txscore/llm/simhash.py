"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the hashes of a text's word
shingles have it set. Texts with fingerprints that differ in a few bits are
linked, and linked texts form a group.

Pairs meet in buckets: 64 bits are cut into two blocks more than the bits that
may differ, so two fingerprints to be linked agree in two whole blocks. A table of
distances to fixed reference fingerprints (pivots) then discards pairs: by the
triangle inequality, linked fingerprints differ by no more than the allowed
bits in any coordinate. Pairs that survive are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.llm.components import linked_components, meeting

SEED = 42
PIVOTS = 16
_BLOCK = 1 << 14  # hashes counted at once; sums stay exact in single precision


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of one UTF-8 text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), _BLOCK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans[at : at + _BLOCK]], dtype="<u8")
        ones += _bit_totals(hashes)
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view("<u8")[0])


def _bit_totals(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
    return (np.ones(len(bits), np.float32) @ bits).astype(np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of each row, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the document's own included. A NULL or empty
    text has fingerprint 0, which is linked like any other. A row without a
    ``doc_id`` gets a fingerprint and takes part through equal fingerprints
    only. Repeated rows stay repeated; an empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    texts = marked.groupBy("bits").agg(F.min("doc_id").alias("node"), F.count("*").alias("weight")).where("node is not null")
    linked = linked_components(meeting(_in_buckets(texts, max_bits)), _within(max_bits))
    groups = texts.join(linked, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _in_buckets(texts: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per pair of blocks of its bits, with its row of the pivot table.

    The distances to the pivots take a byte each, eight to a number.
    """
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [(1 << high) - (1 << low) for low, high in pairwise(edges)]
    buckets = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(_signed(a | b)))) for i, (a, b) in enumerate(combinations(masks, 2))]
    pivots = np.random.default_rng(SEED).integers(-(2**63), 2**63 - 1, PIVOTS).tolist()
    distances = [F.bit_count(F.col("bits").bitwiseXOR(F.lit(p))).cast("long") for p in pivots]
    packed = [
        reduce(Column.bitwiseOR, [F.shiftleft(d, 8 * i) for i, d in enumerate(distances[at : at + 8])]).alias(f"pivots_{at // 8}")
        for at in range(0, PIVOTS, 8)
    ]
    return texts.select("*", *packed).select("*", F.explode(F.array(*buckets)).alias("bucket"))


def _signed(bits: int) -> int:
    """64 bits as the signed number that Spark holds them in."""
    return bits - (1 << 64) if bits >> 63 else bits


def _within(max_bits: int):
    def distance(side: str, i: int) -> Column:
        return F.shiftrightunsigned(f"{side}.pivots_{i // 8}", 8 * (i % 8)).bitwiseAND(F.lit(255))

    def near(a: str, b: str) -> Column:
        differs = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits"))) <= max_bits
        for i in reversed(range(PIVOTS)):
            differs = (F.abs(distance(a, i) - distance(b, i)) <= max_bits) & differs
        return differs

    return near
