"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; the pieces are packed best-fit
decreasing: from the longest piece to the shortest, each goes to the open
sequence with the least room that still takes it. That choice depends on
lengths only, and there are no more lengths than tokens in a sequence. So the
whole corpus is packed from one count per length, and the resulting plan, whose
size depends on the sequence length and not on the corpus, places every piece.
"""

from __future__ import annotations

import functools
import string
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_MEMO_WORDS = 500_000
_SIGNS = string.punctuation.encode()
# Byte-level vocabularies write a printable Latin-1 byte as itself and the others, in order, as U+0100 onwards.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(_HIDDEN_BYTES)}
ROWS_PER_SHARD = 1_000_000


class _WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) by word.

    The tokenizer's rules never reach across ASCII white space, so a text's ids
    are those of its words in order. They also ignore case and split letters
    from signs, so most new words are made of known ones. Only words of composed
    letters are lower-cased first: in others, small letters may form a control
    token or compose with a mark where capitals don't.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.isalpha() and "\u03a3" not in text and unicodedata.is_normalized("NFC", text)
        if letters and text.lower() != text:
            ids = self[text.lower().encode()]
        elif letters:
            symbols = text if text.isascii() else word.decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = _packed([t.id for t in self.model.tokenize(symbols)])
        elif word[-1:] in (b",", b".") and text[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif (start := word.rstrip(_SIGNS)) != word and text[: len(start) - len(word)].isalpha():
            # Nothing but letters before the signs, so no control token is cut.
            ids = self[start] + self[word[len(start) :]]
        else:
            ids = _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= _MEMO_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer_path: str) -> _WordIds:
    """One for all tasks that a Python worker runs in turn, which share the words that they have met."""
    return _WordIds(tokenizer_path)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of each document and ``end_id``, cut into pieces of at most ``sequence_length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A NULL or empty
    text is the end id alone. Repeated rows give repeated pieces. The tokenizer
    must drop white space, and its file must be at the same path on all executors.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = b"".join(map(words.__getitem__, (text.as_py() or b"").split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_length)):
                    cut = ids[at : at + 4 * sequence_length]
                    rows.append((doc_id, piece, at // 4, len(cut) // 4, cut))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class _OpenRoom:
    """A segment tree over remaining capacities: how many open sequences have each."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, sequences: int) -> None:
        at = room + self.leaves
        while at:
            self.counts[at] += sequences
            at //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        at = length + self.leaves
        if self.counts[at]:
            return length
        while at > 1:
            if at % 2 == 0 and self.counts[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.counts[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as runs of consecutive pieces and sequences.

    Row ``(length, rank, sequence, each, used)``: from the piece of that rank
    on, ``each`` pieces of this length go to every sequence from ``sequence``
    on, behind the ``used`` tokens that it holds.
    """
    room, spans, opened, runs = _OpenRoom(capacity), [[] for _ in range(capacity + 1)], 0, []

    def keep(left: int, first: int, end: int) -> None:
        if end > first:
            spans[left].append((first, end))
            room.add(left, end - first)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            left = room.tightest(length)
            if left is None:
                left, first = capacity, opened
                opened = end = first - (rank - total) // (capacity // length)
            else:
                first, end = spans[left].pop()
                room.add(left, first - end)
            # The tightest sequence stays the tightest until no more of this length fit.
            each = left // length
            full = min(end - first, (total - rank) // each)
            runs.append((length, rank, first, each, capacity - left))
            rank += full * each
            keep(left - each * length, first, first + full)
            first += full
            if first < end and rank < total:
                keep(left - (total - rank) * length, first, first + 1)
                rank, first = total, first + 1
            keep(left, first, end)
    runs = sorted(runs)
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    Every sequence is filled without gaps from 0. Pieces need a ``length``;
    those where it is NULL, below 1 or above ``capacity`` are returned without a
    place. Other columns are kept, but for earlier ones of the two names. The
    result is the same for each run up to the order of equal rows. ``pieces`` is
    read several times: checkpoint it first if it is costly.
    """
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))
    fits = F.col("length").between(1, capacity)
    counts = {r["length"]: r["count"] for r in rows.where(fits).groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    keys = (plan[:, 0] << 40) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = plan[np.searchsorted(keys, (length.to_numpy() << 40) + rank.to_numpy(), side="right") - 1]
        after = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + after // run[:, 3], "offset": run[:, 4] + after % run[:, 3] * run[:, 0]})

    # Ranks in two steps, as one length may hold much of the corpus: within shards, then over the shards' counts.
    shards = max(32, sum(counts.values()) // ROWS_PER_SHARD)
    sharded = rows.where(fits).withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("shard")) - F.col("count")
    offsets = sharded.groupBy("length", "shard").count().select("length", "shard", before.alias("before"))
    ranked = sharded.withColumn("n", F.row_number().over(Window.partitionBy("length", "shard").orderBy(F.xxhash64("row"), "row")) - 1)
    placed = ranked.join(offsets, ["length", "shard"]).withColumn("at", place("length", F.col("n") + F.col("before")))
    kept = [F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    nowhere = rows.where(~F.coalesce(fits, F.lit(False))).withColumn("at", F.lit(None).cast("struct<sequence_id:bigint,offset:bigint>"))
    return placed.select(*kept, "at.*").union(nowhere.select(*kept, "at.*"))
