"""The documents that rank highest for each item by the terms they share.

Both sides become matrices: a document's impact of each term, and the weight of
each term in each item. Their product, made tile by tile with the processor's
matrix routines, holds all scores. Every figure is a whole number, and a tile has so few
terms that no sum in it reaches 2^53, so doubles hold the sums exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 50
# A block of items and their terms has at most this many cells (64 MB); an item with more terms is a block of its own.
BLOCK_CELLS = 1 << 23
TILE_TERMS = 1024
TILE_DOCS = 1024
# Reads a text's impacts per thousand: a term's impact never reaches this.
MAX_IMPACT = 1_000_000
# An item's candidates are first ranked in this many parts.
PARTS = 64

# Letters A-Z become small, and every other ASCII sign than letters and digits parts two terms.
_AS_TERMS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: its longest stretches of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or b"").translate(_AS_TERMS).split()


@dataclass(frozen=True)
class ItemBlock:
    """Some items and the terms that they hold: the pairs ``(term_of[i], item_of[i])``, by place in ``terms`` and ``items``."""

    items: list[int | None]
    terms: list[bytes]
    item_of: np.ndarray
    term_of: np.ndarray

    @classmethod
    def of(cls, items: dict[int | None, set[bytes]]) -> ItemBlock:
        terms = sorted(set().union(*items.values()))
        places = {term: i for i, term in enumerate(terms)}
        pairs = [(places[term], i) for i, own in enumerate(items.values()) for term in own]
        term_of, item_of = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return cls(list(items), terms, item_of, term_of)


def item_blocks(items: DataFrame, id_col: str, text_col: str, cells: int = BLOCK_CELLS) -> Iterator[ItemBlock]:
    """The items in blocks; only one block at a time is held. Rows with the same id are one item."""
    texts = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    block: dict[int | None, set[bytes]] = {}
    known: set[bytes] = set()
    for row in texts.orderBy("item_id").toLocalIterator():
        own = set(terms_of(row.text))
        if block and row.item_id not in block and len(known | own) * (len(block) + 1) > cells:
            yield ItemBlock.of(block)
            block, known = {}, set()
        block.setdefault(row.item_id, set()).update(own)
        known |= own
    if known:
        yield ItemBlock.of(block)


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, terms in all of them, and how many documents hold each term of a block."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        weight = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holding.tolist()]
        return np.array(weight, dtype=np.int64)

    def length_parts(self, sizes: np.ndarray) -> np.ndarray:
        """A document's length against the mean, half of it counted: 100 at the mean."""
        return 100 - 50 + (50 * sizes * self.documents) // max(1, self.terms)


def _counted(texts: pa.Array, places: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number of terms, and for each known term in it: the text's place, the term's place, and how often it occurs."""
    sizes, found, lengths = [], [], []
    for text in texts:
        terms = terms_of(text.as_py())
        known = [place for place in map(places.get, terms) if place is not None]
        sizes.append(len(terms))
        lengths.append(len(known))
        found += known
    keys = np.repeat(np.arange(len(sizes)), lengths) * len(places) + np.array(found, dtype=np.int64)
    keys, times = np.unique(keys, return_counts=True)
    return np.array(sizes, dtype=np.int64), keys // max(1, len(places)), keys % max(1, len(places)), times


def term_statistics(texts: DataFrame, block: ItemBlock) -> Statistics:
    """Counted over all of ``texts`` (``text``, UTF-8), summed in each task before the shuffle."""
    shared = texts.sparkSession.sparkContext.broadcast(block.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {term: i for i, term in enumerate(shared.value)}
        totals = np.zeros(len(places) + 2, dtype=np.int64)
        for batch in batches:
            sizes, _, terms, _ = _counted(batch.column("text"), places)
            totals[:-2] += np.bincount(terms, minlength=len(places))
            totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["place", "n"])

    found = texts.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    totals = np.zeros(len(block.terms) + 2, dtype=np.int64)
    totals[found["place"].to_numpy()] = found["n"].to_numpy()
    return Statistics(int(totals[-2]), int(totals[-1]), totals[:-2])


class TopDocuments:
    """The best documents of each item so far, as columns ``item``, ``score``, ``doc`` and ``no_id``."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, dtype=np.int64)
        self.rows = np.zeros((4, 0), dtype=np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray, no_id: np.ndarray) -> None:
        """Take a tile of scores, a row a document. Whatever ties with an item's last place stays until ids decide."""
        least = self.least
        if len(scores) > self.top:
            least = np.maximum(least, np.partition(scores, len(scores) - self.top, axis=0)[len(scores) - self.top])
        row, item = np.nonzero(scores >= least)
        rows = np.concatenate([self.rows, [item, scores[row, item], docs[row], no_id[row]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], rows[3], -rows[1], rows[0]))]
        firsts = np.searchsorted(rows[0], np.arange(len(least) + 1))
        place = np.arange(rows.shape[1]) - firsts[rows[0]]
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = last[1]
        self.rows = rows[:, place < self.top]


def _scores(sizes: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], weights: np.ndarray, statistics: Statistics) -> np.ndarray:
    """The scores of some documents, a row a document, for all items of ``weights`` (a row a term)."""
    doc, term, times = found
    impacts = (1_000_000_000 * times) // (1000 * times + 20 * statistics.length_parts(sizes)[doc])
    # The largest number of terms whose sum stays below 2^53.
    terms = max(1, min(TILE_TERMS, 2**53 // (MAX_IMPACT * max(1, int(weights.max(initial=1))))))
    total = np.zeros((len(sizes), weights.shape[1]), dtype=np.int64)
    for first in range(0, len(weights), terms):
        inside = (term >= first) & (term < first + terms)
        tile = np.zeros((len(sizes), min(terms, len(weights) - first)))
        tile[doc[inside], term[inside] - first] = impacts[inside]
        total += (tile @ weights[first : first + terms]).astype(np.int64)
    return total


def _best_of_block(docs: DataFrame, block: ItemBlock, top: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each item, ``top`` from each task."""
    statistics = term_statistics(docs, block)
    shared = docs.sparkSession.sparkContext.broadcast((block, statistics))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counted = shared.value
        places = {term: i for i, term in enumerate(own.terms)}
        weights = np.zeros((len(own.terms), len(own.items)))
        weights[own.term_of, own.item_of] = counted.weights()[own.term_of]
        best = TopDocuments(len(own.items), top)
        for batch in batches:
            for first in range(0, len(batch), TILE_DOCS):
                tile = batch.slice(first, TILE_DOCS)
                sizes, *found = _counted(tile.column("text"), places)
                ids = tile.column("doc_id")
                best.add(_scores(sizes, found, weights, counted), ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        item, score, doc, no_id = best.rows
        ids = pa.array(doc, mask=no_id.astype(bool))
        yield pa.RecordBatch.from_arrays([pa.array([own.items[i] for i in item], pa.int64()), ids, pa.array(score)], names=["item_id", "doc_id", "score"])

    found = docs.mapInArrow(run, "item_id long, doc_id long, score long").checkpoint()
    shared.destroy()
    return found


def search(items: DataFrame, docs: DataFrame, top: int = TOP, item_col: str = "item_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``top`` documents.

    Only documents with a term of the item count, so an item may have fewer.
    Ties go to the smaller id, then to rows without an id. Rows of ``items``
    with one id are one item with all their terms, and items without terms have no
    rows. Repeated rows of ``docs`` are documents of their own. A NULL or empty
    text has no terms. Other columns are ignored.

    Items are taken in blocks, each against all documents. A task keeps the best
    of its own documents, so the final ranking sees ``top`` rows for each task and item.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    ranked = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in item_blocks(items, item_col, text_col):
        ranked = ranked.union(_best_of_block(texts, block, top))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    for keys in (["item_id", part], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
