"""Approximate nearest neighbours by inner product.

A forest of random-projection trees divides the vectors into leaves. A search
descends all trees at once through one priority queue, nearest branches first,
until it has enough candidates, which are then ranked exactly. Equal vectors
are one entry of the index, so a vector that is very common costs no more than
a rare one. A leaf's vectors are dealt into blocks of bounded size, each of which
is ranked by itself, so a task's memory doesn't grow with the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_SAMPLE = 100_000
TREES = 8
LEAVES = 64
MIN_LEAF = 64
TESTS = 200
# What one task compares: about so many vectors of a leaf with so many queries, and so many queries at once.
MAX_BLOCK = 4096
MAX_QUERIES = 32_768
QUERIES_AT_ONCE = 1024
# What the forest looks at together: each takes some numbers per tree and dimension, or one per vector of the sample.
VECTORS_AT_ONCE = 4096
TESTS_AT_ONCE = 16


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: node ``i`` sends a vector right if ``normals[i] @ v > offsets[i]``; leaves have no children."""

    roots: np.ndarray
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int = TREES, seed: int = 0) -> Forest:
        """Split by the plane between two random vectors until a part of about ``1 / LEAVES`` of the sample is left."""
        leaf = max(MIN_LEAF, len(sample) // LEAVES)
        rng = np.random.default_rng(seed)
        roots, normals, offsets, children, sizes = [], [], [], [], []
        nothing = np.zeros(sample.shape[1])

        def node(size: int) -> int:
            normals.append(nothing)
            offsets.append(0.0)
            children.append([-1, -1])
            sizes.append(size)
            return len(sizes) - 1

        for _ in range(trees):
            roots.append(node(len(sample)))
            todo = [(roots[-1], np.arange(len(sample)))]
            while todo:
                at, rows = todo.pop()
                if len(rows) <= leaf:
                    continue
                for _ in range(5):
                    a, b = sample[rng.choice(rows, 2, replace=False)]
                    normal, offset = a - b, (a - b) @ (a + b) / 2
                    right = sample[rows] @ normal > offset
                    if 0.05 < right.mean() < 0.95:
                        break
                else:
                    offset = np.median(sample[rows] @ normal)
                    right = sample[rows] @ normal > offset
                    if not 0 < right.sum() < len(rows):
                        continue
                length = np.linalg.norm(normal)
                normals[at], offsets[at] = normal / length, offset / length
                for side, part in enumerate((rows[~right], rows[right])):
                    children[at][side] = node(len(part))
                    todo.append((children[at][side], part))
        return cls(np.array(roots), np.array(normals), np.array(offsets), np.array(children), np.array(sizes))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        leaves = np.tile(self.roots, (len(vectors), 1))
        for first in range(0, len(vectors), VECTORS_AT_ONCE):
            some, at = vectors[first : first + VECTORS_AT_ONCE], leaves[first : first + VECTORS_AT_ONCE]
            while (inner := self.children[at, 0] >= 0).any():
                row, tree = np.nonzero(inner)
                nodes = at[row, tree]
                right = np.einsum("ij,ij->i", some[row], self.normals[nodes]) > self.offsets[nodes]
                at[row, tree] = self.children[nodes, right.astype(int)]
        return leaves

    def search(self, vector: np.ndarray, wanted: float) -> list[int]:
        """The leaves nearest to ``vector``, over all trees, that hold ``wanted`` of the sample together."""
        margins = self.normals @ vector - self.offsets
        queue, found, held = [(-np.inf, int(r)) for r in self.roots], [], 0
        while queue and held < wanted:
            far, at = heapq.heappop(queue)
            while self.children[at, 0] >= 0:
                margin = float(margins[at])
                near = int(margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), int(self.children[at, 1 - near])))
                at = int(self.children[at, near])
            found.append(at)
            held += int(self.sizes[at])
        return found

    def enough(self, sample: np.ndarray, k: int, recall: float) -> float:
        """How much of ``sample`` a search must look at to find this share of the ``k`` nearest, measured on some of its rows."""
        leaves, hits = self.leaves(sample), 0.0
        tests = sample[:: max(1, len(sample) // TESTS)]
        best = np.concatenate([
            np.argpartition(-(tests[at : at + TESTS_AT_ONCE, :-1] @ sample[:, :-1].T), min(k, len(sample) - 1), axis=1)[:, : k + 1].copy()
            for at in range(0, len(tests), TESTS_AT_ONCE)
        ])
        wanted = len(sample) / 64
        while hits < recall and wanted < len(self.roots) * len(sample):
            wanted *= 1.3
            hits = np.mean([np.isin(leaves[b], self.search(np.append(t[:-1], 0.0), wanted)).any(axis=1).mean() for t, b in zip(tests, best, strict=True)])
        return wanted


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    recall: float = 0.95, max_sample: int = MAX_SAMPLE, max_block: int = MAX_BLOCK, max_queries: int = MAX_QUERIES,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (rows of ``vectors``), itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. A query has fewer
    rows only if there are fewer candidates. Rows whose id is NULL, or whose
    vector is NULL, zero, of another length than most or holds a NULL or
    non-finite component, take no part. Rows with the same id are each a
    candidate. The forest is fitted on about ``max_sample`` vectors at most; all
    vectors are indexed. How many leaves a search visits is set by ``recall``,
    measured against exact results within the sample. A task compares about
    ``max_block`` vectors with ``max_queries`` queries at most.
    """
    rows, asked = (_usable(df, id_col, vector_col) for df in (vectors, queries))
    by_id = Window.partitionBy("vector").orderBy("id")
    # A result has k rows and may leave out the query itself, so k + 1 ids stand for a vector, however common.
    entries = (
        rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.min("id").alias("entry"), F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
        .checkpoint()
    )
    total, longest = entries.agg(F.count("*"), F.max("norm")).first()
    width = entries.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    entries = entries.where(F.size("vector") == width["width"])
    part = F.pmod(F.xxhash64("entry"), F.lit(1_000_000)) < round(1_000_000 * min(1.0, max_sample / total))
    drawn = entries.where(part).select("vector", "norm").toArrow()
    sample = _equally_long(drawn["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width["width"]), drawn["norm"].to_numpy(), longest)
    del drawn
    fitted = Forest.fit(sample)
    wanted = fitted.enough(sample, k, recall)
    forest = vectors.sparkSession.sparkContext.broadcast(fitted)

    asked = asked.join(entries.select("vector", "entry"), "vector").select("id", "entry").checkpoint()
    batches = max(1, -(-asked.select("entry").distinct().count() // max_queries))
    blocks = np.maximum(1, np.ceil(fitted.sizes * (total / len(sample) / max_block))).astype(np.int64)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves = forest.value.leaves(_matrix(frame, longest))
            at = np.repeat(np.arange(len(frame)), leaves.shape[1] * batches)
            leaf, entry = np.repeat(leaves.ravel(), batches), frame["entry"].to_numpy()[at]
            batch = np.tile(np.arange(batches), leaves.size)
            yield pd.DataFrame({"leaf": leaf, "block": _dealt(entry, blocks[leaf]), "batch": batch, "entry": entry, "vector": frame["vector"].to_numpy()[at]})

    def probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            batch = _dealt(frame["entry"].to_numpy(), batches)
            for entry, vector, own in zip(frame["entry"], frame["vector"], batch, strict=True):
                # The added coordinate of a query is 0: the nearest point then has the largest inner product.
                found = np.array(forest.value.search(np.append(vector, 0.0), wanted))
                block = np.concatenate([np.arange(n) for n in blocks[found]])
                yield pd.DataFrame({"leaf": np.repeat(found, blocks[found]), "block": block, "batch": own, "entry": entry, "vector": [vector] * len(block)})

    def rank(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return _best(asking, held, k + 1)

    kind = "leaf long, block long, batch long, entry long, vector array<double>"
    task = ["leaf", "block", "batch"]
    probes = entries.join(asked.select("entry").distinct(), "entry", "left_semi").select("entry", "vector").mapInPandas(probe, kind)
    indexed = entries.select("entry", "vector", "norm").mapInPandas(index, kind)
    met = probes.groupBy(*task).cogroup(indexed.groupBy(*task)).applyInPandas(rank, "asking long, entry long, score double")
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "entry")
    found = (
        met.groupBy("asking", "entry").agg(F.max("score").alias("score"))
        .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
        .join(entries.select("entry", "ids"), "entry")
        .select("asking", F.explode("ids").alias("vec_id"), "score")
        .groupBy("asking").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("found"))
        .select(F.col("asking").alias("entry"), F.slice("found", 1, k + 1).alias("found"))
    )
    return (
        asked.join(found, "entry")
        .select(F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("id")), 1, k)))
        .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score"))
    )


def _dealt(entries: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
    """One of ``parts`` for each entry, by a hash of it."""
    mixed = entries.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(33)).astype(np.int64) % parts


def _best(asking: pd.DataFrame, held: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` best of ``held`` for each of ``asking``; ties go to the smaller entry."""
    if asking.empty or held.empty:
        return pd.DataFrame({"asking": [], "entry": [], "score": []})
    held = held.sort_values("entry")
    vectors, entries, parts = np.stack(held["vector"]).T, held["entry"].to_numpy(), []
    for at in range(0, len(asking), QUERIES_AT_ONCE):
        some = asking.iloc[at : at + QUERIES_AT_ONCE]
        scores = np.stack(some["vector"]) @ vectors
        best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        parts.append(pd.DataFrame({
            "asking": np.repeat(some["entry"].to_numpy(), best.shape[1]),
            "entry": entries[best].ravel(),
            "score": np.take_along_axis(scores, best, axis=1).ravel(),
        }))
    return pd.concat(parts)


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(frame: pd.DataFrame, longest: float) -> np.ndarray:
    return _equally_long(np.stack(frame["vector"]), frame["norm"].to_numpy(), longest)


def _equally_long(vectors: np.ndarray, norms: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that makes all equally long."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - norms**2, 0.0))])
