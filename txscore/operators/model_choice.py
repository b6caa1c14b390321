"""Fits of the anomaly model with several numbers of clusters, for comparison."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.functions.distance import nearest, z_score
from txscore.schemas import FEATURES

CHOICE_DDL = "k INT, cluster INT, rows BIGINT, cost DOUBLE, " + ", ".join(f"c_{f} DOUBLE" for f in FEATURES)
# A fit is settled when moving its centres to the means of their rows lowers its cost by less than this share.
SETTLED = 0.01

Centers = dict[int, list[tuple[float, ...]]]


def fit_choices(training: DataFrame, counts: Iterable[int], *, seed: int, max_iter: int, tol: float) -> DataFrame:
    """Fit k-means for each number of clusters; ``CHOICE_DDL`` with a row per cluster.

    ``training`` has the six features, none of them NULL, and is standardised
    once. All fits assign the rows in one pass. Fits that have not settled
    within ``max_iter`` steps get more, all in the same passes.
    """
    means, stds = F.array(*[F.avg(F.col(f).cast("double")) for f in FEATURES]), F.array(*[F.stddev_samp(F.col(f).cast("double")) for f in FEATURES])
    stats = training.agg(means.alias("means"), stds.alias("stds")).first()
    scaled = training.select(*[z_score(F.col(f), m, s or 0.0).alias(f) for f, m, s in zip(FEATURES, stats["means"], stats["stds"], strict=True)])
    points = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(scaled).persist()
    try:
        centers: Centers = {}
        for k in counts:
            fitted = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol).fit(points.select("features"))
            centers[k] = [tuple(map(float, c)) for c in fitted.clusterCenters()]
        while True:
            found = {(r["k"], r["cluster"]): r for r in _assigned(points, centers).collect()}
            unsettled = [k for k in centers if _gain(found, k, centers[k]) > SETTLED * sum(r["cost"] for (n, _), r in found.items() if n == k)]
            if not unsettled:
                break
            for k in unsettled:
                centers[k] = [_mean(found.get((k, i)), center) for i, center in enumerate(centers[k])]
    finally:
        points.unpersist()
    rows = [
        (k, i, r["rows"] if r else 0, r["cost"] if r else 0.0, *center)
        for k, own in centers.items() for i, center in enumerate(own) for r in [found.get((k, i))]
    ]
    return training.sparkSession.createDataFrame(rows, CHOICE_DDL)


def _assigned(points: DataFrame, centers: Centers) -> DataFrame:
    """Per fit and cluster (at most a few dozen in all): its rows, their cost, and their mean."""
    zs = [F.col(f) for f in FEATURES]
    best = F.array(*[F.struct(F.lit(k).alias("k"), nearest(zs, own, range(len(own))).alias("b")) for k, own in centers.items()])
    return points.select(*FEATURES, F.explode(best).alias("n")).groupBy("n.k", "n.b.cluster").agg(
        F.count("*").alias("rows"), F.sum("n.b.d2").alias("cost"), F.array(*[F.avg(f) for f in FEATURES]).alias("mean"))


def _mean(row, center: tuple[float, ...]) -> tuple[float, ...]:
    return center if row is None else tuple(row["mean"])


def _gain(found: dict, k: int, centers: list[tuple[float, ...]]) -> float:
    """How much lower the cost of a fit is after each centre moves to the mean of its rows."""
    moves = ((found.get((k, i)), center) for i, center in enumerate(centers))
    return sum(r["rows"] * sum((m - c) ** 2 for m, c in zip(r["mean"], center, strict=True)) for r, center in moves if r is not None)
