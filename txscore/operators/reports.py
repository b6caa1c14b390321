"""Reports over scored rows and over the models themselves.

Every report is one pass of partial (map-side) aggregation, or a bounded
top-k, so a hot cluster or a hot hash never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txscore.operators.model import ScoringModel
from txscore.operators.scoring import assignment
from txscore.schemas import FEATURES


def _stack(row_structs: list[Column]) -> Column:
    return F.inline(F.array(*row_structs))


def feature_stats(valid: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Count, mean and sample deviation of each feature over rows with all six non-NULL.

    One aggregation pass computes all of them; rows repeat as often as they
    occur. The deviation is NULL with fewer than two rows.
    """
    complete = valid
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"_mean_{f}"), F.stddev_samp(x).alias(f"_std_{f}")]
    one = complete.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.col("_rows").alias("rows"),
                 F.col(f"_mean_{f}").alias("mean"), F.col(f"_std_{f}").alias("stddev"))
        for i, f in enumerate(features)
    ]
    return one.select(_stack(rows))


def top_n(scored: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str], place: str = "place") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``place`` 1..n.

    Planned as a top-k: each partition keeps its own best n and only those
    meet in one task.
    """
    top = scored.orderBy(*order).limit(int(n))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(place), *columns)


def top_per_cluster(scored: DataFrame, n: int = 5, tie_break: Sequence[str] = ("hash", "partition", "offset"),
                    columns: Sequence[str] = ("partition", "offset", "hash", "fee", "anomaly_score")) -> DataFrame:
    """The ``n`` highest scores of each cluster, with ``rank`` 1..n.

    ``row_number() <= n`` lets Spark cut each cluster to n rows in every
    partition before the shuffle, so a large cluster sends n rows per task.
    """
    w = Window.partitionBy("cluster").orderBy(F.col("anomaly_score").desc(), *[F.col(c).asc() for c in tie_break])
    ranked = scored.select("cluster", *columns, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= int(n)).select("cluster", F.col("rank").cast("int"), *columns)


def cluster_profile(scored: DataFrame, threshold: float) -> DataFrame:
    """Per cluster: rows, mean raw features, mean and greatest score, alerts."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.avg(F.col(f).cast("double")).alias(f"avg_{f}") for f in FEATURES]
    aggs += [
        F.avg("anomaly_score").alias("avg_score"),
        F.max("anomaly_score").alias("max_score"),
        F.count(F.when(F.col("anomaly_score") > F.lit(float(threshold)), 1)).alias("alerts"),
    ]
    return scored.groupBy("cluster").agg(*aggs)


def kmeans_cost(scored: DataFrame, model: ScoringModel) -> DataFrame:
    """Per cluster of ``model``: rows and sum of squared scores; empty clusters give 0."""
    spark = scored.sparkSession
    per = scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("anomaly_score") * F.col("anomaly_score")).alias("_cost"),
    )
    clusters = spark.createDataFrame([(int(c),) for c in model.clusters], "cluster INT")
    return clusters.join(per, "cluster", "left").select(
        "cluster",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("_cost", F.lit(0.0)).alias("cost"),
    )


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Alerts and distinct alerting hashes at each threshold.

    Rows are first reduced per hash to one count per threshold (partially, on
    the map side), then summed; rows below every threshold are dropped first, so no distinct set is ever held in memory.
    """
    alerting = scored.where(F.col("anomaly_score") > F.lit(float(min(thresholds))))
    per_hash = alerting.groupBy("hash").agg(*[
        F.count(F.when(F.col("anomaly_score") > F.lit(float(t)), 1)).alias(f"_n{i}")
        for i, t in enumerate(thresholds)
    ])
    totals = per_hash.agg(*[
        agg for i, _ in enumerate(thresholds)
        for agg in (F.sum(f"_n{i}").alias(f"_a{i}"), F.count(F.when(F.col(f"_n{i}") > 0, 1)).alias(f"_d{i}"))
    ])
    rows = [
        F.struct(F.lit(float(t)).alias("threshold"),
                 F.coalesce(F.col(f"_a{i}"), F.lit(0)).cast("bigint").alias("alerts"),
                 F.col(f"_d{i}").cast("bigint").alias("distinct_hashes"))
        for i, t in enumerate(thresholds)
    ]
    return totals.select(_stack(rows))


def score_quantiles(scored: DataFrame, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``anomaly_score``; rank error at most n / accuracy."""
    ps = [float(p) for p in probabilities]
    q = scored.agg(F.percentile_approx("anomaly_score", ps, accuracy).alias("_q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("score"))))


def model_alert_counts(valid: DataFrame, models: Sequence[ScoringModel]) -> DataFrame:
    """Per model: rows scored, alerts at its own threshold and the greatest score.

    Every model scores the same rows in one projection and one aggregation.
    """
    cols, aggs = [], [F.count(F.lit(1)).alias("_scored")]
    for i, m in enumerate(models):
        _, s = assignment(m)
        cols.append(s.alias(f"_s{i}"))
        aggs += [F.count(F.when(F.col(f"_s{i}") > F.lit(float(m.threshold)), 1)).alias(f"_a{i}"),
                 F.max(f"_s{i}").alias(f"_m{i}")]
    totals = valid.select(*cols).agg(*aggs)
    rows = [
        F.struct(F.lit(int(m.model_id)).cast("bigint").alias("model_id"), F.col("_scored").alias("scored"),
                 F.col(f"_a{i}").cast("bigint").alias("alerts"), F.col(f"_m{i}").alias("max_score"))
        for i, m in enumerate(models)
    ]
    return totals.select(_stack(rows))


def cluster_migration(valid: DataFrame, model_a: ScoringModel, model_b: ScoringModel) -> DataFrame:
    """Rows per (cluster under A, cluster under B) pair that occurs."""
    ca, _ = assignment(model_a)
    cb, _ = assignment(model_b)
    return valid.select(ca.alias("cluster_a"), cb.alias("cluster_b")).groupBy("cluster_a", "cluster_b").agg(
        F.count(F.lit(1)).alias("rows")
    )


def model_centers_flat(models: DataFrame, centers: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Each stored centre with its coordinates named by the model's feature order."""
    joined = centers.dropDuplicates(["model_id", "cluster"]).join(
        models.select("model_id", "feature_names"), "model_id"
    )
    coords = [
        F.try_element_at("center", F.array_position("feature_names", f).cast("int")).alias(f)
        for f in features
    ]
    return joined.select("model_id", F.col("cluster").cast("int").alias("cluster"), *coords)
