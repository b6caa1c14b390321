"""Standardise, assign the nearest centre, score by distance, raise alerts.

All of it is one projection of literal arithmetic over the feature columns:
no shuffle, no Python evaluation, and the same code for batch and stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.functions.distance import nearest, squared_distance, z_score
from txscore.operators.common import computed_once
from txscore.operators.model import ScoringModel


def z_columns(model: ScoringModel) -> list[Column]:
    """z_j for each feature of ``model``, in its feature order."""
    return [z_score(F.col(n), m, s) for n, m, s in zip(model.feature_names, model.means, model.stds, strict=True)]


def standardize(df: DataFrame, model: ScoringModel, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus z_<feature> for each feature."""
    zs = z_columns(model)
    return df.select(*keep, *[z.alias(f"z_{n}") for z, n in zip(zs, model.feature_names, strict=True)])


def assignment(model: ScoringModel) -> tuple[Column, Column]:
    """(cluster, anomaly_score) columns for ``model``."""
    best = nearest(z_columns(model), model.centers, model.clusters)
    return best["cluster"].cast("int"), F.sqrt(best["d2"])


def score(df: DataFrame, model: ScoringModel, keep: Sequence[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) plus ``cluster`` and ``anomaly_score``."""
    cluster, anomaly = assignment(model)
    cols = list(df.columns) if keep is None else list(keep)
    return df.select(*cols, cluster.alias("cluster"), anomaly.alias("anomaly_score"))


def alerts(scored: DataFrame, threshold: float) -> DataFrame:
    """Rows whose score is strictly above ``threshold``, compared as numbers."""
    return scored.where(F.col("anomaly_score") > F.lit(float(threshold)))


def center_distances(df: DataFrame, model: ScoringModel, keep: Sequence[str]) -> DataFrame:
    """One row per input row and centre: ``distance`` and ``is_nearest``."""
    zs = z_columns(model)
    # (d2, cluster) pairs order by distance, then by the lower cluster number,
    # so the smallest pair is the nearest centre; each distance is computed once.
    per_center = F.array(*[
        F.struct(squared_distance(zs, c).alias("d2"), F.lit(int(n)).alias("cluster"))
        for c, n in zip(model.centers, model.clusters, strict=True)
    ])
    staged = computed_once(df.select(*keep, per_center.alias("_d")))
    return staged.select(*keep, F.array_min("_d")["cluster"].alias("_best"), F.inline("_d")).select(
        *keep,
        F.col("cluster").cast("int").alias("cluster"),
        F.sqrt("d2").alias("distance"),
        (F.col("cluster") == F.col("_best")).alias("is_nearest"),
    )


def explanations(scored: DataFrame, model: ScoringModel) -> DataFrame:
    """Each row's score taken apart: one row per feature of ``model``, with ``cluster`` and ``hash``.

    ``deviation`` is how far the feature lies from the centre of the row's
    cluster, in standard deviations, and above it if positive. ``share`` is the
    part of the squared score that it causes; the shares of a row add up to 1.
    A score of 0 has no shares (NULL).
    """
    centers = F.create_map(*[
        part for n, c in zip(model.clusters, model.centers, strict=True)
        for part in (F.lit(int(n)), F.array(*[F.lit(float(x)) for x in c]))
    ])
    parts = [
        F.struct(F.lit(name).alias("feature"), F.col(name).cast("bigint").alias("value"),
                 (z - centers[F.col("cluster")][j]).alias("deviation"))
        for j, (name, z) in enumerate(zip(model.feature_names, z_columns(model), strict=True))
    ]
    square = F.col("anomaly_score") * F.col("anomaly_score")
    return scored.select("cluster", "hash", square.alias("square"), F.inline(F.array(*parts))).select(
        "cluster", "hash", "feature", "value", "deviation",
        F.try_divide(F.col("deviation") * F.col("deviation"), F.col("square")).alias("share"),
    )
