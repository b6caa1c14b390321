"""Standardisation and nearest-centre expressions for a fixed model.

A model is 6 means, 6 deviations and k centres, so every expression here is
built from literals: Catalyst folds them, whole-stage code generation keeps
the arithmetic in one stage, and no row leaves the JVM.

Terms are added left to right in feature order and squares are products, so
results are the same on every engine that follows the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def z_score(x: Column, mean: float, std: float) -> Column:
    """(x - mean) / std as a double; 0 when the deviation is 0."""
    if std == 0:
        return F.lit(0.0)
    return (x.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def squared_distance(zs: Sequence[Column], center: Sequence[float]) -> Column:
    """Sum over j of (z_j - c_j)^2, added in feature order."""
    total = None
    for z, c in zip(zs, center, strict=True):
        diff = z - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest(zs: Sequence[Column], centers: Sequence[Sequence[float]], clusters: Sequence[int]) -> Column:
    """Struct (d2, cluster) of the nearest centre; the lowest number wins a tie."""
    candidates = [
        F.struct(squared_distance(zs, c).alias("d2"), F.lit(int(n)).alias("cluster"))
        for c, n in zip(centers, clusters, strict=True)
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)
