"""Scoring models: fit with MLlib, store, load, and read from model tables.

A scoring model is the standardiser's per-feature means and deviations plus
the k-means centres in standardised space: 6 + 6 + 6k numbers. Scoring turns
them into literal column expressions (see ``txscore.functions.distance``), so
the model never travels as a Python object to executors.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.schemas import DEFAULT_THRESHOLD, FEATURES


@dataclass(frozen=True)
class ScoringModel:
    """Means, deviations and centres of one fitted anomaly model."""

    feature_names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    clusters: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]
    threshold: float = DEFAULT_THRESHOLD
    model_id: int | None = None
    name: str | None = None
    seed: int | None = None

    @property
    def k(self) -> int:
        return len(self.clusters)

    def center_of(self, cluster: int) -> tuple[float, ...]:
        return self.centers[self.clusters.index(cluster)]

    # ---- model tables -------------------------------------------------
    @classmethod
    def from_rows(cls, model_row, center_rows) -> "ScoringModel":
        ordered = sorted({int(r["cluster"]): r for r in center_rows}.items())
        return cls(
            feature_names=tuple(model_row["feature_names"]),
            means=tuple(float(v) for v in model_row["means"]),
            stds=tuple(float(v) for v in model_row["stds"]),
            clusters=tuple(c for c, _ in ordered),
            centers=tuple(tuple(float(v) for v in r["center"]) for _, r in ordered),
            threshold=float(model_row["threshold"]),
            model_id=int(model_row["model_id"]),
            name=model_row["name"],
            seed=None if model_row["seed"] is None else int(model_row["seed"]),
        )

    @classmethod
    def from_tables(cls, models: DataFrame, centers: DataFrame, model_id: int) -> "ScoringModel":
        """Model ``model_id`` from a models table and a centres table.

        Only this model's parameters reach the driver: one model row and its k
        centre rows (repeated centre rows are copies and collapse).
        """
        rows = models.where(F.col("model_id") == model_id).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"model {model_id}: expected one row in the models table, found {len(rows)}")
        k = int(rows[0]["k"])
        found = (
            centers.where(F.col("model_id") == model_id)
            .dropDuplicates(["model_id", "cluster"])
            .limit(k + 1)
            .collect()
        )
        if len(found) != k:
            raise ValueError(f"model {model_id}: expected {k} centres, found {len(found)}")
        return cls.from_rows(rows[0], found)

    @classmethod
    def all_from_tables(cls, models: DataFrame, centers: DataFrame) -> list["ScoringModel"]:
        """Every stored model, in model_id order.

        The models table is a small fixed table of fitted models (a few
        numbers each), read in two passes: models, then all their centres.
        """
        model_rows = sorted(models.collect(), key=lambda r: int(r["model_id"]))
        by_model: dict[int, list] = {}
        for r in centers.dropDuplicates(["model_id", "cluster"]).collect():
            by_model.setdefault(int(r["model_id"]), []).append(r)
        out = []
        for m in model_rows:
            found = by_model.get(int(m["model_id"]), [])
            if len(found) != int(m["k"]):
                raise ValueError(f"model {m['model_id']}: expected {m['k']} centres, found {len(found)}")
            out.append(cls.from_rows(m, found))
        return out

    # ---- storage ------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path`` as one JSON record, overwriting."""
        record = json.dumps(asdict(self))
        spark.createDataFrame([(record,)], "model STRING").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoringModel":
        """Read a model written by ``save``."""
        rows = spark.read.text(path).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"{path}: expected one model record, found {len(rows)}")
        d = json.loads(rows[0][0])
        return cls(
            feature_names=tuple(d["feature_names"]),
            means=tuple(d["means"]),
            stds=tuple(d["stds"]),
            clusters=tuple(d["clusters"]),
            centers=tuple(tuple(c) for c in d["centers"]),
            threshold=d["threshold"],
            model_id=d["model_id"],
            name=d["name"],
            seed=d["seed"],
        )

    # ---- MLlib --------------------------------------------------------
    @classmethod
    def from_pipeline(cls, model: PipelineModel, *, threshold: float = DEFAULT_THRESHOLD,
                      feature_names: tuple[str, ...] = FEATURES, model_id: int | None = None,
                      name: str | None = None, seed: int | None = None) -> "ScoringModel":
        """Means, deviations and centres of a fitted assembler-scaler-k-means pipeline."""
        scaler, kmeans = model.stages[1], model.stages[2]
        centers = kmeans.clusterCenters()
        return cls(
            feature_names=tuple(feature_names),
            means=tuple(float(v) for v in scaler.mean.toArray()),
            stds=tuple(float(v) for v in scaler.std.toArray()),
            clusters=tuple(range(len(centers))),
            centers=tuple(tuple(float(v) for v in c) for c in centers),
            threshold=threshold, model_id=model_id, name=name, seed=seed,
        )


def anomaly_pipeline(k: int = 5, seed: int = 42, max_iter: int = 20, tol: float = 1e-4,
                     features: tuple[str, ...] = FEATURES) -> Pipeline:
    """Assemble six features (skipping rows with a NULL or NaN), standardise, k-means."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="skip")
    scaler = StandardScaler(inputCol="features_vec", outputCol="scaled_features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="scaled_features", predictionCol="cluster", k=k, seed=seed,
                    maxIter=max_iter, tol=tol, distanceMeasure="euclidean")
    return Pipeline(stages=[assembler, scaler, kmeans])


def fit_pipeline(training: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> PipelineModel:
    """Fit the anomaly pipeline on ``training`` (six feature columns).

    The features are cast to doubles and kept in memory and on disk for the
    duration of the fit, since k-means passes over them once per iteration.
    """
    feats = training.select(*[F.col(c).cast("double").alias(c) for c in FEATURES]).persist()
    try:
        return anomaly_pipeline(k, seed, max_iter, tol).fit(feats)
    finally:
        feats.unpersist()


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting an earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
