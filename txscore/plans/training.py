"""Training jobs: fit the anomaly model, save it, load it, report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import reports, scoring
from txscore.operators.model import ScoringModel, fit_pipeline, load_pipeline, save_pipeline
from txscore.operators.model_choice import CHOICE_DDL, fit_choices
from txscore.plans.history import TRAINING_ROWS, extract_rows
from txscore.plans.inputs import DEFAULT_MODEL, load_model
from txscore.plans.live import valid_features
from txscore.schemas import FEATURES
from txscore.session import run_dir, stored
from txscore.sources.csv import read_csv, write_csv
from txscore.plans.reference_sql import LIVE, VALID, nearest, with_ctes

K, SEED, MAX_ITER, TOL = 5, 42, 20, 1e-4

# Reference SQL: a saved and reloaded model scores exactly as the stored one.
MODEL_ROUNDTRIP_SQL = with_ctes(LIVE, VALID, nearest("valid", '"partition", "offset"', DEFAULT_MODEL)) + (
    'SELECT "partition", "offset", hash, cluster, anomaly_score FROM scored'
)


def _complete(df: DataFrame) -> DataFrame:
    for f in FEATURES:
        df = df.where(F.col(f).isNotNull())
    return df


def fit_and_save(training: DataFrame, model_path: str, *, k: int = K, seed: int = SEED) -> ScoringModel | None:
    """Fit standardiser + k-means on ``training``; save pipeline and scoring model.

    Both are written under ``model_path`` (``pipeline`` and ``scoring``),
    overwriting an earlier model there. With no training rows nothing is
    fitted or written and None is returned.
    """
    if training.isEmpty():
        return None
    pipeline = fit_pipeline(training, k=k, seed=seed, max_iter=MAX_ITER, tol=TOL)
    save_pipeline(pipeline, f"{model_path}/pipeline")
    model = ScoringModel.from_pipeline(pipeline, seed=seed)
    model.save(training.sparkSession, f"{model_path}/scoring")
    return model


_CLUSTER_ROWS_DDL = "cluster INT, rows BIGINT, " + ", ".join(f"c_{f} DOUBLE" for f in FEATURES)
_REPORT_DDL = "place INT, hash STRING, fee BIGINT, cluster INT, anomaly_score DOUBLE"


def cluster_rows(scored: DataFrame, model: ScoringModel) -> DataFrame:
    """Per cluster of ``model``: rows assigned to it, and its centre coordinates."""
    spark = scored.sparkSession
    counts = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("_rows"))
    centres = spark.createDataFrame(
        [(int(c), *[float(v) for v in model.center_of(c)]) for c in model.clusters],
        "cluster INT, " + ", ".join(f"c_{f} DOUBLE" for f in FEATURES),
    )
    return centres.join(counts, "cluster", "left").select(
        "cluster", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"), *[f"c_{f}" for f in FEATURES]
    )


def kmeans_fit(spark: SparkSession, tables_dir: str, model_path: str | None = None,
               limit: int = TRAINING_ROWS) -> DataFrame:
    """Fit k = 5, seed 42 on the training extract; centres and rows per cluster."""
    path = model_path or f"{run_dir(spark, 'kmeans_fit')}/model"
    training = _complete(extract_rows(spark, tables_dir, limit))
    model = fit_and_save(training, path)
    if model is None:
        return spark.createDataFrame([], _CLUSTER_ROWS_DDL)
    return cluster_rows(scoring.score(training, model, keep=("hash",)), model)


def model_roundtrip(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                    model_path: str | None = None) -> DataFrame:
    """Scores of live rows from a stored model after a save and a load."""
    path = model_path or f"{run_dir(spark, 'model_roundtrip')}/model"
    load_model(spark, tables_dir, model_id).save(spark, path)
    loaded = ScoringModel.load(spark, path)
    return scoring.score(valid_features(spark, tables_dir), loaded, keep=("partition", "offset", "hash")).select(
        "partition", "offset", "hash", "cluster", "anomaly_score"
    )


def _report(extract: DataFrame, model: ScoringModel) -> DataFrame:
    """The 20 highest scores of the extract, highest first, then by hash.

    Rows that tie on score, hash and fee are copies of one transaction and
    give identical report lines, so no rank is needed to order them.
    """
    scored = scoring.score(_complete(extract), model, keep=("hash", "fee"))
    order = [F.col("anomaly_score").desc(), F.col("hash").asc(), F.col("fee").asc(), F.col("cluster").asc()]
    top = reports.top_n(scored, order, 20, ("hash", "fee", "cluster", "anomaly_score"))
    return top.select("place", "hash", F.col("fee").cast("bigint").alias("fee"), "cluster", "anomaly_score")


def model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                   limit: int = TRAINING_ROWS) -> DataFrame:
    """The whole training job: extract, fit, save; returns the top-20 report."""
    path = model_path or f"{run_dir(spark, 'model_training')}/model"
    extract = extract_rows(spark, tables_dir, limit)
    if fit_and_save(_complete(extract), path) is None:
        return spark.createDataFrame([], _REPORT_DDL)
    return _report(extract, ScoringModel.load(spark, f"{path}/scoring"))


def csv_model_training(spark: SparkSession, tables_dir: str, work: str | None = None,
                       limit: int = TRAINING_ROWS) -> DataFrame:
    """Training from a headed CSV extract read with inferred types; top-20 report."""
    out = work or run_dir(spark, "csv_model_training")
    write_csv(extract_rows(spark, tables_dir, limit), f"{out}/extract.csv")
    extract = read_csv(spark, f"{out}/extract.csv")
    model = fit_and_save(_complete(extract), f"{out}/model")
    if model is None:
        return spark.createDataFrame([], _REPORT_DDL)
    return _report(extract, model)


def pipeline_scores(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Clusters from the saved MLlib pipeline itself, for comparison with the native scorer."""
    return load_pipeline(f"{model_path}/pipeline").transform(rows)


CLUSTER_COUNTS = range(2, 11)


def cluster_count_choice(spark: SparkSession, tables_dir: str, counts: range = CLUSTER_COUNTS, limit: int = TRAINING_ROWS) -> DataFrame:
    """The model fitted with 2 to 10 clusters: each cluster's rows, cost and centre.

    ``total_costs`` of the result compares the fits: the number of clusters is
    well chosen where more of them stop lowering the cost much.
    """
    training = stored(_complete(extract_rows(spark, tables_dir, limit)).select(*FEATURES), "cluster_count_choice")
    if training.isEmpty():
        return spark.createDataFrame([], CHOICE_DDL)
    return fit_choices(training, counts, seed=SEED, max_iter=MAX_ITER, tol=TOL)


def total_costs(choice: DataFrame) -> DataFrame:
    """``(k, cost)``: the whole cost of the fit with k clusters."""
    return choice.groupBy("k").agg(F.sum("cost").alias("cost")).orderBy("k")
