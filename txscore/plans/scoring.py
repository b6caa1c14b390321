"""Scoring jobs with a stored model: scores, distances, alerts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import reports, scoring
from txscore.operators.extract import extract_order
from txscore.plans.history import TRAINING_ROWS, extract_rows, training_extract
from txscore.plans.inputs import (
    CENTERS_TABLE, DEFAULT_MODEL, MODELS_TABLE, RETRAINED_MODEL, all_models, load_model,
)
from txscore.plans.live import FEATURE_COLUMNS, valid_features
from txscore.sources.tables import read_table
from txscore.plans.reference_sql import (
    HISTORY, LIVE, VALID, d2, distances, extract as extract_cte, nearest, with_ctes, z_terms,
)

SCORE_COLUMNS = (*FEATURE_COLUMNS, "cluster", "anomaly_score")
SWEEP_THRESHOLDS = (5.0, 10.0, 25.0, 50.0, 100.0, 1000.0)
QUANTILES = (0.5, 0.9, 0.99, 0.999)
TOP_ROWS = 20
TOP_PER_CLUSTER = 5

# Reference SQL for model 101 (102 for the second model of a comparison).
_KEY = '"partition", "offset"'
_Q_SCORED = '"partition", "offset", hash, size, vin_sz, vout_sz, input_value, output_value, fee, cluster, anomaly_score'
_SCORED_101 = with_ctes(LIVE, VALID, nearest("valid", _KEY, DEFAULT_MODEL))
ANOMALY_SCORES_SQL = _SCORED_101 + f"SELECT {_Q_SCORED} FROM scored"
STANDARDIZED_FEATURES_SQL = with_ctes(LIVE, VALID) + (
    'SELECT r."partition", r."offset", r.hash, '
    + ", ".join(f"{z} AS z_{f}" for z, f in zip(z_terms(), ("size", "vin_sz", "vout_sz", "input_value", "output_value", "fee")))
    + f" FROM valid r CROSS JOIN (SELECT * FROM scoring_models WHERE model_id = {DEFAULT_MODEL}) m"
)
CENTER_DISTANCES_SQL = with_ctes(LIVE, VALID, distances("valid", _KEY, DEFAULT_MODEL)) + f"""
SELECT "partition", "offset", cluster, sqrt(d2) AS distance,
       row_number() OVER (PARTITION BY {_KEY} ORDER BY d2, cluster) = 1 AS is_nearest
FROM dist
"""
THRESHOLD_ALERTS_SQL = _SCORED_101 + f"SELECT {_Q_SCORED} FROM scored WHERE anomaly_score > threshold"
THRESHOLD_SWEEP_SQL = _SCORED_101 + f"""
SELECT t.threshold, count(s.hash) AS alerts, count(DISTINCT s.hash) AS distinct_hashes
FROM (VALUES {", ".join(f"({t})" for t in SWEEP_THRESHOLDS)}) t(threshold)
LEFT JOIN scored s ON s.anomaly_score > t.threshold
GROUP BY t.threshold
"""
MODEL_ALERT_COUNTS_SQL = with_ctes(LIVE, VALID, f"""
each_model AS (
  SELECT r.*, m.model_id, m.threshold, c.cluster, {d2()} AS d2
  FROM valid r CROSS JOIN scoring_models m
  JOIN (SELECT DISTINCT model_id, cluster, center FROM model_centers) c ON c.model_id = m.model_id)
""", f"""
best AS (
  SELECT model_id, threshold, sqrt(d2) AS anomaly_score FROM each_model
  QUALIFY row_number() OVER (PARTITION BY model_id, {_KEY} ORDER BY d2, cluster) = 1)
""") + """
SELECT model_id, count(*) AS scored, count(*) FILTER (WHERE anomaly_score > threshold) AS alerts,
       max(anomaly_score) AS max_score
FROM best GROUP BY model_id
"""
CLUSTER_MIGRATION_SQL = with_ctes(LIVE, VALID, nearest("valid", _KEY, DEFAULT_MODEL, "a"),
                                  nearest("valid", _KEY, RETRAINED_MODEL, "b")) + """
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, count(*) AS rows
FROM a JOIN b ON a."partition" = b."partition" AND a."offset" = b."offset"
GROUP BY a.cluster, b.cluster
"""
CLUSTER_PROFILE_SQL = _SCORED_101 + """
SELECT cluster, count(*) AS rows, avg(CAST(size AS DOUBLE)) AS avg_size, avg(CAST(vin_sz AS DOUBLE)) AS avg_vin_sz,
       avg(CAST(vout_sz AS DOUBLE)) AS avg_vout_sz, avg(CAST(input_value AS DOUBLE)) AS avg_input_value,
       avg(CAST(output_value AS DOUBLE)) AS avg_output_value, avg(CAST(fee AS DOUBLE)) AS avg_fee,
       avg(anomaly_score) AS avg_score, max(anomaly_score) AS max_score,
       count(*) FILTER (WHERE anomaly_score > threshold) AS alerts
FROM scored GROUP BY cluster
"""
TOP_ANOMALIES_PER_CLUSTER_SQL = _SCORED_101 + f"""
SELECT cluster, rank, "partition", "offset", hash, fee, anomaly_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cluster ORDER BY anomaly_score DESC, hash, "partition", "offset")
                 AS INTEGER) AS rank
  FROM scored)
WHERE rank <= {TOP_PER_CLUSTER}
"""
KMEANS_COST_SQL = _SCORED_101 + f"""
SELECT c.cluster, count(s.hash) AS rows, coalesce(sum(s.anomaly_score * s.anomaly_score), 0.0) AS cost
FROM (SELECT DISTINCT cluster FROM model_centers WHERE model_id = {DEFAULT_MODEL}) c
LEFT JOIN scored s ON s.cluster = c.cluster
GROUP BY c.cluster
"""
MODEL_CENTERS_FLAT_SQL = """
SELECT c.model_id, c.cluster,
       c.center[list_position(m.feature_names, 'size')] AS size,
       c.center[list_position(m.feature_names, 'vin_sz')] AS vin_sz,
       c.center[list_position(m.feature_names, 'vout_sz')] AS vout_sz,
       c.center[list_position(m.feature_names, 'input_value')] AS input_value,
       c.center[list_position(m.feature_names, 'output_value')] AS output_value,
       c.center[list_position(m.feature_names, 'fee')] AS fee
FROM (SELECT DISTINCT model_id, cluster, center FROM model_centers) c JOIN scoring_models m ON m.model_id = c.model_id
"""
_HISTORY_SCORED = with_ctes(HISTORY, extract_cte(TRAINING_ROWS), """
complete AS (
  SELECT * FROM extract
  WHERE size IS NOT NULL AND vin_sz IS NOT NULL AND vout_sz IS NOT NULL
    AND input_value IS NOT NULL AND output_value IS NOT NULL AND fee IS NOT NULL)
""", nearest("complete", "rank", DEFAULT_MODEL))
HISTORY_CLUSTER_PROFILE_SQL = _HISTORY_SCORED + """
SELECT cluster, count(*) AS rows, avg(CAST(size AS DOUBLE)) AS avg_size, avg(CAST(vin_sz AS DOUBLE)) AS avg_vin_sz,
       avg(CAST(vout_sz AS DOUBLE)) AS avg_vout_sz, avg(CAST(input_value AS DOUBLE)) AS avg_input_value,
       avg(CAST(output_value AS DOUBLE)) AS avg_output_value, avg(CAST(fee AS DOUBLE)) AS avg_fee,
       avg(anomaly_score) AS avg_score, max(anomaly_score) AS max_score,
       count(*) FILTER (WHERE anomaly_score > threshold) AS alerts
FROM scored GROUP BY cluster
"""
HISTORY_ANOMALY_SCORES_SQL = _HISTORY_SCORED + "SELECT rank, hash, fee, cluster, anomaly_score FROM scored"
TOP_ANOMALIES_SQL = _HISTORY_SCORED + f"""
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, hash, rank) AS INTEGER) AS place,
       hash, fee, cluster, anomaly_score
FROM scored ORDER BY anomaly_score DESC, hash, rank LIMIT {TOP_ROWS}
"""


def anomaly_scores(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Nearest centre and distance to it for every scorable live transaction."""
    model = load_model(spark, tables_dir, model_id)
    return scoring.score(valid_features(spark, tables_dir), model, keep=FEATURE_COLUMNS)


def standardized_features(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """z-scores of the six live features under a stored model."""
    model = load_model(spark, tables_dir, model_id)
    return scoring.standardize(valid_features(spark, tables_dir), model, keep=("partition", "offset", "hash"))


def center_distances(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Distance from every scorable live transaction to every centre."""
    model = load_model(spark, tables_dir, model_id)
    return scoring.center_distances(valid_features(spark, tables_dir), model, keep=("partition", "offset"))


def threshold_alerts(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                     threshold: float | None = None) -> DataFrame:
    """Scored live transactions strictly above the threshold (default: the model's)."""
    model = load_model(spark, tables_dir, model_id)
    scored = scoring.score(valid_features(spark, tables_dir), model, keep=FEATURE_COLUMNS)
    return scoring.alerts(scored, model.threshold if threshold is None else threshold)


def threshold_sweep(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Alerts and distinct alerting hashes at several thresholds."""
    return reports.threshold_sweep(anomaly_scores(spark, tables_dir, model_id), SWEEP_THRESHOLDS)


def model_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model over the same live rows: scored, alerts, greatest score."""
    return reports.model_alert_counts(valid_features(spark, tables_dir), all_models(spark, tables_dir))


def cluster_migration(spark: SparkSession, tables_dir: str, model_a: int = DEFAULT_MODEL,
                      model_b: int = RETRAINED_MODEL) -> DataFrame:
    """Live transactions cross-counted by cluster under two models."""
    return reports.cluster_migration(
        valid_features(spark, tables_dir), load_model(spark, tables_dir, model_a), load_model(spark, tables_dir, model_b)
    )


def cluster_profile(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Per cluster: size, mean features, score range and alerts."""
    model = load_model(spark, tables_dir, model_id)
    scored = scoring.score(valid_features(spark, tables_dir), model, keep=FEATURE_COLUMNS)
    return reports.cluster_profile(scored, model.threshold)


def top_anomalies_per_cluster(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The five most anomalous live transactions of each cluster."""
    return reports.top_per_cluster(anomaly_scores(spark, tables_dir, model_id), TOP_PER_CLUSTER)


def kmeans_cost(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Rows and within-cluster sum of squared distances per cluster of a model."""
    model = load_model(spark, tables_dir, model_id)
    scored = scoring.score(valid_features(spark, tables_dir), model, keep=FEATURE_COLUMNS)
    return reports.kmeans_cost(scored, model)


def score_quantiles(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Approximate quantiles of live anomaly scores."""
    return reports.score_quantiles(anomaly_scores(spark, tables_dir, model_id), QUANTILES)


def model_centers_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored centre as named coordinates."""
    return reports.model_centers_flat(read_table(spark, tables_dir, MODELS_TABLE), read_table(spark, tables_dir, CENTERS_TABLE))


def history_anomaly_scores(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                           limit: int = TRAINING_ROWS) -> DataFrame:
    """The training extract scored by a stored model, as the training job scores its rows."""
    model = load_model(spark, tables_dir, model_id)
    rows = training_extract(spark, tables_dir, limit)
    complete = rows
    for f in model.feature_names:
        complete = complete.where(F.col(f).isNotNull())
    return scoring.score(complete, model, keep=("rank", "hash", "fee"))


def top_anomalies(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                  limit: int = TRAINING_ROWS) -> DataFrame:
    """The 20 most anomalous extract rows, highest score first."""
    model = load_model(spark, tables_dir, model_id)
    scored = scoring.score(extract_rows(spark, tables_dir, limit).dropna(subset=list(model.feature_names)), model)
    # Ties go to the row that comes first in the extract.
    order = [F.col("anomaly_score").desc(), F.col("hash").asc(), *extract_order()]
    return reports.top_n(scored, order, TOP_ROWS, ("hash", "fee", "cluster", "anomaly_score"))


def history_cluster_profile(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                            limit: int = TRAINING_ROWS) -> DataFrame:
    """Per cluster of a stored model over the training extract: size, mean features, scores, alerts.

    The training job's view of its clusters, beside the live traffic's
    (``cluster_profile``); the two side by side show drift.
    """
    model = load_model(spark, tables_dir, model_id)
    rows = extract_rows(spark, tables_dir, limit)
    for f in model.feature_names:
        rows = rows.where(F.col(f).isNotNull())
    return reports.cluster_profile(scoring.score(rows, model), model.threshold)
