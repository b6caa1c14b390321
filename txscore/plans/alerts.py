"""Jobs for whoever looks into alerts: what caused them, and what became of their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators import confirmations, scoring
from txscore.operators.keyed import final_rows
from txscore.plans.inputs import DEFAULT_MODEL, history, load_model
from txscore.plans.live import parsed
from txscore.plans.reference_sql import FEATURE_POSITIONS, LIVE, VALID, latest_per_key, nearest, with_ctes, z_terms
from txscore.plans.tables import write_result_tables
from txscore.schemas import SCORED_COLUMNS, SCORED_DDL
from txscore.session import run_dir

_ALERTS = (LIVE, VALID, nearest("valid", '"partition", "offset"', DEFAULT_MODEL),
           latest_per_key("scored", '"timestamp" DESC, "partition" DESC, "offset" DESC'),
           "alerts AS (SELECT * FROM latest WHERE anomaly_score > threshold)")

ALERT_EXPLANATIONS_SQL = with_ctes(*_ALERTS, "parts AS (" + " UNION ALL ".join(
    f"""
  SELECT r.cluster, r.hash, '{name}' AS feature, CAST(r.{name} AS BIGINT) AS value, ({z}) - c.center[{i}] AS deviation, r.anomaly_score
  FROM alerts r JOIN scoring_models m ON m.model_id = r.model_id
  JOIN (SELECT DISTINCT model_id, cluster, center FROM model_centers) c ON c.model_id = r.model_id AND c.cluster = r.cluster"""
    for (name, i), z in zip(FEATURE_POSITIONS, z_terms(), strict=True)) + ")"
) + "SELECT cluster, hash, feature, value, deviation, deviation * deviation / (anomaly_score * anomaly_score) AS share FROM parts"

ALERT_CONFIRMATIONS_SQL = with_ctes(*_ALERTS, """
seen AS (SELECT hash, min("timestamp") AS first_seen FROM live WHERE error IS NULL GROUP BY hash),
lowest AS (SELECT hash, min(block_number) AS block_number FROM history_tx GROUP BY hash),
blocks AS (
  SELECT l.hash, l.block_number, min(h.block_timestamp) AS block_timestamp
  FROM lowest l JOIN history_tx h ON h.hash = l.hash AND h.block_number = l.block_number GROUP BY ALL)
""") + """
SELECT a.hash, s.first_seen, b.block_number, b.block_timestamp,
       (epoch_us(b.block_timestamp) - epoch_us(s.first_seen)) / 1e6 AS wait_seconds
FROM (SELECT DISTINCT hash FROM alerts) a LEFT JOIN seen s ON s.hash = a.hash LEFT JOIN blocks b ON b.hash = a.hash
"""


def _stored_alerts(spark: SparkSession, tables_dir: str, job: str, model_id: int) -> DataFrame:
    results = write_result_tables(spark, tables_dir, run_dir(spark, job), model_id)
    return final_rows(spark, results.alerts, SCORED_COLUMNS, SCORED_DDL)


def alert_explanations(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """For each stored alert and feature, the distance from the cluster's centre and its share of the score."""
    return scoring.explanations(_stored_alerts(spark, tables_dir, "alert_explanations", model_id), load_model(spark, tables_dir, model_id))


def alert_confirmations(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """For each transaction with a stored alert, the block that confirmed it, if any, and how long that took."""
    seen = parsed(spark, tables_dir, ("timestamp",)).select("hash", "timestamp")
    found = _stored_alerts(spark, tables_dir, "alert_confirmations", model_id)
    return confirmations.confirmations(found, seen, history(spark, tables_dir))
