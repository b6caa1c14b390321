"""Jobs that write, publish and query the keyed result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import catalog, features, keyed, reports, scoring
from txscore.plans.inputs import DEFAULT_MODEL, RETRAINED_MODEL, history, load_model
from txscore.operators.result_tables import ResultTables
from txscore.plans.live import scorable
from txscore.schemas import ALERTS_TABLE, SCORED_COLUMNS, SCORED_DDL, SCORED_TABLE
from txscore.session import run_dir
from txscore.plans.reference_sql import (
    HISTORY, LIVE, SCORED_COLUMNS as _Q_SCORED, VALID, latest_per_key, nearest, with_ctes,
)

RECORD_VERSION = ("timestamp", "partition", "offset")
# A backfilled key keeps its newest row (NULL block time oldest), then the
# greatest fee, input total, output total, size and declared counts.
HISTORY_VERSION = ("block_timestamp", "fee", "input_value", "output_value", "size", "vin_sz", "vout_sz")
SCORED_TYPES = {
    "hash": "string", "size": "int", "vin_sz": "int", "vout_sz": "int", "input_value": "bigint",
    "output_value": "bigint", "fee": "bigint", "cluster": "int", "anomaly_score": "double",
}

# Reference SQL: the final keyed tables and what is read from them.
_KEY = '"partition", "offset"'
_RECORD_ORDER = '"timestamp" DESC, "partition" DESC, "offset" DESC'


def _final_tables(model_id: int = DEFAULT_MODEL) -> str:
    return with_ctes(
        LIVE, VALID, nearest("valid", _KEY, model_id), latest_per_key("scored", _RECORD_ORDER),
        "scored_table AS (SELECT * FROM latest)",
        "alerts_table AS (SELECT * FROM latest WHERE anomaly_score > threshold)",
    )


KEYED_WRITE_SQL = _final_tables() + f"SELECT {_Q_SCORED} FROM scored_table"
ALERTS_KEYED_WRITE_SQL = _final_tables() + f"SELECT {_Q_SCORED} FROM alerts_table"
REGISTER_TABLES_SQL = _final_tables() + """
SELECT 'block_tx_stream' AS table_name, cluster, count(*) AS rows FROM scored_table GROUP BY cluster
UNION ALL
SELECT 'tx_anomalies' AS table_name, cluster, count(*) AS rows FROM alerts_table GROUP BY cluster
"""
CATALOG_TABLES_SQL = """
SELECT * FROM (VALUES ('default', 'block_tx_stream', 'cluster'), ('default', 'tx_anomalies', 'cluster'))
  t(database, table_name, partition_column)
"""
TABLE_SQL_SQL = _final_tables() + """
SELECT s.cluster, count(*) AS rows,
       coalesce((SELECT count(*) FROM alerts_table a WHERE a.cluster = s.cluster), 0) AS alerts,
       min(anomaly_score) AS min_score, max(anomaly_score) AS max_score, avg(anomaly_score) AS avg_score
FROM scored_table s GROUP BY s.cluster
"""
CLUSTER_PARTITION_READ_SQL = _final_tables() + f"SELECT {_Q_SCORED} FROM scored_table WHERE cluster = 4"
LIVE_TOP_ANOMALIES_SQL = _final_tables() + """
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, hash, cluster) AS INTEGER) AS place,
       hash, fee, cluster, anomaly_score
FROM scored_table ORDER BY anomaly_score DESC, hash, cluster LIMIT 20
"""
HISTORY_BACKFILL_SQL = with_ctes(HISTORY, """
backfill_rows AS (
  SELECT row_number() OVER () AS rid, * FROM hist
  WHERE hash IS NOT NULL AND size IS NOT NULL AND vin_sz IS NOT NULL AND vout_sz IS NOT NULL
    AND input_value IS NOT NULL AND output_value IS NOT NULL AND fee IS NOT NULL)
""", nearest("backfill_rows", "rid", DEFAULT_MODEL), latest_per_key(
    "scored", "block_timestamp DESC NULLS LAST, fee DESC, input_value DESC, output_value DESC, size DESC, "
    "vin_sz DESC, vout_sz DESC")) + f"SELECT {_Q_SCORED} FROM latest"
RESCORE_NEW_MODEL_SQL = _final_tables(RETRAINED_MODEL) + f"SELECT model_id, {_Q_SCORED} FROM scored_table"


def scored_records(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Scorable topic records with their record time, scored by a stored model."""
    model = load_model(spark, tables_dir, model_id)
    return scoring.score(scorable(spark, tables_dir, ("timestamp",)), model)


def _version(cols) -> F.Column:
    return F.struct(*[F.col(c) for c in cols])


def write_result_tables(spark: SparkSession, tables_dir: str, out_dir: str, model_id: int = DEFAULT_MODEL,
                        alerts: bool = True) -> ResultTables:
    """The scored rows of the topic, and the alerts among them if wanted, in tables under ``out_dir``."""
    model = load_model(spark, tables_dir, model_id)
    scored = scoring.score(scorable(spark, tables_dir, ("timestamp",)), model)
    results = ResultTables(spark, f"{out_dir}/{SCORED_TABLE}", f"{out_dir}/{ALERTS_TABLE}" if alerts else None, model.threshold)
    results.append(scored, _version(RECORD_VERSION))
    results.merge()
    return results


def _read_scored(spark: SparkSession, path: str) -> DataFrame:
    return keyed.final_rows(spark, path, SCORED_COLUMNS, SCORED_DDL)


def keyed_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scored table after upserting every scored topic record (model 101)."""
    out = out_dir or run_dir(spark, "keyed_write")
    results = write_result_tables(spark, tables_dir, out, alerts=False)
    return _read_scored(spark, results.scored)


def alerts_keyed_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alerts table after upserting every scored topic record above the threshold."""
    out = out_dir or run_dir(spark, "alerts_keyed_write")
    return _read_scored(spark, write_result_tables(spark, tables_dir, out).alerts)


def publish_result_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          database: str = "default") -> None:
    out = out_dir or run_dir(spark, "result_tables")
    write_result_tables(spark, tables_dir, out).publish(SCORED_TABLE, ALERTS_TABLE, database)


def register_tables(spark: SparkSession, tables_dir: str, database: str = "default") -> DataFrame:
    """Rows per table and cluster partition, read through the catalog by name."""
    publish_result_tables(spark, tables_dir, database=database)
    return catalog.partition_counts(spark, [SCORED_TABLE, ALERTS_TABLE], "cluster", database)


def catalog_tables(spark: SparkSession, tables_dir: str, database: str = "default") -> DataFrame:
    """The tables the scoring job publishes, with their partition column."""
    publish_result_tables(spark, tables_dir, database=database)
    return catalog.published_tables(spark, [SCORED_TABLE, ALERTS_TABLE], database)


def table_sql(spark: SparkSession, tables_dir: str, database: str = "default") -> DataFrame:
    """Per-cluster rows, alerts and score range, by SQL over the registered tables."""
    publish_result_tables(spark, tables_dir, database=database)
    return catalog.cluster_summary(spark, SCORED_TABLE, ALERTS_TABLE, database)


def cluster_partition_read(spark: SparkSession, tables_dir: str, cluster: int = 4) -> DataFrame:
    """The scored table's rows of one cluster, read from that partition alone."""
    out = run_dir(spark, "cluster_partition_read")
    results = write_result_tables(spark, tables_dir, out, alerts=False)
    return _read_scored(spark, results.scored).where(F.col("cluster") == F.lit(int(cluster)))


def live_top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest scores of the scored table."""
    out = run_dir(spark, "live_top_anomalies")
    results = write_result_tables(spark, tables_dir, out, alerts=False)
    order = [F.col("anomaly_score").desc(), F.col("hash").asc(), F.col("cluster").asc()]
    return reports.top_n(_read_scored(spark, results.scored), order, 20, ("hash", "fee", "cluster", "anomaly_score"))


def history_backfill(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                     out_dir: str | None = None, table_name: str = SCORED_TABLE,
                     database: str = "default") -> DataFrame:
    """The scored table filled from all of history, one row per (cluster, hash)."""
    out = out_dir or run_dir(spark, "history_backfill")
    model = load_model(spark, tables_dir, model_id)
    feats = features.history_features(history(spark, tables_dir))
    valid = feats.where(features.all_features_present())
    scored = scoring.score(valid, model).select(
        *[F.col(c).try_cast(t).alias(c) for c, t in SCORED_TYPES.items()], "block_timestamp",
    )
    results = ResultTables(spark, f"{out}/{table_name}")
    results.append(scored, _version(HISTORY_VERSION))
    results.merge()
    results.publish(table_name, database=database)
    return _read_scored(spark, results.scored)


def rescore_new_model(spark: SparkSession, tables_dir: str, model_id: int = RETRAINED_MODEL,
                      out_dir: str | None = None, database: str = "default") -> DataFrame:
    """Live traffic rescored by another model into its own new table."""
    out = out_dir or run_dir(spark, "rescore_new_model")
    scored = scored_records(spark, tables_dir, model_id).withColumn("model_id", F.lit(int(model_id)).cast("bigint"))
    name = f"{SCORED_TABLE}_model_{int(model_id)}"
    columns, ddl = ("model_id", *SCORED_COLUMNS), f"model_id BIGINT, {SCORED_DDL}"
    results = ResultTables(spark, f"{out}/{name}", columns=columns)
    results.append(scored, _version(RECORD_VERSION))
    results.merge()
    results.publish(name, database=database, columns_ddl=ddl)
    return keyed.final_rows(spark, results.scored, columns, ddl)
