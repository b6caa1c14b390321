"""Jobs on the streaming scorer's log of batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import scoring
from txscore.operators.batch_log import records_in_batches
from txscore.operators.changes import changes
from txscore.plans.inputs import BATCHES_TABLE, DEFAULT_MODEL, load_model
from txscore.plans.live import scorable
from txscore.plans.reference_sql import LIVE, VALID, latest_per_key, nearest, with_ctes
from txscore.plans.reference_sql import SCORED_COLUMNS as _Q_SCORED
from txscore.schemas import SCORED_COLUMNS
from txscore.sources.tables import read_table

SINCE = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
UNTIL = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)

# Reference SQL: every record against every range of the log.
_SCORED = with_ctes(LIVE, VALID, nearest("valid", '"partition", "offset"', DEFAULT_MODEL))
_IN_RANGE = 'b."partition" = s."partition" AND s."offset" >= b.from_offset AND s."offset" < b.until_offset'
_ORDER = '"timestamp" DESC, "partition" DESC, "offset" DESC'


def _table_at(moment: dt.datetime, name: str) -> str:
    rows = f"""{name}_rows AS (
  SELECT * FROM scored s WHERE EXISTS (
    SELECT 1 FROM stream_batches b WHERE {_IN_RANGE} AND b.written_at <= TIMESTAMPTZ '{moment.isoformat()}'))"""
    return f"{rows}, {latest_per_key(f'{name}_rows', _ORDER, name)}"


TABLE_CHANGES_SQL = f"""{_SCORED}, {_table_at(SINCE, "earlier")}, {_table_at(UNTIL, "later")}
SELECT CASE WHEN o.hash IS NULL THEN 'insert' ELSE 'update' END AS change, {", ".join(f"n.{c.strip()}" for c in _Q_SCORED.split(","))}
FROM later n LEFT JOIN earlier o ON o.cluster = n.cluster AND o.hash = n.hash
WHERE o.hash IS NULL OR (n.size, n.vin_sz, n.vout_sz, n.input_value, n.output_value, n.fee, n.anomaly_score)
  IS DISTINCT FROM (o.size, o.vin_sz, o.vout_sz, o.input_value, o.output_value, o.fee, o.anomaly_score)
"""
ALERT_LATENCY_SQL = f"""{_SCORED},
written AS (SELECT batch_id, min(written_at) AS written_at FROM stream_batches GROUP BY batch_id HAVING min(written_at) IS NOT NULL),
held AS (
  SELECT DISTINCT b.batch_id, s."partition", s."offset", s."timestamp"
  FROM scored s JOIN stream_batches b ON {_IN_RANGE} WHERE s.anomaly_score > s.threshold)
SELECT w.batch_id, w.written_at, count(h."offset") AS alerts,
       avg(epoch_us(w.written_at) - epoch_us(h."timestamp")) / 1e6 AS avg_seconds,
       max(epoch_us(w.written_at) - epoch_us(h."timestamp")) / 1e6 AS max_seconds
FROM written w LEFT JOIN held h ON h.batch_id = w.batch_id
GROUP BY w.batch_id, w.written_at
"""


def _scored(spark: SparkSession, tables_dir: str, model_id: int) -> DataFrame:
    return scoring.score(scorable(spark, tables_dir, ("timestamp",)), load_model(spark, tables_dir, model_id))


def table_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = SINCE, until: dt.datetime = UNTIL,
                  model_id: int = DEFAULT_MODEL) -> DataFrame:
    """Rows that the scored table gained or changed between two moments, as they are at the second.

    The log tells which records were in the table when. Upserting the result
    into the table as it was at ``since`` gives the table at ``until``.
    """
    log = read_table(spark, tables_dir, BATCHES_TABLE).where(F.col("written_at") <= F.lit(until))
    rows = records_in_batches(_scored(spark, tables_dir, model_id), log)
    return changes(rows, F.col("batch.written_at") <= F.lit(since), F.struct("timestamp", "partition", "offset"), SCORED_COLUMNS)


def alert_latency(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, threshold: float | None = None) -> DataFrame:
    """Per batch that was written: its alerts, and the mean and greatest time from a record to its alert."""
    model = load_model(spark, tables_dir, model_id)
    log = read_table(spark, tables_dir, BATCHES_TABLE)
    written = log.groupBy("batch_id").agg(F.min("written_at").alias("written_at")).where("written_at IS NOT NULL")
    raised = scoring.alerts(_scored(spark, tables_dir, model_id), model.threshold if threshold is None else threshold)
    ranges = log.select("batch_id", "partition", "from_offset", "until_offset").distinct()
    held = records_in_batches(raised.select("partition", "offset", "timestamp"), ranges).select(
        "batch.batch_id", "partition", "offset", "timestamp").distinct()
    delay = (F.unix_micros("written_at") - F.unix_micros("timestamp"))
    return written.join(held, "batch_id", "left").groupBy("batch_id", "written_at").agg(
        F.count("offset").alias("alerts"), (F.avg(delay) / 1e6).alias("avg_seconds"), (F.max(delay) / 1e6).alias("max_seconds"))
