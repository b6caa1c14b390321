"""Streaming jobs over the landed tables, each run to completion.

The jobs read their input tables as file streams, process everything
available (``availableNow``), and return the final contents of what the
stream wrote. On a cluster the same ``start_*`` functions run continuously on
Kafka topics and landing folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators.keyed import final_rows
from txscore.operators.result_tables import ResultTables
from txscore.plans.inputs import DEFAULT_MODEL, FEED_TABLE, TOPIC_TABLE, load_model
from txscore.schemas import SCORED_COLUMNS, SCORED_DDL
from txscore.session import run_dir
from txscore.sources.tables import stream_table
from txscore.sources.topic import BrokerTopic, FileTopic, broker_records, read_file_topic
from txscore.streaming.app import LiveApplication, LiveFolders, output_rows
from txscore.streaming.archive import read_archive, start_archive
from txscore.streaming.relay import read_relay_rejects, read_relayed, start_relay
from txscore.streaming.scorer import ScoringTargets, merge_tables, read_quarantine, start_scoring
from txscore.streaming.traffic import read_traffic, start_traffic
from txscore.plans.feed import FEED_REJECTS_SQL, FEED_RELAY_SQL, feed_payloads
from txscore.plans.reference_sql import FEED, live, latest_per_key, nearest, with_ctes
from txscore.plans.reference_sql import LIVE, SCORED_COLUMNS as _Q_SCORED, VALID
from txscore.plans.tables import ALERTS_KEYED_WRITE_SQL, KEYED_WRITE_SQL

RUN_ALL = {"availableNow": True}

# Reference SQL: a stream that has consumed all input ends as the batch jobs.
STREAM_SCORING_SQL = KEYED_WRITE_SQL
STREAM_ALERTS_SQL = ALERTS_KEYED_WRITE_SQL
STREAM_REJECTS_SQL = with_ctes(LIVE) + 'SELECT "partition", "offset", reason, value FROM live WHERE reason IS NOT NULL'
STREAM_RELAY_SQL = FEED_RELAY_SQL
STREAM_RELAY_REJECTS_SQL = FEED_REJECTS_SQL
_LIVE_TABLES = with_ctes(
    FEED,
    """relayed AS (SELECT 0 AS "partition", msg_seq AS "offset", CAST(NULL AS TIMESTAMP) AS "timestamp",
                         encode(payload) AS value FROM feed WHERE payload IS NOT NULL)""",
    live("relayed"), VALID, nearest("valid", '"partition", "offset"', DEFAULT_MODEL),
    latest_per_key("scored", '"offset" DESC'),
)
FEED_TO_TABLES_SQL = _LIVE_TABLES + f"SELECT {_Q_SCORED} FROM latest"
LIVE_APPLICATION_SQL = _LIVE_TABLES + """
SELECT 'topic' AS output, count(*) AS rows FROM relayed
UNION ALL SELECT 'relay_rejects', count(*) FROM feed WHERE reason IS NOT NULL
UNION ALL SELECT 'scoring_rejects', count(*) FROM live WHERE reason IS NOT NULL
UNION ALL SELECT 'block_tx_stream', count(*) FROM latest
UNION ALL SELECT 'tx_anomalies', count(*) FROM latest WHERE anomaly_score > threshold
"""
BROKER_RELAY_SQL = with_ctes(FEED) + (
    "SELECT msg_seq, CAST(NULL AS BLOB) AS key, encode(payload) AS value FROM feed WHERE payload IS NOT NULL"
)
TOPIC_ARCHIVE_SQL = """
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, "partition", "offset", "timestamp", timestamp_type, topic, key, value
FROM topic_records
"""
HOURLY_TRAFFIC_SQL = with_ctes(LIVE, VALID, nearest("valid", '"partition", "offset"', DEFAULT_MODEL)) + """
SELECT time_bucket(INTERVAL 1 HOUR, l."timestamp") AS hour, count(*) AS records,
       count(*) FILTER (WHERE l.reason IS NOT NULL) AS rejected, count(s.hash) AS scored,
       count(*) FILTER (WHERE s.anomaly_score > s.threshold) AS alerts
FROM live l LEFT JOIN scored s ON s."partition" = l."partition" AND s."offset" = l."offset"
GROUP BY 1
"""


def run_scorer(spark: SparkSession, tables_dir: str, out: str, model_id: int = DEFAULT_MODEL,
               database: str = "default") -> ResultTables:
    """Score the topic table as a stream into tables under ``out``; wait for the end."""
    model = load_model(spark, tables_dir, model_id)
    targets = ScoringTargets(f"{out}/block_tx_stream", f"{out}/tx_anomalies", f"{out}/quarantine", database=database)
    records = stream_table(spark, tables_dir, TOPIC_TABLE)
    start_scoring(records, model, targets, f"{out}/checkpoint", trigger=RUN_ALL).awaitTermination()
    return merge_tables(spark, targets, model.threshold)


def stream_scoring(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The scored table left by the streaming scorer."""
    results = run_scorer(spark, tables_dir, run_dir(spark, "stream_scoring"), model_id)
    return final_rows(spark, results.scored, SCORED_COLUMNS, SCORED_DDL)


def stream_alerts(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The alerts table left by the streaming scorer."""
    results = run_scorer(spark, tables_dir, run_dir(spark, "stream_alerts"), model_id)
    return final_rows(spark, results.alerts, SCORED_COLUMNS, SCORED_DDL)


def stream_rejects(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The quarantine left by the streaming scorer: (partition, offset, reason, value)."""
    out = run_dir(spark, "stream_rejects")
    run_scorer(spark, tables_dir, out, model_id)
    return read_quarantine(spark, f"{out}/quarantine").select("partition", "offset", "reason", "value")


def run_relay(spark: SparkSession, tables_dir: str, out: str) -> tuple[str, str]:
    """Relay the feed table as a stream into a topic folder; wait for the end."""
    topic, rejects = f"{out}/topic", f"{out}/rejects"
    lines = stream_table(spark, tables_dir, FEED_TABLE).select("msg_seq", "received_at", "line")
    start_relay(lines, topic, rejects, f"{out}/relay_checkpoint", trigger=RUN_ALL).awaitTermination()
    return topic, rejects


def stream_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_seq, payload) written to the topic folder by the streaming relay."""
    topic, _ = run_relay(spark, tables_dir, run_dir(spark, "stream_relay"))
    return read_relayed(spark, topic)


def stream_relay_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_seq, reason, line) written to the reject folder by the streaming relay."""
    _, rejects = run_relay(spark, tables_dir, run_dir(spark, "stream_relay"))
    return read_relay_rejects(spark, rejects)


def feed_to_tables(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                   database: str = "default") -> DataFrame:
    """The whole live application: feed relayed to a topic, scored into both tables."""
    out = run_dir(spark, "feed_to_tables")
    topic, _ = run_relay(spark, tables_dir, out)
    model = load_model(spark, tables_dir, model_id)
    targets = ScoringTargets(f"{out}/block_tx_stream", f"{out}/tx_anomalies", f"{out}/quarantine", database=database)
    records = read_file_topic(spark, topic, streaming=True)
    start_scoring(records, model, targets, f"{out}/score_checkpoint", trigger=RUN_ALL,
                  version_cols=("offset",)).awaitTermination()
    return final_rows(spark, merge_tables(spark, targets, model.threshold).scored, SCORED_COLUMNS, SCORED_DDL)


def live_application(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, out_dir: str | None = None,
                     database: str = "default") -> DataFrame:
    """Relay and scorer running together over the landed feed: the rows that each output holds in the end.

    With the ``out_dir`` of an earlier run, stopped wherever it may be, the
    application goes on from there.
    """
    folders = LiveFolders(out_dir or run_dir(spark, "live_application"))
    lines = stream_table(spark, tables_dir, FEED_TABLE).select("msg_seq", "received_at", "line")
    app = LiveApplication(lines, load_model(spark, tables_dir, model_id), folders, database=database)
    app.finish()
    return output_rows(spark, folders, app.results)


def broker_relay(spark: SparkSession, tables_dir: str, servers: str | None = None, topic: str = "transactions",
                 out_dir: str | None = None) -> DataFrame:
    """Relay the feed to a topic as unkeyed records: (msg_seq, key, value) as the topic was handed them.

    The topic is ``topic`` of the broker at ``servers``, or kept as files
    without one. Rejected messages go to a folder beside the checkpoint.
    """
    out = out_dir or run_dir(spark, "broker_relay")
    lines = stream_table(spark, tables_dir, FEED_TABLE).select("msg_seq", "received_at", "line")
    to = BrokerTopic(servers, topic) if servers else FileTopic(f"{out}/topic")
    start_relay(lines, to, f"{out}/rejects", f"{out}/checkpoint", trigger=RUN_ALL).awaitTermination()
    sent = feed_payloads(spark, tables_dir) if servers else read_relayed(spark, f"{out}/topic")
    return broker_records(sent.withColumnRenamed("payload", "value"), "msg_seq")


def hourly_traffic(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """Per hour of record time: records, rejected and scored ones, and alerts, kept by a stream."""
    out = out_dir or run_dir(spark, "hourly_traffic")
    records = stream_table(spark, tables_dir, TOPIC_TABLE)
    start_traffic(records, load_model(spark, tables_dir, model_id), f"{out}/hours", f"{out}/checkpoint", trigger=RUN_ALL).awaitTermination()
    return read_traffic(spark, f"{out}/hours")


def topic_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole topic, copied by a stream into files by day. With the ``out_dir`` of an earlier run, only what is new."""
    out = out_dir or run_dir(spark, "topic_archive")
    start_archive(stream_table(spark, tables_dir, TOPIC_TABLE), f"{out}/archive", f"{out}/checkpoint", trigger=RUN_ALL).awaitTermination()
    return read_archive(spark, f"{out}/archive")
