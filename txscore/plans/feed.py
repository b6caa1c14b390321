"""Feed jobs: relay transaction envelopes to the topic, report the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import feed as ops
from txscore.plans.inputs import feed_lines
from txscore.session import run_dir
from txscore.plans.reference_sql import FEED, with_ctes
from txscore.sources.topic import FileTopic
from txscore.streaming.relay import read_relayed, relay_batch

# Reference SQL: forwarded payloads, rejects with reasons, messages per op.
FEED_RELAY_SQL = with_ctes(FEED) + "SELECT msg_seq, payload FROM feed WHERE payload IS NOT NULL"
FEED_REJECTS_SQL = with_ctes(FEED) + "SELECT msg_seq, reason, line FROM feed WHERE reason IS NOT NULL"
FEED_OP_COUNTS_SQL = with_ctes(FEED) + "SELECT op, count(*) AS messages FROM feed WHERE is_object GROUP BY op"


def feed_relay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Relay the landed feed once: payloads to a file-backed topic, rejects beside it.

    Returns (msg_seq, payload) as read back from the topic folder.
    """
    out = out_dir or run_dir(spark, "feed_relay")
    topic = FileTopic(f"{out}/topic")
    if topic.is_used(spark):
        raise ValueError(f"{out} already holds a relayed feed")
    relay_batch(feed_lines(spark, tables_dir), 0, topic, f"{out}/rejects")
    return read_relayed(spark, f"{out}/topic")


def feed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(msg_seq, payload) of every message that the relay forwards."""
    return ops.classify_feed(feed_lines(spark, tables_dir)).where(F.col("status") == ops.FORWARD).select("msg_seq", "payload")


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that cannot be relayed: (msg_seq, reason, line)."""
    return ops.feed_rejects(feed_lines(spark, tables_dir)).select("msg_seq", "reason", "line")


def feed_op_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per envelope op over the lines that are JSON objects."""
    return ops.feed_op_counts(feed_lines(spark, tables_dir))
