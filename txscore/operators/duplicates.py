"""Repeated transactions in history and on the topic.

Rows and values are compared by digest, in one pass: only a hash and a digest
per row are shuffled, counted on the map side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def history_duplicate_hashes(history: DataFrame) -> DataFrame:
    """Hashes on two or more history rows: rows, and distinct rows over all columns."""
    # Written as JSON with its nulls and whole microseconds, a row has the text of its equals only.
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    digest = F.sha2(F.to_json(F.struct("*"), exact), 256)
    per_row = history.select("hash", digest.alias("_digest")).groupBy("hash", "_digest").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.where(F.col("hash").isNotNull()).groupBy("hash").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
    ).where(F.col("rows") >= 2)


def topic_duplicate_hashes(parsed: DataFrame) -> DataFrame:
    """Hashes on two or more topic records: records, distinct values, first and last time.

    ``parsed`` needs hash, value and timestamp columns. Values are compared by
    their SHA-256 digest, so the topic is parsed once and only the hash, the
    digest and the time are shuffled: first per (hash, digest), then per hash,
    both partially aggregated on the map side.
    """
    keyed = parsed.where(F.col("hash").isNotNull()).select(
        "hash", "timestamp", F.sha2(F.col("value"), 256).alias("_digest")
    )
    per_value = keyed.groupBy("hash", "_digest").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return per_value.groupBy("hash").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("_first").alias("first_timestamp"),
        F.max("_last").alias("last_timestamp"),
    ).where(F.col("records") >= 2)


def approx_distinct_hashes(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hashes, and the exact record count."""
    keyed = parsed.where(F.col("hash").isNotNull())
    return keyed.agg(
        F.approx_count_distinct("hash", rsd).cast("bigint").alias("distinct_hashes"),
        F.count(F.lit(1)).alias("records"),
    )
