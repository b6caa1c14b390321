"""The streaming scorer's log: which topic records each batch took, and when its rows were in the result tables.

A row is one partition's range of offsets in one batch. It is added when the
batch is scored, with a NULL ``written_at``, and again with the time when the
tables show the batch. So a batch may appear several times, and a range holds a
record if any of its rows does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators.keyed import read_keyed

BATCH_LOG_DDL = "batch_id BIGINT, partition INT, from_offset BIGINT, until_offset BIGINT, written_at TIMESTAMP"
_RANGE = ("batch_id", "partition", "from_offset", "until_offset")


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    stored = read_keyed(spark, path)
    return spark.createDataFrame([], BATCH_LOG_DDL) if stored is None else stored


def log_scored(records: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch's ranges: from each partition's least offset to after its greatest."""
    ranges = records.groupBy("partition").agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
    rows = ranges.select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "partition", "from_offset", "until_offset",
                         F.lit(None).cast("timestamp").alias("written_at"))
    rows.repartition(1).write.mode("append").parquet(path)


def log_written(spark: SparkSession, path: str, through: int) -> None:
    """Note that the tables now show every batch up to ``through``."""
    now = F.lit(dt.datetime.now(dt.timezone.utc))
    log = read_batch_log(spark, path).where(F.col("batch_id") <= F.lit(int(through)))
    waiting = log.groupBy(*_RANGE).agg(F.max("written_at").alias("written_at")).where("written_at IS NULL")
    waiting.withColumn("written_at", now).repartition(1).write.mode("append").parquet(path)


def records_in_batches(records: DataFrame, log: DataFrame) -> DataFrame:
    """``records`` (with ``partition`` and ``offset``) beside each row of ``log`` whose range holds them.

    Offsets are cut into bins as wide as the mean range. Ranges then meet only
    the records of their own bins, and take about three rows each at most on
    average, however long single ranges are. Columns of ``log`` are in the
    struct ``batch``.
    """
    size = F.col("until_offset") - F.col("from_offset")
    width = max(1, int(log.where(size > 0).agg(F.avg(size)).first()[0] or 1))

    def bin_of(offset):
        return F.floor(offset / F.lit(width)).cast("bigint")

    ranges = log.where(size > 0).select(
        F.struct("*").alias("batch"), F.explode(F.sequence(bin_of(F.col("from_offset")), bin_of(F.col("until_offset") - 1))).alias("_bin"))
    binned = records.withColumn("_bin", bin_of(F.col("offset")))
    inside = (F.col("partition") == F.col("batch.partition")) & (binned["_bin"] == ranges["_bin"]) & (
        F.col("offset") >= F.col("batch.from_offset")) & (F.col("offset") < F.col("batch.until_offset"))
    return binned.join(ranges, inside).drop("_bin")
