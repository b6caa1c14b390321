"""The topic kept as files by day, as a broker deletes its records after a while.

Spark's file sink notes in the archive which files belong to finished batches,
so that a batch redone after a stop adds nothing twice. Read the archive with
``read_archive`` or any Spark reader; other tools would also see the files of
unfinished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscore.session import exists, make_folder

ARCHIVE_DDL = "day DATE, partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT, topic STRING, key BINARY, value BINARY"
_COLUMNS = [column.split()[0] for column in ARCHIVE_DDL.split(", ")]


def start_archive(records: DataFrame, folder: str, checkpoint: str, *, trigger: dict | None = None,
                  query_name: str | None = None) -> StreamingQuery:
    """Start to archive a stream of topic records, in the broker source's layout; every record is kept as it is.

    ``day`` is the UTC date of the record's own ``timestamp``, however late it
    comes. Each batch adds at least one file to each of its days: a long
    interval in ``trigger`` (``{"processingTime": "1 hour"}``) keeps them few.
    A folder belongs to one checkpoint. With a new one, the sink would take new
    batches for old ones and skip them, so this is refused.
    """
    spark = records.sparkSession
    if exists(spark, f"{folder}/_spark_metadata") and not exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{folder} was written under another checkpoint than {checkpoint}")
    make_folder(spark, folder)
    # Whole seconds since 1970, as the session's time zone must not decide the day.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    writer = records.withColumn("day", day).select(*_COLUMNS).writeStream.format("parquet").partitionBy("day")
    writer = writer.option("path", folder).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived records; a filter on ``day`` reads only those days."""
    return spark.read.schema(ARCHIVE_DDL).parquet(folder).select(*_COLUMNS)
