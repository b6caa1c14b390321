"""Tables with one row per key, kept from batches that may come late, twice or in any order.

Each batch is appended to a log, every row with ``_version``, the ordering value
of the record it came from (for topic records: timestamp, partition, offset).
That neither reads nor changes what is stored, so a batch costs its own size and
a stop at any point loses nothing; a batch that is written again adds rows that
the next merge drops.

A merge reduces the log to the row with the greatest version of each key and
writes it to a new folder, partitioned by cluster. Readers move to that folder
when it is complete; a merge that stopped half way leaves an unused folder.
Later merges read the last merged folder and the batches since then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
BATCH = "batch_id"
KEY = ("cluster", "hash")

# Parquet bloom filters on the record key let point lookups by hash skip
# row groups that cannot hold it.
_WRITE_OPTIONS = {"parquet.bloom.filter.enabled#hash": "true"}


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored rows at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_batch(batch: DataFrame, log_path: str, *, columns: Sequence[str], version: Column,
                 key: Sequence[str] = KEY, batch_id: int = 0) -> None:
    """Append the rows of ``batch`` to the log at ``log_path``, without those that have a NULL in their key.

    ``columns`` are the stored data columns (they include ``key``); ``version``
    orders the rows of one key, greatest winning. ``batch_id`` never falls from
    one batch to the next.
    """
    rows = batch.dropna(subset=list(key)).select(*columns, version.alias(VERSION))
    rows.write.mode("append").parquet(f"{log_path}/{BATCH}={int(batch_id)}")


def write_partitioned(rows: DataFrame, folder: str, partition_by: str = "cluster") -> None:
    """Write ``rows`` to a new folder, in files of even size whatever a partition holds."""
    rows.hint("rebalance", partition_by).write.options(**_WRITE_OPTIONS).partitionBy(partition_by).parquet(folder)


def merge(spark: SparkSession, log_path: str, folder: str, *, columns: Sequence[str], key: Sequence[str] = KEY,
          merged: str | None = None, after: int | None = None, through: int | None = None) -> None:
    """Write the newest row of each key to ``folder``, a new one.

    With ``merged``, the folder of an earlier merge that took the batches up to
    ``after``, only later batches are read from the log. Batches beyond
    ``through``, which may still be written, are left out. Nothing is written
    while the log is empty.
    """
    log = read_keyed(spark, log_path)
    if log is None:
        return
    rows = log if after is None else log.where(F.col(BATCH) > F.lit(int(after)))
    rows = rows if through is None else rows.where(F.col(BATCH) <= F.lit(int(through)))
    rows = rows.select(*columns, VERSION)
    before = None if merged is None else read_keyed(spark, merged)
    if before is not None:
        rows = rows.unionByName(before.select(*columns, VERSION))
    others = [c for c in columns if c not in key]
    newest = rows.groupBy(*key).agg(F.max(F.struct(VERSION, *others)).alias("_newest")).select(*key, "_newest.*")
    write_partitioned(newest.select(*columns, VERSION), folder)


def final_rows(spark: SparkSession, path: str, columns: Sequence[str], empty_schema: str | None = None) -> DataFrame:
    """The data columns of a merged table, without its version column.

    A table that was never written (every batch was empty) reads as no rows
    of ``empty_schema`` when one is given.
    """
    stored = read_keyed(spark, path)
    if stored is None:
        if empty_schema is None:
            raise FileNotFoundError(f"no table written at {path}")
        return spark.createDataFrame([], empty_schema).select(*columns)
    return stored.select(*columns)
