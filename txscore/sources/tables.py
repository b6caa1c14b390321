"""Batch and stream readers for tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.session import is_folder, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir`` read as a file stream.

    The table may be one Parquet file or a folder of part files. New files
    are picked up as they land; a micro-batch takes all of them, or at most
    ``max_files_per_trigger``.
    """
    schema = read_table(spark, tables_dir, name).schema
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return stream_folder(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    # The table is one file: stream its folder, taking only that file's name.
    return stream_folder(spark, tables_dir, schema, max_files_per_trigger=max_files_per_trigger, pathGlobFilter=f"{name}.parquet")


def stream_folder(spark: SparkSession, folder: str, schema, *, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Every file of ``folder`` read as a file stream of ``fmt``."""
    if max_files_per_trigger is not None:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return spark.readStream.schema(schema).options(**options).format(fmt).load(folder)
