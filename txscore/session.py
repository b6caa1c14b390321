"""Where jobs keep their own files.

Jobs that write tables, checkpoints or models put them under the shared folder
named by ``spark.checkpoint.dir`` (the folder every executor can reach), each
run in a fresh sub-folder, so that runs never overwrite one another and no
machine-local folder is ever used on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder that every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/txscore/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder as Parquet and read back: computed once, compressed, and safe from lost executors."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _located(spark: SparkSession, path: str):
    """``path`` and the file system that holds it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    located, files = _located(spark, path)
    return files.getFileStatus(located).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    located, files = _located(spark, path)
    return files.exists(located)


def make_folder(spark: SparkSession, folder: str) -> None:
    located, files = _located(spark, folder)
    files.mkdirs(located)


def move_folder(spark: SparkSession, folder: str, to: str) -> None:
    """Give a folder its final name, which no other may have: readers see all of it at once."""
    source, files = _located(spark, folder)
    if not files.rename(source, _located(spark, to)[0]):
        raise FileExistsError(f"could not move {folder} to {to}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has written itself."""
    located, files = _located(spark, folder)
    files.delete(located, True)
