"""Publish result tables in the Spark catalog and query them with SQL.

Tables are registered by name over their storage paths (external tables), with
their partition column. Their partitions are what the folder holds, so pointing
a table to another folder is one change: a query sees all of the old folder or
all of the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.session import exists, make_folder

# Off while a table is created: its partitions are then looked up in its folder, not listed in the catalog.
_LISTED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(spark: SparkSession, name: str, path: str, partition_by: str = "cluster",
                   database: str = "default", columns_ddl: str | None = None) -> None:
    """Register the Parquet table at ``path`` as ``database.name``.

    ``columns_ddl`` declares the published columns (the partition column
    included); stored columns not declared, such as a keyed table's version,
    stay out of the catalog's view, and a table not yet written is registered
    empty. Without it the columns are read from the files. An existing
    external table of that name is re-pointed, without a moment in which it is
    missing, unless its columns differ; a managed table of that name is never
    replaced, since dropping it would delete its data.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{_quote(database)}.{_quote(name)}"
    if columns_ddl is not None:
        fields = [c.strip().split(" ", 1) for c in columns_ddl.split(",")]
        columns = ", ".join(f"{_quote(n)} {t}" for n, t in fields)
    else:
        schema = spark.read.parquet(path).schema
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    if spark.catalog.tableExists(f"{database}.{name}"):
        table = spark.catalog.getTable(f"{database}.{name}")
        if (table.tableType or "").upper() != "EXTERNAL":
            raise ValueError(f"{database}.{name} exists and is not an external table; not replacing it")
    if not exists(spark, path):
        make_folder(spark, path)
    location = path.replace("'", "\\'")
    create = f"{full} ({columns}) USING parquet PARTITIONED BY ({_quote(partition_by)}) LOCATION '{location}'"
    if spark.catalog.tableExists(f"{database}.{name}"):
        if _has_columns(spark, full, columns, partition_by):
            spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            spark.catalog.refreshTable(f"{database}.{name}")
            return
        spark.sql(f"DROP TABLE {full}")
    before = spark.conf.get(_LISTED_PARTITIONS)
    spark.conf.set(_LISTED_PARTITIONS, "false")
    try:
        spark.sql(f"CREATE TABLE {create}")
    finally:
        spark.conf.set(_LISTED_PARTITIONS, before)


def _has_columns(spark: SparkSession, table: str, columns: str, partition_by: str) -> bool:
    """Whether a table has these columns and looks its partitions up in its folder."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    if any(r["col_name"] == "Partition Provider" and r["data_type"] == "Catalog" for r in described):
        return False
    found = {(f.name, f.dataType.simpleString()) for f in spark.table(table).schema}
    wanted = {(f.name, f.dataType.simpleString()) for f in spark.createDataFrame([], columns).schema}
    return found == wanted and spark.table(table).columns[-1] == partition_by


def discover_partitions(spark: SparkSession, name: str, database: str = "default") -> None:
    """Take up partitions written since the table was last read."""
    spark.catalog.refreshTable(f"{database}.{name}")


def partition_counts(spark: SparkSession, names: Sequence[str], partition_by: str = "cluster",
                     database: str = "default") -> DataFrame:
    """Rows per table and partition value, read through the catalog by name."""
    parts = [
        spark.table(f"{database}.{n}").groupBy(partition_by).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("table_name"), F.col(partition_by).cast("int").alias(partition_by), "rows")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_tables(spark: SparkSession, names: Sequence[str], database: str = "default") -> DataFrame:
    """The catalog's entries for ``names`` in ``database``: name and partition column."""
    rows = []
    listed = {t.name for t in spark.catalog.listTables(database)}
    for n in names:
        if n not in listed:
            continue
        parts = [c.name for c in spark.catalog.listColumns(f"{database}.{n}") if c.isPartition]
        for p in parts or [None]:
            rows.append((database, n, p))
    return spark.createDataFrame(rows, "database STRING, table_name STRING, partition_column STRING")


# Per cluster of the scored table: rows, alerts in the same cluster of the
# alerts table (0 if none) and the score range, by table name.
CLUSTER_SUMMARY_SQL = """
SELECT s.cluster,
       s.rows,
       COALESCE(a.alerts, 0) AS alerts,
       s.min_score,
       s.max_score,
       s.avg_score
FROM (SELECT cluster, COUNT(*) AS rows, MIN(anomaly_score) AS min_score,
             MAX(anomaly_score) AS max_score, AVG(anomaly_score) AS avg_score
      FROM {scored} GROUP BY cluster) s
LEFT JOIN (SELECT cluster, COUNT(*) AS alerts FROM {alerts} GROUP BY cluster) a
  ON s.cluster = a.cluster
"""


def cluster_summary(spark: SparkSession, scored: str, alerts: str, database: str = "default") -> DataFrame:
    """Ad hoc SQL over the two registered tables."""
    text = CLUSTER_SUMMARY_SQL.format(scored=f"{_quote(database)}.{_quote(scored)}",
                                      alerts=f"{_quote(database)}.{_quote(alerts)}")
    return spark.sql(text).select(
        F.col("cluster").cast("int"), F.col("rows").cast("bigint"), F.col("alerts").cast("bigint"),
        "min_score", "max_score", "avg_score",
    )
