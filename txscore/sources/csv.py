"""Headed CSV exchange of feature extracts.

Timestamps are written as ISO-8601 text with microseconds and an explicit UTC
offset, and read back with the same pattern, so inference returns a TIMESTAMP
that keeps every microsecond. Integers stay integers: inference picks INT or
BIGINT from the values, and callers narrow or widen to the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write ``df`` as one headed CSV data set (one file per partition)."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, *, schema: str | None = None) -> DataFrame:
    """Read a headed CSV data set; infer types unless ``schema`` is given."""
    reader = spark.read.option("header", "true").option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)
