"""What changed in a keyed table between two moments, from the records that were in it at each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.operators.keyed import KEY

INSERT, UPDATE = "insert", "update"


def changes(rows: DataFrame, before: Column, version: Column, columns: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    """``change`` and the ``columns`` of every key that is new or has other values.

    ``rows`` are the records in the table at the later moment, in any number of
    copies, and ``before`` tells those that were in it at the earlier one. The
    row of a key is the one with the greatest ``version``. Both states come from
    one pass over ``rows``, reduced to a row per key before the shuffle.
    """
    values = [c for c in columns if c not in key]
    row = F.struct(version.alias("version"), F.struct(*values).alias("values"))
    states = rows.groupBy(*key).agg(F.max(row).alias("now"), F.max(F.when(before, row)).alias("earlier"))
    change = F.when(F.col("earlier").isNull(), INSERT).when(~F.col("now.values").eqNullSafe(F.col("earlier.values")), UPDATE)
    return states.select(change.alias("change"), *key, "now.values.*").where("change IS NOT NULL").select("change", *columns)
