"""Totals of satoshi amounts held in arrays.

Totals are summed as DECIMAL(38, 0), which cannot overflow for any array Spark
can hold, and then narrowed to BIGINT, so a total outside the 64-bit range
becomes NULL instead of failing the job (ANSI mode) or wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def live_total(values: Column) -> Column:
    """Fold from 0: an empty array gives 0; a NULL array or element gives NULL.

    This is the stream scorer's definition. A total beyond the 64-bit signed
    range gives NULL.
    """
    folded = F.aggregate(values, F.lit(0).cast(_WIDE), lambda acc, v: acc + v)
    return folded.try_cast("bigint")


def history_total(values: Column) -> Column:
    """SQL ``SUM`` over the array: NULL elements are skipped.

    An empty array, an array of only NULLs or a NULL array gives NULL. A total
    beyond the 64-bit signed range gives NULL.
    """
    kept = F.filter(values, lambda v: v.isNotNull())
    folded = F.aggregate(kept, F.lit(None).cast(_WIDE), lambda acc, v: F.coalesce(acc, F.lit(0).cast(_WIDE)) + v)
    return folded.try_cast("bigint")


def fee(input_value: Column, output_value: Column) -> Column:
    """Inputs minus outputs, negative allowed; NULL on NULL or overflow."""
    return F.try_subtract(input_value, output_value)
