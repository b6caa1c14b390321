"""Plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, each column computed once per row.

    When a later filter uses a derived column, Catalyst may copy the column's
    expression into the filter and evaluate it twice. For expensive
    expressions (JSON parses, array folds) a generator in between keeps each
    one to a single evaluation: filters on its output stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
