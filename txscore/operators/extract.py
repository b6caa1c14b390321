"""History extracts: a repeatable sample, the newest N rows, a preview.

The order of an extract is block time descending, then hash, then the other
columns ascending with NULLs first, so every tie is broken and the extract is
the same on every run. Ranks over that order are computed without sending all
rows through one task: the rows are range-partitioned and sorted, each
partition is counted, and a row's rank is the count of the partitions before
it plus its position in its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txscore.operators.features import history_features
from txscore.schemas import EXTRACT_COLUMNS
from txscore.session import run_dir

# Keep a row when the first four characters of its hash, in lower case, sort
# below this bound: about 1% of uniformly random hex hashes.
SAMPLE_BOUND = "028f"


def history_sample(rows: DataFrame, bound: str = SAMPLE_BOUND) -> DataFrame:
    """Rows whose hash prefix sorts below ``bound``: the same rows on every engine.

    Works on raw history rows or on their features. The decision depends on
    the row's own hash only, so the sample of a union is the union of the
    samples.
    """
    return rows.where(F.lower(F.substring("hash", 1, 4)) < F.lit(bound))


def extract_order() -> list[Column]:
    """Newest first, then hash, then the remaining columns ascending, NULLs first."""
    rest = [c for c in EXTRACT_COLUMNS if c not in ("hash", "block_timestamp")]
    return [F.col("block_timestamp").desc(), F.col("hash").asc()] + [F.col(c).asc_nulls_first() for c in rest]


def ranked(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", limit: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``rank_col`` over ``order``, optionally cut at ``limit``.

    The order must break every tie that matters (rows that tie on all of it
    may take their ranks in any order). The sorted rows, tagged with their
    partition and position, are written once to the shared folder, so that
    counting and numbering read the same layout and the sort runs once.
    """
    spark = df.sparkSession
    staged = run_dir(spark, "ranked")
    df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
    ).write.parquet(staged)
    tagged = spark.read.parquet(staged)
    # One row per non-empty partition: bounded by the number of partitions.
    parts = sorted(
        (r["_part"], r["_first"], r["_n"])
        for r in tagged.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, before = [], 0
    for part, first, n in parts:
        offsets.append((part, first, before))
        before += n
    table = spark.createDataFrame(offsets, "_part INT, _first BIGINT, _before BIGINT")
    out = tagged.join(F.broadcast(table), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).alias(rank_col),
    )
    if limit is not None:
        out = out.where(F.col(rank_col) <= F.lit(int(limit)))
    return out


def newest_candidates(rows: DataFrame, limit: int, time_col: str = "block_timestamp",
                      accuracy: int = 10_000) -> DataFrame:
    """Rows at or after a cut-off time that surely keeps the newest ``limit`` rows.

    Every row ranked above the ``limit``-th row is at least as new as it, so
    when at least ``limit`` rows are at or after the cut-off, they hold the
    whole top ``limit``. The cut-off is an approximate quantile of the time,
    lowered by twice the sketch's rank error, and checked by a count; if the
    check fails, all rows are kept. The three passes read only the time and
    hash columns, and the final read skips row groups older than the cut-off.
    """
    n = rows.select(time_col).count()
    if n <= limit:
        return rows
    slack = 2 * (n // accuracy + 1)
    q = 1.0 - (limit + slack) / n
    if q <= 0.0:
        return rows
    cut = rows.agg(F.percentile_approx(time_col, q, accuracy)).first()[0]
    if cut is None:
        return rows
    kept = rows.where(F.col(time_col) >= F.lit(cut))
    if kept.select(time_col).count() < limit:
        return rows
    return kept


def sampled_history(history: DataFrame, bound: str = SAMPLE_BOUND) -> DataFrame:
    """Raw history rows of the hash sample that have a block time.

    Filtering the raw rows lets the block-time test reach the Parquet scan
    and keeps the array folds to the sampled rows.
    """
    return history_sample(history, bound).where(F.col("block_timestamp").isNotNull())


def training_extract(history: DataFrame, limit: int | None = 100_000_000, bound: str = SAMPLE_BOUND) -> DataFrame:
    """The newest ``limit`` sampled history rows that have a block time, ranked.

    ``history`` holds raw history rows (hash, size, block_timestamp, inputs,
    outputs).
    """
    rows = sampled_history(history, bound)
    if limit is not None:
        rows = newest_candidates(rows, int(limit))
    out = ranked(history_features(rows), extract_order(), "rank", limit)
    return out.select("rank", *EXTRACT_COLUMNS)


def extract_rows(history: DataFrame, limit: int | None = 100_000_000, bound: str = SAMPLE_BOUND) -> DataFrame:
    """The rows of the training extract, without ranks.

    When the sample holds no more than ``limit`` rows the extract is the whole
    sample and no sort is needed; otherwise the ranked extract is cut at
    ``limit``. For jobs that use the extract as a set of rows (statistics,
    fitting, exchange).
    """
    rows = sampled_history(history, bound)
    if limit is None or rows.select("block_timestamp").count() <= int(limit):
        return history_features(rows).select(*EXTRACT_COLUMNS)
    return training_extract(history, limit, bound).select(*EXTRACT_COLUMNS)


def extract_preview(history: DataFrame, n: int = 5, bound: str = SAMPLE_BOUND) -> DataFrame:
    """The first ``n`` rows of any extract of at least ``n`` rows, ranked.

    A top-n over the extract order: each partition keeps its own n best and
    only those meet in one task.
    """
    sampled = history_features(sampled_history(history, bound))
    top = sampled.orderBy(*extract_order()).limit(int(n))
    window = Window.orderBy(*extract_order())
    return top.select(F.row_number().over(window).cast("bigint").alias("rank"), *EXTRACT_COLUMNS)
