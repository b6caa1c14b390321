"""Jobs over confirmed history: features, sample, extracts, CSV, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import duplicates, extract, features, reports
from txscore.plans.inputs import history
from txscore.schemas import EXTRACT_COLUMNS, FEATURES
from txscore.session import run_dir
from txscore.plans.reference_sql import HISTORY, SAMPLE_BOUND, extract as extract_cte, with_ctes
from txscore.sources.csv import read_csv, write_csv

TRAINING_ROWS = 100_000_000
EXPLORATION_ROWS = 100_000
PREVIEW_ROWS = 5
EXTRACT_TYPES = {
    "hash": "string", "size": "bigint", "vin_sz": "int", "vout_sz": "int", "input_value": "bigint",
    "output_value": "bigint", "fee": "bigint", "block_timestamp": "timestamp",
}

# Reference SQL: history features, the sample, the extracts, duplicates and
# the standardiser's statistics.
_Q_EXTRACT = "hash, size, vin_sz, vout_sz, input_value, output_value, fee, block_timestamp"
HISTORY_FEATURES_SQL = with_ctes(HISTORY) + f"SELECT {_Q_EXTRACT} FROM hist"
HISTORY_SAMPLE_SQL = with_ctes(HISTORY) + f"SELECT {_Q_EXTRACT} FROM hist WHERE lower(substr(hash, 1, 4)) < {SAMPLE_BOUND}"
TRAINING_EXTRACT_SQL = with_ctes(HISTORY, extract_cte(TRAINING_ROWS)) + f"SELECT rank, {_Q_EXTRACT} FROM extract"
EXPLORATION_EXTRACT_SQL = with_ctes(HISTORY, extract_cte(EXPLORATION_ROWS)) + f"SELECT rank, {_Q_EXTRACT} FROM extract"
EXTRACT_PREVIEW_SQL = with_ctes(HISTORY, extract_cte(EXPLORATION_ROWS)) + (
    f"SELECT rank, {_Q_EXTRACT} FROM extract WHERE rank <= {PREVIEW_ROWS}"
)
CSV_FEATURES_SQL = with_ctes(HISTORY, extract_cte(TRAINING_ROWS)) + f"SELECT {_Q_EXTRACT} FROM extract"
HISTORY_DUPLICATE_HASHES_SQL = """
SELECT hash, count(*) AS rows, count(DISTINCT to_json(h)) AS distinct_rows
FROM history_tx h GROUP BY hash HAVING count(*) >= 2
"""
FEATURE_STATS_SQL = with_ctes(HISTORY, extract_cte(TRAINING_ROWS), """
complete AS (
  SELECT * FROM extract
  WHERE size IS NOT NULL AND vin_sz IS NOT NULL AND vout_sz IS NOT NULL
    AND input_value IS NOT NULL AND output_value IS NOT NULL AND fee IS NOT NULL)
""") + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {i} AS position, count(*) AS rows, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({f} AS DOUBLE)) AS stddev FROM complete"
    for i, f in enumerate(FEATURES)
)


def history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six features and block time of every history row."""
    return features.history_features(history(spark, tables_dir))


def history_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable ~1% hash-prefix sample of history features."""
    return features.history_features(extract.history_sample(history(spark, tables_dir)))


def training_extract(spark: SparkSession, tables_dir: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """The newest ``limit`` sampled rows with a block time, ranked 1..N."""
    return extract.training_extract(history(spark, tables_dir), limit)


def extract_rows(spark: SparkSession, tables_dir: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """The training extract's rows without ranks (no sort when the sample fits in ``limit``)."""
    return extract.extract_rows(history(spark, tables_dir), limit)


def exploration_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training extract capped at the newest 100,000 sampled rows."""
    return training_extract(spark, tables_dir, EXPLORATION_ROWS)


def extract_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the exploration extract."""
    return extract.extract_preview(history(spark, tables_dir), PREVIEW_ROWS)


def csv_features(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """The training extract written as headed CSV and read back with inferred types."""
    path = csv_path or f"{run_dir(spark, 'csv_features')}/extract.csv"
    write_csv(extract_rows(spark, tables_dir), path)
    back = read_csv(spark, path)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in EXTRACT_TYPES.items()])


def history_duplicate_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes on more than one history row: exact repeats versus conflicting rows."""
    return duplicates.history_duplicate_hashes(history(spark, tables_dir))


def feature_stats(spark: SparkSession, tables_dir: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """Mean and sample deviation of each feature over the valid extract rows."""
    return reports.feature_stats(extract_rows(spark, tables_dir, limit).select(*FEATURES))
