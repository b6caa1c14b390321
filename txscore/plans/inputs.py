"""Inputs shared by the jobs: topic records, feed lines, history, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators.model import ScoringModel
from txscore.sources.tables import read_table

TOPIC_TABLE = "topic_records"
FEED_TABLE = "feed_messages"
HISTORY_TABLE = "history_tx"
MODELS_TABLE = "scoring_models"
CENTERS_TABLE = "model_centers"
BATCHES_TABLE = "stream_batches"

DEFAULT_MODEL = 101
RETRAINED_MODEL = 102


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC_TABLE)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_TABLE).select("msg_seq", "received_at", "line")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY_TABLE)


def load_model(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> ScoringModel:
    """Model ``model_id`` from the stored model tables (its 6 + 6 + 6k numbers)."""
    return ScoringModel.from_tables(
        read_table(spark, tables_dir, MODELS_TABLE), read_table(spark, tables_dir, CENTERS_TABLE), model_id
    )


def all_models(spark: SparkSession, tables_dir: str) -> list[ScoringModel]:
    return ScoringModel.all_from_tables(
        read_table(spark, tables_dir, MODELS_TABLE), read_table(spark, tables_dir, CENTERS_TABLE)
    )
