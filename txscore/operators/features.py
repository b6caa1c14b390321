"""The six features, as the stream scorer and the training job define them.

Live (per topic record): size and the declared counts are copied; totals fold
from 0 over the amounts, so an empty array gives 0 and any NULL gives NULL.
History (per confirmed transaction): counts are array lengths; totals are SQL
sums that skip NULLs, so an empty or all-NULL array gives NULL. Both agree on
non-empty arrays without NULLs. Fees may be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.functions.amounts import fee, history_total, live_total
from txscore.operators.common import computed_once
from txscore.operators.parse import (
    INVALID_FEATURES, NULL_HASH, decode_records, flatten,
)
from txscore.schemas import FEATURES

LIVE_KEYS = ("partition", "offset")


def live_feature_columns(tx_prefix: str = "") -> list:
    """Columns hash, six live features, from flat transaction columns."""
    p = tx_prefix
    input_value = live_total(F.col(f"{p}inputs.prev_out.value"))
    output_value = live_total(F.col(f"{p}out.value"))
    return [
        F.col(f"{p}hash").alias("hash"),
        F.col(f"{p}size").alias("size"),
        F.col(f"{p}vin_sz").alias("vin_sz"),
        F.col(f"{p}vout_sz").alias("vout_sz"),
        input_value.alias("input_value"),
        output_value.alias("output_value"),
    ]


def _with_fee(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, "hash", "size", "vin_sz", "vout_sz", "input_value", "output_value",
                     fee(F.col("input_value"), F.col("output_value")).alias("fee"))


def live_features(parsed: DataFrame, keep: tuple[str, ...] = LIVE_KEYS) -> DataFrame:
    """hash and six features of each parsed transaction (``keep`` columns first)."""
    totals = computed_once(parsed.select(*keep, *live_feature_columns()))
    return _with_fee(totals, list(keep))


def all_features_present():
    """True when hash and all six features are non-NULL."""
    cond = F.col("hash").isNotNull()
    for name in FEATURES:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_features(features: DataFrame) -> DataFrame:
    """Rows that can be scored: a hash and six non-NULL features."""
    return features.where(all_features_present())


def topic_features(records: DataFrame, keep: tuple[str, ...] = LIVE_KEYS) -> DataFrame:
    """Live features of topic records, straight from their values."""
    flat = flatten(decode_records(records), list(keep))
    return live_features(flat, keep)


def record_status(records: DataFrame, keep: tuple[str, ...] = LIVE_KEYS) -> DataFrame:
    """Every record with its live features and ``reason`` (NULL when scorable).

    Reasons, first that applies: no_value, invalid_json, not_object,
    null_hash, invalid_features. The value is parsed once for both the
    scorable rows and the rejects.
    """
    decoded = decode_records(records)
    totals = computed_once(decoded.select(*keep, "parse_error", *live_feature_columns("tx.")))
    feats = totals.select(
        *keep, "parse_error", "hash", "size", "vin_sz", "vout_sz", "input_value", "output_value",
        fee(F.col("input_value"), F.col("output_value")).alias("fee"),
    )
    reason = (
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(F.col("hash").isNull(), F.lit(NULL_HASH))
        .when(~all_features_present(), F.lit(INVALID_FEATURES))
    )
    return feats.select(*keep, "hash", *FEATURES, reason.alias("reason"))


def parse_rejects(records: DataFrame, keep: tuple[str, ...] = LIVE_KEYS) -> DataFrame:
    """Records the scorer drops, with the first reason that applies."""
    return record_status(records, keep).where(F.col("reason").isNotNull()).select(*keep, "reason")


def negative_fee_transactions(valid: DataFrame, keep: tuple[str, ...] = LIVE_KEYS) -> DataFrame:
    """Scorable transactions whose outputs exceed their inputs."""
    return valid.where(F.col("fee") < 0).select(*keep, "hash", "input_value", "output_value", "fee")


def history_features(history: DataFrame) -> DataFrame:
    """hash, size, six history features and block time of each history row."""
    input_value = history_total(F.col("inputs.value"))
    output_value = history_total(F.col("outputs.value"))
    totals = computed_once(history.select(
        "hash",
        F.col("size").cast("bigint").alias("size"),
        F.array_size("inputs").cast("int").alias("vin_sz"),
        F.array_size("outputs").cast("int").alias("vout_sz"),
        input_value.alias("input_value"),
        output_value.alias("output_value"),
        "block_timestamp",
    ))
    return totals.select(
        "hash", "size", "vin_sz", "vout_sz", "input_value", "output_value",
        fee(F.col("input_value"), F.col("output_value")).alias("fee"),
        "block_timestamp",
    )


def live_history_agreement(parsed: DataFrame, keep: tuple[str, ...] = LIVE_KEYS) -> DataFrame:
    """Records whose live and history totals differ (NULL against a value differs).

    Each live transaction is restated as history: input amounts from
    ``inputs[].prev_out.value`` and output amounts from ``out[].value``, NULLs
    kept, then both definitions are applied.
    """
    ins = F.col("inputs.prev_out.value")
    outs = F.col("out.value")
    both = computed_once(parsed.where(F.col("hash").isNotNull()).select(
        *keep, "hash",
        live_total(ins).alias("live_input_value"),
        history_total(ins).alias("history_input_value"),
        live_total(outs).alias("live_output_value"),
        history_total(outs).alias("history_output_value"),
    ))
    differs = (
        ~F.col("live_input_value").eqNullSafe(F.col("history_input_value"))
        | ~F.col("live_output_value").eqNullSafe(F.col("history_output_value"))
    )
    return both.where(differs)
