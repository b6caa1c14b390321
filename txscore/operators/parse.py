"""Topic records to flat transactions, and the records the scorer drops.

Each record's value is decoded as UTF-8 and parsed once with the fixed live
schema. Unknown members are ignored; a member that is missing, JSON null, of
another JSON type or out of its type's range becomes NULL while the others
keep their values. Only records whose value is a JSON object are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.functions import json as J
from txscore.schemas import LIVE_TX_DDL

_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Reasons a record is dropped, in the order they are checked.
NO_VALUE, INVALID_JSON, NOT_OBJECT, NULL_HASH, INVALID_FEATURES = (
    "no_value", "invalid_json", "not_object", "null_hash", "invalid_features",
)


def decode_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Parse each record's value; add ``tx`` (struct) and ``parse_error``.

    ``parse_error`` is NULL for a JSON object, else no_value, invalid_json or
    not_object. Values are parsed once into the schema; the strict parse runs
    only on values the fast parser flagged, and a token count checks that
    nothing follows the value.
    """
    J.accept_repeated_names(records.sparkSession)
    text = J.trimmed(F.col(value).cast("string"))
    tx = F.from_json(F.col("_text"), f"{LIVE_TX_DDL}, {_CORRUPT} STRING", _PARSE_OPTIONS)
    # The parse sits behind a generator so that it runs once per record:
    # filters on parsed fields cannot be pushed below it and copy the parse.
    staged = records.select("*", text.alias("_text")).select(
        "*", F.inline(F.array(F.struct(tx.alias("_tx"))))
    )
    strict = J.strict_value(F.col("_text"))
    error = (
        F.when(F.col(value).isNull(), F.lit(NO_VALUE))
        .when(~F.is_valid_utf8(F.col(value).cast("string")), F.lit(INVALID_JSON))
        .when((F.col("_text") == "") | F.col("_tx").isNull(), F.lit(INVALID_JSON))
        .when(~J.single_value(F.col("_text")), F.lit(INVALID_JSON))
        .when(F.col(f"_tx.{_CORRUPT}").isNull(), F.lit(None).cast("string"))
        .when(strict.isNull(), F.lit(INVALID_JSON))
        .when(~F.col("_text").startswith("{"), F.lit(NOT_OBJECT))
    )
    tx_col = F.col("_tx").dropFields(_CORRUPT)
    for name in _STRING_FIELDS:
        tx_col = tx_col.withField(name, _json_string(F.col(f"_tx.{name}"), F.col("_text"), name))
    return staged.select(
        *[c for c in records.columns],
        tx_col.alias("tx"),
        error.alias("parse_error"),
    )


# Spark's JSON reader hands a STRING field the text of any scalar, object or
# array. A value that could be such text is checked against the strict
# parse, so that only JSON strings are kept; real strings rarely look like
# numbers, literals, objects or arrays, so the check rarely runs.
_STRING_FIELDS = ("hash", "relayed_by")
_NOT_A_STRING = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|true|false|[\[{].*)$"


def _json_string(value, text, name: str):
    typed = F.schema_of_variant(J.member(J.strict_value(text), name))
    return F.when(value.rlike(_NOT_A_STRING), F.when(typed == "STRING", value)).otherwise(value)


def flatten(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Parsed records as ``keep`` columns plus the ten transaction fields."""
    return decoded.where(F.col("parse_error").isNull()).select(*keep, "tx.*")


def parse_transactions(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Flat transactions of the records whose value is one JSON object.

    Adds ``n_inputs`` and ``n_outputs``, the lengths of the arrays sent (NULL
    when an array is NULL or missing).
    """
    flat = flatten(decode_records(records), list(keep))
    return flat.select(
        *keep,
        "hash", "lock_time", "ver", "size", "vin_sz", "vout_sz", "time", "relayed_by",
        F.array_size("inputs").cast("int").alias("n_inputs"),
        F.array_size("out").cast("int").alias("n_outputs"),
        "inputs", "out",
    )


def declared_count_mismatch(parsed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Transactions whose declared counts differ from the arrays sent.

    A NULL on one side of a pair differs; NULL on both sides does not.
    """
    differs = ~F.col("vin_sz").eqNullSafe(F.col("n_inputs")) | ~F.col("vout_sz").eqNullSafe(F.col("n_outputs"))
    return parsed.where(differs).select(*keep, "hash", "vin_sz", "n_inputs", "vout_sz", "n_outputs")
