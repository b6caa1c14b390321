"""The live feed: keep transaction envelopes, unwrap them, report bad lines.

A feed message is a JSON object ``{"op": ..., "x": ...}``. Messages whose
``op`` is exactly the string ``utx`` carry a transaction in ``x``, which is
forwarded to the topic whole, with members the scorer does not read. Other ops
(blocks, heart-beats, status) are ignored. Lines that are not JSON objects, and
``utx`` messages without a usable ``x``, are rejected with a reason and the
relay carries on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.functions import json as J
from txscore.operators.common import computed_once

FORWARD, IGNORE, REJECT = "forward", "ignore", "reject"
TX_OP = "utx"


def classify_feed(lines: DataFrame, line: str = "line", op: str = TX_OP) -> DataFrame:
    """Add ``status``, ``reason``, ``op`` and ``payload`` to each feed line.

    ``status`` is forward, ignore or reject; ``reason`` (rejects only) is
    invalid_json, not_object or missing_x; ``op`` is the envelope's op when it
    is a JSON string; ``payload`` (forwards only) is the JSON text of ``x``.
    """
    J.accept_repeated_names(lines.sparkSession)
    staged = computed_once(lines.select("*", J.trimmed(F.col(line)).alias("_text")).select(
        "*", J.strict_value(F.col("_text")).alias("_parsed")))
    text, parsed = F.col("_text"), F.col("_parsed")
    is_object = J.is_object_text(text, parsed)
    envelope_op = J.string_member(parsed, "op")
    has_x = J.present_not_null(J.member(parsed, "x"))
    is_tx = is_object & (envelope_op == F.lit(op))
    reason = (
        F.when(F.col(line).isNull() | (text == "") | parsed.isNull(), F.lit("invalid_json"))
        .when(~is_object, F.lit("not_object"))
        .when(is_tx & ~has_x, F.lit("missing_x"))
    )
    status = (
        F.when(reason.isNotNull(), F.lit(REJECT))
        .when(is_tx, F.lit(FORWARD))
        .otherwise(F.lit(IGNORE))
    )
    return staged.select(
        *[F.col(c) for c in lines.columns],
        F.when(is_object, envelope_op).alias("op"),
        is_object.alias("is_object"),
        reason.alias("reason"),
        status.alias("status"),
        F.when(status == FORWARD, J.member_json(text, parsed, "x")).alias("payload"),
    )


def unwrap_feed(lines: DataFrame, line: str = "line", op: str = TX_OP) -> DataFrame:
    """Forwarded messages only: every input column plus ``payload``."""
    cols = [c for c in lines.columns]
    return classify_feed(lines, line, op).where(F.col("status") == FORWARD).select(*cols, "payload")


def feed_rejects(lines: DataFrame, line: str = "line", op: str = TX_OP) -> DataFrame:
    """Rejected messages only: every input column plus ``reason``."""
    cols = [c for c in lines.columns]
    return classify_feed(lines, line, op).where(F.col("status") == REJECT).select(*cols, "reason")


def feed_op_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Messages per envelope op, over lines that are JSON objects.

    Ops are compared exactly as text; objects whose op is absent, null or not a
    string count under a NULL op.
    """
    return (
        classify_feed(lines, line)
        .where(F.col("is_object"))
        .groupBy("op")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
