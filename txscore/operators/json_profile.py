"""Which fields JSON records carry, at any depth, and of which types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.functions import json as J
from txscore.operators.common import computed_once
from txscore.session import stored

# Levels below the whole value that are read at first; deeper records take another pass.
LEVELS = 8
_PROFILE = ("path", "json_type")


def json_type(value: Column) -> Column:
    """object, array, string, number, boolean or null, for a VARIANT."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "VOID", "null")
        .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number")
    )


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), json_type(value).alias("json_type"), value.alias("value"))


def _children(node: Column) -> Column:
    """The members of an object and the elements of an array, with their paths."""
    members = F.map_entries(F.try_variant_get(node["value"], "$", "map<string,variant>"))
    elements = F.try_variant_get(node["value"], "$", "array<variant>")
    return F.when(
        node["json_type"] == "object",
        F.transform(members, lambda m: _node(F.concat(node["path"], F.lit("."), m["key"]), m["value"])),
    ).otherwise(F.transform(elements, lambda e: _node(F.concat(node["path"], F.lit("[]")), e)))


def field_profile(records: DataFrame, value: str = "value", levels: int = LEVELS) -> DataFrame:
    """``path``, ``json_type``, ``records`` and ``occurrences`` of every value in the records that are valid JSON.

    The whole value has path ``$``; a member adds a dot and its name, an
    element ``[]``. ``records`` counts the records that have the pair, and
    ``occurrences`` all its places. ``value`` is text or UTF-8 bytes; NULL and
    whatever is not exactly one JSON value are left out.

    A record is taken apart level by level within its row, and its pairs are
    counted there, so only counts are shuffled.
    """
    J.accept_repeated_names(records.sparkSession)
    raw = F.col(value).cast("string")
    parsed = records.select(F.when(F.is_valid_utf8(raw), J.trimmed(raw)).alias("text")).select(J.strict_value(F.col("text")).alias("v"))
    level = computed_once(parsed).where("v IS NOT NULL").select(F.array(_node(F.lit("$"), F.col("v"))).alias("nodes"))
    level = level.select("nodes", F.transform("nodes", lambda n: n.dropFields("value")).alias("pairs"))
    for _ in range(levels):
        inner = F.filter("nodes", lambda n: n["json_type"].isin("object", "array"))
        level = computed_once(level.select(F.flatten(F.transform(inner, _children)).alias("nodes"), "pairs"))
        level = level.select("nodes", F.concat("pairs", F.transform("nodes", lambda n: n.dropFields("value"))).alias("pairs"))
    deeper = F.exists("nodes", lambda n: n["json_type"].isin("object", "array"))
    rows = computed_once(level.select("pairs", deeper.alias("deeper")))
    counted = rows.select("deeper", F.explode(F.transform(F.array_distinct("pairs"), lambda p: F.struct(
        *[p[c].alias(c) for c in _PROFILE], F.size(F.filter("pairs", lambda other: other == p)).alias("n")))).alias("p")).select("deeper", "p.*")
    profile = stored(counted.groupBy(*_PROFILE).agg(
        F.count("*").alias("records"), F.sum("n").alias("occurrences"), F.max("deeper").alias("deeper")), "field_profile")
    if profile.where("deeper").isEmpty():
        return profile.drop("deeper")
    return field_profile(records, value, 2 * levels)
