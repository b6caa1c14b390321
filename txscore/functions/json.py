"""JSON checks on text columns.

A message is "one valid JSON value" when, trimmed of JSON white space, it
parses strictly (double quotes only, no NaN, no leading zeros) and nothing
follows the value. Of members with the same name the last one counts. ``try_parse_json`` gives the first
check, two element counts the second; an object is a valid value whose first
character is ``{``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The four JSON white-space characters: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"


def accept_repeated_names(spark: SparkSession) -> None:
    """Let ``strict_value`` accept objects that name a member twice, as JSON does; Spark offers this as a session setting only."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def trimmed(text: Column) -> Column:
    """``text`` without leading and trailing JSON white space."""
    return F.trim(text, F.lit(JSON_SPACE))


def single_value(text: Column) -> Column:
    """True when ``text`` holds no more than one JSON value and nothing after it.

    Spark's parsers stop after the first complete value, so ``{"a":1}}``
    would pass them. Counting the elements of ``[text]`` (one) and of
    ``[text,0]`` (two) catches any text after the value: if the array closed
    early inside ``text``, both counts would be equal. The counts are
    streaming token scans; they build no values.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (two == 2), F.lit(False))


def strict_value(text: Column) -> Column:
    """The parsed VARIANT of ``text``, or NULL when it is not exactly one valid JSON value."""
    return F.when(single_value(text), F.try_parse_json(text))


def is_object_text(trimmed_text: Column, parsed: Column) -> Column:
    """True when a strictly parsed, trimmed text is a JSON object."""
    return parsed.isNotNull() & trimmed_text.startswith("{")


def member(parsed: Column, name: str) -> Column:
    """Member ``name`` of a parsed object as a VARIANT; NULL when absent."""
    return F.variant_get(parsed, f"$.{name}", "variant")


def string_member(parsed: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string; NULL for any other type."""
    value = member(parsed, name)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(parsed, f"$.{name}", "string"))


def present_not_null(value: Column) -> Column:
    """True when a VARIANT member exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def member_json(text: Column, parsed: Column, name: str) -> Column:
    """JSON text of member ``name``.

    Objects and arrays are cut from the original text so that their members
    keep their order; scalars are written from the parsed value so that a
    string keeps its quotes.
    """
    as_json = F.to_json(member(parsed, name))
    first = F.substring(as_json, 1, 1)
    return F.when(first.isin("{", "["), F.from_json(text, f"`{name}` STRING")[name]).otherwise(as_json)
