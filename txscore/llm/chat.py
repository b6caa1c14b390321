"""Formatting conversations into training text.

A turn's content is a list of typed parts. Text is written as it is, with
control strings escaped; an image, audio clip or document becomes a placeholder,
and its reference, place and number of tokens go to a list of attachments. The
formatted text can be read back, turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks of the template. Each begins with "<|", which no escaped text contains.
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
# The kinds of attachment, and how many tokens each takes for every unit of its size.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}
PART = "struct<kind:string,text:string,ref:string,size:bigint>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: backslashes are doubled, and ``<|`` becomes ``<\\|``.

    So does a ``|`` at the start become ``\\|``, since the text before may end in ``<``.
    """
    marks = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(marks.startswith("|"), F.concat(F.lit("\\"), marks)).otherwise(marks)


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A content part that is plain text."""
    nothing = F.lit(None)
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), nothing.alias("ref"), nothing.alias("size")).cast(PART)


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``formatted`` and ``attachments``.

    ``turns`` has ``parts``, an array of ``PART``. The parts are visited in
    order: text is escaped, and the n-th attachment of the turn becomes
    ``<|kind:n|>``. ``attachments`` lists, in this order, ``kind``, ``ref``,
    ``at`` (the placeholder's first character in ``formatted``) and ``tokens``,
    what it expands to: its ``size`` (tiles, seconds or pages, 1 if NULL) times
    the kind's rate. Parts of an unknown kind count as text. NULL parts, texts
    and roles are empty. Turns are formatted one by one, without a shuffle.
    """
    start = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(CONTENT))
    rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    found = "struct<kind:string,ref:string,at:bigint,tokens:bigint>"

    def visit(state: Column, part: Column) -> Column:
        rate = F.try_element_at(rates, F.coalesce(part["kind"], F.lit("")))
        number = F.size(state["attachments"]) + 1
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit(":"), number.cast("string"), F.lit("|>"))
        attachment = F.struct(
            part["kind"].alias("kind"), part["ref"].alias("ref"), F.char_length(state["formatted"]).cast("long").alias("at"),
            (rate * F.coalesce(part["size"], F.lit(1))).alias("tokens"),
        ).cast(found)
        return F.struct(
            F.concat(state["formatted"], F.when(rate.isNotNull(), placeholder).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))).alias("formatted"),
            F.when(rate.isNotNull(), F.array_append(state["attachments"], attachment)).otherwise(state["attachments"]).alias("attachments"),
        )

    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    empty = F.struct(start.alias("formatted"), F.array().cast(f"array<{found}>").alias("attachments"))
    visited = F.aggregate(parts, empty, visit)
    return turns.select("conv_id", "turn", "role", visited.alias("v")).select(
        "conv_id", "turn", "role", F.concat("v.formatted", F.lit(END)).alias("formatted"), "v.attachments"
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``attachments``.

    Turns follow each other by ``turn`` (NULL first), equal ones by role and
    text; repeated rows stay repeated. ``at`` counts from the conversation's
    start. Rows with a NULL ``conv_id`` are one conversation. A conversation is
    one training text and must fit in one row.
    """
    formatted = format_turns(turns).select("conv_id", F.struct("turn", "role", "formatted", "attachments").alias("t"))
    whole = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.slice(F.col("turns")[0]["attachments"], 1, 0).alias("all"))

    def shift(state: Column, turn: Column) -> Column:
        moved = F.transform(turn["attachments"], lambda a: a.withField("at", a["at"] + state["at"]))
        return F.struct((state["at"] + F.char_length(turn["formatted"])).alias("at"), F.concat(state["all"], moved).alias("all"))

    return whole.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["formatted"]), "").alias("formatted"),
        F.aggregate("turns", empty, shift, lambda s: s["all"]).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``; placeholders stay in the text."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")

    def parts(turn: Column) -> Column:
        at = F.locate(CONTENT, turn) if isinstance(turn, str) else F.call_function("locate", F.lit(CONTENT), turn)
        text = F.substring(turn, at + len(CONTENT), F.char_length(turn) - at - len(CONTENT) - len(END) + 1)
        return F.struct(unescaped(F.substring(turn, F.lit(1), at - 1)).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, parts)


def trained_text(formatted: Column, role: str = "assistant") -> Column:
    """All text under the loss mask, unescaped: what the turns of ``role`` say, in order, nothing between."""
    return F.array_join(F.transform(F.filter(read_turns(formatted), lambda t: t["role"] == role), lambda t: t["text"]), "")
