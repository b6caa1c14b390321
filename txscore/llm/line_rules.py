"""Quality rules: a document's own figures, and lines that a whole host repeats.

Menus, notices and templates show as lines that many documents of one host
share. Such lines are removed, and documents that consist mostly of them are
rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_DOCUMENTS = 100
MIN_LEFT_PERCENT = 50


def words(text: Column) -> Column:
    """The words of ``text``, separated by ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), "")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once for all its uses inside."""
    return F.transform(F.array(value), body)[0]


def repeated_words(found: Column, window: int = WINDOW) -> Column:
    """How many of the words ``found`` lie in a window of words that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return _with(order, lambda o: _with(F.sort_array(twice(o)), added))

    def twice(order: Column) -> Column:
        def again(i: Column) -> Column:
            own = F.get(order, i)["hash"]
            return own.eqNullSafe(F.get(order, i - 1)["hash"]) | own.eqNullSafe(F.get(order, i + 1)["hash"])

        return F.transform(F.filter(F.sequence(F.lit(0), F.size(order) - 1), again), lambda i: F.get(order, i)["start"])

    def added(starts: Column) -> Column:
        # Each window adds the words that the one before it doesn't hold.
        new = F.transform(starts, lambda s, i: F.least(F.lit(window), s - F.get(starts, i - 1)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def counted(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(found) - window + 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, window)))
        some = _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
        return F.when(F.size(found) > window, some).otherwise(0)

    return _with(found, counted)


def text_figures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with figures of its text; earlier columns of their names are replaced.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, the characters
    ``# * $ % & | < >``; ``n_dup_lines``, the lines with a word that equal an
    earlier one; and ``n_repeat_words``, see ``repeated_words``. All are 0 for a
    NULL or empty text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    figures = {
        "n_words": F.size(words(text)),
        "word_chars": F.char_length(F.regexp_replace(text, r"[ \t-\r]+", "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", "")),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(words(text)),
    }
    return docs.select(*[c for c in docs.columns if c not in figures], *[f.cast("long").alias(name) for name, f in figures.items()])


def line_key(line: Column) -> Column:
    """A hash of ``line`` without regard to case, digits and white space."""
    return F.xxhash64(F.regexp_replace(F.translate(F.lower(line), "123456789", "000000000"), r"\s+", ""))


def host_lines(docs: DataFrame, host_col: str, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``n_removed`` (words) and ``removed`` (line keys) of documents with lines that their host repeats.

    A line is repeated if over ``max_documents`` different documents of the host
    have it. NULL is a host like any other. Rows with a NULL id are left out;
    rows with the same id are one document.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.col(host_col).alias("host"), F.explode(F.split("text", "\n")).alias("line"))
    sizes = (
        lines.select("doc_id", "host", line_key(F.col("line")).alias("line"), F.size(words(F.col("line"))).alias("n")).where("n > 0")
        .groupBy("host", "line", "doc_id").agg(F.sum("n").alias("n"))
    )
    common = sizes.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents)
    met = sizes.alias("s").join(common.alias("c"), F.expr("s.line = c.line and s.host <=> c.host")).select("doc_id", "s.line", "n")
    return met.groupBy("doc_id").agg(F.sum("n").alias("n_removed"), F.collect_set("line").alias("removed"))


def apply_rules(docs: DataFrame, host_col: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``doc_id``, the figures, ``base_failed``, ``kept`` and the cleaned ``text`` of each document.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or more
    than ``MAX_REPEATED_PERCENT`` of them in repeated windows. Of the others, one
    is kept unless less than ``MIN_LEFT_PERCENT`` of its words are left without
    the lines that its host repeats. ``text`` lacks these lines. Repeated rows
    stay repeated; NULL and empty texts fail.
    """
    figures = text_figures(docs.select("doc_id", "text"))
    judged = figures.join(host_lines(docs, host_col, max_documents), "doc_id", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    own = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("removed", line_key(line)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (100 * left >= MIN_LEFT_PERCENT * F.col("n_words"))).alias("kept"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(own, "\n")).alias("text"),
    )
