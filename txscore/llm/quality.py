"""A quality classifier: how surprising a document is to a model of trusted text.

The trusted text trains a character n-gram model. A language's range of
accepted perplexities comes from its trusted documents; text beyond it is
unlike them (symbols, capitals, tables) and text below it is too predictable
(one word again and again).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.llm.char_ngrams import Alphabet, CharModel, gram_counts, kneser_ney, losses
from txscore.session import stored

MAX_TRUSTED = 20_000
STEADY_CHARS = 50
MIN_DOCUMENTS = 20


@dataclass(frozen=True)
class QualityModel:
    """A language model of trusted text and, by language, the range of losses that is accepted."""

    model: CharModel
    ranges: DataFrame


def fit_quality(
    docs: DataFrame, labels: DataFrame, quantile: float = 0.995, slack: float = 1.15, max_trusted: int = MAX_TRUSTED
) -> QualityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``quality``) marks with quality 1.

    About ``max_trusted`` of them at most are used, chosen by a hash of their id;
    their text is the only sample taken. A language's highest accepted
    perplexity is the ``quantile`` of its trusted documents' times ``slack``, and
    its lowest the opposite quantile divided by it. Languages with fewer than
    ``MIN_DOCUMENTS`` trusted documents, and NULL, share the range of all.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    share = min(1.0, max_trusted / max(1, trusted.count()))
    chosen = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    # The ids are few: their number is bounded by max_trusted.
    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
    sample = stored(sample, "trusted")
    alphabet = Alphabet.of(sample)
    model = kneser_ney(gram_counts(sample, alphabet), alphabet)
    scored = losses(sample, {"loss": model}).select("lang", "n_symbols", "loss").where("loss is not null").checkpoint()
    middle = _by_language(scored, F.percentile_approx("loss", 0.5, 10_000).alias("typical"))
    steadied = _with_ranges(scored, middle).select("lang", _steadied().alias("loss"))
    low, high = (F.percentile_approx("loss", q, 10_000) for q in (1 - quantile, quantile))
    ranges = _by_language(steadied, (low - float(np.log(slack))).alias("low"), (high + float(np.log(slack))).alias("high"))
    return QualityModel(model, middle.join(ranges, F.equal_null(middle.lang, ranges.lang)).select(middle.lang, "typical", "low", "high").checkpoint())


def _by_language(scored: DataFrame, *figures: Column) -> DataFrame:
    """Figures of each language with enough documents, and of all documents under a NULL language."""
    own = scored.where("lang is not null").groupBy("lang").agg(*figures, F.count("*").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
    return own.drop("n").union(scored.agg(F.lit(None).cast("string").alias("lang"), *figures))


def _with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``docs`` with its language's row of ``ranges``, in the column ``range``.

    There are at most ``max_trusted / MIN_DOCUMENTS`` languages and one row for
    the others, so the rows are written into the plan.
    """
    rows = ranges.collect()
    figures = [c for c in ranges.columns if c != "lang"]
    values = {r["lang"]: F.struct(*[F.lit(r[c]).cast("double").alias(c) for c in figures]) for r in rows}
    others = values.pop(None)
    if not values:
        return docs.withColumn("range", others)
    known = F.create_map(*[x for lang, v in values.items() for x in (F.lit(lang), v)])
    return docs.withColumn("range", F.coalesce(F.try_element_at(known, F.col("lang")), others))


def _steadied() -> Column:
    """The mean loss as if ``STEADY_CHARS`` typical characters followed: a few characters say little about a text."""
    return (F.col("loss") * F.col("n_symbols") + F.col("range.typical") * STEADY_CHARS) / (F.col("n_symbols") + STEADY_CHARS)


def judge_quality(docs: DataFrame, fitted: QualityModel) -> DataFrame:
    """``doc_id``, ``lang``, ``n_chars``, ``perplexity`` (per character) and ``accepted`` of each document.

    A NULL or empty text has no perplexity and is accepted, as nothing speaks
    against it. Rows are judged one by one: repeated rows get the same verdict.
    """
    judged = _judged(docs.select("doc_id", "text", "lang"), F.struct("doc_id"), fitted)
    return judged.select("row.doc_id", "lang", F.col("n_symbols").alias("n_chars"), F.exp("loss").alias("perplexity"), "accepted")


def keep_quality(docs: DataFrame, fitted: QualityModel) -> DataFrame:
    """The documents that are accepted, with all their columns."""
    return _judged(docs, F.struct("*"), fitted).where("accepted").select("row.*")


def _judged(docs: DataFrame, row: Column, fitted: QualityModel) -> DataFrame:
    rows = docs.select(row.alias("row"), "text", "lang")
    scored = _with_ranges(losses(rows, {"loss": fitted.model}), fitted.ranges)
    inside = _steadied().between(F.col("range.low"), F.col("range.high"))
    return scored.withColumn("accepted", F.coalesce(inside, F.lit(True)))
