"""How much more a document resembles a target text than the corpus at large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.llm.char_ngrams import Alphabet, gram_counts, kneser_ney, losses


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars``, ``target_loss``, ``corpus_loss`` and ``score`` of each document.

    Two models of the same kind are trained, one on ``target``
    (``text``) and one on all of ``docs``. The losses are means over a text's
    characters, in nats; ``score`` is ``target_loss - corpus_loss``, so the
    lowest scores are the documents most like the target. The figures are NULL
    for a NULL or empty text. Rows are scored one by one: repeated rows get the
    same score, and other columns are ignored.
    """
    alphabet = Alphabet.of(docs)
    models = {
        "target_loss": kneser_ney(gram_counts(target, alphabet), alphabet),
        "corpus_loss": kneser_ney(gram_counts(docs, alphabet), alphabet),
    }
    scored = losses(docs.select("doc_id", "text"), models)
    return scored.select(
        "doc_id", F.col("n_symbols").alias("n_chars"), "target_loss", "corpus_loss",
        (F.col("target_loss") - F.col("corpus_loss")).alias("score"),
    )
