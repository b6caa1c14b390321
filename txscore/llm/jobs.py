"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.llm.chat import format_conversations, read_turns, text_part, trained_text
from txscore.llm.languages import identify_languages, learn_languages
from txscore.llm.lexical_search import search
from txscore.llm.line_dedup import repeated_lines
from txscore.llm.line_rules import apply_rules
from txscore.llm.lm_scoring import cross_entropy_difference
from txscore.llm.mixing import mix, source_targets, word_count
from txscore.llm.neighbours import nearest
from txscore.llm.packing import pack, token_pieces
from txscore.llm.quality import fit_quality, judge_quality
from txscore.llm.simhash import near_duplicate_groups
from txscore.llm.token_counts import token_counts
from txscore.session import stored, table_path

SEQUENCE_TOKENS = 4096

# Reference SQL: the documents that rank highest for each benchmark item.
BENCHMARK_SEARCH_SQL = r"""
WITH words AS (
  SELECT 'doc' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark),
terms AS (
  SELECT kind, id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM words),
counted AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE kind = 'doc' GROUP BY id, term),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM counted GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM counted, totals GROUP BY term, docs),
scores AS (
  SELECT i.id AS item_id, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms)))) AS BIGINT) AS score
  FROM (SELECT DISTINCT id, term FROM terms WHERE kind = 'item') i
  JOIN counted USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
  GROUP BY i.id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) <= 50
"""


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    """The path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations of plain text and read the result back.

    Per conversation: the number of turns, a digest of all roles and texts, the
    length and digest of the text that is trained on (what the assistant says),
    and the length of the formatted text.
    """
    formatted = format_conversations(turns.withColumn("parts", F.array(text_part(F.col("text"))))).select("conv_id", "formatted")
    back = formatted.select("*", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4,096 tokens."""
    pieces = document_pieces(_read(spark, tables_dir, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint(), SEQUENCE_TOKENS)


def document_pieces(docs: DataFrame) -> DataFrame:
    """The token ids of documents, in pieces that fit a sequence."""
    return token_pieces(docs, _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame) -> DataFrame:
    """The token ids of documents and their places in training sequences."""
    return pack(stored(document_pieces(docs), "pieces"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words and tokens each document has under a unigram tokenizer."""
    return token_counts(_read(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    return near_duplicate_groups(_read(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one, by inner product."""
    embeddings = _read(spark, tables_dir, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of each document to a model of trusted text, and whether its language's range accepts it."""
    docs = _read(spark, tables_dir, "documents")
    return judge_quality(docs, fit_quality(docs, _read(spark, tables_dir, "labels")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sizes = _read(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    taken = F.col("size") * F.col("copies")
    return mix(sizes, source_targets(sizes)).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that has a copy or near copy in the corpus, its group, and whether it is the one that stays."""
    return repeated_lines(_read(spark, tables_dir, "documents"))


def documents_like_trusted_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document resembles trusted text than the corpus at large."""
    docs = _read(spark, tables_dir, "documents")
    trusted = _read(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    # Any number of ids may be trusted, so they are dealt to tasks; texts needn't be sorted to find them.
    return cross_entropy_difference(docs, docs.join(trusted.hint("shuffle_hash"), "doc_id", "left_semi"))


def documents_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's figures and whether the quality rules keep it."""
    return apply_rules(_read(spark, tables_dir, "documents")).drop("text")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search(_read(spark, tables_dir, "benchmark"), _read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those that name theirs.

    The last quarter is held out, to measure how often the prediction is right.
    """
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    quarter = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = docs.withColumn("held_out", F.coalesce(quarter == 2, F.lit(False)))
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score", "shares")
