"""Removing lines that repeat, exactly or nearly, across a corpus.

A line is the set of its overlapping shingles of ``SHINGLE_CHARS`` characters.
Lines are near copies if these sets have a Jaccard similarity of at least 0.8.
MinHash finds candidates: from each of several points on, the next few shingle
hashes in order form a bucket, and near copies share a bucket with a probability
of about 99%. Sketches of the sets rule out most candidates that are less alike,
and the others are compared exactly. Linked lines form components, and of each
component the first line of the first document stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.llm.components import linked_components, meeting
from txscore.session import stored

SIMILARITY = 0.8
FILTER_BITS = 1 << 24
SHINGLE_CHARS = 5
# Where buckets start, evenly spread over the hashes.
POINTS = [round((i + 0.5) * 2**32 / 16) - 2**31 for i in range(16)]
# Hashes in a bucket: the more, the fewer unlike lines meet. Short lines have too few for long runs without a difference.
RUN, SHORT_RUN, SHORT_LINE = 6, 3, 48
# Of 64 bits each.
SKETCH_WORDS = 8


def normalised_lines(text: Column) -> Column:
    """The lines of ``text`` in lower case, without spaces at their ends."""
    return F.transform(F.split(F.lower(text), "\n"), lambda line: F.trim(line))


def shingle_hashes(line: Column) -> Column:
    """The different hashes of the shingles of ``line``, in order; a shorter line is one shingle."""
    code_points = F.encode(line, "UTF-32")
    width = 4 * SHINGLE_CHARS

    def hashes(raw: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.octet_length(raw) - (width - 1), F.lit(1)), F.lit(4))
        return F.transform(starts, lambda at: F.hash(F.substring(raw, at, F.lit(width))))

    # As an array's element, the encoded line is computed once and not for each shingle.
    return F.sort_array(F.array_distinct(F.transform(F.array(code_points), hashes)[0]))


def alike(x: Column, y: Column, similarity: float) -> Column:
    """Whether two sets of hashes have a Jaccard similarity of at least ``similarity``."""
    both = F.size(F.array_intersect(x, y))
    # |x and y| / |x or y| >= similarity, with |x or y| = |x| + |y| - |x and y|
    return (1 + similarity) * both >= similarity * (F.size(x) + F.size(y))


def _with_buckets(lines: DataFrame, similarity: float) -> DataFrame:
    """``lines`` with figures of ``line``'s shingles in its place: their number (``size``) and ``buckets``.

    ``buckets`` has a number for the run of hashes from each point on, the first
    hash following the last. Lines that are alike differ in size by the factor
    ``similarity`` at most, so two of them always have runs of the same length.
    """
    keep = [c for c in lines.columns if c != "line"]
    hashed = lines.select(*keep, shingle_hashes(F.col("line")).alias("own"))
    merged = F.sort_array(F.concat("own", F.array(*[F.lit(p) for p in POINTS])))
    ring = F.concat("own", F.slice("own", 1, RUN))
    rings = hashed.select(*keep, F.size("own").alias("size"), merged.alias("merged"), ring.alias("ring"))
    # A point's place among the hashes, less the points before it, is the number of smaller hashes.
    starts = [(F.array_position("merged", F.lit(p)) - i).cast("int") for i, p in enumerate(POINTS)]
    runs = rings.select(*keep, "size", F.array(*[F.slice("ring", start, RUN) for start in starts]).alias("runs"))

    def of_length(n: int) -> Column:
        return F.transform("runs", lambda run, i: F.xxhash64(F.lit(n), i, F.slice(run, 1, n)))

    none = F.array().cast("array<bigint>")
    long_runs = F.when(F.col("size") > SHORT_LINE, of_length(RUN)).otherwise(none)
    short_runs = F.when(F.col("size") * similarity <= SHORT_LINE, of_length(SHORT_RUN)).otherwise(none)
    return runs.select(*keep, "size", F.array_distinct(F.concat(long_runs, short_runs)).alias("buckets"))


def _sketches(lines: DataFrame) -> DataFrame:
    """The ``sketch`` of each ``node``'s ``line``: how many shingles it has (``size``) and bits of which each hash flips one."""
    hashes = lines.select("node", F.explode(shingle_hashes(F.col("line"))).alias("hash"))
    bit = F.expr("shiftleft(1L, hash & 63)")
    words = [F.bit_xor(F.when(F.pmod(F.shiftright("hash", 6), F.lit(SKETCH_WORDS)) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(SKETCH_WORDS)]
    figures = hashes.groupBy("node").agg(F.count("*").alias("size"), *words)
    return figures.select("node", F.struct("size", *[f"w{i}" for i in range(SKETCH_WORDS)]).alias("sketch"))


def _maybe_alike(x: Column, y: Column, similarity: float) -> Column:
    """False for the sketches of most lines that are less alike, and for hardly any others."""
    n = 64 * SKETCH_WORDS
    # The most hashes that only one of two lines has if they are alike: sketches never differ in more bits than that.
    # Many hashes flip bits back, so that fewer differ: as many as expected and four standard deviations at most.
    apart = (x["size"] + y["size"]) * ((1 - similarity) / (1 + similarity)) + 1e-6
    expected = n / 2 * (1 - F.exp(-2 * apart / n)) + 4 * (n / 4) ** 0.5
    differing = sum(F.bit_count(x[f"w{i}"].bitwiseXOR(y[f"w{i}"])) for i in range(SKETCH_WORDS))
    return (x["size"] >= similarity * y["size"]) & (y["size"] >= similarity * x["size"]) & (differing <= F.least(apart, expected))


def _among(nodes: DataFrame) -> Column:
    """True for each ``node`` of ``nodes`` and few others: a bitmap of ``FILTER_BITS``, whatever their number.

    It spares most other rows a shuffle while the nodes are few, and passes all
    of them once it is full.
    """
    at = F.pmod("node", F.lit(FILTER_BITS))
    words = nodes.groupBy(F.floor(at / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {FILTER_BITS}) % 64 as int))")).alias("bits"))
    dense = nodes.sparkSession.range(FILTER_BITS // 64).withColumnRenamed("id", "word").join(words, "word", "left")
    ordered = dense.agg(F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
    bitmap = ordered.select(F.transform("w", lambda w: w["bits"])).scalar()
    return F.getbit(F.get(bitmap, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``component`` of every line that has a copy or near copy.

    ``component`` is a hash shared by the lines that are linked; ``first`` tells
    the one that stays, the lowest by document id and line number. Lines without
    a word are never repeated ones. Rows with a NULL id or text have no lines.
    """
    lines = (
        docs.where("doc_id is not null").select("doc_id", F.posexplode(normalised_lines(F.col("text"))).alias("line_no", "line"))
        .where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64("line"))
    )
    places = stored(lines.select("doc_id", "line_no", "node"), "lines")
    signed = _with_buckets(lines.select("node", "line"), similarity).groupBy("node").agg(F.first("buckets").alias("buckets"))
    met = meeting(signed.select("node", F.explode("buckets").alias("bucket")))
    # Most lines meet no other, so only the texts of those that do are gathered.
    wanted = met.select("node").distinct().checkpoint()
    texts = lines.where(_among(wanted)).groupBy("node").agg(F.count("*").alias("weight"), F.first("line").alias("line"))
    found = stored(texts.join(wanted, "node", "left_semi"), "lines")
    candidates = stored(met.join(found.select("node", "weight").join(_sketches(found), "node"), "node"), "lines")

    def confirmed(pairs: DataFrame) -> DataFrame:
        # Texts take less room than their hashes, so pairs travel with texts.
        x, y = (found.select(F.col("node").alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")
        # The generator keeps the filter from hashing them again.
        hashes = F.struct(*[shingle_hashes(F.col(f"line_{side}")).alias(f"of_{side}") for side in "ab"])
        both = pairs.distinct().join(x, "a").join(y, "b").select("a", "b", F.inline(F.array(hashes)))
        return both.where(alike(F.col("of_a"), F.col("of_b"), similarity)).select("a", "b")

    def near(a: str, b: str) -> Column:
        return _maybe_alike(F.col(f"{a}.sketch"), F.col(f"{b}.sketch"), similarity)

    linked = linked_components(candidates, near, confirmed)
    copies = places.groupBy("node").agg(F.count("*").alias("weight"))
    repeated = copies.join(linked, "node", "left").where("weight > 1 or component is not null")
    grouped = (
        places.select("doc_id", "line_no", "node").join(repeated.select("node", F.coalesce("component", "node").alias("component")), "node")
        .drop("node").checkpoint()
    )
    firsts = grouped.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("keep"), F.count("*").alias("n"))
    return grouped.join(firsts, "component").select(
        "doc_id", "line_no", "component", (F.struct("doc_id", "line_no") == F.col("keep")).alias("first")
    )


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without repeated lines, and without documents that had nothing else.

    Only ``text`` changes, and ``n_chars`` where there is one. A document that
    had no words before stays as it was, as do rows with a NULL id or text.
    Rows with the same id are taken as one document: they lose the same lines.
    """
    gone = repeated_lines(docs, similarity).where("not first").groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("gone"))
    rows = docs.select(F.struct("*").alias("row")).alias("d").join(gone, F.col("row.doc_id") == gone["doc_id"], "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    cleaned = rows.select("row", "gone", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text"))
    left = cleaned.where(F.col("gone").isNull() | F.col("text").rlike(r"\S"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("gone").isNull(), F.col("row.n_chars")).otherwise(F.char_length("text"))
    return left.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
