"""Character n-gram language models with interpolated modified Kneser-Ney smoothing.

A model knows every character and n-gram of its training text, so it grows with
that text. Counting and smoothing are Spark jobs: n-gram counts are sharded by
n-gram, and each order's counts are joined with their contexts' totals.

Most of a text consists of a few characters. The values of n-grams of the most
frequent ones fill a table of fixed size (64 MB at order 4), which every task
holds to score them without a shuffle. Tasks are sent the n-grams seen and fill
the table themselves. All other n-grams are counted per text and joined with the
model's tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txscore.session import stored

BITS = 6
ORDER = 4
START, OTHER, FIRST = 0, 1, 2
# An n-gram is its last character and, in one number, those before: code points plus 1, and 0 before the text's start.
POINT_BITS = 21
CHARACTERS = 0x110000
# Leaves some probability to unseen n-grams where the counts of small texts suggest none.
LEAST_CUT = 0.05
TASKS_PER_CORE = 4
_CHARS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Alphabet:
    """The symbols of the most frequent characters; all others, and those beyond the basic plane, are ``OTHER``."""

    symbols: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, text_col: str = "text") -> Alphabet:
        """The most frequent characters of ``texts``; ties go to the smaller code point."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(1 << 16, dtype=np.int64)
            for batch in batches:
                for points, _ in _code_points(batch.column(0)):
                    totals += np.bincount(np.minimum(points, 0xFFFF), minlength=1 << 16)
            seen = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["point", "n"])

        counts = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "point long, n long")
        top = counts.where("point < 65535").groupBy("point").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "point")
        symbols = np.full(1 << 16, OTHER, dtype=np.uint8)
        for i, row in enumerate(top.limit((1 << BITS) - FIRST).collect()):
            symbols[row["point"]] = FIRST + i
        return cls(symbols)

    def grams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
        """For some texts at a time: every character's n-gram code, each text's number of characters, and the n-grams that hold an ``OTHER``.

        The code of an n-gram has ``BITS`` bits per symbol, the last character
        lowest; it is 0 for those with an ``OTHER``. They are counted by text, in
        the columns ``text`` (its place), ``context``, ``char`` and ``n``.
        """
        for points, lengths in _code_points(texts):
            symbols = self.symbols[np.minimum(points, 0xFFFF)].astype(np.uint32)
            at = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            codes, rare = symbols.copy(), symbols == OTHER
            for back in range(1, ORDER):
                earlier = _moved(symbols, at, back)
                codes |= earlier << np.uint32(BITS * back)
                rare |= earlier == OTHER
            places = np.flatnonzero(rare)
            codes[places] = 0
            context = np.zeros(len(places), dtype=np.int64)
            for back in range(1, ORDER):
                before = np.where(at[places] >= back, points[np.maximum(places - back, 0)].astype(np.int64) + 1, START)
                context |= before << (POINT_BITS * (back - 1))
            text = np.repeat(np.arange(len(lengths)), lengths)[places]
            found = pa.table({"text": text, "context": context, "char": points[places].astype(np.int64) + 1})
            counted = found.group_by(["text", "context", "char"]).aggregate([([], "count_all")]).rename_columns(["text", "context", "char", "n"])
            yield codes, lengths, counted

    def points(self) -> np.ndarray:
        """The character of each symbol as n-grams hold it; -1 for symbols without one."""
        points = np.full(1 << BITS, -1, dtype=np.int64)
        known = np.flatnonzero(self.symbols >= FIRST)
        points[self.symbols[known]] = known + 1
        points[START] = START
        return points

    def has(self, gram: Column, chars: int) -> Column:
        """Whether the last ``chars`` characters of ``gram`` all have a symbol of their own."""
        known = [int(p) for p in self.points() if p >= 0]
        last = [F.shiftright(gram, POINT_BITS * i).bitwiseAND(F.lit((1 << POINT_BITS) - 1)).isin(known) for i in range(chars)]
        return reduce(Column.__and__, last, F.lit(True))

    def codes(self, gram: np.ndarray, chars: int) -> np.ndarray:
        """The symbols' code of the last ``chars`` characters of each of ``gram``."""
        codes = np.zeros(len(gram), dtype=np.int64)
        for i in range(chars):
            point = (gram >> (POINT_BITS * i)) & ((1 << POINT_BITS) - 1)
            codes |= np.where(point == START, START, self.symbols[np.clip(point - 1, 0, 0xFFFF)]).astype(np.int64) << (BITS * i)
        return codes


def _moved(symbols: np.ndarray, at: np.ndarray, back: int) -> np.ndarray:
    earlier = np.zeros_like(symbols)
    earlier[back:] = symbols[:-back] if len(symbols) > back else 0
    earlier[at < back] = START
    return earlier


@dataclass(frozen=True)
class FrequentGrams:
    """A model's figures for the seen n-grams of its alphabet.

    ``levels`` has, from order 1 on, the contexts' codes, what each leaves to the
    order below, the n-grams' codes and each one's own share of its context.
    """

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @cached_property
    def table(self) -> np.ndarray:
        """The logarithm of the probability of every n-gram of the alphabet, seen or not, by code."""
        lower = np.full(1, 1.0 / CHARACTERS, dtype=np.float32)
        for contexts, left, grams, own in self.levels:
            rest = np.ones(len(lower), dtype=np.float32)
            rest[contexts] = left
            lower = np.tile(lower, 1 << BITS)
            lower.reshape(-1, 1 << BITS)[:] *= rest[:, None]
            lower[grams] += own
        return np.log(lower, out=lower)


@dataclass(frozen=True)
class CharModel:
    """Smoothed probabilities: ``seen`` has the figures for n-grams of the alphabet.

    ``shares`` has, from order 1 on, each seen n-gram's own share of its context
    and ``rests`` what each context leaves to the order below.
    """

    alphabet: Alphabet
    seen: FrequentGrams
    shares: list[DataFrame]
    rests: list[DataFrame]

    @property
    def frequent(self) -> np.ndarray:
        return self.seen.table

    def log_probabilities(self, grams: DataFrame, name: str) -> DataFrame:
        """``grams`` (``context``, ``char`` and others) with the logarithm of each one's probability as ``name``."""
        found = grams.withColumn("p", F.lit(1.0 / CHARACTERS))
        for order, (shares, rests) in enumerate(zip(self.shares, self.rests, strict=True), start=1):
            own = shares.select(F.col("context").alias("near"), "char", "own")
            rest = rests.select(F.col("context").alias("near"), "rest")
            # There are no more of these than characters.
            own, rest = F.broadcast(own) if order == 1 else own, F.broadcast(rest) if order <= 2 else rest
            joined = found.withColumn("near", _context(order)).join(own, ["near", "char"], "left").join(rest, "near", "left")
            p = F.coalesce("own", F.lit(0.0)) + F.coalesce("rest", F.lit(1.0)) * F.col("p")
            found = joined.withColumn("p", p).drop("near", "own", "rest")
        return found.withColumn(name, F.log("p")).drop("p")


def _context(order: int) -> Column:
    """The characters of ``context`` that an n-gram of this order has before its last."""
    return F.col("context").bitwiseAND(F.lit((1 << (POINT_BITS * (order - 1))) - 1).cast("long"))


def _code_points(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The code points of some texts at a time, joined, and their numbers. NULL is an empty text."""
    group, size = [], 0
    for text in texts:
        raw = (text.as_py() or b"").decode("utf-8", "replace").encode("utf-32-le", "replace")
        group.append(raw)
        size += len(raw)
        if size > 4 * _CHARS_AT_ONCE:
            yield np.frombuffer(b"".join(group), dtype="<u4"), np.array([len(x) // 4 for x in group])
            group, size = [], 0
    yield np.frombuffer(b"".join(group), dtype="<u4"), np.array([len(x) // 4 for x in group], dtype=np.int64)


def gram_counts(texts: DataFrame, alphabet: Alphabet, text_col: str = "text") -> DataFrame:
    """``(context, char, n)``: how often each n-gram occurs in ``texts``, summed in each task before the shuffle.

    Every task sends most n-grams of the language once, however little text it
    reads, so few tasks read much: at most ``TASKS_PER_CORE`` for each core.
    """
    names = ["context", "char", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << (BITS * ORDER), dtype=np.int64)
        for batch in batches:
            for codes, _, others in alphabet.grams(batch.column(0)):
                np.add.at(totals, codes, 1)
                summed = others.group_by(["context", "char"]).aggregate([("n", "sum")]).rename_columns(names)
                yield from summed.combine_chunks().to_batches()
        totals[0] = 0  # those with a character outside the alphabet
        seen, points = np.flatnonzero(totals), alphabet.points()
        last = (1 << BITS) - 1
        context = sum(points[(seen >> (BITS * back)) & last] << (POINT_BITS * (back - 1)) for back in range(1, ORDER))
        yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(points[seen & last]), pa.array(totals[seen])], names=names)

    tasks = TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    counts = texts.select(F.col(text_col).cast("binary")).coalesce(tasks).mapInArrow(run, "context long, char long, n long")
    return counts.groupBy("context", "char").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, alphabet: Alphabet) -> CharModel:
    """The model of the n-grams in ``counts``.

    Interpolated modified Kneser-Ney: the highest order uses counts, the lower
    ones the number of different characters seen before; three discounts per order
    come from how many n-grams were seen once to four times.
    """
    levels = [stored(counts, "ngrams")]
    for order in range(ORDER - 1, 0, -1):
        levels.append(stored(levels[-1].groupBy(_context(order).alias("context"), "char").agg(F.count("*").alias("n")), "ngrams"))
    frequent, all_shares, all_rests = [], [], []
    for order, level in enumerate(reversed(levels), start=1):
        few = {r["n"]: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
        seen = [few.get(times, 0) for times in (1, 2, 3, 4)]
        ratio = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
        cuts = [max(LEAST_CUT, k - (k + 1) * ratio * seen[k] / seen[k - 1]) if seen[k - 1] else 0.5 * k for k in (1, 2, 3)]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        totals = stored(level.groupBy("context").agg(F.sum("n").alias("total"), F.sum(cut).alias("freed")), "ngrams")
        shares = level.join(F.broadcast(totals) if order <= 2 else totals, "context").select("context", "char", ((F.col("n") - cut) / F.col("total")).alias("own"))
        rests = totals.select("context", (F.col("freed") / F.col("total")).alias("rest"))
        frequent.append(_of_alphabet(shares, rests, order, alphabet))
        all_shares.append(shares)
        all_rests.append(rests)
    return CharModel(alphabet, FrequentGrams(frequent), all_shares, all_rests)


def _of_alphabet(shares: DataFrame, rests: DataFrame, order: int, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order's level of ``FrequentGrams``."""
    known = alphabet.has(F.col("context"), order - 1)
    left = rests.where(known).select("context", F.col("rest").cast("float")).toArrow()
    got = shares.where(known & alphabet.has(F.col("char"), 1)).select("context", F.col("char").cast("int"), "own").toArrow()
    codes = (alphabet.codes(got["context"].to_numpy(), order - 1) << BITS) | alphabet.codes(got["char"].to_numpy(), 1)
    contexts = alphabet.codes(left["context"].to_numpy(), order - 1)
    return contexts.astype(np.int32), left["rest"].to_numpy(), codes.astype(np.int32), got["own"].to_numpy()


def losses(docs: DataFrame, models: dict[str, CharModel], text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_symbols`` and, under each name in ``models``, the mean of ``-log p`` over the text's characters.

    The models share one alphabet. The mean is NULL for a NULL or empty text.
    Columns of these names in ``docs`` are replaced.
    """
    alphabet = next(iter(models.values())).alphabet
    context = docs.sparkSession.sparkContext
    shared = {m: context.broadcast(model.seen) for m, model in models.items()}
    sums_of = ",".join(f"`{m}`:double" for m in models)

    @F.arrow_udf(f"struct<n_symbols:bigint,{sums_of},others:array<struct<context:bigint,char:bigint,n:bigint>>>")
    def score(texts: pa.Array) -> pa.Array:
        tables = {m: grams.value.table for m, grams in shared.items()}
        counts, sums, others = [], {m: [] for m in tables}, []
        for codes, lengths, rare in alphabet.grams(texts):
            counts.append(lengths)
            ends = np.cumsum(lengths)
            for m, table in tables.items():
                running = np.concatenate(([0.0], np.cumsum(np.where(codes == 0, 0.0, table[codes]), dtype=np.float64)))
                sums[m].append(running[ends] - running[ends - lengths])
            rare = rare.sort_by("text").combine_chunks()
            offsets = np.searchsorted(rare["text"].to_numpy(), np.arange(len(lengths) + 1)).astype(np.int32)
            columns = [pa.array(rare[c].to_numpy()) for c in ("context", "char", "n")]
            others.append(pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names=["context", "char", "n"])))
        parts = [pa.array(np.concatenate(counts)), *[pa.array(np.concatenate(sums[m])) for m in tables], pa.concat_arrays(others)]
        return pa.StructArray.from_arrays(parts, names=["n_symbols", *tables, "others"])

    names = ["n_symbols", *models]
    kept = [c for c in docs.columns if c not in (*names, text_col)]
    # Rows are numbered, as ids may be equal or NULL, and saved, as another run may number them anew.
    scored = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), score(F.col(text_col).cast("binary")).alias("scores"), F.monotonically_increasing_id().alias("row_no"))
    scored = stored(scored, "losses")
    for grams in shared.values():
        grams.destroy()
    others = scored.select("row_no", F.inline("scores.others"))
    values = others.select("context", "char").distinct()
    for m, model in models.items():
        values = stored(model.log_probabilities(values, m), "ngrams")
    more = others.join(values, ["context", "char"]).groupBy("row_no").agg(*[F.sum(F.col("n") * F.col(m)).alias(m) for m in models])
    n = F.col("scores.n_symbols")
    means = [F.when(n > 0, -(F.col("scores")[m] + F.coalesce(F.col(f"more.{m}"), F.lit(0.0))) / n).alias(m) for m in models]
    return scored.join(more.alias("more"), "row_no", "left").select(*[F.col("row")[c].alias(c) for c in kept], n.alias("n_symbols"), *means)
