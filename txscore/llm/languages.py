"""Which languages a document is written in, and how much of it is in each.

A text is taken as a mixture: each of its letter n-grams comes from one of its
languages. Expectation-maximisation finds the languages' shares that make the
n-grams most likely. Languages join a text's set one at a time, for as long as
this makes the text more likely by more than a language is charged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = 3
# N-grams fall into a fixed number of classes, so a language's model has a fixed size (half a megabyte), whatever it was learnt from.
CLASS_BITS = 17
CLASSES = 1 << CLASS_BITS
UNSEEN = 0.1
# Each letter is in this many n-grams, which makes a gain in likelihood look that many times larger.
CHARGE = LETTERS / 2
STEPS = 15
_CHARS_AT_ONCE = 1 << 20
_POINT_BITS = 21
_MIX = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order and, in a column for each, the logarithm of every n-gram class's probability."""

    languages: list[str]
    logs: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    letters = np.zeros(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        if chr(point).isalpha():
            lower = chr(point).lower()
            letters[point] = ord(lower) if len(lower) == 1 else point
    return letters


def _ngrams(texts: pa.Array, chars_at_once: int = _CHARS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: the classes of their n-grams, joined, and how many each has.

    Whatever is no letter parts two words, and the gaps before and after a word
    count as letters. So a text has n-grams if and only if it has letters.
    """
    group, size = [], 0
    for text in texts:
        raw = b"\0" * 4 + (text.as_py() or b"").decode("utf-8", "replace").encode("utf-32-le", "replace") + b"\0" * 4
        group.append(raw)
        size += len(raw) // 4
        if size > chars_at_once:
            yield _classes(group)
            group, size = [], 0
    yield _classes(group)


def _classes(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    letters = _letters()[np.frombuffer(b"".join(group), dtype="<u4")]
    sizes = np.array([len(raw) // 4 for raw in group], dtype=np.int64)
    kept = letters != 0
    kept[1:] |= letters[:-1] != 0
    kept[np.cumsum(sizes) - sizes] = True
    letters, text = letters[kept].astype(np.uint64), np.repeat(np.arange(len(group)), sizes)[kept]
    n = max(0, len(letters) - LETTERS + 1)
    grams = np.zeros(n, dtype=np.uint64)
    for i in range(LETTERS):
        grams = (grams << np.uint64(_POINT_BITS)) | letters[i : i + n]
    inside = text[:n] == text[len(text) - n :]
    classes = (grams[inside] * np.uint64(_MIX)) >> np.uint64(64 - CLASS_BITS)
    return classes.astype(np.int64), np.bincount(text[:n][inside], minlength=len(group))


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """The model of the documents' languages, from the whole text of every document that names one.

    NULL languages, and NULL and empty texts, add nothing. The driver receives
    at most ``CLASSES`` numbers for each language.
    """
    names = ["lang", "class", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, done = np.array(batch.column(0).to_pylist()), 0
            for classes, sizes in _ngrams(batch.column(1)):
                own = np.repeat(langs[done : done + len(sizes)], sizes)
                done += len(sizes)
                for lang in set(own.tolist()):
                    counts = np.bincount(classes[own == lang], minlength=CLASSES)
                    totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=names)

    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(run, "lang string, class long, n long").groupBy("lang", "class").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.full((CLASSES, len(languages)), UNSEEN)
    columns = {lang: i for i, lang in enumerate(languages)}
    counts[found["class"].to_numpy(), [columns[lang] for lang in found["lang"].to_pylist()]] += found["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _share_out(weights: np.ndarray, counts: np.ndarray, firsts: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from ``shares`` (a row a text, whose n-grams begin at ``firsts``): the shares found, and each n-gram's weight under them."""
    text = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(counts)))
    totals = np.add.reduceat(counts, firsts)[:, None]
    for _ in range(STEPS):
        parts = weights * shares[text]
        parts *= (counts / parts.sum(axis=1))[:, None]
        shares = np.add.reduceat(parts, firsts) / totals
    return shares, np.einsum("ij,ij->i", weights, shares[text])


def _of_texts(kept: np.ndarray, firsts: np.ndarray, *rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the n-grams of the ``kept`` texts begin, and their rows alone."""
    sizes = np.diff(firsts, append=len(rows[0]))
    inside = np.repeat(kept, sizes)
    return np.cumsum(sizes[kept]) - sizes[kept], *[r[inside] for r in rows]


def mixtures(classes: np.ndarray, sizes: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The languages' shares in each text (a row a text), from its n-grams; zeros for a text without any."""
    shares = np.zeros((len(sizes), logs.shape[1]))
    if not len(classes) or not logs.shape[1]:
        return shares
    keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * CLASSES + classes, return_counts=True)
    text, own = keys >> CLASS_BITS, logs[keys & (CLASSES - 1)].astype(np.float64)
    firsts = np.flatnonzero(np.diff(text, prepend=-1))
    alone = np.add.reduceat(own * counts[:, None], firsts)
    texts, likelihood = text[firsts], alone.max(axis=1)
    shares[texts, alone.argmax(axis=1)] = 1.0
    highest = own.max(axis=1)
    weights, mixed = np.exp(own - highest[:, None]), np.exp(own[np.arange(len(own)), shares[text].argmax(axis=1)] - highest)
    # ``texts`` are those that may get another language; each round leaves fewer.
    while True:
        # Above 1 if a little of the language makes the text more likely.
        pull = np.add.reduceat(weights * (counts / mixed)[:, None], firsts) / sizes[texts, None]
        pull[shares[texts] > 0] = 0.0
        drawn = pull.max(axis=1) > 1.0
        if not drawn.any():
            return shares
        texts, added, likelihood = texts[drawn], pull[drawn].argmax(axis=1), likelihood[drawn]
        firsts, counts, weights, highest = _of_texts(drawn, firsts, counts, weights, highest)
        tried = shares[texts] / 2
        tried[np.arange(len(texts)), added] = 0.5
        tried, mixed = _share_out(weights, counts, firsts, tried)
        reached = np.add.reduceat(counts * (np.log(mixed) + highest), firsts)
        better = reached - likelihood > CHARGE * np.log(sizes[texts] + 1.0)
        if not better.any():
            return shares
        shares[texts[better]] = tried[better]
        texts, likelihood = texts[better], reached[better]
        firsts, counts, weights, mixed, highest = _of_texts(better, firsts, counts, weights, mixed, highest)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred``, ``score`` and ``shares``.

    ``shares`` maps each language of the document to its part of the n-grams;
    ``lang_pred`` is the one with the largest part, ``score``. Ties go to the
    first in alphabetical order. A text that is NULL or has no letters is
    ``und`` with score 0, as is every text if the model has no languages. Whole texts are read, one by one and without a
    shuffle; repeated rows stay repeated. Columns of these names in ``docs`` are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,shares:map<string,double>>")
    def identify(texts: pa.Array) -> pa.Array:
        languages, logs = shared.value.languages, shared.value.logs
        at_once = max(1, 4 * _CHARS_AT_ONCE // max(4, len(languages)))
        found = np.concatenate([mixtures(classes, sizes, logs) for classes, sizes in _ngrams(texts, at_once)])[: len(texts)]
        names = np.array([*languages, UNKNOWN], dtype=object)
        scores = found.max(axis=1, initial=0.0)
        best = np.where(scores > 0, found.argmax(axis=1) if languages else 0, len(languages))
        row, column = np.nonzero(found)
        offsets = pa.array(np.searchsorted(row, np.arange(len(found) + 1)).astype(np.int32))
        maps = pa.MapArray.from_arrays(offsets, pa.array(names[column], pa.string()), pa.array(found[row, column]))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(scores), maps], names=["lang_pred", "score", "shares"])

    new = ["lang_pred", "score", "shares"]
    kept = [c for c in docs.columns if c not in (*new, text_col)]
    found = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), identify(F.col(text_col).cast("binary")).alias("found"))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], *[F.col("found")[c].alias(c) for c in new])
