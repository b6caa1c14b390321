"""Lexical search, languages and periodic runs, on small tables made up for the tests."""

import hashlib
import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from txscore.llm import jobs, lexical_search
from txscore.llm.languages import UNKNOWN, identify_languages, learn_languages
from txscore.llm.lexical_search import search
from txscore.llm.periodic_runs import find_runs, periodic_runs, text_runs

DOCS = "doc_id long, text string, lang string, item_id long, score string, n_runs int"


def docs_of(spark, texts, langs=None):
    """Documents with further columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), 7, "x", 1) for i, t in texts], DOCS)


def ranked_by_hand(items, docs, top):
    """Every score by definition."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    found = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, own in wanted.items():
        scores = []
        for doc, t in found:
            if not t:
                continue
            m, score = 50 + 50 * len(t) * n_docs // total, 0
            for term in own & set(t):
                df = sum(term in u for _, u in found)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * t.count(term) // (1000 * t.count(term) + 20 * m))
            if score > 0:
                scores.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (*s[:2], s[2] or 0))[:top], start=1):
            rows.add((item, rank, doc, -score))
    return rows


@pytest.mark.parametrize("cells", [1 << 23, 40])
def test_search_ranks_by_exact_scores(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search.item_blocks, "__defaults__", (cells,))
    rng = random.Random(4)
    words = ["Aa", "bb", "C3", "é", "Éa", "dd", "x漢", "zz9", "The", "the"]
    texts = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12))).replace("dd", "dd-_,")) for i in range(150)]
    texts += [(i + 500, t) for i, t in texts[:90]] + [(900, None), (901, ""), (902, "-- \x7f"), (None, "bb aa"), (3, "zz9"), (904, "the " * 30_000)]
    items = [(1, "aa BB"), (2, "the"), (3, None), (4, "-"), (5, "unseen"), (1, "é"), (6, " ".join(words)), (None, "zz9"), (2, "the")]
    found = search(spark.createDataFrame(items, "item_id long, text string"), docs_of(spark, texts).repartition(5), top=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked_by_hand(items, texts, 20), key=str)
    assert search(spark.createDataFrame([], "item_id long, text string"), docs_of(spark, texts)).count() == 0
    assert search(spark.createDataFrame(items, "item_id long, text string"), docs_of(spark, texts).limit(0)).count() == 0


def test_search_matches_reference_sql(spark, data_root):
    import duckdb

    folder = f"{data_root}/sf0.001"
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        wanted = set(db.execute(jobs.BENCHMARK_SEARCH_SQL).fetchall())
    assert {tuple(r) for r in jobs.benchmark_search(spark, folder).collect()} == wanted


SYLLABLES = {"a": ["ka", "ko", "ti", "mo"], "b": ["schu", "eng", "ach", "ßer"], "c": ["дом", "лес", "ива"]}


def sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_are_found_in_held_out_and_mixed_texts(spark):
    """Three made-up languages; one document names the wrong one."""
    rng = random.Random(8)
    known = [(i, sentence(rng, "abc"[i % 3])) for i in range(60)] + [(60, None), (61, ""), (62, sentence(rng, "a"))]
    model = learn_languages(docs_of(spark, known, {i: "abc"[i % 3] for i in range(62)} | {3: "b"}))
    assert model.languages == ["a", "b", "c"]
    odd = {100: None, 101: "", 102: "12 % 3\n", 103: "Дом", 104: sentence(rng, "a", 20_000), 105: "漢字"}
    mixed = {200: sentence(rng, "a", 90) + "! " + sentence(rng, "b", 30), 201: " ".join(sentence(rng, lang) for lang in "abcc")}
    held = {300 + i: sentence(rng, "abc"[i % 3], 5).upper() for i in range(60)}
    texts = [*odd.items(), *mixed.items(), *held.items(), *held.items(), (None, held[300])]
    found = identify_languages(docs_of(spark, texts), model)
    assert found.columns == ["doc_id", "lang", "item_id", "n_runs", "lang_pred", "score", "shares"]
    rows = found.collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    assert np.mean([by_id[300 + i].lang_pred == "abc"[i % 3] for i in range(60)]) > 0.95
    assert [by_id[i].lang_pred for i in (100, 101, 102)] == [UNKNOWN] * 3 and by_id[100].shares == {} and by_id[100].score == 0
    assert by_id[103].lang_pred == "c" and by_id[104].lang_pred == "a" and by_id[105].lang_pred in "abc"
    assert set(by_id[200].shares) == {"a", "b"} and 0.5 < by_id[200].shares["a"] < 0.85 and by_id[200].lang_pred == "a"
    assert set(by_id[201].shares) == {"a", "b", "c"} and by_id[201].lang_pred == "c"
    assert all(0 <= r.score <= 1 and (not r.shares or sum(r.shares.values()) == pytest.approx(1)) for r in rows)
    empty = docs_of(spark, known).limit(0)
    assert identify_languages(empty, model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs_of(spark, texts), learn_languages(empty)).collect()} == {UNKNOWN}


def test_languages_of_held_out_documents(spark, data_root):
    rows = jobs.document_languages(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def runs_by_hand(words):
    """Every stretch by definition, for each period."""
    out = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, own = end + period - start, words[start : end + period]
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                out.append((start, length, period))
            start = end + 1
    return sorted((s, n, p) for s, n, p in out)


def repetitive_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.randint(0, 50))]
    for _ in range(rng.randint(0, 3)):
        part, at = rng.choices("01234", k=rng.randint(1, 5)), rng.randint(0, len(words))
        words[at:at] = (part * 8)[: rng.randint(1, 40)]
    return words


def test_runs_match_their_definition():
    rng = random.Random(6)
    for _ in range(1500):
        words = repetitive_words(rng)
        wanted = runs_by_hand(words)
        assert find_runs([int(w) for w in words]) == wanted
        assert sorted(text_runs([w.encode() for w in words])) == wanted


def test_periodic_runs_of_documents(spark):
    rng = random.Random(7)
    texts = [(i, " \n".join(repetitive_words(rng))) for i in range(80)]
    texts += [(100, None), (101, ""), (102, "\t \x0b"), (103, "é " * 9), (103, "é " * 9), (None, "a b " * 4), (104, "so " + "x y z " * 9000 + "end")]
    rows = periodic_runs(docs_of(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted(i for i, _ in texts if i is not None)
    wanted = dict(texts)
    for r in rows:
        words = (wanted[r.doc_id] or "").split()
        runs = [(1, 27_000, 3)] if r.doc_id == 104 else runs_by_hand(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (r.start, r.length, r.period) == (best or (None,) * 3)
        assert r.exponent_milli == (best and 1000 * best[1] // best[2]) and r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic_runs(docs_of(spark, texts).limit(0)).count() == 0
