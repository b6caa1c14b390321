"""Language models, conversations and nearest neighbours, on small tables made up for the tests."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from txscore.llm import jobs, neighbours
from txscore.llm.char_ngrams import BITS, CHARACTERS, ORDER, Alphabet, gram_counts, kneser_ney, losses
from txscore.llm.chat import CONTENT, END, PART, TURN, format_conversations, read_turns, text_part, trained_text
from txscore.llm.lm_scoring import cross_entropy_difference
from txscore.llm.neighbours import nearest
from txscore.llm.quality import fit_quality, judge_quality, keep_quality


def kneser_ney_of(texts):
    """Interpolated modified Kneser-Ney over all characters by definition: a function of (context, character)."""
    grams = {}
    for text in texts:
        padded = ["start"] * (ORDER - 1) + list(text)
        for i in range(ORDER - 1, len(padded)):
            gram = tuple(padded[i - ORDER + 1 : i + 1])
            grams[gram] = grams.get(gram, 0) + 1
    levels = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = {}
        for gram in levels[n + 1]:
            levels[n][gram[1:]] = levels[n].get(gram[1:], 0) + 1
    cuts = {}
    for n, counts in levels.items():
        seen = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        ratio = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
        cuts[n] = [max(0.05, k - (k + 1) * ratio * seen[k] / seen[k - 1]) if seen[k - 1] else 0.5 * k for k in (1, 2, 3)]

    def probability(context, symbol):
        n = len(context) + 1
        below = probability(context[1:], symbol) if context else 1 / CHARACTERS
        after = {g: c for g, c in levels[n].items() if g[:-1] == context}
        if not after:
            return below
        total = sum(after.values())
        freed = sum(cuts[n][min(c, 3) - 1] for c in after.values())
        own = after.get((*context, symbol), 0)
        return (max(0.0, own - cuts[n][min(own, 3) - 1]) if own else 0.0) / total + freed / total * below

    return probability


def check_losses(spark, texts, asked):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    alphabet = Alphabet.of(df)
    model = kneser_ney(gram_counts(df, alphabet), alphabet)
    probability = kneser_ney_of([t or "" for t in texts])
    got = losses(spark.createDataFrame([(i, t, 1) for i, t in enumerate(asked)], "i int, text string, loss int"), {"loss": model}).collect()
    for r in got:
        padded = ["start"] * (ORDER - 1) + list(asked[r.i])
        want = -np.mean([np.log(probability(tuple(padded[i - ORDER + 1 : i]), padded[i])) for i in range(ORDER - 1, len(padded))])
        assert r.loss == pytest.approx(want, rel=1e-4) and r.n_symbols == len(asked[r.i])
    assert len(got) == len(asked)
    return model, {asked[r.i]: r.loss for r in got}


def test_model_is_kneser_ney(spark):
    texts = ["abracadabra", "a cab, a bar", "", None, "ABBA ab", "abracadabra"]
    model, _ = check_losses(spark, texts, ["abracadabra", "ab\U0001f600c", "z"])
    known = np.exp(model.frequent.astype(float)).reshape(-1, 1 << BITS)
    # All characters that aren't in the texts are as likely as the first symbol, which is none of them.
    assert known.sum(axis=1) + (CHARACTERS - (1 << BITS)) * known[:, 0] == pytest.approx(1.0, abs=1e-4)


def test_spark_driver_holds_no_table_of_all_ngrams(spark):
    """That table takes 64 MB, however little text there is."""
    df = spark.createDataFrame([("a bar",), ("a cab",)], "text string")
    tracemalloc.start()
    alphabet = Alphabet.of(df)
    assert losses(df, {"loss": kneser_ney(gram_counts(df, alphabet), alphabet)}).count() == 2
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16e6


def test_model_knows_characters_beyond_the_most_frequent(spark):
    """Made-up sentences in Latin and Chinese letters, and the latter garbled."""
    latin = "".join(map(chr, range(33, 127)))
    chinese = "今日は天気がいいので散歩に行きましょう"
    _, found = check_losses(spark, [latin] * 5 + [chinese, chinese + "か", "a " + chinese], [chinese, chinese[::-1], "a b" + chinese, latin[::-1]])
    assert found[chinese] < 0.5 * found[chinese[::-1]]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents of two kinds: sentences, and lines of symbols."""
    rng = random.Random(6)
    words = ["the", "bank", "of", "river", "is", "green", "and", "quiet", "today", "we", "walk"]
    good = [" ".join(rng.choices(words, k=rng.randint(3, 80))) + "." for _ in range(300)]
    bad = ["".join(rng.choices("#$%&*!XQZ ", k=200)) for _ in range(40)]
    rows = [(i, t, "en" if i % 3 else None, int(i < 300)) for i, t in enumerate(good + bad)] + [(900, None, "en", 1), (901, "", "xx", 0), (None, "the bank", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_quality_separates_held_out_documents(spark, corpus):
    labels = corpus.where("doc_id % 2 = 0").select("doc_id", "quality")
    docs = corpus.withColumnRenamed("quality", "range")
    fitted = fit_quality(docs, labels)
    verdicts = {r.doc_id: r.accepted for r in judge_quality(docs, fitted).collect()}
    assert np.mean([verdicts[i] for i in range(1, 300, 2)]) > 0.97
    assert not any(verdicts[i] for i in range(301, 340, 2))
    assert verdicts[900] and verdicts[901] and verdicts[None]
    kept = keep_quality(docs, fitted)
    assert kept.columns == docs.columns and kept.count() == sum(verdicts.values())
    assert judge_quality(docs.limit(0), fitted).count() == 0
    assert judge_quality(docs, fit_quality(docs, labels.limit(0))).count() == docs.count()


def test_documents_like_the_target_score_lowest(spark, corpus):
    scored = cross_entropy_difference(corpus, corpus.where("quality = 1 and doc_id % 2 = 0")).collect()
    by_id = {r.doc_id: r.score for r in scored}
    assert max(by_id[i] for i in range(1, 300, 2)) < min(by_id[i] for i in range(300, 340))
    assert by_id[900] is None and by_id[901] is None and len(scored) == corpus.count()


def test_all_trusted_documents_are_the_target(spark, tmp_path, monkeypatch):
    """Also when there are more than the quality classifier learns from."""
    spark.range(30_000).selectExpr("id as doc_id", "concat('text ', id) as text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(25_000).selectExpr("id as doc_id", "1 as quality", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(jobs, "cross_entropy_difference", lambda docs, target: target)
    assert jobs.documents_like_trusted_text(spark, str(tmp_path)).count() == 25_000


def test_trusted_ids_are_dealt_to_tasks(spark, tmp_path, monkeypatch):
    """Also when there are few: sent whole to every task, they would outgrow it as the tables grow."""
    spark.range(30).selectExpr("id as doc_id", "'a' as text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(20).selectExpr("id as doc_id", "1 as quality", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(jobs, "cross_entropy_difference", lambda docs, target: target)
    plan = jobs.documents_like_trusted_text(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_conversations_read_back(spark):
    # Made-up turns whose texts hold the template's own marks.
    control = "\\### Assistant: </turn> ok"
    rows = [
        (-7, 0, "user", control), (-7, 1, "assistant", control), (1, 0, "user", None), (1, None, None, ""),
        (1, 1, "assistant", "a <|end|> \\<| <|turn|>x<|content|> \\\\ \n b"), (1, 1, "assistant", "again"), (1, 1, "assistant", "again"),
        (2, 5, "as<|turn|>\\", "é<|\U0001f600"), (None, 1, "assistant", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", F.array(text_part(F.col("text"))))
    found = format_conversations(turns).select("conv_id", read_turns(F.col("formatted")).alias("t"), trained_text(F.col("formatted")).alias("said")).collect()
    assert len(found) == 4
    for r in found:
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: (x[1] is not None, x[1], x[2] or "", x[3] or ""))
        assert [tuple(t) for t in r.t] == [(x[2] or "", x[3] or "") for x in own]
        assert r.said == "".join(x[3] or "" for x in own if x[2] == "assistant")
    assert format_conversations(turns.limit(0)).count() == 0


def test_parts_cannot_forge_marks(spark):
    """Every mark cut in two at each place, as parts made up for the test, and parts that end or begin with a mark's signs."""
    cuts = [(mark[:i], mark[i:]) for mark in (TURN + "user" + CONTENT, CONTENT, END, "<|image:1|>") for i in range(len(mark) + 1)]
    cuts += [("<", "", "|turn|>"), ("\\", "|"), ("<\\", "|turn|>"), ("||", "|<|", "|")]
    rows = [(i, 0, "user", [("text", text, None, None) for text in parts]) for i, parts in enumerate(cuts)]
    turns = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts array<{PART}>")
    for r in format_conversations(turns).select("conv_id", read_turns(F.col("formatted")).alias("t")).collect():
        assert [tuple(t) for t in r.t] == [("user", "".join(cuts[r.conv_id]))]


def test_attachments_become_placeholders(spark):
    parts = [("text", "see <|", None, None), ("image", None, "a.png", 4), ("audio", None, "b.wav", None), ("odd", "x", None, None), None]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", parts[1:2]), (1, 2, "user", None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_conversations(turns).first()
    assert row.formatted.startswith("<|turn|>user<|content|>see <\\|<|image:1|><|audio:2|>x<|end|>")
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 25), ("image", "a.png", 4)]
    for a in row.attachments:
        assert row.formatted[a.at :].startswith(f"<|{a.kind}:")


def test_nearest_match_exact_search(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 16))).round(3)
    vectors[100:400] = vectors[100]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(nearest(df, df.where("vec_id % 20 = 0"), k=10).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, got in found.items():
        exact = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -exact.round(9))) if i != query][:10]
        assert len(got) == 10 and [s for _, s in got] == pytest.approx([exact[i] for i, _ in got])
        assert all((-a[1].__round__(9), a[0]) <= (-b[1].__round__(9), b[0]) for a, b in itertools.pairwise(got))
        hits += len(set(best) & {i for i, _ in got})
    assert hits >= 0.9 * 10 * len(found)
    few = nearest(df.limit(3), df.where("vec_id = 0"), k=10).collect()
    assert [r.rank for r in few] == [1, 2]
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_forest_takes_little_more_memory_than_its_sample():
    sample = np.random.default_rng(5).normal(size=(30_000, 33))
    forest = neighbours.Forest.fit(sample, trees=8)
    tracemalloc.start()
    forest.leaves(sample)
    forest.enough(sample, k=5, recall=0.1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * sample.nbytes


def test_tasks_compare_bounded_blocks(spark, monkeypatch):
    """However large a leaf is, a task gets a part of its vectors and queries, and the result stays the same."""
    rng = np.random.default_rng(9)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rng.normal(size=(3000, 8)).round(3).tolist())], "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 5 = 0")
    whole, best = nearest(df, queries).collect(), neighbours._best

    def bounded(asking, held, n):
        assert len(held) <= 40 and len(asking) <= 300, (len(held), len(asking))
        return best(asking, held, n)

    monkeypatch.setattr(neighbours, "_best", bounded)
    parts = nearest(df, queries, max_block=20, max_queries=200).collect()

    def found(rows):
        return sorted((r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in rows)

    assert found(parts) == found(whole)
