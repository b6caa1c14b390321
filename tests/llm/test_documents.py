"""Operators on documents against plain-Python statements of their rules, on small odd tables made up for the tests."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txscore.llm.components import components
from txscore.llm.line_dedup import _maybe_alike, _sketches, _with_buckets, alike, normalised_lines, remove_repeated_lines, repeated_lines, shingle_hashes
from txscore.llm.line_rules import apply_rules
from txscore.llm.mixing import mix, source_targets, word_count
from txscore.llm.packing import _WordIds, pack, packing_plan, token_pieces
from txscore.llm.simhash import near_duplicate_groups
from txscore.llm.token_counts import WORD_START, UnigramCounter, token_counts
from txscore.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, empty and NULL texts, odd white space, one long text."""
    rng = random.Random(5)
    base = [words_of(rng, rng.randint(5, 120)) for _ in range(30)]
    texts = [" ".join(w[:40]) + "\n" + " ".join(w[40:]) for w in base]
    texts += texts[:4]
    for w in base[5:20]:
        changed = list(w)
        changed[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(changed[:40]) + "\n" + " ".join(changed[40:]))
    texts += [None, "", " \n\t ", "one", "one", "É b \x0b c", "A b C d", "a B c D", "\\<|x|> $$$ ###\n\n" * 3, " ".join(words_of(rng, 9000))]
    texts += [" ".join(["same"] * 50), "menu home about contact us today please\n" + " ".join(words_of(rng, 40))]
    out = [(i, t, "en", [None, "b", "a", "ä"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return [*out, (None, "no id here", None, None, None)]


def test_components_are_smallest_reachable_nodes(spark):
    rng = random.Random(1)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(300, 340)] + [(None, 1), (7, 7)]
    low = {}
    for a, b in links:
        if a is not None and a != b:
            low.setdefault(a, a), low.setdefault(b, b)
    for _ in range(60):
        for a, b in links:
            if a in low and b in low:
                low[a] = low[b] = min(low[a], low[b])
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == set(low.items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []


def test_near_duplicate_groups_match_all_pairs(spark, rows):
    prints = {}
    for doc_id, text, *_ in rows:
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles(text)]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = [i for i in prints if i is not None]
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in itertools.combinations(ids, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low[a] = low[b] = min(low[a], low[b])
        if all(low[low[i]] == low[i] for i in ids):
            break
    docs = spark.createDataFrame(rows, DOCS).withColumnsRenamed({"lang": "bits", "source": "bucket"})
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert {i: f for i, (f, _) in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: c for i, (_, c) in found.items() if i is not None} == low
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_dense_fingerprints_keep_every_link(spark):
    """Fingerprints in large groups whose members are not all near one centre."""
    from txscore.llm.components import linked_components, meeting
    from txscore.llm.simhash import _in_buckets, _within

    rng = random.Random(3)
    bits = {rng.getrandbits(63) for _ in range(50)}
    for start in list(bits)[:4]:
        for _ in range(150):
            start ^= 1 << rng.randrange(63) | 1 << rng.randrange(63) | 1 << rng.randrange(63)
            bits.add(start)
    nodes = list(enumerate(sorted(bits)))
    low = {i: i for i, _ in nodes}
    pairs = [(i, j) for (i, a), (j, b) in itertools.combinations(nodes, 2) if (a ^ b).bit_count() <= 4]
    for _ in range(len(nodes)):
        before = dict(low)
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
        if low == before:
            break
    texts = spark.createDataFrame([(b, i, 1) for i, b in nodes], "bits long, node long, weight long")
    found = dict(map(tuple, linked_components(meeting(_in_buckets(texts, 4)), _within(4)).collect()))
    assert {i: found.get(i, i) for i, _ in nodes} == low


def test_plan_packs_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(100):
        capacity = rng.randint(1, 40)
        counts = {n: rng.randint(1, 9) for n in rng.sample(range(1, capacity + 1), rng.randint(1, capacity))}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fits = [i for i, room in enumerate(rooms) if room >= length]
                if fits:
                    rooms[min(fits, key=lambda i: rooms[i])] -= length
                else:
                    rooms.append(capacity - length)
        plan = packing_plan(counts, capacity)
        used = {}
        for length, total in counts.items():
            runs = [r for r in plan.tolist() if r[0] == length]
            for rank in range(total):
                _, first, sequence, each, at = max((r for r in runs if r[1] <= rank), key=lambda r: r[1])
                used.setdefault(sequence + (rank - first) // each, []).append((at + (rank - first) % each * length, length))
        assert len(used) == len(rooms)
        for places in used.values():
            ends = list(itertools.accumulate(n for _, n in sorted(places)))
            assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packed_pieces_hold_the_tokenizers_ids(spark, rows, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = [*rows, (900, "It's ΣΑΣ, İx éa ... a.b, don't 12.5% x., ÀB. 漢字  y", None, None, 0), rows[3]]
    pieces = token_pieces(spark.createDataFrame(texts, DOCS), path, 256).withColumn("offset", F.lit("old"))
    packed = pack(pieces, 256).collect()
    whole = {}
    for r in sorted(packed, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 256 and r.start == 256 * r.piece
        whole.setdefault(r.doc_id, []).extend(ids)
    for doc_id, text, *_ in rows[:3] + rows[4:] + texts[-2:-1]:
        assert whole[doc_id] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        ends = list(itertools.accumulate(n for _, n in sorted(found)))
        assert [at for at, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert pack(pieces.limit(0), 256).count() == 0
    odd = spark.createDataFrame([(None,), (0,), (300,), (5,)], "length long")
    assert {(r.length, r.offset) for r in pack(odd, 256).collect()} == {(None, None), (0, None), (300, None), (5, 0)}


def test_capitals_keep_the_tokenizers_ids(spark, tokenizer_dir):
    """Made-up words whose small letters form a control token, or compose with a mark, and whose capitals don't."""
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    texts = ["<|ENDOFTEXT|> end", "J\u030c H\u0331x", "The END. Don't \u0130x", "<|EndOfText|>."]
    pieces = token_pieces(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), path).collect()
    want = {i: [*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in pieces} == want


def test_words_with_signs_are_made_of_known_words(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer, words = Tokenizer.from_file(path), _WordIds(path)
    made_up = ["abc$$$", "Abc!?", "it's", "it's,", "don'", "a<|endoftext|>", "<|endoftext|>", "abc|>", "\u00e9t\u00e9**", "e\u0301=", "\u039f\u03a3:", "x1%%", "$$"]
    for word in made_up:
        assert np.frombuffer(words[word.encode()], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word
    assert {b"abc", b"$$$"} <= set(words)


def test_token_counts_are_the_best_segmentations(spark, rows, tokenizer_dir):
    scores = {WORD_START: -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "aba": -4.0, f"{WORD_START}a": -3.3, "ba": -3.9}

    def best(text):
        ways = [(0.0, 0)] if not text else []
        for end in range(1, len(text) + 1):
            if text[:end] in scores:
                score, n = best(text[end:])
                ways.append((score + scores[text[:end]], n + 1))
        return max(ways, default=(-1e9, 0))

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("ab", repeat=n)]
    counter = UnigramCounter(scores)
    counter.learn(words[::2])
    counter.learn(words)
    for word in words:
        assert counter.counts[word] == best(WORD_START + word)[1], word
    counter.learn(["é"])
    assert counter.counts["é"] == 3
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(spark.createDataFrame(rows, DOCS), path).collect()}
    fresh = UnigramCounter.from_file(path)
    for doc_id, text, *_ in rows:
        fresh.learn((text or "").split())
        assert found[doc_id] == (len((text or "").split()), fresh.total((text or "").split()))


def test_mix_meets_targets_in_whole_copies(spark):
    rng = random.Random(4)
    docs = [(i, rng.choice(["a", "b", "b", "b", "ä", None]), rng.randint(0, 60)) for i in range(800)]
    sizes = spark.createDataFrame(docs, "doc_id long, source string, size long")
    total, targets = sum(d[2] for d in docs), {}
    own = {s: sum(d[2] for d in docs if d[1] == s) for s in ("a", "b", "ä", None)}
    weights = dict(zip(own, (3, 1, 2, 3), strict=True))
    left, open_sources = 1.5 * total, set(own)
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * own[s]}
        targets |= {s: level * weights[s] for s in open_sources} | {s: 2.0 * own[s] for s in full}
        if not full:
            break
        open_sources -= full
        left -= sum(2 * own[s] for s in full)
    mixed = [mix(sizes, source_targets(sizes)).collect() for _ in range(2)]
    assert sorted(map(tuple, mixed[0]), key=str) == sorted(map(tuple, mixed[1]), key=str)
    for source in own:
        of = [r for r in mixed[0] if r.source == source]
        assert all(r.target == pytest.approx(targets[source]) and r.source_size == own[source] and 0 <= r.copies <= 2 for r in of)
        lacking = targets[source] - sum(r.copies * r.size for r in of)
        # No document that could have had one more copy fits in what is left.
        once = [r.size for r in of if r.size and r.copies == int(targets[source] / own[source] + 1e-6)]
        assert -1e-6 < lacking < min(once, default=1) or lacking == pytest.approx(0, abs=1e-6)
    assert mix(sizes.limit(0), source_targets(sizes.limit(0))).count() == 0
    rated = mix(sizes.withColumn("rate", F.when(F.col("doc_id") % 2 == 0, 0.5).otherwise(1.5)), source_targets(sizes)).collect()
    assert sum(r.copies * r.size for r in rated) == pytest.approx(sum(targets.values()), abs=40)


def test_mix_keeps_columns_with_names_like_its_own(spark):
    docs = [(i, "a", 3 * i, "x", i, -1.0) for i in range(40)]
    sizes = spark.createDataFrame(docs, "doc_id long, source string, size long, priority string, row long, target double")
    mixed = mix(sizes, source_targets(sizes.drop("target"))).collect()
    assert {(r.doc_id, r.priority, r.row) for r in mixed} == {(i, "x", i) for i in range(40)}
    assert {r.target for r in mixed} == {1.5 * sum(d[2] for d in docs)}


def test_repeated_lines_match_all_pairs(spark, rows):
    def sets(line):
        return {line[i : i + 5] for i in range(max(1, len(line) - 4))}

    docs = spark.createDataFrame(rows, DOCS)
    lines = {
        (r.doc_id, r.pos): r.line
        for r in docs.where("doc_id is not null").select("doc_id", F.posexplode(normalised_lines(F.col("text"))).alias("pos", "line")).collect()
        if r.line
    }
    low = {k: k for k in lines}
    near = [(a, b) for a, b in itertools.combinations(sorted(lines), 2) if len(sets(lines[a]) & sets(lines[b])) >= 0.8 * len(sets(lines[a]) | sets(lines[b]))]
    for _ in range(20):
        for a, b in near:
            low[a] = low[b] = min(low[a], low[b])
    again = {k for k in lines if low[k] != k}
    found = {(r.doc_id, r.line_no): r.first for r in repeated_lines(docs).collect()}
    missed = again - {k for k, first in found.items() if not first}
    assert len(missed) <= 0.05 * len(again) and set(found) <= again | {low[k] for k in again}
    again -= missed
    cleaned = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    for doc_id, text, *_ in rows:
        kept = [line for i, line in enumerate((text or "").split("\n")) if (doc_id, i) not in again]
        if any((doc_id, i) in again for i in range(50)):
            assert (doc_id in cleaned) == any(line.strip() for line in kept)
            if doc_id in cleaned:
                assert cleaned[doc_id].text == "\n".join(kept) and cleaned[doc_id].n_chars == len("\n".join(kept))
        else:
            assert cleaned[doc_id].text == text
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_are_compared_over_their_whole_text(spark):
    """Made-up addresses and unspaced lines that only begin alike, and near copies of all lengths with a change in the middle."""
    rng = random.Random(8)
    apart = ["https://one.example/river", "https://two.example/mountain", "今日は天気がいいですね、散歩に行きましょう", "今日は天気がいいですが仕事があります"]
    lines = [" ".join(words_of(rng, 6 + i // 4)) for i in range(200)]
    changed = [line[: len(line) // 2] + "#" + line[len(line) // 2 + 1 :] for line in lines]

    def sets(line):
        return {line[i : i + 5] for i in range(max(1, len(line) - 4))}

    near = {1000 + i for i, (a, b) in enumerate(zip(lines, changed, strict=True)) if len(sets(a) & sets(b)) >= 0.8 * len(sets(a) | sets(b))}
    docs = spark.createDataFrame([*enumerate(apart), *enumerate(lines, 100), *enumerate(changed, 1000)], "doc_id long, text string")
    gone = {r.doc_id for r in repeated_lines(docs).where("not first").collect()}
    assert len(near) > 100 and gone <= near and len(gone) >= 0.95 * len(near)


def test_rules_match_their_statement(spark, rows):
    menu = "Menu 12 | home about contact us today please"
    more = [(1000 + i, f"{menu}\n{menu.upper()}\n" + " ".join(words_of(random.Random(i), 8 + 3 * i)), "en", "shop", 0) for i in range(6)]
    found = {r.doc_id: r for r in apply_rules(spark.createDataFrame([*rows, *more], DOCS), max_documents=5).collect()}
    for doc_id, text, _, source, _ in [*rows, *more]:
        words, lines = (text or "").encode().split(), [x for x in (text or "").split("\n") if x.encode().split()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 5000 else set()
        covered = {j for i, w in enumerate(windows) if w in twice for j in range(i, i + 8)}
        r = found[doc_id]
        figures = (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures, text
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        shared = 18 if source == "shop" else 0
        assert r.kept == (not r.base_failed and 2 * (len(words) - shared) >= len(words)), text
        if source == "shop":
            assert r.text == text.split("\n")[2]
    assert apply_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_word_count(spark):
    got = spark.createDataFrame([(None,), ("",), (" a b \x0b c\n",)], "text string").select(word_count()).collect()
    assert [r[0] for r in got] == [0, 0, 2]


def test_long_near_copies_are_kept_as_texts(spark):
    """Hashes of all shingles would take several times the room of the made-up lines themselves."""
    rng = random.Random(7)
    lines = ["".join(rng.choice("abcdefghijklmnop ") for _ in range(6000)).strip() for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(lines), *enumerate([f"{line}!" for line in lines], 1000)], "doc_id long, text string")
    folder = Path(shared_dir(spark).removeprefix("file:"))

    def kept():
        return sum(p.stat().st_size for p in folder.rglob("*part-*") if p.is_file())

    before = kept()
    assert repeated_lines(docs).where("not first").count() == 100
    assert kept() - before < 2 * 2 * sum(map(len, lines))


def test_shingles_of_pairs_are_compared_exactly(spark):
    """Made-up lines of all lengths, one of them very long and one not valid UTF-8."""
    rng = random.Random(3)
    a = ["", "a", "abcd", "abcde", "日本", "x" * 50, *(" ".join(words_of(rng, n)) for n in range(1, 60)), "long " * 3_000]
    b = [line[:-1] if i % 3 else line.replace("a", "e", 2) for i, line in enumerate(a)]

    def sets(line):
        return {line[i : i + 5] for i in range(max(1, len(line) - 4))}

    want = [len(sets(x) & sets(y)) >= 0.8 * len(sets(x) | sets(y)) for x, y in zip(a, b, strict=True)]
    pairs = [*((x.encode(), y.encode()) for x, y in zip(a, b, strict=True)), (b"\xff\xfe broken",) * 2]
    lines = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a binary, b binary")
    x, y = (shingle_hashes(F.col(side).cast("string")) for side in "ab")
    assert [r[0] for r in lines.orderBy("i").select(alike(x, y, 0.8)).collect()] == [*want, True]
    figures = _with_buckets(lines.select("i", F.col("a").cast("string").alias("line")), 0.8).orderBy("i").collect()
    assert [f["size"] for f in figures[:-1]] == [len(sets(line)) for line in a]
    assert all(len(f["buckets"]) == (32 if 48 < f["size"] <= 60 else 16) for f in figures)


def test_sketches_tell_lines_apart_before_their_texts_are_compared(spark):
    """Made-up lines that share two thirds of their words, and near copies of them."""
    rng = random.Random(11)
    shared = words_of(rng, 40)
    lines = [" ".join(shared + words_of(rng, 20)) for _ in range(40)]
    copies = [f"{line}!" for line in lines]

    def sets(line):
        return {line[i : i + 5] for i in range(max(1, len(line) - 4))}

    nodes = spark.createDataFrame(list(enumerate(lines + copies)), "node long, line string")
    sketches = _sketches(nodes).checkpoint()
    pairs = sketches.alias("x").join(sketches.alias("y"), F.col("x.node") < F.col("y.node"))
    passed = {tuple(r) for r in pairs.where(_maybe_alike(F.col("x.sketch"), F.col("y.sketch"), 0.8)).select("x.node", "y.node").collect()}
    alike_pairs = {
        (a, b)
        for (a, x), (b, y) in itertools.combinations(enumerate(lines + copies), 2)
        if len(sets(x) & sets(y)) >= 0.8 * len(sets(x) | sets(y))
    }
    assert {(i, i + 40) for i in range(40)} <= alike_pairs <= passed
    assert len(passed) <= 2 * len(alike_pairs)
