"""Randomised differential checks: Spark expressions against plain Python."""

import json
import random

from tests import oracle
from txscore.functions.amounts import history_total, live_total
from txscore.operators.feed import classify_feed

BIG = 2**63 - 1


def _amounts(rnd):
    kind = rnd.random()
    if kind < 0.05:
        return None
    n = rnd.choice([0, 0, 1, 2, 3, 5, 20])
    out = []
    for _ in range(n):
        r = rnd.random()
        if r < 0.08:
            out.append(None)
        elif r < 0.16:
            out.append(rnd.choice([BIG, BIG - 1, 2**62, -(2**63), -1, 0]))
        else:
            out.append(rnd.randrange(0, 10**9))
    return out


def test_totals_match_python(spark):
    rnd = random.Random(11)
    arrays = [_amounts(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "id INT, a ARRAY<BIGINT>")
    got = {r["id"]: (r["live"], r["hist"]) for r in
           df.select("id", live_total(df["a"]).alias("live"), history_total(df["a"]).alias("hist")).collect()}
    for i, a in enumerate(arrays):
        assert got[i] == (oracle.live_total(a), oracle.history_total(a)), (i, a, got[i])


def _mutate(rnd, text):
    r = rnd.random()
    if r < 0.3:
        return text[: rnd.randrange(0, len(text))]
    if r < 0.5:
        i = rnd.randrange(1, len(text))
        return text[:i] + rnd.choice(['"', "{", "}", "[", "]", ",", ":", "x", "'", " "]) + text[i:]
    if r < 0.6:
        return rnd.choice([" ", "\t", "\n", "\r"]) + text + rnd.choice([" ", "\n", ""])
    return text


def _envelope(rnd):
    op = rnd.choice(["utx", "utx", "utx", "UTX", " utx", "block", None, 5, "pong"])
    x = rnd.choice([{"hash": "h", "size": rnd.randrange(100, 900), "inputs": [{"prev_out": {"value": 1}}]},
                    {"b": [1, {"c": None}], "a": "s"}, None, "", "text", 7, [1, 2], {}])
    env = {}
    if op is not None:
        env["op"] = op
    if rnd.random() < 0.9:
        env["x"] = x
    if rnd.random() < 0.2:
        env["extra"] = {"k": [True, False, None]}
    if rnd.random() < 0.05:
        return json.dumps([env])
    return json.dumps(env, separators=rnd.choice([(",", ":"), (", ", ": ")]))


def test_feed_classification_matches_python(spark):
    # Made-up feed lines for the test: valid envelopes, then random damage.
    rnd = random.Random(5)
    lines = [_mutate(rnd, _envelope(rnd)) for _ in range(3000)]
    df = spark.createDataFrame([(i, None, t) for i, t in enumerate(lines)],
                               "msg_seq BIGINT, received_at TIMESTAMP, line STRING")
    got = {r["msg_seq"]: r for r in classify_feed(df).collect()}
    for i, line in enumerate(lines):
        status, reason, payload = oracle.classify_line(line)
        r = got[i]
        assert (r["status"], r["reason"]) == (status, reason), (line, r)
        if status == "forward":
            assert json.loads(r["payload"]) == payload, (line, r["payload"])


def test_damaged_topic_values_match_python(spark, data_root):
    from txscore.operators.features import record_status

    # Real topic values from the tables, damaged at random for the test.
    rnd = random.Random(17)
    base = [r["value"] for r in oracle.rows(f"{data_root}/sf0.01", "topic_records") if r["value"]]
    values = []
    for i in range(1500):
        text = rnd.choice(base).decode("utf-8", errors="replace")
        values.append(_mutate(rnd, text).encode())
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    got = {r["offset"]: r for r in record_status(df).collect()}
    for i, v in enumerate(values):
        want = oracle.live_record(dict(partition=0, offset=i, timestamp=None, value=v))
        r = got[i]
        assert r["reason"] == want["reason"], (v[:200], r["reason"], want["reason"])
        if want["error"] is None:
            for c in ("hash", *oracle.FEATURES):
                assert r[c] == want[c], (c, r[c], want[c])
