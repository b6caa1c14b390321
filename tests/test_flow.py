"""The search along spends against a plain breadth-first search, on random links made up for the test."""

import random

from txscore.operators.flow import spends, spread
from txscore.session import run_dir

HISTORY = "hash STRING, inputs ARRAY<STRUCT<spent_transaction_hash: STRING>>"


def hops_by_hand(rows, sources):
    found = {s: 0 for s in sources if s is not None}
    newest = set(found)
    while newest:
        spenders = {h for h, spent in rows if any(s in newest for s in spent or ())}
        newest = spenders - found.keys()
        found |= {h: max(found.values()) + 1 for h in newest}
    return found


def test_spread_takes_the_fewest_spends(spark):
    rng = random.Random(9)
    rows = [(f"t{i}", [rng.choice([None, f"t{rng.randrange(60)}"]) for _ in range(rng.randrange(3))]) for i in range(60)]
    rows += [(f"c{i}", [f"c{(i - 1) % 12}"]) for i in range(12)]  # a cycle
    rows += [("c3", ["c2", "c2", "c3"]), rows[0], ("hub", ["t1"]), *[(f"h{i}", ["hub"]) for i in range(40)], ("no inputs", None), ("empty", [])]
    history = spark.createDataFrame([(h, spent and [(s,) for s in spent]) for h, spent in rows], HISTORY)
    for sources in (["c5", "t1", "t1", None, "unknown"], ["t7"], []):
        df = spark.createDataFrame([(s, 1) for s in sources], "hash STRING, hops INT")
        found = spread(df, spends(history), run_dir(spark, "flow-test")).collect()
        assert {r.hash: r.hops for r in found} == hops_by_hand(rows, sources) and len({r.hash for r in found}) == len(found)
    assert spread(df, spends(history.limit(0)), run_dir(spark, "flow-test")).count() == 0
