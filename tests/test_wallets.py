"""Wallets against a plain union-find, on random transactions made up for the test."""

import random

from txscore.operators.wallets import wallet_profiles

HISTORY = "hash STRING, inputs ARRAY<STRUCT<addresses: ARRAY<STRING>>>"


def profiles_by_hand(rows, anomalies):
    spent = [(h, {a for i in inputs or () for a in (i and i[0]) or () if a is not None}) for h, inputs in rows]
    groups = []
    for _, addresses in spent:
        if addresses:
            touching = [g for g in groups if g & addresses]
            groups = [g for g in groups if not g & addresses] + [addresses.union(*touching)]
    result = set()
    for group in groups:
        sent = {h for h, addresses in spent if addresses & group and h is not None}
        result.add((min(group), len(group), len(sent), len(sent & set(anomalies))))
    return result


def test_wallets_join_all_addresses_spent_together(spark):
    rng = random.Random(4)
    address = lambda: rng.choice([None, *[f"a{rng.randrange(150)}" for _ in range(9)]])
    rows = [(f"t{i}", [([address() for _ in range(rng.randrange(3))],) for _ in range(rng.randrange(3))]) for i in range(80)]
    rows += [(f"chain{i}", [([f"z{i:03}"],), ([f"z{i + 1:03}"],)]) for i in range(40)]  # one long chain
    rows += [(f"hot{i}", [(["hub", f"h{i}"],)]) for i in range(200)]  # one address in very many transactions
    rows += [rows[3], ("t1", [(["é", "Z", "z"],)]), (None, [(["a1"],)]), ("none", None), ("null addresses", [(None,), (["a2"],)]), ("null input", [None, (["b"],)])]
    anomalies = ["t1", "t1", "t5", "hot7", "chain3", "chain9", "unknown"]
    history = spark.createDataFrame(rows, HISTORY)
    found = wallet_profiles(history, spark.createDataFrame([(h,) for h in anomalies], "hash STRING")).collect()
    assert {tuple(r) for r in found} == profiles_by_hand(rows, anomalies) and len(found) == len({r.wallet for r in found})
