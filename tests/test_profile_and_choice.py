"""The profile of JSON fields and the comparison of cluster counts, against plain-Python statements."""

import json
import random
from collections import Counter

import pytest

from txscore.operators.json_profile import field_profile
from txscore.operators.model_choice import SETTLED, fit_choices
from txscore.plans import training
from txscore.schemas import FEATURES

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def walk(value, path="$"):
    yield path, TYPES[type(value)]
    for name, inner in value.items() if isinstance(value, dict) else [(None, v) for v in value] if isinstance(value, list) else ():
        yield from walk(inner, f"{path}[]" if name is None else f"{path}.{name}")


def test_profile_counts_every_value(spark):
    """Made-up values of many shapes, one nested deeper than the first pass reads."""
    deep = 1
    for i in range(11):
        deep = [deep, {"in": deep}] if i % 3 == 0 else {"d": deep}
    values = [{"a": 1, "A": "x", "b.c": [1, 2.5, "s", [None, [True]]], "e": {}}, [], [[], [[1]]], "text", 42, None, True, deep, {"a": {"a": [{"a": 1}, {"a": "1"}]}}]
    texts = [json.dumps(v) for v in values] + [' {"a" : 1e5} \n'] * 2 + [None, "", "{", "{} {}", "[1,]", "nul"]
    records, occurrences = Counter(), Counter()
    for value in [*values, {"a": 1.0}, {"a": 1.0}]:
        pairs = list(walk(value))
        records.update(set(pairs)), occurrences.update(pairs)
    rows = [(None if t is None else t.encode(), 1) for t in texts] + [(b'{"a": "\xff"}', 1)]
    found = field_profile(spark.createDataFrame(rows, "value BINARY, records INT"), levels=4).collect()
    assert {(r.path, r.json_type): (r.records, r.occurrences) for r in found} == {p: (n, occurrences[p]) for p, n in records.items()}
    assert field_profile(spark.createDataFrame([], "value STRING")).count() == 0


def test_fits_are_settled_and_assign_every_row(spark):
    rng = random.Random(5)
    rows = [tuple(rng.gauss(rng.choice([0, 5, 30]), 1) for _ in FEATURES[:-1]) + (7.0,) for _ in range(400)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} DOUBLE" for f in FEATURES))
    choice = fit_choices(df, range(2, 6), seed=42, max_iter=1, tol=1e-4)
    found = choice.collect()
    stats = [(sum(v) / len(v), (sum((x - sum(v) / len(v)) ** 2 for x in v) / (len(v) - 1)) ** 0.5) for v in zip(*rows)]
    points = [[(x - m) / s if s > 1e-9 else 0.0 for x, (m, s) in zip(r, stats)] for r in rows]
    for k in range(2, 6):
        own = sorted((r for r in found if r.k == k), key=lambda r: r.cluster)
        groups = {r.cluster: [] for r in own}
        for p in points:
            groups[min((sum((a - b) ** 2 for a, b in zip(p, r[4:])), r.cluster) for r in own)[1]].append(p)
        assert [r.rows for r in own] == [len(groups[r.cluster]) for r in own] and len(own) == k
        cost = sum(r.cost for r in own)
        moved = sum(sum((a - m) ** 2 for p in g for a, m in zip(p, [sum(c) / len(g) for c in zip(*g)])) for g in groups.values() if g)
        assert cost * (1 - SETTLED) - 1e-6 <= moved <= cost + 1e-6


def test_cluster_counts_of_the_training_extract(spark, data_root):
    choice = training.cluster_count_choice(spark, f"{data_root}/sf0.01")
    rows = {r.k: r.n for r in choice.groupBy("k").agg({"rows": "sum"}).withColumnRenamed("sum(rows)", "n").collect()}
    assert set(rows) == set(range(2, 11)) and len(set(rows.values())) == 1
    costs = [r.cost for r in training.total_costs(choice).collect()]
    assert costs[-1] == pytest.approx(min(costs), rel=0.5) and costs[0] == max(costs)
