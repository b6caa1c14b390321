"""Scores, distances, alerts and reports against the plain-Python rules."""

import math

import pytest

from tests import oracle
from tests.compare import as_dicts, assert_same_rows
from txscore.operators.model import ScoringModel
from txscore.operators.scoring import alerts, score
from txscore.plans import scoring

SETS = ["sf0.01", "odd"]
SCORED = ["partition", "offset", "hash", "size", "vin_sz", "vout_sz", "input_value", "output_value", "fee",
          "cluster", "anomaly_score"]


@pytest.fixture(scope="module", params=SETS)
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    valid = [r for r in oracle.live_records(folder) if r["reason"] is None]
    return folder, valid


def expected_scores(folder, valid, model_id=101):
    m = oracle.model(folder, model_id)
    out = []
    for r in valid:
        c, s = oracle.assign(m, r)
        out.append(dict(r, cluster=c, anomaly_score=s))
    return out, m


@pytest.mark.parametrize("model_id", [101, 102, 103])
def test_anomaly_scores(spark, case, model_id):
    folder, valid = case
    expected, _ = expected_scores(folder, valid, model_id)
    assert_same_rows(as_dicts(scoring.anomaly_scores(spark, folder, model_id)), expected, SCORED, ["partition", "offset"])


def test_standardized_features_zero_deviation(spark, case):
    folder, valid = case
    m = oracle.model(folder, 103)
    expected = []
    for r in valid:
        zs = oracle.z(m, r)
        expected.append(dict(partition=r["partition"], offset=r["offset"], hash=r["hash"],
                             **{f"z_{f}": v for f, v in zip(m["feature_names"], zs)}))
    got = as_dicts(scoring.standardized_features(spark, folder, 103))
    assert all(g["z_vout_sz"] == 0.0 for g in got)
    assert_same_rows(got, expected, list(expected[0]), ["partition", "offset"])


def test_center_distances(spark, case):
    folder, valid = case
    expected_s, m = expected_scores(folder, valid)
    expected = []
    for r in expected_s:
        zs = oracle.z(m, r)
        for k, c in m["centers"].items():
            expected.append(dict(partition=r["partition"], offset=r["offset"], cluster=k,
                                 distance=math.sqrt(oracle.d2(zs, c)), is_nearest=(k == r["cluster"])))
    got = as_dicts(scoring.center_distances(spark, folder))
    assert_same_rows(got, expected, ["partition", "offset", "cluster", "distance", "is_nearest"], ["partition", "offset", "cluster"])


def test_threshold_alerts(spark, case):
    folder, valid = case
    expected, m = expected_scores(folder, valid)
    got = as_dicts(scoring.threshold_alerts(spark, folder))
    assert_same_rows(got, [e for e in expected if e["anomaly_score"] > m["threshold"]], SCORED, ["partition", "offset"])


def test_threshold_sweep(spark, case):
    folder, valid = case
    expected, _ = expected_scores(folder, valid)
    got = {r["threshold"]: r for r in scoring.threshold_sweep(spark, folder).collect()}
    prev = None
    for t in scoring.SWEEP_THRESHOLDS:
        above = [e for e in expected if e["anomaly_score"] > t]
        assert got[t]["alerts"] == len(above)
        assert got[t]["distinct_hashes"] == len({e["hash"] for e in above})
        if prev:
            assert got[t]["alerts"] <= prev["alerts"]
        prev = got[t]


def test_model_alert_counts(spark, case):
    folder, valid = case
    got = {r["model_id"]: r for r in scoring.model_alert_counts(spark, folder).collect()}
    for mid in (101, 102, 103):
        expected, m = expected_scores(folder, valid, mid)
        assert got[mid]["scored"] == len(expected)
        assert got[mid]["alerts"] == sum(e["anomaly_score"] > m["threshold"] for e in expected)
        assert math.isclose(got[mid]["max_score"], max(e["anomaly_score"] for e in expected))


def test_cluster_migration(spark, case):
    folder, valid = case
    a, _ = expected_scores(folder, valid, 101)
    b, _ = expected_scores(folder, valid, 102)
    pairs = {}
    for x, y in zip(a, b):
        pairs[(x["cluster"], y["cluster"])] = pairs.get((x["cluster"], y["cluster"]), 0) + 1
    got = {(r["cluster_a"], r["cluster_b"]): r["rows"] for r in scoring.cluster_migration(spark, folder).collect()}
    assert got == pairs


def test_cluster_profile_and_cost(spark, case):
    folder, valid = case
    expected, m = expected_scores(folder, valid)
    prof = {r["cluster"]: r for r in scoring.cluster_profile(spark, folder).collect()}
    cost = {r["cluster"]: r for r in scoring.kmeans_cost(spark, folder).collect()}
    assert set(cost) == set(m["centers"])
    for k in m["centers"]:
        rows = [e for e in expected if e["cluster"] == k]
        assert cost[k]["rows"] == len(rows)
        assert math.isclose(cost[k]["cost"], sum(e["anomaly_score"] ** 2 for e in rows), rel_tol=1e-9, abs_tol=1e-9)
        if not rows:
            assert k not in prof
            continue
        p = prof[k]
        assert p["rows"] == len(rows)
        assert math.isclose(p["avg_fee"], sum(e["fee"] for e in rows) / len(rows), rel_tol=1e-9)
        assert math.isclose(p["max_score"], max(e["anomaly_score"] for e in rows))
        assert p["alerts"] == sum(e["anomaly_score"] > m["threshold"] for e in rows)


def test_top_per_cluster(spark, case):
    folder, valid = case
    expected, _ = expected_scores(folder, valid)
    want = []
    for k in {e["cluster"] for e in expected}:
        rows = sorted((e for e in expected if e["cluster"] == k),
                      key=lambda e: (-e["anomaly_score"], e["hash"], e["partition"], e["offset"]))[:5]
        want += [dict(cluster=k, rank=i + 1, partition=e["partition"], offset=e["offset"]) for i, e in enumerate(rows)]
    got = as_dicts(scoring.top_anomalies_per_cluster(spark, folder))
    assert_same_rows(got, want, ["cluster", "rank", "partition", "offset"], ["cluster", "rank"])


def test_score_quantiles(spark, case):
    folder, valid = case
    expected, _ = expected_scores(folder, valid)
    scores = sorted(e["anomaly_score"] for e in expected)
    n = len(scores)
    for r in scoring.score_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, s in enumerate(scores) if s == r["score"]]
        assert ranks and min(abs(k - r["p"] * n) for k in ranks) <= max(0.001 * n, 1)


def test_history_scores_and_top(spark, data_root):
    folder = f"{data_root}/sf0.01"
    m = oracle.model(folder, 101)
    ex = [e for e in oracle.extract(folder, 10**9) if all(e[f] is not None for f in oracle.FEATURES)]
    expected = []
    for e in ex:
        c, s = oracle.assign(m, e)
        expected.append(dict(rank=e["rank"], hash=e["hash"], fee=e["fee"], cluster=c, anomaly_score=s))
    assert_same_rows(as_dicts(scoring.history_anomaly_scores(spark, folder)), expected,
                     ["rank", "hash", "fee", "cluster", "anomaly_score"], ["rank"])
    top = sorted(expected, key=lambda e: (-e["anomaly_score"], e["hash"], e["rank"]))[:20]
    got = as_dicts(scoring.top_anomalies(spark, folder))
    assert [g["hash"] for g in sorted(got, key=lambda g: g["place"])] == [t["hash"] for t in top]


def test_model_centers_flat(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r["model_id"], r["cluster"]): r for r in scoring.model_centers_flat(spark, folder).collect()}
    models = {r["model_id"]: r for r in oracle.rows(folder, "scoring_models")}
    centers = {(c["model_id"], c["cluster"]): c["center"] for c in oracle.rows(folder, "model_centers")}
    assert set(got) == set(centers)
    for key, center in centers.items():
        names = models[key[0]]["feature_names"]
        for name, v in zip(names, center):
            assert got[key][name] == v


def _model(centers, means=(0.0,) * 6, stds=(1.0,) * 6):
    return ScoringModel(feature_names=oracle.FEATURES, means=means, stds=stds,
                        clusters=tuple(range(len(centers))), centers=tuple(centers))


def test_tie_goes_to_lowest_cluster(spark):
    m = _model([(1.0, 0, 0, 0, 0, 0), (-1.0, 0, 0, 0, 0, 0)])
    df = spark.createDataFrame([(0, 0, 0, 0, 0, 0)], ", ".join(f"{f} BIGINT" for f in oracle.FEATURES))
    row = score(df, m).collect()[0]
    assert row["cluster"] == 0 and row["anomaly_score"] == 1.0


def test_alert_threshold_is_numeric_and_strict(spark):
    df = spark.createDataFrame([(50.0,), (50.7,), (1.2e7,), (9.5,)], "anomaly_score DOUBLE")
    assert sorted(r[0] for r in alerts(df, 50.0).collect()) == [50.7, 1.2e7]


def test_constant_feature_scales_to_zero(spark):
    m = _model([(0.0,) * 6], means=(2.0,) * 6, stds=(1.0, 1.0, 0.0, 1.0, 1.0, 1.0))
    df = spark.createDataFrame([(1, 2, 3, 2, 2, 2), (2, 2, 9, 2, 2, 2), (3, 2, 7, 2, 2, 2)],
                               ", ".join(f"{f} BIGINT" for f in oracle.FEATURES))
    from txscore.operators.scoring import standardize
    got = sorted((r["z_size"], r["z_vout_sz"]) for r in standardize(df, m, []).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
