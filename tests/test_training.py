"""Model fitting, saving and loading: invariants, not fitted cluster numbers."""

import math

from pyspark.sql import functions as F

from tests import oracle
from tests.compare import as_dicts
from txscore.operators.model import ScoringModel, fit_pipeline
from txscore.operators.scoring import score
from txscore.plans import history, scoring, training
from txscore.session import run_dir


def _valid_extract(spark, folder):
    ex = history.training_extract(spark, folder)
    for f in oracle.FEATURES:
        ex = ex.where(F.col(f).isNotNull())
    return ex


def test_kmeans_fit_invariants(spark, data_root):
    folder = f"{data_root}/sf0.1"
    path = f"{run_dir(spark, 'test_fit')}/model"
    got = {r["cluster"]: r for r in training.kmeans_fit(spark, folder, model_path=path).collect()}
    model = ScoringModel.load(spark, f"{path}/scoring")
    rows = _valid_extract(spark, folder).collect()
    assert sum(r["rows"] for r in got.values()) == len(rows)
    m = dict(feature_names=model.feature_names, means=model.means, stds=model.stds,
             centers=dict(zip(model.clusters, model.centers)))
    members = {}
    for r in rows:
        c, _ = oracle.assign(m, r.asDict())
        members.setdefault(c, []).append(oracle.z(m, r.asDict()))
    for c, zs in members.items():
        for j, f in enumerate(oracle.FEATURES):
            mean_j = sum(z[j] for z in zs) / len(zs)
            assert abs(got[c][f"c_{f}"] - mean_j) <= 0.05
    # the saved scaler statistics are the extract's mean and sample deviation
    stats = {r["feature"]: r for r in history.feature_stats(spark, folder).collect()}
    for j, f in enumerate(oracle.FEATURES):
        assert math.isclose(model.means[j], stats[f]["mean"], rel_tol=1e-9)
        assert math.isclose(model.stds[j], stats[f]["stddev"], rel_tol=1e-6)
    # fitting again at the same path overwrites the earlier model
    training.kmeans_fit(spark, folder, model_path=path)


def test_native_scorer_matches_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.1"
    ex = _valid_extract(spark, folder)
    pipeline = fit_pipeline(ex)
    model = ScoringModel.from_pipeline(pipeline)
    native = {r["rank"]: r["cluster"] for r in score(ex, model, keep=("rank",)).collect()}
    mllib = {r["rank"]: r["cluster"] for r in pipeline.transform(ex.select("rank", *oracle.FEATURES)).collect()}
    assert native == mllib


def test_model_roundtrip_equals_scores(spark, data_root):
    folder = f"{data_root}/odd"
    cols = ["partition", "offset", "hash", "cluster", "anomaly_score"]
    got = as_dicts(training.model_roundtrip(spark, folder))
    want = as_dicts(scoring.anomaly_scores(spark, folder).select(*cols))
    a = sorted((tuple(r[c] for c in cols) for r in got))
    b = sorted((tuple(r[c] for c in cols) for r in want))
    assert a == b


def test_training_job_report(spark, data_root):
    folder = f"{data_root}/sf0.1"
    path = f"{run_dir(spark, 'test_training')}/model"
    top = sorted(training.model_training(spark, folder, model_path=path).collect(), key=lambda r: r["place"])
    assert [r["place"] for r in top] == list(range(1, len(top) + 1))
    scores = [r["anomaly_score"] for r in top]
    assert scores == sorted(scores, reverse=True) and len(top) == min(20, _valid_extract(spark, folder).count())


def test_csv_training_reads_inferred_types(spark, data_root):
    folder = f"{data_root}/sf0.1"
    top = training.csv_model_training(spark, folder).collect()
    assert 0 < len(top) <= 20
