"""Score drift by the ranks it may have, and the switch to a retrained model."""

import math

from txscore.operators.model import ScoringModel
from txscore.operators.scoring import score
from txscore.plans import rollout, scoring
from txscore.plans.live import valid_features
from txscore.session import run_dir


def test_drift_sets_quantiles_side_by_side(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = sorted(rollout.score_drift(spark, folder).collect())
    assert [r.p for r in found] == list(scoring.QUANTILES)
    for column, rows in (("live_score", scoring.anomaly_scores(spark, folder)), ("training_score", scoring.history_anomaly_scores(spark, folder))):
        scores = sorted(r[0] for r in rows.select("anomaly_score").collect())
        for r in found:
            rank = r.p * len(scores)
            allowed = scores[max(0, math.ceil(rank - len(scores) / 1000) - 1) : math.floor(rank + len(scores) / 1000) + 1]
            assert r[column] in allowed


def test_rollout_switches_both_tables_to_the_new_model(spark, data_root):
    folder, out = f"{data_root}/sf0.01", run_dir(spark, "test_rollout")
    compared = {r.model_id: r for r in rollout.retrain_rollout(spark, folder, out_dir=out, database="rollout").collect()}
    new = ScoringModel.load(spark, f"{out}/model/scoring")
    assert set(compared) == {101, new.model_id} and len({r.scored for r in compared.values()}) == 1
    rows = score(valid_features(spark, folder), new)
    table, alerts = spark.table("rollout.block_tx_stream"), spark.table("rollout.tx_anomalies")
    assert table.count() == rows.select("cluster", "hash").distinct().count()
    assert table.select("hash", "cluster", "anomaly_score").subtract(rows.select("hash", "cluster", "anomaly_score")).isEmpty()
    assert alerts.count() == table.where(f"anomaly_score > {new.threshold}").count()
