"""Jobs over empty transaction tables return empty (or zero) results without failing."""

import pytest

from txscore.plans import alerts, feed, flow, history, live, scoring, streams, tables, training
from txscore.session import run_dir

EMPTY = ("feed_messages", "topic_records", "history_tx")
KEPT = ("scoring_models", "model_centers")


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    out = run_dir(spark, "test_empty_tables")
    for name in EMPTY:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{out}/{name}.parquet")
    for name in KEPT:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").coalesce(1).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [
    live.tx_parse, live.valid_features, live.parse_rejects, live.topic_duplicate_hashes,
    feed.feed_relay, feed.feed_rejects, feed.feed_op_counts,
    history.history_features, history.training_extract, history.extract_preview, history.history_duplicate_hashes,
    scoring.anomaly_scores, scoring.center_distances, scoring.threshold_alerts, scoring.cluster_profile,
    scoring.top_anomalies_per_cluster, scoring.top_anomalies, scoring.history_cluster_profile,
    tables.keyed_write, tables.history_backfill, training.kmeans_fit, training.model_training,
    streams.stream_scoring, streams.topic_archive, flow.wallet_profiles, alerts.alert_explanations, alerts.alert_confirmations,
])
def test_empty_inputs_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_empty_inputs_give_zero_counts(spark, empty_dir):
    sweep = {r["threshold"]: (r["alerts"], r["distinct_hashes"]) for r in scoring.threshold_sweep(spark, empty_dir).collect()}
    assert set(sweep.values()) == {(0, 0)}
    assert {(r["rows"], r["cost"]) for r in scoring.kmeans_cost(spark, empty_dir).collect()} == {(0, 0.0)}
    stats = history.feature_stats(spark, empty_dir).collect()
    assert len(stats) == 6 and all(r["rows"] == 0 and r["mean"] is None for r in stats)
    approx = live.approx_distinct_hashes(spark, empty_dir).collect()[0]
    assert (approx["distinct_hashes"], approx["records"]) == (0, 0)
    counts = {r["model_id"]: r["scored"] for r in scoring.model_alert_counts(spark, empty_dir).collect()}
    assert counts == {101: 0, 102: 0, 103: 0}


def test_empty_stream_rejects_and_tables(spark, empty_dir):
    assert streams.stream_rejects(spark, empty_dir).count() == 0
    assert streams.stream_alerts(spark, empty_dir).count() == 0
    assert {tuple(r) for r in tables.catalog_tables(spark, empty_dir).collect()} == {
        ("default", "block_tx_stream", "cluster"), ("default", "tx_anomalies", "cluster")}
    assert tables.table_sql(spark, empty_dir).count() == 0
    assert tables.register_tables(spark, empty_dir).count() == 0
