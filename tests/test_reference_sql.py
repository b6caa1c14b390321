"""Every job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import json
import math

import duckdb
import pytest

from txscore.plans import alerts, batches, feed, flow, history, live, scoring, streams, tables, training

TABLES = ("feed_messages", "topic_records", "history_tx", "scoring_models", "model_centers", "stream_batches")

CASES = {
    "feed_relay": (feed.feed_relay, feed.FEED_RELAY_SQL),
    "feed_rejects": (feed.feed_rejects, feed.FEED_REJECTS_SQL),
    "feed_op_counts": (feed.feed_op_counts, feed.FEED_OP_COUNTS_SQL),
    "tx_parse": (live.tx_parse, live.TX_PARSE_SQL),
    "live_features": (live.live_features, live.LIVE_FEATURES_SQL),
    "valid_features": (live.valid_features, live.VALID_FEATURES_SQL),
    "parse_rejects": (live.parse_rejects, live.PARSE_REJECTS_SQL),
    "declared_count_mismatch": (live.declared_count_mismatch, live.DECLARED_COUNT_MISMATCH_SQL),
    "negative_fee_transactions": (live.negative_fee_transactions, live.NEGATIVE_FEE_TRANSACTIONS_SQL),
    "live_history_agreement": (live.live_history_agreement, live.LIVE_HISTORY_AGREEMENT_SQL),
    "topic_duplicate_hashes": (live.topic_duplicate_hashes, live.TOPIC_DUPLICATE_HASHES_SQL),
    "history_features": (history.history_features, history.HISTORY_FEATURES_SQL),
    "history_sample": (history.history_sample, history.HISTORY_SAMPLE_SQL),
    "training_extract": (history.training_extract, history.TRAINING_EXTRACT_SQL),
    "exploration_extract": (history.exploration_extract, history.EXPLORATION_EXTRACT_SQL),
    "extract_preview": (history.extract_preview, history.EXTRACT_PREVIEW_SQL),
    "csv_features": (history.csv_features, history.CSV_FEATURES_SQL),
    "history_duplicate_hashes": (history.history_duplicate_hashes, history.HISTORY_DUPLICATE_HASHES_SQL),
    "feature_stats": (history.feature_stats, history.FEATURE_STATS_SQL),
    "anomaly_scores": (scoring.anomaly_scores, scoring.ANOMALY_SCORES_SQL),
    "standardized_features": (scoring.standardized_features, scoring.STANDARDIZED_FEATURES_SQL),
    "center_distances": (scoring.center_distances, scoring.CENTER_DISTANCES_SQL),
    "threshold_alerts": (scoring.threshold_alerts, scoring.THRESHOLD_ALERTS_SQL),
    "threshold_sweep": (scoring.threshold_sweep, scoring.THRESHOLD_SWEEP_SQL),
    "model_alert_counts": (scoring.model_alert_counts, scoring.MODEL_ALERT_COUNTS_SQL),
    "cluster_migration": (scoring.cluster_migration, scoring.CLUSTER_MIGRATION_SQL),
    "cluster_profile": (scoring.cluster_profile, scoring.CLUSTER_PROFILE_SQL),
    "history_cluster_profile": (scoring.history_cluster_profile, scoring.HISTORY_CLUSTER_PROFILE_SQL),
    "top_anomalies_per_cluster": (scoring.top_anomalies_per_cluster, scoring.TOP_ANOMALIES_PER_CLUSTER_SQL),
    "kmeans_cost": (scoring.kmeans_cost, scoring.KMEANS_COST_SQL),
    "model_centers_flat": (scoring.model_centers_flat, scoring.MODEL_CENTERS_FLAT_SQL),
    "history_anomaly_scores": (scoring.history_anomaly_scores, scoring.HISTORY_ANOMALY_SCORES_SQL),
    "top_anomalies": (scoring.top_anomalies, scoring.TOP_ANOMALIES_SQL),
    "keyed_write": (tables.keyed_write, tables.KEYED_WRITE_SQL),
    "alerts_keyed_write": (tables.alerts_keyed_write, tables.ALERTS_KEYED_WRITE_SQL),
    "register_tables": (tables.register_tables, tables.REGISTER_TABLES_SQL),
    "catalog_tables": (tables.catalog_tables, tables.CATALOG_TABLES_SQL),
    "table_sql": (tables.table_sql, tables.TABLE_SQL_SQL),
    "cluster_partition_read": (tables.cluster_partition_read, tables.CLUSTER_PARTITION_READ_SQL),
    "live_top_anomalies": (tables.live_top_anomalies, tables.LIVE_TOP_ANOMALIES_SQL),
    "history_backfill": (tables.history_backfill, tables.HISTORY_BACKFILL_SQL),
    "rescore_new_model": (tables.rescore_new_model, tables.RESCORE_NEW_MODEL_SQL),
    "anomaly_fund_flow": (flow.anomaly_fund_flow, flow.ANOMALY_FUND_FLOW_SQL),
    "wallet_profiles": (flow.wallet_profiles, flow.WALLET_PROFILES_SQL),
    "alert_explanations": (alerts.alert_explanations, alerts.ALERT_EXPLANATIONS_SQL),
    "alert_confirmations": (alerts.alert_confirmations, alerts.ALERT_CONFIRMATIONS_SQL),
    "topic_archive": (streams.topic_archive, streams.TOPIC_ARCHIVE_SQL),
    "model_roundtrip": (training.model_roundtrip, training.MODEL_ROUNDTRIP_SQL),
    "table_changes": (batches.table_changes, batches.TABLE_CHANGES_SQL),
    "alert_latency": (batches.alert_latency, batches.ALERT_LATENCY_SQL),
    "hourly_traffic": (streams.hourly_traffic, streams.HOURLY_TRAFFIC_SQL),
    "live_application": (streams.live_application, streams.LIVE_APPLICATION_SQL),
    "broker_relay": (streams.broker_relay, streams.BROKER_RELAY_SQL),
    "wire_schema_profile": (live.wire_schema_profile, live.WIRE_SCHEMA_PROFILE_SQL),
    "stream_scoring": (streams.stream_scoring, streams.STREAM_SCORING_SQL),
    "stream_alerts": (streams.stream_alerts, streams.STREAM_ALERTS_SQL),
    "stream_rejects": (streams.stream_rejects, streams.STREAM_REJECTS_SQL),
    "stream_relay": (streams.stream_relay, streams.STREAM_RELAY_SQL),
    "stream_relay_rejects": (streams.stream_relay_rejects, streams.STREAM_RELAY_REJECTS_SQL),
    "feed_to_tables": (streams.feed_to_tables, streams.FEED_TO_TABLES_SQL),
}


def _norm(v, column):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        v = bytes(v)
    if column == "payload" and v is not None:
        v = json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        v = round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    return v


def _rows(columns, tuples):
    return sorted((tuple(_norm(v, c) for v, c in zip(t, columns)) for t in tuples), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name):
    folder, con = duck
    job, sql = CASES[name]
    df = job(spark, folder)
    columns = df.columns
    got = _rows(columns, [tuple(r) for r in df.collect()])
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    assert ref_cols == columns, (ref_cols, columns)
    want = _rows(columns, res.fetchall())
    assert len(got) == len(want), f"{len(got)} rows, reference {len(want)}"
    for a, b in zip(got, want):
        for x, y, c in zip(a, b, columns):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (c, a, b)
            else:
                assert x == y, (c, a, b)
