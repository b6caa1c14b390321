"""Every job by name, for running from the command line."""

from __future__ import annotations

from txscore.plans import alerts, batches, feed, flow, history, live, rollout, scoring, streams, tables, training

JOBS = {
    "feed_relay": feed.feed_relay,
    "feed_rejects": feed.feed_rejects,
    "feed_op_counts": feed.feed_op_counts,
    "tx_parse": live.tx_parse,
    "live_features": live.live_features,
    "valid_features": live.valid_features,
    "parse_rejects": live.parse_rejects,
    "declared_count_mismatch": live.declared_count_mismatch,
    "negative_fee_transactions": live.negative_fee_transactions,
    "live_history_agreement": live.live_history_agreement,
    "topic_duplicate_hashes": live.topic_duplicate_hashes,
    "wire_schema_profile": live.wire_schema_profile,
    "approx_distinct_hashes": live.approx_distinct_hashes,
    "history_features": history.history_features,
    "history_sample": history.history_sample,
    "training_extract": history.training_extract,
    "exploration_extract": history.exploration_extract,
    "extract_preview": history.extract_preview,
    "csv_features": history.csv_features,
    "history_duplicate_hashes": history.history_duplicate_hashes,
    "feature_stats": history.feature_stats,
    "anomaly_fund_flow": flow.anomaly_fund_flow,
    "wallet_profiles": flow.wallet_profiles,
    "alert_explanations": alerts.alert_explanations,
    "alert_confirmations": alerts.alert_confirmations,
    "anomaly_scores": scoring.anomaly_scores,
    "standardized_features": scoring.standardized_features,
    "center_distances": scoring.center_distances,
    "threshold_alerts": scoring.threshold_alerts,
    "threshold_sweep": scoring.threshold_sweep,
    "model_alert_counts": scoring.model_alert_counts,
    "cluster_migration": scoring.cluster_migration,
    "cluster_profile": scoring.cluster_profile,
    "history_cluster_profile": scoring.history_cluster_profile,
    "top_anomalies_per_cluster": scoring.top_anomalies_per_cluster,
    "kmeans_cost": scoring.kmeans_cost,
    "score_quantiles": scoring.score_quantiles,
    "model_centers_flat": scoring.model_centers_flat,
    "history_anomaly_scores": scoring.history_anomaly_scores,
    "top_anomalies": scoring.top_anomalies,
    "keyed_write": tables.keyed_write,
    "alerts_keyed_write": tables.alerts_keyed_write,
    "register_tables": tables.register_tables,
    "catalog_tables": tables.catalog_tables,
    "table_sql": tables.table_sql,
    "cluster_partition_read": tables.cluster_partition_read,
    "live_top_anomalies": tables.live_top_anomalies,
    "history_backfill": tables.history_backfill,
    "rescore_new_model": tables.rescore_new_model,
    "cluster_count_choice": training.cluster_count_choice,
    "score_drift": rollout.score_drift,
    "retrain_rollout": rollout.retrain_rollout,
    "kmeans_fit": training.kmeans_fit,
    "model_roundtrip": training.model_roundtrip,
    "model_training": training.model_training,
    "csv_model_training": training.csv_model_training,
    "alert_latency": batches.alert_latency,
    "table_changes": batches.table_changes,
    "hourly_traffic": streams.hourly_traffic,
    "topic_archive": streams.topic_archive,
    "broker_relay": streams.broker_relay,
    "live_application": streams.live_application,
    "stream_relay": streams.stream_relay,
    "stream_relay_rejects": streams.stream_relay_rejects,
    "stream_scoring": streams.stream_scoring,
    "stream_alerts": streams.stream_alerts,
    "stream_rejects": streams.stream_rejects,
    "feed_to_tables": streams.feed_to_tables,
}
