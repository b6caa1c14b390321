"""Schemas and fixed names shared by every job."""

from __future__ import annotations

# Feature order used by every model: raw size, declared input and output
# counts, input total, output total and fee, all as doubles when scored.
FEATURES: tuple[str, ...] = ("size", "vin_sz", "vout_sz", "input_value", "output_value", "fee")

# The live transaction as the stream scorer reads it. Every other field on the
# wire (tx_index, scripts, addresses, spent flags, ...) is ignored.
LIVE_TX_DDL = (
    "lock_time BIGINT, ver INT, size INT, vin_sz INT, vout_sz INT, time BIGINT, "
    "hash STRING, relayed_by STRING, "
    "inputs ARRAY<STRUCT<sequence: BIGINT, prev_out: STRUCT<value: BIGINT>>>, "
    "out ARRAY<STRUCT<value: BIGINT>>"
)

# Records of a transaction topic, in the layout of Spark's Kafka source.
TOPIC_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Landed feed messages: one raw line each, with its landing number and time.
FEED_DDL = "msg_seq BIGINT, received_at TIMESTAMP, line STRING"

# Columns of the scored table and of the alerts table, in order.
SCORED_COLUMNS: tuple[str, ...] = (
    "hash", "size", "vin_sz", "vout_sz", "input_value", "output_value", "fee",
    "cluster", "anomaly_score",
)

# The scored table as published: data columns with their types.
SCORED_DDL = (
    "hash STRING, size INT, vin_sz INT, vout_sz INT, input_value BIGINT, output_value BIGINT, fee BIGINT, "
    "cluster INT, anomaly_score DOUBLE"
)

# Columns of the feature extract taken from history.
EXTRACT_COLUMNS: tuple[str, ...] = (
    "hash", "size", "vin_sz", "vout_sz", "input_value", "output_value", "fee",
    "block_timestamp",
)

# Schema of the headed training CSV, for readers that must not infer.
EXTRACT_CSV_DDL = (
    "hash STRING, size BIGINT, vin_sz INT, vout_sz INT, input_value BIGINT, "
    "output_value BIGINT, fee BIGINT, block_timestamp TIMESTAMP"
)

SCORED_TABLE = "block_tx_stream"
ALERTS_TABLE = "tx_anomalies"
DEFAULT_THRESHOLD = 50.0
