"""Jobs over the transaction topic: parse, features, rejects, duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators import duplicates, features, parse
from txscore.operators.json_profile import field_profile
from txscore.plans.inputs import topic_records
from txscore.plans.reference_sql import LIVE, history_total, live_total, with_ctes

TX_PARSE_COLUMNS = (
    "partition", "offset", "hash", "lock_time", "ver", "size", "vin_sz", "vout_sz", "time",
    "relayed_by", "n_inputs", "n_outputs",
)
FEATURE_COLUMNS = ("partition", "offset", "hash", "size", "vin_sz", "vout_sz", "input_value", "output_value", "fee")

# Reference SQL: parsed records, features, scorable rows, rejects, and the
# reports over them.
_Q_FEATURES = '"partition", "offset", hash, size, vin_sz, vout_sz, input_value, output_value, fee'
TX_PARSE_SQL = with_ctes(LIVE) + (
    'SELECT "partition", "offset", hash, lock_time, ver, size, vin_sz, vout_sz, time, relayed_by, '
    "n_inputs, n_outputs FROM live WHERE error IS NULL"
)
LIVE_FEATURES_SQL = with_ctes(LIVE) + f"SELECT {_Q_FEATURES} FROM live WHERE error IS NULL"
VALID_FEATURES_SQL = with_ctes(LIVE) + f"SELECT {_Q_FEATURES} FROM live WHERE reason IS NULL"
PARSE_REJECTS_SQL = with_ctes(LIVE) + 'SELECT "partition", "offset", reason FROM live WHERE reason IS NOT NULL'
DECLARED_COUNT_MISMATCH_SQL = with_ctes(LIVE) + (
    'SELECT "partition", "offset", hash, vin_sz, n_inputs, vout_sz, n_outputs FROM live '
    "WHERE error IS NULL AND (vin_sz IS DISTINCT FROM n_inputs OR vout_sz IS DISTINCT FROM n_outputs)"
)
NEGATIVE_FEE_TRANSACTIONS_SQL = with_ctes(LIVE) + (
    'SELECT "partition", "offset", hash, input_value, output_value, fee FROM live WHERE reason IS NULL AND fee < 0'
)
LIVE_HISTORY_AGREEMENT_SQL = with_ctes(LIVE) + f"""
SELECT * FROM (
  SELECT "partition", "offset", hash,
         {live_total('in_values')} AS live_input_value, {history_total('in_values')} AS history_input_value,
         {live_total('out_values')} AS live_output_value, {history_total('out_values')} AS history_output_value
  FROM live WHERE error IS NULL AND hash IS NOT NULL)
WHERE live_input_value IS DISTINCT FROM history_input_value
   OR live_output_value IS DISTINCT FROM history_output_value
"""
TOPIC_DUPLICATE_HASHES_SQL = with_ctes(LIVE) + """
SELECT hash, count(*) AS records, count(DISTINCT value) AS distinct_values,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM live WHERE error IS NULL AND hash IS NOT NULL
GROUP BY hash HAVING count(*) >= 2
"""
# Every value of a document in turn, from the whole one down.
WIRE_SCHEMA_PROFILE_SQL = with_ctes(LIVE, """
nodes(rid, path, v) AS (
  SELECT row_number() OVER (), '$', CAST(t AS JSON) FROM checked WHERE error IS NULL OR error = 'not_object'
  UNION ALL
  SELECT rid, path || c.suffix, c.child FROM nodes n, LATERAL (
    SELECT '.' || k AS suffix, json_extract(n.v, '$."' || k || '"') AS child
    FROM (SELECT unnest(CASE WHEN json_type(n.v) = 'OBJECT' THEN json_keys(n.v) ELSE [] END) AS k)
    UNION ALL
    SELECT '[]', e FROM (SELECT unnest(CASE WHEN json_type(n.v) = 'ARRAY' THEN CAST(n.v AS JSON[]) ELSE [] END) AS e)) c)
""", """
typed AS (
  SELECT rid, path, CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM nodes)
""").replace("WITH", "WITH RECURSIVE", 1) + """
SELECT path, json_type, count(DISTINCT rid) AS records, count(*) AS occurrences FROM typed GROUP BY path, json_type
"""


def parsed(spark: SparkSession, tables_dir: str, keep=("partition", "offset")) -> DataFrame:
    return parse.parse_transactions(topic_records(spark, tables_dir), keep)


def tx_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records whose value is one JSON object, as flat transaction columns."""
    return parsed(spark, tables_dir).select(*TX_PARSE_COLUMNS)


def live_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six live features of every parsed topic transaction."""
    return features.topic_features(topic_records(spark, tables_dir)).select(*FEATURE_COLUMNS)


def valid_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live feature rows that can be scored."""
    return features.valid_features(live_features(spark, tables_dir))


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record the scorer drops, with the first reason that applies."""
    return features.parse_rejects(topic_records(spark, tables_dir))


def declared_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed transactions whose declared counts differ from the arrays sent."""
    return parse.declared_count_mismatch(parsed(spark, tables_dir))


def negative_fee_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorable transactions with outputs above inputs."""
    return features.negative_fee_transactions(valid_features(spark, tables_dir))


def live_history_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records where the live and history totals of the same arrays differ."""
    return features.live_history_agreement(parsed(spark, tables_dir))


def topic_duplicate_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes sent more than once on the topic, and whether the copies differ."""
    return duplicates.topic_duplicate_hashes(parsed(spark, tables_dir, ("partition", "offset", "timestamp", "value")))


def approx_distinct_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct transactions on the topic, and the exact record count."""
    return duplicates.approx_distinct_hashes(parsed(spark, tables_dir).select("hash"))


def scorable(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Valid feature rows with ``extra`` record columns (e.g. timestamp)."""
    keep = tuple(dict.fromkeys(("partition", "offset", *extra)))
    feats = features.topic_features(topic_records(spark, tables_dir), keep)
    return features.valid_features(feats).select(*keep, *[c for c in FEATURE_COLUMNS if c not in keep])


def wire_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields that topic records really carry, with their JSON types and how often they occur."""
    return field_profile(topic_records(spark, tables_dir))
