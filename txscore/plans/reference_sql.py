"""Building blocks of the reference SQL that states what each job returns.

The statements are written for DuckDB over the input tables registered as
views under their table names. They follow the rules one record at a time
(JSON type checks, exact integer sums, a nearest-centre search over every
centre), so they are an independent statement of each job, not its plan.
Each job module defines its own statements from these blocks.
"""

from __future__ import annotations

# JSON white space: space, tab, line feed, carriage return.
_WS = "chr(32) || chr(9) || chr(10) || chr(13)"


def _int(doc: str, path: str, sql_type: str) -> str:
    """A JSON integer member as ``sql_type``; NULL for any other JSON type or out of range."""
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract_string({doc}, '{path}') AS {sql_type}) END")


def _str(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def _amounts(doc: str, array: str, member: str) -> str:
    """The amounts of a JSON array of objects, NULL where an element has none."""
    return (f"CASE WHEN json_type({doc}, '$.{array}') = 'ARRAY' THEN "
            f"list_transform(CAST(json_extract({doc}, '$.{array}') AS JSON[]), lambda e: {_int('e', member, 'BIGINT')}) END")


def live_total(values: str) -> str:
    """Fold from 0: empty gives 0, any NULL gives NULL, beyond 64 bits gives NULL."""
    return (f"CASE WHEN {values} IS NULL THEN NULL WHEN len({values}) = 0 THEN 0 "
            f"WHEN list_count({values}) < len({values}) THEN NULL "
            f"ELSE try_cast(list_sum(list_transform({values}, lambda v: CAST(v AS HUGEINT))) AS BIGINT) END")


def history_total(values: str) -> str:
    """SQL SUM: NULLs skipped; empty, all-NULL or NULL gives NULL; beyond 64 bits gives NULL."""
    return (f"CASE WHEN {values} IS NULL OR list_count({values}) = 0 THEN NULL "
            f"ELSE try_cast(list_sum(list_transform({values}, lambda v: CAST(v AS HUGEINT))) AS BIGINT) END")


def fee(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL ELSE try_cast(CAST({a} AS HUGEINT) - {b} AS BIGINT) END"


def live(source: str = "topic_records") -> str:
    """CTE `live`: every record of ``source`` with its parse error, fields,
    features and the reason it is dropped (NULL when scorable)."""
    return f"""
topic AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL THEN trim(decode(value), {_WS}) END AS t
  FROM {source}),
checked AS (
  SELECT *, CASE WHEN value IS NULL THEN 'no_value'
                 WHEN t = '' OR NOT json_valid(t) THEN 'invalid_json'
                 WHEN json_type(t) <> 'OBJECT' THEN 'not_object' END AS error
  FROM topic),
fields AS (
  SELECT "partition", "offset", "timestamp", value, error,
         CASE WHEN error IS NULL THEN {_str('t', '$.hash')} END AS hash,
         CASE WHEN error IS NULL THEN {_int('t', '$.lock_time', 'BIGINT')} END AS lock_time,
         CASE WHEN error IS NULL THEN {_int('t', '$.ver', 'INTEGER')} END AS ver,
         CASE WHEN error IS NULL THEN {_int('t', '$.size', 'INTEGER')} END AS size,
         CASE WHEN error IS NULL THEN {_int('t', '$.vin_sz', 'INTEGER')} END AS vin_sz,
         CASE WHEN error IS NULL THEN {_int('t', '$.vout_sz', 'INTEGER')} END AS vout_sz,
         CASE WHEN error IS NULL THEN {_int('t', '$.time', 'BIGINT')} END AS time,
         CASE WHEN error IS NULL THEN {_str('t', '$.relayed_by')} END AS relayed_by,
         CASE WHEN error IS NULL AND json_type(t, '$.inputs') = 'ARRAY'
              THEN CAST(json_array_length(t, '$.inputs') AS INTEGER) END AS n_inputs,
         CASE WHEN error IS NULL AND json_type(t, '$.out') = 'ARRAY'
              THEN CAST(json_array_length(t, '$.out') AS INTEGER) END AS n_outputs,
         CASE WHEN error IS NULL THEN {_amounts('t', 'inputs', '$.prev_out.value')} END AS in_values,
         CASE WHEN error IS NULL THEN {_amounts('t', 'out', '$.value')} END AS out_values
  FROM checked),
totals AS (
  SELECT *, {live_total('in_values')} AS input_value, {live_total('out_values')} AS output_value
  FROM fields),
live AS (
  SELECT *, {fee('input_value', 'output_value')} AS fee,
         CASE WHEN error IS NOT NULL THEN error
              WHEN hash IS NULL THEN 'null_hash'
              WHEN size IS NULL OR vin_sz IS NULL OR vout_sz IS NULL OR input_value IS NULL
                   OR output_value IS NULL OR {fee('input_value', 'output_value')} IS NULL
              THEN 'invalid_features' END AS reason
  FROM totals)
"""


LIVE = live()
VALID = """
valid AS (
  SELECT "partition", "offset", "timestamp", value, hash, size, vin_sz, vout_sz, input_value, output_value, fee
  FROM live WHERE reason IS NULL)
"""

# Feed lines -> `feed`: each line with its status, reason, op and payload.
FEED = f"""
lines AS (SELECT msg_seq, line, trim(line, {_WS}) AS t FROM feed_messages),
envelopes AS (
  SELECT *, CASE WHEN line IS NULL OR t = '' OR NOT json_valid(t) THEN 'invalid_json'
                 WHEN json_type(t) <> 'OBJECT' THEN 'not_object' END AS error
  FROM lines),
parts AS (
  SELECT msg_seq, line, error,
         CASE WHEN error IS NULL THEN {_str('t', '$.op')} END AS op,
         CASE WHEN error IS NULL THEN json_type(t, '$.x') END AS x_type,
         CASE WHEN error IS NULL THEN CAST(json_extract(t, '$.x') AS VARCHAR) END AS x
  FROM envelopes),
feed AS (
  SELECT msg_seq, line, op, error IS NULL AS is_object,
         CASE WHEN error IS NOT NULL THEN error
              WHEN op = 'utx' AND (x_type IS NULL OR x_type = 'NULL') THEN 'missing_x' END AS reason,
         CASE WHEN error IS NULL AND op = 'utx' AND x_type IS NOT NULL AND x_type <> 'NULL' THEN x END AS payload
  FROM parts)
"""

# History rows -> `hist`: six features and block time of every row.
HISTORY = f"""
hist_values AS (
  SELECT hash, size, block_timestamp,
         CAST(len(inputs) AS INTEGER) AS vin_sz, CAST(len(outputs) AS INTEGER) AS vout_sz,
         list_transform(inputs, lambda e: e.value) AS in_values,
         list_transform(outputs, lambda e: e.value) AS out_values
  FROM history_tx),
hist_totals AS (
  SELECT *, {history_total('in_values')} AS input_value, {history_total('out_values')} AS output_value
  FROM hist_values),
hist AS (
  SELECT hash, size, vin_sz, vout_sz, input_value, output_value,
         {fee('input_value', 'output_value')} AS fee, block_timestamp
  FROM hist_totals)
"""

SAMPLE_BOUND = "'028f'"

EXTRACT_ORDER = ("block_timestamp DESC, hash ASC, size ASC NULLS FIRST, vin_sz ASC NULLS FIRST, "
                 "vout_sz ASC NULLS FIRST, input_value ASC NULLS FIRST, output_value ASC NULLS FIRST, "
                 "fee ASC NULLS FIRST")


def extract(limit: int) -> str:
    """CTE `extract`: the newest ``limit`` sampled rows with a block time, ranked (needs HISTORY)."""
    return f"""
ranked_sample AS (
  SELECT row_number() OVER (ORDER BY {EXTRACT_ORDER}) AS rank, *
  FROM hist WHERE lower(substr(hash, 1, 4)) < {SAMPLE_BOUND} AND block_timestamp IS NOT NULL),
extract AS (SELECT * FROM ranked_sample WHERE rank <= {int(limit)})
"""


FEATURE_POSITIONS = (("size", 1), ("vin_sz", 2), ("vout_sz", 3), ("input_value", 4), ("output_value", 5), ("fee", 6))


def z_terms(model: str = "m") -> list[str]:
    return [
        f"CASE WHEN {model}.stds[{i}] = 0 THEN 0.0 ELSE (CAST(r.{f} AS DOUBLE) - {model}.means[{i}]) / {model}.stds[{i}] END"
        for f, i in FEATURE_POSITIONS
    ]


def d2(model: str = "m", center: str = "c") -> str:
    """Squared distance from the row's z-vector to a centre, added in feature order."""
    total = None
    for (_, i), z in zip(FEATURE_POSITIONS, z_terms(model)):
        term = f"(({z}) - {center}.center[{i}]) * (({z}) - {center}.center[{i}])"
        total = term if total is None else f"({total} + {term})"
    return total


def distances(rows: str, key: str, model_id: int, name: str = "dist") -> str:
    """CTE ``name``: every row of CTE ``rows`` against every centre of a model."""
    return f"""
{name} AS (
  SELECT r.*, c.cluster, {d2()} AS d2, m.threshold, m.model_id
  FROM {rows} r
  CROSS JOIN (SELECT * FROM scoring_models WHERE model_id = {int(model_id)}) m
  JOIN (SELECT DISTINCT model_id, cluster, center FROM model_centers) c ON c.model_id = m.model_id)
"""


def nearest(rows: str, key: str, model_id: int, name: str = "scored") -> str:
    """CTE ``name``: each row of ``rows`` with its nearest cluster and score (lowest number on a tie)."""
    return distances(rows, key, model_id, f"{name}_all") + f""",
{name} AS (
  SELECT * EXCLUDE (d2), sqrt(d2) AS anomaly_score
  FROM {name}_all
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY d2, cluster) = 1)
"""


SCORED_COLUMNS = ("hash, size, vin_sz, vout_sz, input_value, output_value, fee, cluster, anomaly_score")


def latest_per_key(rows: str, order: str, name: str = "latest") -> str:
    """CTE ``name``: one row of ``rows`` per (cluster, hash), the greatest ``order`` winning."""
    return f"""
{name} AS (
  SELECT * FROM {rows}
  QUALIFY row_number() OVER (PARTITION BY cluster, hash ORDER BY {order}) = 1)
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
