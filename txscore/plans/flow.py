"""Jobs that follow money through history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txscore.operators import features, flow, scoring, wallets
from txscore.plans.inputs import DEFAULT_MODEL, history, load_model
from txscore.plans.reference_sql import HISTORY, nearest, with_ctes
from txscore.session import run_dir, stored

_SCORED_HISTORY = (HISTORY, """
complete AS (
  SELECT row_number() OVER () AS rid, * FROM hist
  WHERE size IS NOT NULL AND vin_sz IS NOT NULL AND vout_sz IS NOT NULL
    AND input_value IS NOT NULL AND output_value IS NOT NULL AND fee IS NOT NULL)
""", nearest("complete", "rid", DEFAULT_MODEL))

# Reference SQL: each round of the recursion adds the spenders of the last one's hashes that are not known yet.
ANOMALY_FUND_FLOW_SQL = with_ctes(*_SCORED_HISTORY, """
links AS (
  SELECT DISTINCT hash, i.spent_transaction_hash AS spent
  FROM (SELECT hash, unnest(inputs) AS i FROM history_tx)
  WHERE i.spent_transaction_hash IS NOT NULL)
""", """
reached(hash, hops) USING KEY (hash) AS (
  SELECT DISTINCT hash, 0 FROM scored WHERE anomaly_score > threshold
  UNION
  (SELECT l.hash, min(r.hops) + 1
   FROM reached r JOIN links l ON l.spent = r.hash LEFT JOIN recurring.reached k ON k.hash = l.hash
   WHERE k.hash IS NULL GROUP BY l.hash))
""").replace("WITH", "WITH RECURSIVE", 1) + "SELECT hash, hops FROM reached"

# Each address takes over the least label among those it is spent with, until none changes.
WALLET_PROFILES_SQL = with_ctes(*_SCORED_HISTORY, """
each_input AS (SELECT hash, rid, unnest(i.addresses) AS address
               FROM (SELECT hash, row_number() OVER () AS rid, unnest(inputs) AS i FROM history_tx)),
spent AS (SELECT hash, rid, address, min(address) OVER (PARTITION BY rid) AS least FROM each_input WHERE address IS NOT NULL),
pairs AS (SELECT least AS a, address AS b FROM spent UNION SELECT address, least FROM spent)
""", """
labels(address, wallet) USING KEY (address) AS (
  SELECT DISTINCT address, address FROM spent
  UNION
  (SELECT p.b, min(l.wallet)
   FROM labels l JOIN pairs p ON p.a = l.address JOIN recurring.labels k ON k.address = p.b
   WHERE l.wallet < k.wallet GROUP BY p.b))
""").replace("WITH", "WITH RECURSIVE", 1) + """
SELECT l.wallet, count(DISTINCT l.address) AS addresses, count(DISTINCT s.hash) AS transactions,
       count(DISTINCT s.hash) FILTER (WHERE s.hash IN (SELECT hash FROM scored WHERE anomaly_score > threshold)) AS anomalies
FROM labels l JOIN spent s ON s.address = l.address GROUP BY l.wallet
"""


def _anomalous(rows: DataFrame, spark: SparkSession, tables_dir: str, model_id: int) -> DataFrame:
    """The transactions of history that score above the model's threshold."""
    model = load_model(spark, tables_dir, model_id)
    complete = features.valid_features(features.history_features(rows))
    return scoring.alerts(scoring.score(complete, model, keep=("hash",)), model.threshold)


def anomaly_fund_flow(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL,
                      out_dir: str | None = None) -> DataFrame:
    """Every historical transaction that spends the outputs of an anomalous one, and over how many steps.

    Anomalous are those whose score under the model is above its threshold;
    they are in the result with 0 hops.
    """
    rows = history(spark, tables_dir)
    sources = _anomalous(rows, spark, tables_dir, model_id)
    return flow.spread(sources, stored(flow.spends(rows), "spends"), out_dir or run_dir(spark, "fund_flow"))


def wallet_profiles(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL) -> DataFrame:
    """The wallets behind history's inputs: their addresses, transactions and anomalous transactions."""
    rows = history(spark, tables_dir)
    return wallets.wallet_profiles(rows, _anomalous(rows, spark, tables_dir, model_id))
