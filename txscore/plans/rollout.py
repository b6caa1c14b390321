"""When to replace the live model, and how."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.operators import reports, scoring
from txscore.operators.result_tables import ResultTables
from txscore.plans.history import TRAINING_ROWS, extract_rows
from txscore.plans.inputs import DEFAULT_MODEL, all_models, load_model
from txscore.plans.live import scorable, valid_features
from txscore.plans.scoring import QUANTILES, anomaly_scores
from txscore.plans.training import fit_and_save
from txscore.schemas import ALERTS_TABLE, SCORED_TABLE
from txscore.session import run_dir, stored

# A quantile's rank is off by one in this many rows at most.
ACCURACY = 10_000


def score_drift(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, limit: int = TRAINING_ROWS) -> DataFrame:
    """Quantiles of live scores beside those of the training extract under one model: (p, live_score, training_score).

    Live scores that lie well above the training scores call for a new model.
    """
    model = load_model(spark, tables_dir, model_id)
    training = scoring.score(extract_rows(spark, tables_dir, limit).dropna(subset=list(model.feature_names)), model)
    live = anomaly_scores(spark, tables_dir, model_id).select("anomaly_score", F.lit(True).alias("live"))
    both = live.union(training.select("anomaly_score", F.lit(False).alias("live")))

    def quantiles(chosen):
        return F.percentile_approx(F.when(chosen, F.col("anomaly_score")), F.array(*map(F.lit, QUANTILES)), F.lit(ACCURACY))

    found = both.agg(quantiles(F.col("live")).alias("of_live"), quantiles(~F.col("live")).alias("of_training"))
    return found.select("*", F.posexplode(F.array(*map(F.lit, QUANTILES))).alias("i", "p")).select(
        "p", F.get("of_live", F.col("i")).alias("live_score"), F.get("of_training", F.col("i")).alias("training_score"))


def retrain_rollout(spark: SparkSession, tables_dir: str, model_id: int = DEFAULT_MODEL, limit: int = TRAINING_ROWS,
                    out_dir: str | None = None, database: str = "default") -> DataFrame:
    """Fit a new model on the newest history and put it in the current one's place.

    The new model, saved under ``out_dir`` for the scorer's next start, rescores
    live traffic into new tables. Only when both are complete is the catalog
    pointed at them, so each table always exists and never holds rows of two
    models; the alerts table follows the scored one. Returns both models' scored rows, alerts and
    greatest score on live traffic, as (model_id, scored, alerts, max_score). Without
    training rows nothing changes, and only the current model is reported.
    """
    out = out_dir or run_dir(spark, "retrain_rollout")
    current = load_model(spark, tables_dir, model_id)
    training = stored(extract_rows(spark, tables_dir, limit).dropna(subset=list(current.feature_names)), "retrain_rollout")
    fitted = fit_and_save(training, f"{out}/model")
    if fitted is None:
        return reports.model_alert_counts(valid_features(spark, tables_dir), [current])
    number = 1 + max(model.model_id for model in all_models(spark, tables_dir))
    new = replace(fitted, model_id=number, threshold=current.threshold)
    new.save(spark, f"{out}/model/scoring")
    results = ResultTables(spark, f"{out}/{SCORED_TABLE}", f"{out}/{ALERTS_TABLE}", new.threshold)
    results.append(scoring.score(scorable(spark, tables_dir, ("timestamp",)), new), F.struct("timestamp", "partition", "offset"))
    results.merge()
    results.publish(SCORED_TABLE, ALERTS_TABLE, database)
    return reports.model_alert_counts(valid_features(spark, tables_dir), [current, new])
