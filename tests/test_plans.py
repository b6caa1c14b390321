"""Physical plans: what runs where, and what is read."""

from tests.compare import as_dicts
from txscore.plans import history, live, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_scoring_is_one_stage_without_python(spark, data_root):
    df = scoring.anomaly_scores(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _optimized(df).count("from_json") == 1


def test_topic_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(live.valid_features(spark, f"{data_root}/sf0.01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary>" in scan


def test_history_scan_prunes_nested_columns(spark, data_root):
    plan = _plan(history.history_sample(spark, f"{data_root}/sf0.01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "addresses" not in scan and "spent_transaction_hash" not in scan and "block_hash" not in scan


def test_per_cluster_top_is_cut_before_the_shuffle(spark, data_root):
    plan = _plan(scoring.top_anomalies_per_cluster(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan


def test_reports_aggregate_partially(spark, data_root):
    for df in (scoring.threshold_sweep(spark, f"{data_root}/sf0.01"),
               scoring.cluster_profile(spark, f"{data_root}/sf0.01")):
        assert "partial_" in _plan(df)


def test_entry_style_query_runs(spark, data_root):
    assert len(as_dicts(scoring.anomaly_scores(spark, f"{data_root}/sf0.001"))) > 0


def test_history_sample_filters_at_the_scan(spark, data_root):
    plan = _plan(history.history_sample(spark, f"{data_root}/sf0.01"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "028f" in scan


def test_topic_duplicates_parse_once(spark, data_root):
    df = live.topic_duplicate_hashes(spark, f"{data_root}/sf0.01")
    assert _optimized(df).count("from_json") == 1
