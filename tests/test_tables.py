"""Keyed upserts, catalog registration and SQL over the result tables."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tests.compare import as_dicts, assert_same_rows
from txscore.operators import keyed, result_tables
from txscore.operators.result_tables import ResultTables
from txscore.plans import tables
from txscore.schemas import SCORED_COLUMNS
from txscore.session import run_dir

SETS = ["sf0.01", "odd"]


def expected_table(folder, model_id=101, alerts_only=False):
    m = oracle.model(folder, model_id)
    best = {}
    for r in oracle.live_records(folder):
        if r["reason"] is not None:
            continue
        c, s = oracle.assign(m, r)
        row = dict(r, cluster=c, anomaly_score=s)
        k = (c, r["hash"])
        order = (r["timestamp"], r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, row)
    out = [row for _, row in best.values()]
    if alerts_only:
        out = [r for r in out if r["anomaly_score"] > m["threshold"]]
    return out


@pytest.mark.parametrize("name", SETS)
def test_keyed_write(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = as_dicts(tables.keyed_write(spark, folder))
    assert_same_rows(got, expected_table(folder), SCORED_COLUMNS, ["cluster", "hash"])


@pytest.mark.parametrize("name", SETS)
def test_alerts_keyed_write(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = as_dicts(tables.alerts_keyed_write(spark, folder))
    assert_same_rows(got, expected_table(folder, alerts_only=True), SCORED_COLUMNS, ["cluster", "hash"])


def _version():
    return F.struct("timestamp", "partition", "offset")


def test_batches_in_any_order_and_replays(spark, data_root):
    folder = f"{data_root}/odd"
    scored = tables.scored_records(spark, folder).persist()
    results = ResultTables(spark, run_dir(spark, "test_batches"))
    batches = [scored.where(F.col("offset") % 4 == i) for i in range(4)]
    order = [3, 0, 2, 1, 0, 3]
    random.Random(7).shuffle(order)
    for number, i in enumerate(order):
        results.append(batches[i], _version(), number)
        if number % 2:
            results.merge(through=number)
    results.append(scored.limit(0), _version(), 6)
    results.append(scored.withColumn("hash", F.lit(None).cast("string")), _version(), 7)
    results.merge(through=7)
    got = as_dicts(keyed.final_rows(spark, results.scored, SCORED_COLUMNS))
    assert_same_rows(got, expected_table(folder), SCORED_COLUMNS, ["cluster", "hash"])
    scored.unpersist()


def _rows(spark, data):
    """Scored rows made up for the test: (hash, cluster, score, seconds, offset)."""
    schema = ("hash STRING, size INT, vin_sz INT, vout_sz INT, input_value BIGINT, output_value BIGINT, fee BIGINT, "
              "cluster INT, anomaly_score DOUBLE, timestamp TIMESTAMP, partition INT, offset BIGINT")
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(h, 1, 1, 1, 1, 1, 0, c, s, t0 + dt.timedelta(seconds=t), 0, o) for h, c, s, t, o in data], schema
    )


def test_later_record_wins_and_alerts_follow_it(spark):
    out = run_dir(spark, "test_alerts")
    results = ResultTables(spark, f"{out}/s", f"{out}/a", threshold=50.0)
    numbers = iter(range(10))

    def write(batch):
        number = next(numbers)
        results.append(batch, _version(), number)
        results.merge(through=number)

    write(_rows(spark, [("a", 1, 60.0, 1, 1), ("b", 1, 70.0, 1, 2), ("c", 2, 80.0, 1, 3)]))
    write(_rows(spark, [("a", 1, 40.0, 2, 4), ("b", 1, 10.0, 0, 5), ("c", 2, 20.0, 5, 6), ("a", 1, 45.0, 3, 7)]))
    write(_rows(spark, [("a", 1, 40.0, 2, 4)]))
    # An alert that arrives after a newer low score, and one that is replayed.
    write(_rows(spark, [("d", 1, 10.0, 9, 9)]))
    write(_rows(spark, [("d", 1, 60.0, 1, 8), ("c", 2, 80.0, 1, 3)]))
    scored = {(r["cluster"], r["hash"]): r["anomaly_score"] for r in keyed.final_rows(spark, results.scored, SCORED_COLUMNS).collect()}
    alerts = {(r["cluster"], r["hash"]): r["anomaly_score"] for r in keyed.final_rows(spark, results.alerts, SCORED_COLUMNS).collect()}
    assert scored == {(1, "a"): 45.0, (1, "b"): 70.0, (2, "c"): 20.0, (1, "d"): 10.0}
    assert alerts == {k: v for k, v in scored.items() if v > 50.0}


def test_a_batch_touches_nothing_stored(spark):
    out = run_dir(spark, "test_append")
    results = ResultTables(spark, out)

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet")}

    results.append(_rows(spark, [("a", 1, 1.0, 1, 1), ("b", 1, 2.0, 1, 2)]), _version(), 0)
    results.merge(through=0)
    before = files()
    results.append(_rows(spark, [("a", 1, 1.0, 1, 1), ("b", 1, 3.0, 2, 3)]), _version(), 1)
    assert before.items() <= files().items()


def test_a_stopped_merge_loses_nothing(spark, monkeypatch):
    out = run_dir(spark, "test_stopped_merge")
    results = ResultTables(spark, f"{out}/s", f"{out}/a", threshold=50.0)
    results.append(_rows(spark, [("a", 1, 60.0, 1, 1)]), _version(), 0)
    results.merge(through=0)
    results.append(_rows(spark, [("b", 1, 70.0, 1, 2)]), _version(), 1)

    def stop(*_):
        raise RuntimeError("stopped between the two tables")

    with monkeypatch.context() as patched:
        patched.setattr(result_tables, "write_partitioned", stop)
        with pytest.raises(RuntimeError):
            results.merge(through=1)
    assert keyed.final_rows(spark, results.scored, ["hash"]).collect() == [("a",)]
    resumed = ResultTables(spark, f"{out}/s", f"{out}/a", threshold=50.0)
    for tables_ in (results, resumed):
        tables_.merge(through=1)
        for folder in (tables_.scored, tables_.alerts):
            assert sorted(r[0] for r in keyed.final_rows(spark, folder, ["hash"]).collect()) == ["a", "b"]


def test_register_and_discover_partitions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r["table_name"], r["cluster"]): r["rows"] for r in tables.register_tables(spark, folder).collect()}
    exp = {}
    for name, rows in (("block_tx_stream", expected_table(folder)), ("tx_anomalies", expected_table(folder, alerts_only=True))):
        for r in rows:
            exp[(name, r["cluster"])] = exp.get((name, r["cluster"]), 0) + 1
    assert got == exp
    listed = {(r["database"], r["table_name"], r["partition_column"]) for r in tables.catalog_tables(spark, folder).collect()}
    assert listed == {("default", "block_tx_stream", "cluster"), ("default", "tx_anomalies", "cluster")}


def test_partition_written_after_registration_appears(spark):
    from txscore.operators.catalog import discover_partitions, register_table
    path = f"{run_dir(spark, 'test_register')}/t"
    _rows(spark, [("a", 1, 1.0, 1, 1)]).write.partitionBy("cluster").parquet(path)
    register_table(spark, "late_partitions", path)
    _rows(spark, [("b", 3, 1.0, 1, 2)]).write.mode("append").partitionBy("cluster").parquet(path)
    discover_partitions(spark, "late_partitions")
    assert sorted(r[0] for r in spark.sql("SELECT DISTINCT cluster FROM late_partitions").collect()) == [1, 3]


def test_table_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored, alerts = expected_table(folder), expected_table(folder, alerts_only=True)
    got = {r["cluster"]: r for r in tables.table_sql(spark, folder).collect()}
    assert set(got) == {r["cluster"] for r in scored}
    for c, g in got.items():
        s = [r["anomaly_score"] for r in scored if r["cluster"] == c]
        assert g["rows"] == len(s) and g["alerts"] == sum(1 for r in alerts if r["cluster"] == c)
        assert g["min_score"] == min(s) and g["max_score"] == max(s)
        assert abs(g["avg_score"] - sum(s) / len(s)) < 1e-9 * max(1.0, abs(g["avg_score"]))


def test_cluster_partition_read_prunes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    df = tables.cluster_partition_read(spark, folder, 4)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cluster" in plan and "(cluster#" in plan and "= 4)" in plan
    assert_same_rows(as_dicts(df), [r for r in expected_table(folder) if r["cluster"] == 4], SCORED_COLUMNS, ["hash"])


def test_live_top_anomalies(spark, data_root):
    folder = f"{data_root}/sf0.01"
    top = sorted(expected_table(folder), key=lambda r: (-r["anomaly_score"], r["hash"], r["cluster"]))[:20]
    got = sorted(as_dicts(tables.live_top_anomalies(spark, folder)), key=lambda r: r["place"])
    assert [g["place"] for g in got] == list(range(1, len(top) + 1))
    assert [(g["hash"], g["cluster"]) for g in got] == [(t["hash"], t["cluster"]) for t in top]


@pytest.mark.parametrize("name", SETS)
def test_history_backfill(spark, data_root, name):
    folder = f"{data_root}/{name}"
    m = oracle.model(folder, 101)
    best = {}
    for h in oracle.history_records(folder):
        if h["hash"] is None or any(h[f] is None for f in oracle.FEATURES):
            continue
        c, s = oracle.assign(m, h)
        key = (c, h["hash"])
        order = ((0,) if h["block_timestamp"] is None else (1, h["block_timestamp"]),
                 h["fee"], h["input_value"], h["output_value"], h["size"], h["vin_sz"], h["vout_sz"])
        if key not in best or order > best[key][0]:
            best[key] = (order, dict(h, cluster=c, anomaly_score=s))
    expected = [v for _, v in best.values()]
    got = as_dicts(tables.history_backfill(spark, folder))
    assert_same_rows(got, expected, SCORED_COLUMNS, ["cluster", "hash"])


def test_rescore_new_model_leaves_old_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = run_dir(spark, "test_old")
    old = tables.write_result_tables(spark, folder, out).scored
    before = sorted(map(tuple, keyed.final_rows(spark, old, SCORED_COLUMNS).collect()))
    got = as_dicts(tables.rescore_new_model(spark, folder, out_dir=out))
    assert {g["model_id"] for g in got} == {102}
    assert_same_rows(got, expected_table(folder, 102), SCORED_COLUMNS, ["cluster", "hash"])
    assert sorted(map(tuple, keyed.final_rows(spark, old, SCORED_COLUMNS).collect())) == before


def test_register_never_replaces_a_managed_table(spark):
    from txscore.operators.catalog import register_table

    spark.sql("CREATE TABLE IF NOT EXISTS managed_scores (hash STRING, cluster INT) USING parquet")
    path = f"{run_dir(spark, 'test_managed')}/t"
    _rows(spark, [("a", 1, 1.0, 1, 1)]).write.partitionBy("cluster").parquet(path)
    with pytest.raises(ValueError):
        register_table(spark, "managed_scores", path)
    assert spark.catalog.getTable("default.managed_scores").tableType == "MANAGED"


def test_published_tables_show_declared_columns(spark, data_root):
    tables.register_tables(spark, f"{data_root}/sf0.001")
    for name in ("block_tx_stream", "tx_anomalies"):
        columns = spark.table(name).columns
        assert "_version" not in columns and sorted(columns) == sorted(SCORED_COLUMNS)
        assert columns[-1] == "cluster"
