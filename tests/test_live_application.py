"""The live application: exact hand-over between its streams, tables that never vanish, and its log."""

import os
import random
import signal
import threading
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import as_dicts, assert_same_rows
from txscore.operators.batch_log import read_batch_log, records_in_batches
from txscore.operators.catalog import register_table
from txscore.plans import batches, streams
from txscore.plans.inputs import load_model
from txscore.schemas import SCORED_COLUMNS
from txscore.session import run_dir
from txscore.sources.tables import read_table, stream_folder
from txscore.sources.topic import FileTopic
from txscore.streaming.app import LiveApplication, LiveFolders, output_rows
from txscore.streaming.relay import start_relay
from txscore.streaming.traffic import read_traffic, start_traffic

RUN_ALL = {"availableNow": True}


class Stop(RuntimeError):
    pass


def landed(spark, folder, table, out, pieces=3):
    """The table as several files, in random order, read as a stream that takes one at a time."""
    df = read_table(spark, folder, table)
    for i in random.Random(3).sample(range(pieces), pieces):
        df.where(F.abs(F.hash(*df.columns[:2])) % pieces == i).coalesce(1).write.mode("append").parquet(f"{out}/landing")
    return stream_folder(spark, f"{out}/landing", df.schema, max_files_per_trigger=1)


@pytest.fixture(scope="module")
def whole_run(spark, data_root):
    return {r.output: r.rows for r in streams.live_application(spark, f"{data_root}/odd").collect()}


@pytest.mark.parametrize("stages", [("topic", "scored"), ("rejects", "quarantine"), ("complete",)])
def test_stops_change_no_count(spark, data_root, whole_run, stages):
    """Each run is stopped after one write of either stream; the last one ends by itself."""
    folder, out = f"{data_root}/odd", run_dir(spark, "test_live")
    lines = landed(spark, folder, "feed_messages", out).select("msg_seq", "received_at", "line")
    model, folders = load_model(spark, folder), LiveFolders(out)
    for stage in stages:
        def stop(s, epoch, wanted=stage):
            if s == wanted and epoch == 1:
                raise Stop(s)

        with pytest.raises(Exception):
            LiveApplication(lines, model, folders, listener=stop).finish()
    app = LiveApplication(lines, model, folders)
    app.finish()
    assert {r.output: r.rows for r in output_rows(spark, folders, app.results).collect()} == whole_run
    assert whole_run["topic"] - whole_run["scoring_rejects"] >= whole_run["block_tx_stream"] >= whole_run["tx_anomalies"] > 0
    assert spark.table("block_tx_stream").count() == whole_run["block_tx_stream"]
    # The log holds every record of the topic, and tells when each batch was written.
    log = read_batch_log(spark, f"{out}/batch_log")
    records = spark.read.schema("partition INT, offset BIGINT").json(folders.topic)
    assert records_in_batches(records, log.where("written_at IS NOT NULL")).select("offset").distinct().count() == whole_run["topic"]


def test_runs_until_told_to_stop(spark, data_root):
    """Alerts become visible while both streams run and nothing more arrives; then the process is asked to end."""
    folder, out = f"{data_root}/odd", run_dir(spark, "test_run")
    lines = landed(spark, folder, "feed_messages", out, 1).select("msg_seq", "received_at", "line")
    app = LiveApplication(lines, load_model(spark, folder), LiveFolders(out), database="live_run")
    seen = []

    def wait_for_alerts():
        for _ in range(120):
            time.sleep(0.5)
            if app.results.through is not None and spark.catalog.tableExists("live_run.tx_anomalies"):
                seen.append(spark.table("live_run.tx_anomalies").count())
                if seen[-1]:
                    break
        os.kill(os.getpid(), signal.SIGTERM)

    watcher = threading.Thread(target=wait_for_alerts)
    watcher.start()
    app.run(refresh_seconds=1.0)
    watcher.join()
    assert seen[-1] > 0 and not app.relay.isActive and not app.scorer.isActive


def test_a_failed_stream_stops_the_other(spark, data_root):
    folder, out = f"{data_root}/sf0.001", run_dir(spark, "test_fail")

    def fail(stage, epoch):
        if stage == "scored":
            raise Stop(stage)

    lines = landed(spark, folder, "feed_messages", out, 1).select("msg_seq", "received_at", "line")
    app = LiveApplication(lines, load_model(spark, folder), LiveFolders(out), listener=fail)
    with pytest.raises(Exception):
        app.run(refresh_seconds=1.0)
    assert not app.relay.isActive


def test_a_topic_belongs_to_one_checkpoint(spark, data_root):
    out = run_dir(spark, "test_topic")
    lines = landed(spark, f"{data_root}/sf0.001", "feed_messages", out, 1).select("msg_seq", "received_at", "line")
    start_relay(lines, FileTopic(f"{out}/topic"), f"{out}/rejects", f"{out}/first", trigger=RUN_ALL).awaitTermination()
    with pytest.raises(ValueError):
        start_relay(lines, FileTopic(f"{out}/topic"), f"{out}/rejects", f"{out}/second", trigger=RUN_ALL)


def test_tables_never_vanish(spark):
    """A reader queries the table all the time while it is pointed from one folder to the other."""
    out = run_dir(spark, "test_switch")
    for rows in (3, 7):
        spark.range(rows).select(F.col("id").alias("hash"), (F.col("id") % 2).cast("int").alias("cluster")).write.partitionBy("cluster").parquet(f"{out}/{rows}")
    ddl, counts, done = "hash BIGINT, cluster INT", [], threading.Event()
    register_table(spark, "switched", f"{out}/3", columns_ddl=ddl)

    def read():
        while not done.is_set():
            try:
                counts.append(spark.sql("SELECT count(*) FROM switched").first()[0])
            except Exception as error:
                counts.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(12):
        register_table(spark, "switched", f"{out}/{(7, 3)[i % 2]}", columns_ddl=ddl)
    done.set()
    reader.join()
    assert set(counts) <= {3, 7} and len(counts) > 3


def test_hourly_traffic_in_any_order(spark, data_root):
    folder, out = f"{data_root}/odd", run_dir(spark, "test_traffic")
    records, model = landed(spark, folder, "topic_records", out, 4), load_model(spark, folder)
    start_traffic(records, model, f"{out}/hours", f"{out}/checkpoint", trigger=RUN_ALL).awaitTermination()
    # More records of hours that were counted before arrive after a restart.
    read_table(spark, folder, "topic_records").where("offset < 40").write.mode("append").parquet(f"{out}/landing")
    start_traffic(records, model, f"{out}/hours", f"{out}/checkpoint", trigger=RUN_ALL).awaitTermination()
    doubled = run_dir(spark, "test_traffic_whole")
    rows = read_table(spark, folder, "topic_records")
    rows.union(rows.where("offset < 40")).write.parquet(f"{doubled}/topic_records.parquet")
    for table in ("scoring_models", "model_centers"):
        read_table(spark, folder, table).write.parquet(f"{doubled}/{table}.parquet")
    want = as_dicts(streams.hourly_traffic(spark, doubled))
    assert len(want) > 1 and all(r["records"] == r["rejected"] + r["scored"] for r in want)
    assert_same_rows(as_dicts(read_traffic(spark, f"{out}/hours")), want, list(want[0]), ["hour"])


def test_hourly_counts_are_not_held_by_one_task(spark, data_root):
    folder, out = f"{data_root}/odd", run_dir(spark, "test_traffic_tasks")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        records = landed(spark, folder, "topic_records", out, 1)
        query = start_traffic(records, load_model(spark, folder), f"{out}/hours", f"{out}/checkpoint", trigger=RUN_ALL)
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 7 in {stage.numTasks for stage in stages if stage}


def test_changes_lead_from_one_state_to_the_next(spark, data_root):
    """Upserting the changes into the table at the first moment gives the table at the second."""
    folder = f"{data_root}/odd"
    start = batches.SINCE.replace(year=2000)

    def table_at(moment):
        rows = batches.table_changes(spark, folder, start, moment).collect()
        assert all(r.change == "insert" for r in rows)
        return {(r.cluster, r.hash): tuple(r[c] for c in SCORED_COLUMNS) for r in rows}

    state = table_at(batches.SINCE)
    found = batches.table_changes(spark, folder).collect()
    assert {r.change for r in found} == {"insert", "update"} or {r.change for r in found} == {"insert"}
    assert all((r.change == "update") == ((r.cluster, r.hash) in state) for r in found)
    state |= {(r.cluster, r.hash): tuple(r[c] for c in SCORED_COLUMNS) for r in found}
    assert state == table_at(batches.UNTIL)


def test_ranges_hold_their_records(spark):
    """Long, short, empty, repeated and overlapping ranges, made up for the test."""
    rng = random.Random(1)
    ranges = [(i, rng.randrange(2), a := rng.randrange(300), a + rng.choice([0, 1, 3, 40, 250])) for i in range(40)]
    ranges += ranges[:5]
    records = [(p, o) for p in range(3) for o in range(0, 400, 3)]
    found = records_in_batches(spark.createDataFrame(records, "partition INT, offset BIGINT"),
                               spark.createDataFrame(ranges, "batch_id BIGINT, partition INT, from_offset BIGINT, until_offset BIGINT"))
    want = sorted((p, o, i) for p, o in records for i, q, a, b in ranges if p == q and a <= o < b)
    assert sorted((r.partition, r.offset, r.batch.batch_id) for r in found.collect()) == want
