"""The topic's archive after stops, late records and replays, on records made up for the test."""

import datetime as dt

import pytest

from txscore.session import run_dir
from txscore.sources.tables import stream_folder
from txscore.streaming.archive import read_archive, start_archive

RECORD = "partition INT, offset BIGINT, timestamp TIMESTAMP, timestamp_type INT, topic STRING, key BINARY, value BINARY"
MIDNIGHT = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def record(offset, time, value):
    return (0, offset, time, 0, "tx", None, value)


def run(spark, out, **trigger):
    records = stream_folder(spark, f"{out}/landed", RECORD, max_files_per_trigger=1)
    start_archive(records, f"{out}/archive", f"{out}/checkpoint", trigger=trigger or {"availableNow": True}).awaitTermination()


def test_archive_keeps_every_record_once_on_its_own_day(spark):
    out = run_dir(spark, "archive-test")
    second = dt.timedelta(seconds=1)
    batches = [
        [record(1, MIDNIGHT - second / 1_000_000, b"{}"), record(2, MIDNIGHT, b""), record(3, MIDNIGHT, None)],
        [record(4, MIDNIGHT + 86400 * second, b"\xff\x00 not text")],
        [record(5, MIDNIGHT - 5 * second, b"{}")],  # late: a later day is archived already
    ]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(f"{out}/landed")
        if n != 1:  # the second batch waits for the third
            run(spark, out)
    run(spark, out)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = {r.offset: (str(r.day), r.value and bytes(r.value)) for r in read_archive(spark, f"{out}/archive").collect()}
        assert read_archive(spark, f"{out}/archive").count() == 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {o: day for o, (day, _) in got.items()} == {1: "2024-03-01", 2: "2024-03-02", 3: "2024-03-02", 4: "2024-03-03", 5: "2024-03-01"}
    assert [got[o][1] for o in range(1, 6)] == [b"{}", b"", None, b"\xff\x00 not text", b"{}"]


def test_archive_refuses_another_checkpoint(spark):
    out = run_dir(spark, "archive-test")
    spark.createDataFrame([record(1, MIDNIGHT, b"{}")], RECORD).write.parquet(f"{out}/landed")
    run(spark, out)
    with pytest.raises(ValueError, match="another checkpoint"):
        start_archive(stream_folder(spark, f"{out}/landed", RECORD), f"{out}/archive", f"{out}/other", trigger={"availableNow": True})
