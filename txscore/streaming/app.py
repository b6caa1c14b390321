"""The live application: the feed relay and the scorer running side by side.

The relay turns landed feed lines into records of a topic, which is a broker's or
is kept as files; the scorer reads that topic as a stream. While both run, the
tables are merged at least every so many seconds, so that an alert is visible
in time even if no more records arrive. When either stream fails or the process
is told to stop, both stop, and a later start with the same folders goes on
where they were.
"""

from __future__ import annotations

import signal
import time
from dataclasses import dataclass
from types import FrameType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscore.operators.batch_log import read_batch_log
from txscore.operators.keyed import read_keyed
from txscore.operators.model import ScoringModel
from txscore.operators.result_tables import ResultTables
from txscore.schemas import ALERTS_TABLE, SCORED_TABLE
from txscore.sources.topic import BrokerTopic, FileTopic
from txscore.streaming.relay import start_relay
from txscore.streaming.scorer import ScoringTargets, show_batches, start_scoring

OUTPUT_ROWS_DDL = "output STRING, rows BIGINT"


def start_live_application(lines: DataFrame, model: ScoringModel, topic_path: str | FileTopic | BrokerTopic, rejects_path: str,
                           targets: ScoringTargets, checkpoint_root: str, *,
                           trigger: dict | None = None, merge_every: int | None = 100,
                           listener=None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the relay over ``lines`` and the scorer over the topic it writes.

    Records of one key are ordered by their place in the topic; as files, that
    is their landing number. ``listener`` is told of both streams' writes. Returns (relay, scorer).
    """
    topic = FileTopic(topic_path) if isinstance(topic_path, str) else topic_path
    version = ("offset",) if isinstance(topic, FileTopic) else ("timestamp", "partition", "offset")
    relay = start_relay(lines, topic, rejects_path, f"{checkpoint_root}/relay", trigger=trigger, listener=listener)
    scorer = start_scoring(topic.read(lines.sparkSession), model, targets, f"{checkpoint_root}/scorer", trigger=trigger,
                           version_cols=version, merge_every=merge_every, listener=listener)
    return relay, scorer


def run_until_stopped(spark: SparkSession) -> None:
    """Block until any running stream of the session stops or fails."""
    spark.streams.awaitAnyTermination()


@dataclass(frozen=True)
class LiveFolders:
    """Everything that the application keeps, under one folder."""

    root: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def relay_rejects(self) -> str:
        return f"{self.root}/relay_rejects"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"

    def targets(self, database: str = "default") -> ScoringTargets:
        return ScoringTargets(f"{self.root}/{SCORED_TABLE}", f"{self.root}/{ALERTS_TABLE}", f"{self.root}/scoring_rejects",
                              f"{self.root}/batch_log", database=database)


class LiveApplication:
    """Both streams and the tables that they feed."""

    def __init__(self, lines: DataFrame, model: ScoringModel, folders: LiveFolders, *, topic: FileTopic | BrokerTopic | None = None,
                 database: str = "default", trigger: dict | None = None, listener=None) -> None:
        self.targets = folders.targets(database)
        self.results = ResultTables(lines.sparkSession, self.targets.scored_path, self.targets.alerts_path, model.threshold)
        # A batch is logged last of all, so the log's greatest number is that of a complete one.
        log = read_batch_log(lines.sparkSession, self.targets.batch_log_path)
        self.listener, self.complete = listener, log.agg(F.max("batch_id")).first()[0]
        self.relay, self.scorer = start_live_application(
            lines, model, topic or FileTopic(folders.topic), folders.relay_rejects, self.targets, folders.checkpoints,
            trigger=trigger, merge_every=None, listener=self._heard)

    def _heard(self, stage: str, epoch: int) -> None:
        if self.listener:
            self.listener(stage, epoch)
        if stage == "complete":
            self.complete = epoch

    def refresh_tables(self) -> None:
        """Bring the tables up to the last complete batch, if they are not."""
        if self.complete != self.results.through or self.results.scored is None:
            show_batches(self.results, self.targets, self.complete)

    def finish(self) -> None:
        """Wait until all input that has landed is in the tables, then stop."""
        try:
            self.relay.processAllAvailable()
            self.scorer.processAllAvailable()
        finally:
            self.stop()
        self.refresh_tables()

    def stop(self) -> None:
        self.relay.stop()
        self.scorer.stop()

    def run(self, refresh_seconds: float = 60.0) -> None:
        """Keep both streams running until one ends or the process is asked to stop.

        An alert is in its table at most ``refresh_seconds`` and one merge after
        its batch. If a stream has failed, the other is stopped too and the failure is raised.
        """
        asked: list[int] = []

        def ask(number: int, frame: FrameType | None) -> None:
            asked.append(number)

        before = {s: signal.signal(s, ask) for s in (signal.SIGINT, signal.SIGTERM)}
        try:
            refreshed = time.monotonic()
            while not asked and self.relay.isActive and self.scorer.isActive:
                time.sleep(min(1.0, refresh_seconds))
                if time.monotonic() - refreshed >= refresh_seconds:
                    self.refresh_tables()
                    refreshed = time.monotonic()
        finally:
            for number, handler in before.items():
                signal.signal(number, handler)
            self.stop()
        self.refresh_tables()
        for stream in (self.relay, self.scorer):
            if stream.exception() is not None:
                raise stream.exception()


def output_rows(spark: SparkSession, folders: LiveFolders, results: ResultTables) -> DataFrame:
    """``(output, rows)``: how much the application has left in each of its outputs, 0 for an empty one."""
    places = {
        "topic": spark.read.schema("value STRING").json(folders.topic), "relay_rejects": read_keyed(spark, folders.relay_rejects),
        "scoring_rejects": read_keyed(spark, folders.targets().quarantine_path),
        SCORED_TABLE: results.scored and read_keyed(spark, results.scored), ALERTS_TABLE: results.alerts and read_keyed(spark, results.alerts),
    }
    counts = spark.createDataFrame([], OUTPUT_ROWS_DDL)
    for name, rows in places.items():
        counted = spark.createDataFrame([(name, 0)], OUTPUT_ROWS_DDL) if rows is None else rows.agg(F.lit(name), F.count("*"))
        counts = counts.union(counted)
    return counts
