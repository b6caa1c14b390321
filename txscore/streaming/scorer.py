"""The streaming scorer: topic records in, scored and alert tables out.

Each micro-batch is parsed and scored once and appended to the log of scored
rows; records that cannot be scored go to a quarantine folder with their reason
and raw value. Every so many batches, and when the caller asks, both tables are
merged from the log and the catalog is pointed at them.
The offsets of each batch are in the query's checkpoint, and a batch that is
redone after a stop leaves the tables as one clean run would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscore.operators.batch_log import log_scored, log_written
from txscore.operators.features import record_status
from txscore.operators.keyed import read_keyed
from txscore.operators.model import ScoringModel
from txscore.operators.result_tables import ResultTables
from txscore.operators.scoring import score
from txscore.schemas import ALERTS_TABLE, SCORED_COLUMNS, SCORED_DDL, SCORED_TABLE


@dataclass(frozen=True)
class ScoringTargets:
    """Where the scorer writes, and the catalog names it publishes."""

    scored_path: str
    alerts_path: str
    quarantine_path: str | None = None
    batch_log_path: str | None = None
    scored_table: str | None = SCORED_TABLE
    alerts_table: str | None = ALERTS_TABLE
    database: str = "default"


def score_batch(batch: DataFrame, epoch: int, model: ScoringModel, results: ResultTables, targets: ScoringTargets, *,
                version_cols: Sequence[str], keys: Sequence[str],
                listener: Callable[[str, int], None] | None = None) -> None:
    """Score one batch of topic records; write its scored rows, its quarantine and its line in the log."""
    keep = list(dict.fromkeys([*keys, *version_cols]))
    # Raw text is kept for the records to quarantine only.
    status = record_status(batch, tuple(keep + ["value"])).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))).persist()
    try:
        scored = score(status.where(F.col("reason").isNull()), model, keep=[*keep, *SCORED_COLUMNS[:-2]])
        results.append(scored, F.struct(*version_cols), epoch)
        if listener:
            listener("scored", epoch)
        if targets.quarantine_path is not None:
            (
                status.where(F.col("reason").isNotNull())
                .select(*keys, "reason", "value", F.lit(int(epoch)).alias("batch_id"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(targets.quarantine_path)
            )
            if listener:
                listener("quarantine", epoch)
        if targets.batch_log_path is not None:
            log_scored(status, epoch, targets.batch_log_path)
    finally:
        status.unpersist()


def merge_tables(spark: SparkSession, targets: ScoringTargets, threshold: float) -> ResultTables:
    """Merge both tables from all that was scored so far and publish them. No scorer may be running on them."""
    results = ResultTables(spark, targets.scored_path, targets.alerts_path, threshold)
    show_batches(results, targets)
    return results


def show_batches(results: ResultTables, targets: ScoringTargets, through: int | None = None) -> None:
    """Merge what was scored, up to batch ``through`` if given, into the tables that the catalog shows."""
    results.merge(through)
    results.publish(targets.scored_table, targets.alerts_table, targets.database)
    if targets.batch_log_path is not None and through is not None:
        log_written(results.spark, targets.batch_log_path, through)


def start_scoring(records: DataFrame, model: ScoringModel, targets: ScoringTargets, checkpoint: str, *,
                  threshold: float | None = None,
                  version_cols: Sequence[str] = ("timestamp", "partition", "offset"),
                  keys: Sequence[str] = ("partition", "offset"),
                  merge_every: int | None = 100,
                  trigger: dict | None = None,
                  listener: Callable[[str, int], None] | None = None,
                  query_name: str | None = None) -> StreamingQuery:
    """Start scoring a stream of topic records; returns the running query.

    ``model`` is loaded once by the caller, before the stream starts. The
    tables are merged and published after every ``merge_every`` batches; after
    a run that ends, ``merge_tables`` adds the last ones. With ``merge_every``
    None merging is the caller's, who learns of complete batches by the
    listener's stage ``complete``. ``trigger`` is passed
    to ``DataStreamWriter.trigger`` (default: next batch as soon as the last
    one ends). ``listener(stage, epoch)`` is called after each write of a batch.
    """
    limit = model.threshold if threshold is None else threshold
    results = ResultTables(records.sparkSession, targets.scored_path, targets.alerts_path, limit)

    def run(batch: DataFrame, epoch: int) -> None:
        score_batch(batch, epoch, model, results, targets, version_cols=version_cols,
                    keys=keys, listener=listener)
        if listener:
            listener("complete", epoch)
        if merge_every is not None and (epoch + 1) % merge_every == 0:
            show_batches(results, targets, epoch)
            if listener:
                listener("merged", epoch)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


QUARANTINE_DDL = "partition INT, offset BIGINT, reason STRING, value BINARY"


def read_quarantine(spark, path: str, empty_schema: str = QUARANTINE_DDL) -> DataFrame:
    """Quarantined records (without the batch they came in); none if nothing was quarantined."""
    stored = read_keyed(spark, path)
    if stored is None:
        return spark.createDataFrame([], empty_schema)
    return stored.drop("batch_id")
