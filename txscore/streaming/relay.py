"""The feed relay as a stream: landed feed lines in, topic records out.

Each micro-batch of lines is classified once. Forwarded payloads go to the
topic, which is a broker's or is kept as files; as files, ``offset`` is the
message's landing number, and every message lands once whatever stops the relay.
Rejects go to their own folder with their reason, where a batch that is redone
replaces its own earlier output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscore.operators.feed import FORWARD, REJECT, classify_feed
from txscore.session import exists
from txscore.sources.topic import FILE_TOPIC_DDL, BrokerTopic, FileTopic, topic_lines


def relay_batch(batch: DataFrame, epoch: int, topic: FileTopic | BrokerTopic, rejects_path: str,
                listener: Callable[[str, int], None] | None = None) -> None:
    """Classify one batch of feed lines; send its forwards and write its rejects."""
    classified = classify_feed(batch).persist()
    try:
        topic.send(topic_lines(
            classified.where(F.col("status") == FORWARD),
            F.lit(0), F.col("msg_seq"), F.col("received_at"), F.col("payload"),
        ), epoch)
        if listener:
            listener("topic", epoch)
        rejects = classified.where(F.col("status") == REJECT).select(
            "msg_seq", "reason", "line", F.lit(int(epoch)).alias("batch_id")
        )
        (
            rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(rejects_path)
        )
        if listener:
            listener("rejects", epoch)
    finally:
        classified.unpersist()


def start_relay(lines: DataFrame, topic: str | FileTopic | BrokerTopic, rejects_path: str, checkpoint: str, *,
                trigger: dict | None = None, query_name: str | None = None,
                listener: Callable[[str, int], None] | None = None) -> StreamingQuery:
    """Start relaying a stream of feed lines (msg_seq, received_at, line).

    ``topic`` is a topic or the folder of one kept as files. Such a folder
    belongs to one checkpoint: batch numbers begin anew with a new one, so this is refused.
    ``listener(stage, epoch)`` is called after each write of a batch.
    """
    to = FileTopic(topic) if isinstance(topic, str) else topic
    spark = lines.sparkSession
    if to.is_used(spark) and not exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{to} was written under another checkpoint than {checkpoint}")
    to.create(spark)

    def run(batch: DataFrame, epoch: int) -> None:
        relay_batch(batch, epoch, to, rejects_path, listener)

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_relayed(spark, topic_path: str) -> DataFrame:
    """(msg_seq, payload) of every message relayed to a file-backed topic."""
    return spark.read.schema(FILE_TOPIC_DDL).json(topic_path).select(
        F.col("offset").alias("msg_seq"), F.col("value").alias("payload")
    )


def read_relay_rejects(spark, rejects_path: str) -> DataFrame:
    """(msg_seq, reason, line) of every message the relay rejected."""
    return spark.read.schema("msg_seq BIGINT, reason STRING, line STRING").parquet(rejects_path).select("msg_seq", "reason", "line")
