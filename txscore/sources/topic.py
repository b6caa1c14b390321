"""The transaction topic: records of unkeyed UTF-8 JSON values.

On a cluster the topic is a Kafka topic read with Spark's Kafka source. Offline
the topic is a folder of JSON-lines files holding the same record layout, one
line per message; it is what the feed relay writes and what the scorer reads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txscore.session import exists, make_folder, move_folder
from txscore.sources.tables import stream_folder

# Layout of one record in a file-backed topic: one JSON object per line.
FILE_TOPIC_DDL = "partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING"


def read_kafka(spark: SparkSession, servers: str, topic: str, *, streaming: bool = True,
               min_partitions: int | None = None, max_offsets_per_trigger: int | None = None,
               options: dict | None = None) -> DataFrame:
    """Records of a Kafka topic (key, value, topic, partition, offset, timestamp, ...).

    Default offsets and no rate cap, as a long-running scorer wants. Set
    ``min_partitions`` above the topic's partition count so that a hot topic
    partition is read by several tasks, and ``max_offsets_per_trigger`` to
    bound a micro-batch after a backlog. Needs the Spark Kafka connector on
    the class path.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if min_partitions is not None:
        reader = reader.option("minPartitions", int(min_partitions))
    if streaming and max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_file_topic(spark: SparkSession, folder: str, *, streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a file-backed topic, with ``value`` as UTF-8 bytes."""
    # Writers may split the folder into batch_id=N sub-folders; declaring
    # the column keeps the stream's schema fixed whether or not they exist yet.
    schema = f"{FILE_TOPIC_DDL}, batch_id BIGINT"
    if streaming:
        raw = stream_folder(spark, folder, schema, fmt="json", max_files_per_trigger=max_files_per_trigger)
    else:
        raw = spark.read.schema(schema).json(folder)
    return raw.select(
        "partition", "offset", "timestamp",
        F.when(F.col("value").isNotNull(), F.encode(F.col("value"), "UTF-8")).alias("value"),
    )


def topic_lines(records: DataFrame, partition: Column, offset: Column, timestamp: Column, payload: Column) -> DataFrame:
    """Shape rows as file-topic records (one JSON line each when written)."""
    return records.select(
        partition.cast("int").alias("partition"),
        offset.cast("bigint").alias("offset"),
        timestamp.cast("timestamp").alias("timestamp"),
        payload.cast("string").alias("value"),
    )


def broker_records(payloads: DataFrame, *keep: str) -> DataFrame:
    """Topic records as a broker takes them: a NULL ``key``, and each JSON text's UTF-8 bytes as ``value``; ``keep`` columns first."""
    return payloads.select(*keep, F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as files in ``folder``, one sub-folder per batch.

    A batch appears whole and once: it is written aside and then moved, and a
    batch that is there already is left as it is, since readers may have taken it.
    """

    folder: str

    def create(self, spark: SparkSession) -> None:
        make_folder(spark, self.folder)

    def is_used(self, spark: SparkSession) -> bool:
        return exists(spark, f"{self.folder}/batch_id=0")

    def send(self, records: DataFrame, batch_id: int) -> None:
        """Add ``records``, in the layout of ``FILE_TOPIC_DDL``."""
        spark, final = records.sparkSession, f"{self.folder}/batch_id={int(batch_id)}"
        if exists(spark, final):
            return
        aside = f"{self.folder}/_aside-{uuid.uuid4().hex[:12]}"
        records.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(aside)
        move_folder(spark, aside, final)

    def read(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream of records."""
        return read_file_topic(spark, self.folder, streaming=True)


@dataclass(frozen=True)
class BrokerTopic:
    """A topic of a Kafka broker. A batch that is redone after a stop is sent again, as brokers do not know batches."""

    servers: str
    topic: str

    def create(self, spark: SparkSession) -> None:
        """Topics are the broker's own to create."""

    def is_used(self, spark: SparkSession) -> bool:
        """A broker's topic may have any number of writers."""
        return False

    def send(self, records: DataFrame, batch_id: int) -> None:
        out = broker_records(records).write.format("kafka")
        out.option("kafka.bootstrap.servers", self.servers).option("topic", self.topic).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream of records, from its beginning when the reader has no checkpoint yet."""
        return read_kafka(spark, self.servers, self.topic, options={"startingOffsets": "earliest"})
