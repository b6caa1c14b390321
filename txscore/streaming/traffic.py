"""Hourly counts of a stream of topic records, kept current as records arrive.

The stream's state is one row of counts per hour, so a record counts in the hour
of its own time however late it arrives. Every batch writes the hours that it
changed, with their counts so far; a batch that is redone replaces its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txscore.operators.features import record_status
from txscore.operators.keyed import read_keyed
from txscore.operators.model import ScoringModel
from txscore.operators.scoring import score

COUNTS = ("records", "rejected", "scored", "alerts")
TRAFFIC_DDL = "hour TIMESTAMP, " + ", ".join(f"{c} BIGINT" for c in COUNTS)


def traffic(records: DataFrame, model: ScoringModel) -> DataFrame:
    """``hour`` (its start, UTC) and its ``records``, ``rejected``, ``scored`` and ``alerts``, of a table or a stream."""
    status = record_status(records, ("timestamp",))
    rejected = F.col("reason").isNotNull()
    alert = ~rejected & (F.col("anomaly_score") > F.lit(float(model.threshold)))
    return score(status, model, keep=("timestamp", "reason")).groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count("*").alias("records"), F.count_if(rejected).alias("rejected"), F.count_if(~rejected).alias("scored"),
        F.count_if(alert).alias("alerts"),
    ).select(F.col("w.start").alias("hour"), *COUNTS)


def start_traffic(records: DataFrame, model: ScoringModel, folder: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Start counting a stream of topic records; ``folder`` receives the counts."""

    def run(changed: DataFrame, epoch: int) -> None:
        # Not coalesced, as one task would then hold the memory of all partitions of the counts.
        changed.withColumn("batch_id", F.lit(int(epoch)).cast("bigint")).repartition(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)

    writer = traffic(records, model).writeStream.outputMode("update").foreachBatch(run).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's counts after the last batch."""
    stored = read_keyed(spark, folder)
    if stored is None:
        return spark.createDataFrame([], TRAFFIC_DDL)
    return stored.groupBy("hour").agg(F.max_by(F.struct(*COUNTS), "batch_id").alias("c")).select("hour", "c.*")
