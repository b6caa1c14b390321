"""Where money goes: which transactions spend the outputs of others, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACHED_DDL = "hash STRING, hops INT"


def spends(history: DataFrame) -> DataFrame:
    """``(spent, hash)``: every transaction whose outputs transaction ``hash`` spends. NULL spends nothing."""
    links = history.select("hash", F.explode("inputs.spent_transaction_hash").alias("spent"))
    return links.where("spent <> hash").select("spent", "hash")


def spread(sources: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``hash`` and ``hops`` of the sources and of all that spends them, directly or through others.

    ``hops`` is the least number of spends from any source, 0 for sources.
    ``links`` has ``(spent, hash)``, in any number of copies and with any cycles; it is read once for each hop.

    A breadth-first search: each round follows only what the round before found,
    and writes what is new to ``folder`` (a new one), as ``hops=N``. A few new
    transactions are sent to the links; only when they are many are the links
    shuffled to them, and a transaction with very many spenders is split then.
    """
    spark = sources.sparkSession
    sources.where("hash IS NOT NULL").select("hash").distinct().write.parquet(f"{folder}/hops=0")
    hops = 0
    while not (newest := spark.read.schema("hash STRING").parquet(f"{folder}/hops={hops}")).isEmpty():
        reached = spark.read.schema(REACHED_DDL).parquet(folder)
        spenders = links.join(newest.select(F.col("hash").alias("spent")), "spent", "left_semi").select("hash").distinct()
        hops += 1
        spenders.join(reached, "hash", "left_anti").write.parquet(f"{folder}/hops={hops}")
    return spark.read.schema(REACHED_DDL).parquet(folder)
