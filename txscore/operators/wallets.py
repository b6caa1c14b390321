"""Wallets: addresses that are spent together, and so belong to one owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.operators.components import components
from txscore.session import stored


def wallet_profiles(history: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per wallet: ``addresses`` in it, ``transactions`` that it sent, and ``anomalies`` among them.

    All input addresses of a transaction share a wallet, as do those that a
    chain of transactions links. ``wallet`` is its least address. ``anomalies``
    has the ``hash`` of each anomalous transaction, in any number of copies.
    Repeated rows of history change nothing; outputs don't count.
    """
    each = F.flatten(F.transform("inputs.addresses", lambda a: F.coalesce(a, F.array().cast("array<string>"))))
    spent = history.select("hash", F.array_compact(each).alias("addresses")).where(F.size("addresses") > 0)
    # A transaction's least address stands for all of them: as many links as addresses, not as pairs of them.
    spent = stored(spent.select("hash", F.array_min("addresses").alias("least"), F.array_distinct("addresses").alias("addresses")), "wallets")
    links = stored(spent.select(F.col("least").alias("a"), F.explode("addresses").alias("b")).distinct(), "wallets")
    members = components(links).select(F.col("node").alias("address"), F.col("component").alias("wallet"))
    wallets = stored(
        links.select(F.col("b").alias("address")).distinct().join(members, "address", "left")
        .select("address", F.coalesce("wallet", "address").alias("wallet")), "wallets")
    sizes = wallets.groupBy("wallet").agg(F.count("*").alias("addresses"))
    marked = anomalies.select("hash", F.lit(1).alias("anomalous")).distinct()
    sent = (
        spent.select("hash", F.col("least").alias("address")).distinct().join(wallets, "address")
        .select("wallet", "hash").distinct().join(marked, "hash", "left")
        .groupBy("wallet").agg(F.count("hash").alias("transactions"), F.count("anomalous").alias("anomalies"))
    )
    return sizes.join(sent, "wallet").select("wallet", "addresses", "transactions", "anomalies")
