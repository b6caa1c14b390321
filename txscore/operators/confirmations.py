"""Live transactions followed into confirmed history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confirmations(hashes: DataFrame, seen: DataFrame, history: DataFrame) -> DataFrame:
    """When each of ``hashes`` was first seen, and the first block of history that holds it.

    ``seen`` has ``(hash, timestamp)`` of live records, ``history`` the confirmed
    transactions; repeated rows in any of them change nothing. ``wait_seconds``
    is negative if the block's clock was behind. A hash that history lacks stays,
    with NULL for its block.
    """
    wanted = hashes.where("hash IS NOT NULL").select("hash").distinct()
    first_seen = seen.join(wanted, "hash", "left_semi").groupBy("hash").agg(F.min("timestamp").alias("first_seen"))
    # Within the lowest block, rows without a time come last.
    block = F.struct("block_number", F.col("block_timestamp").isNull().alias("no_time"), "block_timestamp")
    confirmed = (
        history.where("block_number IS NOT NULL").select("hash", block.alias("block"))
        .join(wanted, "hash", "left_semi").groupBy("hash").agg(F.min("block").alias("block"))
    )
    waited = (F.unix_micros("block.block_timestamp") - F.unix_micros("first_seen")) / F.lit(1e6)
    return wanted.join(first_seen, "hash", "left").join(confirmed, "hash", "left").select(
        "hash", "first_seen", "block.block_number", "block.block_timestamp", waited.alias("wait_seconds")
    )
