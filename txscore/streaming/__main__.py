"""Run the live application: ``python -m txscore.streaming FEED MODEL OUT``.

The relay takes feed messages from FEED, a folder where they land as files with
``msg_seq``, ``received_at`` and ``line``. The scorer uses the model saved at
MODEL. OUT holds all outputs and checkpoints; starting again with the same OUT
goes on where the last run stopped. With ``--broker`` the messages go through a
topic of a Kafka broker instead of files. The process runs until it is
interrupted or a stream fails.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from txscore.operators.model import ScoringModel
from txscore.schemas import FEED_DDL
from txscore.sources.tables import stream_folder
from txscore.sources.topic import BrokerTopic
from txscore.streaming.app import LiveApplication, LiveFolders


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="txscore.streaming", description="Relay a transaction feed and score it, until stopped.")
    parser.add_argument("feed", help="folder where feed messages land")
    parser.add_argument("model", help="path of a saved scoring model")
    parser.add_argument("out", help="folder for topic, tables, rejects, log and checkpoints")
    parser.add_argument("--format", default="parquet", help="format of the landed files (default parquet)")
    parser.add_argument("--broker", help="servers of a Kafka broker, to send the messages through it")
    parser.add_argument("--topic", default="transactions", help="the broker's topic")
    parser.add_argument("--database", default="default", help="catalog database of the two tables")
    parser.add_argument("--refresh-seconds", type=float, default=60.0, help="how late the tables may be")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("txscore-live").getOrCreate()
    lines = stream_folder(spark, args.feed, FEED_DDL, fmt=args.format)
    topic = BrokerTopic(args.broker, args.topic) if args.broker else None
    app = LiveApplication(lines, ScoringModel.load(spark, args.model), LiveFolders(args.out), topic=topic, database=args.database)
    app.run(args.refresh_seconds)


if __name__ == "__main__":
    main()
