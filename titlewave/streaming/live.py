"""Run the notifier until it is stopped, on a feed from a broker or from files.

    python -m titlewave.streaming.live TABLES ROOT --bot FOLDER (--feed FOLDER | --servers HOSTS --topic NAME)

``TABLES`` holds the first state, ledger and subscriber list. ``ROOT`` keeps the
checkpoints and all results; starting again with the same ``ROOT`` goes on from there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession

from titlewave.sources.feed import read_feed_kafka, read_feed_stream
from titlewave.streaming import jobs, reconcile


def follow(spark: SparkSession, feed: DataFrame, bot: DataFrame, tables: str, root: str,
           interval: str = "20 seconds", quiet: dt.timedelta = dt.timedelta(minutes=15),
           stop: threading.Event | None = None) -> reconcile.SnapshotReconciler:
    """Follow both streams until ``stop`` is set or one of them fails.

    A snapshot is applied once the next one has begun and the feed has been
    quiet for ``quiet``, so stragglers sent while the next is published still count.
    """
    stop = stop or threading.Event()
    rec, keeper = jobs.live_notifier(spark, tables, root)
    presses = (bot.writeStream.foreachBatch(keeper).option("checkpointLocation", f"{keeper.root}/checkpoint")
               .trigger(processingTime=interval).start())
    snapshots = reconcile.start(spark, feed, rec, available_now=False, interval=interval)
    try:
        while not stop.wait(1):
            for query in (presses, snapshots):
                if query.exception() is not None:
                    raise query.exception()
            rec.apply_ready(quiet=quiet)
    finally:
        snapshots.stop()
        presses.stop()
    return rec


def main() -> None:
    parser = argparse.ArgumentParser(prog="titlewave.streaming.live", description=__doc__)
    parser.add_argument("tables")
    parser.add_argument("root")
    parser.add_argument("--bot", required=True, help="folder that receives the bot's updates as Parquet files")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed", help="folder that receives the feed as Parquet files")
    source.add_argument("--servers", help="broker addresses; needs the Kafka connector")
    parser.add_argument("--topic", default="titles")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("titlewave-live").getOrCreate()
    feed = read_feed_stream(spark, args.feed) if args.feed else read_feed_kafka(spark, args.servers, args.topic)
    follow(spark, feed, jobs.read_bot_stream(spark, args.bot, "*.parquet"), args.tables, args.root)


if __name__ == "__main__":
    main()
