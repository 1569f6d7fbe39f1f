"""Feed jobs: decoding, parsing, quarantine, per-snapshot tables and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from titlewave.operators import feed as feed_ops
from titlewave.plans import common
from titlewave.schema import KEY
from titlewave.session import materialize
from titlewave.sources import feed as feed_src


def feed_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed row as message text with its position and snapshot stamp."""
    return feed_src.decode(common.raw_feed(spark, tables))


def feed_parse(spark: SparkSession, tables: str) -> DataFrame:
    """One title record per distinct message that yields one."""
    return common.records(spark, tables)


def feed_rejects(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Messages that yield no record, with a reason; the raw messages go to quarantine."""
    folder = common.out_folder(spark, "feed_rejects", out)
    rej = feed_src.rejects(common.messages(spark, tables))
    rej.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine").select("partition", "offset", "snapshot_id", "reason")


def feed_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed records with dates typed from either spelling."""
    return common.typed_records(spark, tables).drop("timestamp", "corrupt")


def feed_batch_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Messages, records, rejects and distinct keys per snapshot."""
    # Copies of a message classify alike, so messages are classified where they
    # are read and only the narrow result is shuffled to remove replays.
    classified = feed_src.classify(common.feed(spark, tables)).select(
        "topic", "partition", "offset", "snapshot_id", "reason", "show_id")
    return feed_ops.batch_counts(classified.dropDuplicates(["topic", "partition", "offset"]))


def feed_dedup_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The winning message per key and snapshot, with the number of distinct messages."""
    return feed_ops.dedup_latest(feed_src.records(common.feed(spark, tables)))


def late_feed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages published after a later snapshot had begun."""
    msgs = common.messages(spark, tables).select("partition", "offset", "snapshot_id", "timestamp")
    return feed_ops.late_messages(msgs)


def snapshot_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Keys with different contents within one snapshot."""
    return feed_ops.key_conflicts(common.typed_records(spark, tables, dedup=False))


def snapshot_key_count_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct keys per snapshot."""
    return feed_ops.approx_key_counts(feed_src.records(common.feed(spark, tables)))


def snapshot_titles(spark: SparkSession, tables: str, snapshot_id: int = 12) -> DataFrame:
    """The catalog as one snapshot published it."""
    return common.snapshot(spark, tables, snapshot_id)



def late_snapshot_records(spark: SparkSession, tables: str, out: str | None = None,
                          grace: dt.timedelta = dt.timedelta(seconds=20)) -> DataFrame:
    """Records that came after a stream with a short ``grace`` had applied their snapshot."""
    folder = common.out_folder(spark, "late_snapshot_records", out)
    parsed = feed_src.classify(common.messages(spark, tables)).select(
        "partition", "offset", "snapshot_id", "timestamp", KEY, "reason")
    return feed_ops.late_records(materialize(parsed, f"{folder}/parsed"), grace)
