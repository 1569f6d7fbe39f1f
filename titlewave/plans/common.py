"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from titlewave.session import run_folder
from titlewave.sources import feed as feed_src
from titlewave.sources import subscribers as subs_src
from titlewave.sources.state import conform_state
from titlewave.sources.tables import read_table
from titlewave.operators.feed import snapshot_titles
from titlewave.schema import FEED_SCHEMA


def out_folder(spark: SparkSession, name: str, out: str | None) -> str:
    return out.rstrip("/") if out else run_folder(spark, name)


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "title_catalog")


def edits(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "title_edits")


def text_state(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "title_state")


def typed_state(spark: SparkSession, tables: str) -> DataFrame:
    return conform_state(text_state(spark, tables))


def raw_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The feed table read with the declared broker message schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{tables.rstrip('/')}/title_feed.parquet")


def feed(spark: SparkSession, tables: str) -> DataFrame:
    return feed_src.balanced(raw_feed(spark, tables))


def messages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct feed message (exact replays removed).

    The de-duplication shuffle already spreads the messages, so the scan is
    not rebalanced first.
    """
    return feed_src.distinct_messages(raw_feed(spark, tables))


def records(spark: SparkSession, tables: str) -> DataFrame:
    """Feed records, replays removed."""
    return feed_src.records(messages(spark, tables))


def typed_records(spark: SparkSession, tables: str, dedup: bool = True) -> DataFrame:
    """Feed records with typed dates.

    Replays are exact copies, so steps that keep the last record per key
    (a max over identical rows) can skip the de-duplication shuffle.
    """
    source = messages(spark, tables) if dedup else feed(spark, tables)
    return feed_src.conform_records(feed_src.records(source))


def snapshot(spark: SparkSession, tables: str, snapshot_id: int) -> DataFrame:
    """One published snapshot of the catalog, typed, one row per key."""
    return snapshot_titles(typed_records(spark, tables, dedup=False), snapshot_id)


def snapshot_is_empty(spark: SparkSession, tables: str, snapshot_id: int) -> bool:
    """Whether a snapshot has no records; stops at the first record found."""
    recs = feed_src.records(raw_feed(spark, tables))
    return recs.filter(F.col("snapshot_id") == F.lit(snapshot_id)).isEmpty()


def all_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return snapshot_titles(typed_records(spark, tables, dedup=False))


def manifest(spark: SparkSession, tables: str) -> DataFrame:
    """How many messages the publisher announces for each snapshot and partition."""
    return read_table(spark, tables, "feed_manifest")


def subscriber_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of the saved subscriber list; a missing list is an empty one."""
    try:
        return read_table(spark, tables, "subscriber_file").select("line")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "line string")
        raise


def subscribers(spark: SparkSession, tables: str) -> DataFrame:
    return subs_src.chat_ids(subscriber_lines(spark, tables))


def ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "sent_ledger")


def message_log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "message_log")


def bot_updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "bot_updates")


def viewing_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "viewing_history")
