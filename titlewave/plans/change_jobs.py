"""Change-detection jobs: typed state, snapshot diffs, state upserts and the feed replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlewave.operators import diff, history
from titlewave.plans import common
from titlewave.schema import DELETED, FLAG, KEY, PAYLOAD
from titlewave.session import materialize
from titlewave.sources.state import copy_state, create_state_table, live_rows

FIRST_SNAPSHOT = 1


def state_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Stored text state as typed columns."""
    return common.typed_state(spark, tables)


def state_live_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows that are not tombstones."""
    return live_rows(common.typed_state(spark, tables))


def snapshot_diff(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT) -> DataFrame:
    """Inserted, updated and deleted titles between a snapshot and stored state."""
    return diff.snapshot_diff(common.snapshot(spark, tables, snapshot_id), common.typed_state(spark, tables))


def snapshot_diff_compat(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT) -> DataFrame:
    """The diff in compatibility mode: null-blind comparison, tombstones counted as stored."""
    return diff.snapshot_diff(common.snapshot(spark, tables, snapshot_id),
                              common.typed_state(spark, tables), compat=True)


def detect_inserts(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT) -> DataFrame:
    """Snapshot titles with no live stored row."""
    return diff.detect_inserts(common.snapshot(spark, tables, snapshot_id), common.typed_state(spark, tables))


def detect_updates(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT) -> DataFrame:
    """Snapshot titles whose content differs from the live stored row."""
    return diff.detect_updates(common.snapshot(spark, tables, snapshot_id), common.typed_state(spark, tables))


def detect_deletes(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT) -> DataFrame:
    """Live stored titles missing from the snapshot."""
    return diff.detect_deletes(common.snapshot(spark, tables, snapshot_id), common.typed_state(spark, tables))


def update_changed_columns(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT) -> DataFrame:
    """For each updated title, the columns that changed."""
    return diff.changed_columns(common.snapshot(spark, tables, snapshot_id), common.typed_state(spark, tables))


def bootstrap_state(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT,
                    out: str | None = None) -> DataFrame:
    """Load a snapshot into a new, empty state table without flagging changes."""
    folder = common.out_folder(spark, "bootstrap_state", out)
    empty = create_state_table(spark, f"{folder}/state-empty")
    # Into a state just created empty every row loads silently; an empty
    # snapshot simply loads nothing.
    _, loaded = diff.apply_snapshot(empty, common.snapshot(spark, tables, snapshot_id),
                                    snapshot_empty=False, state_empty=True)
    loaded.write.mode("errorifexists").parquet(f"{folder}/state")
    return spark.read.parquet(f"{folder}/state")


def state_upsert(spark: SparkSession, tables: str, snapshot_id: int = FIRST_SNAPSHOT,
                 out: str | None = None) -> DataFrame:
    """The next state after applying one snapshot's diff; written to a new folder."""
    folder = common.out_folder(spark, "state_upsert", out)
    _, nxt = diff.apply_snapshot(common.typed_state(spark, tables), common.snapshot(spark, tables, snapshot_id),
                                 snapshot_empty=common.snapshot_is_empty(spark, tables, snapshot_id))
    nxt.write.mode("errorifexists").parquet(f"{folder}/state")
    return spark.read.parquet(f"{folder}/state")


def catalog_state_diff(spark: SparkSession, tables: str) -> DataFrame:
    """The live catalog table diffed directly against stored state."""
    return diff.snapshot_diff(common.catalog(spark, tables), common.typed_state(spark, tables))


def replay(spark: SparkSession, tables: str, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(initial_state, snapshots, change_log)`` for the whole feed.

    The snapshot table is written once to ``folder``: the replay reads it as
    the current and as the previous snapshot, and parsing the feed is the
    costly part.
    """
    state = common.typed_state(spark, tables)
    titles = materialize(common.all_snapshots(spark, tables), f"{folder}/snapshots")
    return state, titles, history.change_log(state, titles)


def feed_change_log(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every change caused by replaying all snapshots in order; written partitioned by snapshot."""
    folder = common.out_folder(spark, "feed_change_log", out)
    _, _, log = replay(spark, tables, folder)
    log.write.mode("errorifexists").partitionBy("snapshot_id").parquet(f"{folder}/changes")
    got = spark.read.parquet(f"{folder}/changes")
    return got.select(F.col("snapshot_id").cast("long").alias("snapshot_id"), KEY, *PAYLOAD, FLAG)


def replayed_state(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The state after the last snapshot of the feed, computed set-based."""
    folder = common.out_folder(spark, "replayed_state", out)
    state = common.typed_state(spark, tables)
    log = feed_change_log(spark, tables, f"{folder}/log")
    titles = spark.read.parquet(f"{folder}/log/snapshots")
    final = history.final_state(state, log, titles)
    final.write.mode("errorifexists").parquet(f"{folder}/state")
    return spark.read.parquet(f"{folder}/state")


def change_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Changes per snapshot and kind across the replay."""
    return history.change_counts(feed_change_log(spark, tables, out))


def title_change_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per title: how often the replay inserted, updated or deleted it, and its latest change."""
    return history.title_history(feed_change_log(spark, tables, out))


def tombstone_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stored tombstones and whether each title is back in the live catalog."""
    tomb = common.text_state(spark, tables).filter(F.col(FLAG) == DELETED).select(KEY, "title")
    live = common.catalog(spark, tables).select(KEY, F.lit(True).alias("_in"))
    return tomb.join(live, KEY, "left").select(KEY, "title",
                                                F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"))


def title_versions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The version history of every title across the feed replay; written as a table."""
    folder = common.out_folder(spark, "title_versions", out)
    log = feed_change_log(spark, tables, f"{folder}/log")
    return materialize(history.title_versions(common.typed_state(spark, tables), log), f"{folder}/versions")


def state_migrate(spark: SparkSession, tables: str, out: str | None = None, source_format: str = "parquet",
                  source_options: dict[str, str] | None = None, target_format: str = "orc",
                  target_options: dict[str, str] | None = None) -> DataFrame:
    """The stored text state copied to another store; both are named by format and options."""
    source = source_options or {"path": f"{tables.rstrip('/')}/title_state.parquet"}
    target = target_options or {"path": f"{common.out_folder(spark, 'state_migrate', out)}/state"}
    return copy_state(spark, source_format, source, target_format, target)
