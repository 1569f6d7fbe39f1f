"""The live notifier, the bot's answers, message numbering and the histories built from them."""

from __future__ import annotations

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, tables
from titlewave.operators import notify
from titlewave.plans import catalog_jobs, change_jobs, common, feed_jobs
from titlewave.schema import TITLE_COLUMNS
from titlewave.sources import feed as feed_src
from titlewave.streaming import live

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("run_rows", [1, 3, 100])
def test_open_runs_number_what_is_left(spark, run_rows):
    chats = spark.createDataFrame([(1,), (2,), (3,)], "chat_id long")
    skips = {1: set(), 2: {0, 3, 4, 6}, 3: set(range(7))}
    skipped = spark.createDataFrame([(c, r) for c, rs in skips.items() for r in rs], "chat_id long, _rank long")
    runs = notify.open_runs(chats, 7, skipped, run_rows).collect()
    got = sorted((r.chat_id, k, k - r._skipped + 1) for r in runs for k in range(r._from, r._to + 1))
    want = [(c, k, i + 1) for c, rs in skips.items() for i, k in enumerate(k for k in range(7) if k not in rs)]
    assert got == sorted(want)
    assert notify.open_runs(chats, 0, None, run_rows).isEmpty()


def test_large_sides_are_delivered_alike(spark, tmp_path):
    state, subs = common.text_state(spark, tables("odd")), common.subscribers(spark, tables("odd"))
    ledger = common.ledger(spark, tables("odd"))
    ranked = notify.ranked_pending(notify.fingerprints(notify.render(state)), str(tmp_path / "r"))
    small = notify.deliver(ranked, subs, ledger)
    assert rows_of(small.collect()) == rows_of(notify.deliver(ranked, subs, ledger, 0, 0).collect())
    few = ranked.select("show_id").limit(5).persist()
    assert rows_of(notify.pair_all(few, subs).collect()) == rows_of(notify.pair_all(few, subs, 7).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_versions_give_every_snapshot_back(spark, tmp_path, folder):
    versions = change_jobs.title_versions(spark, tables(folder), str(tmp_path / "v")).persist()
    titles = common.all_snapshots(spark, tables(folder))
    ids = titles.select("snapshot_id").distinct()
    at = versions.join(ids, (F.col("valid_from") <= F.col("snapshot_id"))
                       & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("snapshot_id"))))
    cols = ["snapshot_id", *TITLE_COLUMNS]
    assert at.select(*cols).exceptAll(titles.select(*cols)).isEmpty()
    assert titles.select(*cols).exceptAll(at.select(*cols)).isEmpty()


def test_state_moves_between_stores_unchanged(spark, tmp_path):
    want = common.text_state(spark, tables("odd")).collect()
    for fmt, keep in (("orc", {}), ("json", {"ignoreNullFields": "false"})):
        got = change_jobs.state_migrate(spark, tables("odd"), target_format=fmt,
                                        target_options={"path": str(tmp_path / fmt), **keep})
        assert rows_of(got.collect()) == rows_of(want)
    # Plain CSV reads an empty text back as null.
    with pytest.raises(ValueError):
        change_jobs.state_migrate(spark, tables("odd"), target_format="csv",
                                  target_options={"path": str(tmp_path / "csv")})


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_records_equal_a_plain_scan(spark, folder):
    msgs = feed_src.classify(common.messages(spark, tables(folder))).select(
        "partition", "offset", "snapshot_id", "timestamp", "show_id", "reason").collect()
    start = {}
    for m in msgs:
        start[m.snapshot_id] = min(start.get(m.snapshot_id, m.timestamp), m.timestamp)
    applied = {k: min((s for j, s in start.items() if j > k), default=dt.datetime.max - dt.timedelta(1))
               + dt.timedelta(seconds=20) for k in start}
    recs = [m for m in msgs if m.reason is None]
    timely = {(m.snapshot_id, m.show_id) for m in recs if m.timestamp <= applied[m.snapshot_id]}
    want = [(m.partition, m.offset, m.snapshot_id, m.show_id, max(j for j, s in start.items() if s <= m.timestamp),
             (m.snapshot_id, m.show_id) not in timely) for m in recs if m.timestamp > applied[m.snapshot_id]]
    assert want and rows_of(feed_jobs.late_snapshot_records(spark, tables(folder)).collect()) == rows_of(want)


def test_published_catalog_can_be_read_as_a_feed(spark, tmp_path):
    catalog_jobs.snapshot_publish(spark, tables("odd"), out=str(tmp_path / "p"))
    stream = feed_src.read_feed_stream(spark, str(tmp_path / "p" / "feed"))
    seen = []
    q = (stream.writeStream.foreachBatch(lambda batch, _: seen.extend(feed_src.conform_records(
        feed_src.records(feed_src.distinct_messages(batch))).select(*TITLE_COLUMNS).collect()))
        .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    q.awaitTermination()
    assert rows_of(seen) == rows_of(common.catalog(spark, tables("odd")).select(*TITLE_COLUMNS).collect())
