"""Layouts and screens that keep large tables out of the shuffle, late replays, and exact number text."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, tables
from titlewave.operators import catalog, diff, notify
from titlewave.operators.ordered import running_sum
from titlewave.plans import common
from titlewave.sources import feed as feed_src
from titlewave.sources.bucketed import BucketedStates

FOLDER = "sf0.001"
COUNTS = ["snapshot_id", "n_messages", "n_records", "n_rejects", "n_keys"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_diff_against_bucketed_state_shuffles_the_snapshot_only(spark, tmp_path):
    state, snapshot = common.typed_state(spark, tables(FOLDER)), common.snapshot(spark, tables(FOLDER), 1)
    snapshot.write.parquet(str(tmp_path / "snapshot"))
    snapshot = spark.read.parquet(str(tmp_path / "snapshot"))
    states = BucketedStates(spark, buckets=8)
    states.write_first(state, str(tmp_path / "state"))
    stored = states.read(str(tmp_path / "state"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = diff.snapshot_diff(snapshot, stored, filled=True)
        assert _plan(changes).count("Exchange hashpartitioning") == 1
        assert rows_of(changes.collect()) == rows_of(diff.snapshot_diff(snapshot, state).collect())
        written = spark.createDataFrame(changes.collect(), changes.schema)
        expected = rows_of(diff.apply_changes(state, written).collect())
        following = diff.apply_changes(stored, written)
        assert _plan(following).count("Exchange hashpartitioning") == 1
        states.write_next(following, str(tmp_path / "state"), str(tmp_path / "next"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # A session that did not write the folder reads it all the same.
    spark.sql(f"DROP TABLE {states._table(str(tmp_path / 'next'))}")
    assert rows_of(BucketedStates(spark, 8).read(str(tmp_path / "next")).collect()) == expected


def test_large_pending_sets_screen_the_ledger_before_its_shuffle(spark, tmp_path):
    folder = tables(FOLDER)
    state, ledger = common.typed_state(spark, folder), common.ledger(spark, folder)
    subscribers = ledger.select("chat_id").distinct()
    ranked = notify.ranked_pending(notify.fingerprints(notify.render(state)), str(tmp_path / "ranked"))
    plain = notify.deliver(ranked, subscribers, ledger)
    screened = notify.deliver(ranked, subscribers, ledger, broadcast_rows=1)
    assert rows_of(plain.collect()) == rows_of(screened.collect())
    sent = plain.select("chat_id", "show_id", "fingerprint")
    few, many = (notify.next_ledger(ledger, sent, 10, n).select(ledger.columns) for n in (100, 1))
    assert rows_of(many.collect()) == rows_of(few.collect())


def test_stored_pages_equal_sorted_pages_and_skip_the_rest(spark, tmp_path):
    cat = common.catalog(spark, tables("sf0.01"))
    stored = catalog.store_in_order(cat, str(tmp_path / "ordered"), str(tmp_path / "scratch"))
    last = (cat.count() - 1) // 30
    for number in (0, 7, last, last + 1):
        page = catalog.stored_page(stored, number, 30)
        assert rows_of(page.collect()) == rows_of(catalog.page(cat, number, 30, str(tmp_path / f"p{number}")).collect())
    assert "GreaterThan(position," in _plan(catalog.stored_page(stored, 7, 30))


def test_numbers_keep_their_spelling(spark):
    # made-up messages with numbers where text belongs, and number-like text that must stay as it is
    texts = [r'{"show_id":1.50,"title":[1.50, {"a":-2e5}],"cast":"a: 1.50, \"2.50\" \\","release_year":2019}',
             '{"show_id":"s1","title":7,"cast":1E+2,"rating":0.10,"release_year":2019.0}',
             '{"show_id":"s2","title":"1.5","cast":1.50,"release_year":1}',
             '{"show_id":"s3","title":"' + r'\n' * 20_000 + '","cast":1.50}']
    rows = spark.createDataFrame([(0, i, t.encode(), 1) for i, t in enumerate(texts)],
                                 "partition int, offset long, value binary, snapshot_id long")
    rows = rows.withColumn("timestamp", F.lit(None).cast("timestamp")).withColumn("key", F.lit(None).cast("binary"))
    found = {r.offset: r for r in feed_src.records(rows).collect()}
    assert (found[0].show_id, found[0].title, found[0].cast, found[0].release_year, found[0].corrupt) == (
        "1.50", '[1.50,{"a":-2e5}]', 'a: 1.50, "2.50" \\', 2019, False)
    assert (found[1].title, found[1].cast, found[1].rating, found[1].release_year, found[1].corrupt) == ("7", "1E+2", "0.10", None, True)
    assert found[2].title == "1.5"
    assert found[3].title == "\n" * 20_000 and found[3].cast == "1.50"


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_only_the_newest_ledger_version_suppresses(spark, broadcast_rows):
    # Made-up ledger: chat 1 got text x, then y; chat 2 got y, then x; chat 3 got x only.
    ledger = spark.createDataFrame(
        [(1, "s1", "x", -1), (1, "s1", "y", 4), (2, "s1", "y", -1), (2, "s1", "x", 4), (3, "s1", "x", 2), (3, "s9", "x", 7)],
        "chat_id long, show_id string, fingerprint string, version long")
    ranked = spark.createDataFrame([("s1", "x", 0), ("s2", "z", 1)], "show_id string, fingerprint string, _rank long")
    subscribers = spark.createDataFrame([(1,), (2,), (3,), (4,)], "chat_id long")
    sent = notify.deliver(ranked, subscribers, ledger, broadcast_rows=broadcast_rows)
    assert rows_of(sent.select("chat_id", "seq", "show_id").collect()) == [
        (1, 1, "s1"), (1, 2, "s2"), (2, 1, "s2"), (3, 1, "s2"), (4, 1, "s1"), (4, 2, "s2")]


def test_deliveries_are_never_gathered_to_broadcast_them(spark, tmp_path):
    rows = spark.range(200).select(F.concat(F.lit("s"), "id").alias("show_id"), F.lit("updated").alias("logg"))
    ranked = notify.ranked_pending(rows, str(tmp_path / "ranked"))
    sent = notify.deliver(ranked, spark.range(1, 4).withColumnRenamed("id", "chat_id"), broadcast_rows=10)
    found = sorted((r.chat_id, r.seq, r.show_id) for r in sent.collect())
    assert found == [(c, n + 1, k) for c in (1, 2, 3) for n, k in enumerate(sorted(f"s{i}" for i in range(200)))]
    assert re.search(r"\w+Join\b", _plan(sent)).group() == "SortMergeJoin"


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_many_deliveries_are_screened_by_the_ledger(spark, broadcast_rows):
    ledger = spark.createDataFrame([(1, "s5", "old"), (1, "t1", "kept"), (9000, "s5", "kept")], "chat_id long, show_id string, fingerprint string")
    sent = spark.range(8000).select(F.col("id").alias("chat_id"), F.lit("s5").alias("show_id"), F.lit("new").alias("fingerprint"))
    after = notify.next_ledger(ledger, sent, 1, broadcast_rows).select(*ledger.columns)
    assert rows_of(after.where("fingerprint != 'new' or chat_id = 1").collect()) == [
        (1, "s5", "new"), (1, "t1", "kept"), (9000, "s5", "kept")]
    assert after.count() == 8002
    assert re.search(r"SortMergeJoin .*LeftAnti", _plan(after))


def test_runs_of_many_pending_rows_need_few_summaries(spark, monkeypatch):
    scanned = []
    monkeypatch.setattr(notify, "running_sum", lambda rows, keys, order, bucket, *rest: (
        scanned.append(rows.select("chat_id", bucket).distinct()), running_sum(rows, keys, order, bucket, *rest))[1])
    n_rows, chats = 70_000, spark.range(1, 3).withColumnRenamed("id", "chat_id")
    left_out = {(1, 0), (1, 63), (1, 64), (1, 65_535), (1, 65_536), (2, 69_999)}
    found = notify.open_runs(chats, n_rows, spark.createDataFrame(sorted(left_out), "chat_id long, _rank long")).collect()
    # One summary for each chat and bucket goes through the driver.
    assert scanned[0].count() == 4
    sent = {(r.chat_id, rank): r["_skipped"] for r in found for rank in range(r["_from"], r["_to"] + 1)}
    assert len(sent) == 2 * n_rows - len(left_out) and not left_out & set(sent)
    assert [sent[1, rank] for rank in (1, 62, 65, 65_534, 65_537, 69_999)] == [1, 1, 3, 3, 5, 5]
    assert sent[2, 69_998] == 0
    assert all(r["_from"] // notify.RUN_ROWS == r["_to"] // notify.RUN_ROWS for r in found)


def test_long_texts_are_not_broadcast(spark):
    chats = spark.range(1, 3).withColumnRenamed("id", "chat_id")
    ranked = spark.range(400).select(F.col("id").alias("_rank"), F.concat(F.lit("s"), "id").alias("show_id"),
                                     F.repeat(F.lit("text "), 10_000).alias("message"))
    for rows, shuffled in ((ranked, True), (ranked.where("_rank < 200"), False)):
        sent = notify.deliver(rows, chats)
        assert ("SortMergeJoin [_block" in _plan(sent)) == shuffled
        found = sent.select("chat_id", "seq", "show_id", F.length("message")).collect()
        assert rows_of(found) == rows_of((c, n + 1, f"s{n}", 50_000) for c in (1, 2) for n in range(rows.count()))
