"""Laws the operators must obey, checked against brute-force versions on the test tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows_of, tables
from titlewave.operators import diff, mutations, notify
from titlewave.operators.ordered import integer_buckets, last_before, running_sum
from titlewave.plans import common
from titlewave.schema import FLAG, KEY, PAYLOAD

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_diff_with_itself_is_empty(spark, folder):
    snap = common.snapshot(spark, tables(folder), 1)
    assert diff.snapshot_diff(snap, diff.bootstrap(snap)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_applied_diff_makes_live_rows_equal_snapshot(spark, folder):
    snap = common.snapshot(spark, tables(folder), 1)
    state = common.typed_state(spark, tables(folder))
    _, nxt = diff.apply_snapshot(state, snap)
    live = nxt.filter(~F.col(FLAG).eqNullSafe(F.lit("deleted"))).select(KEY, *PAYLOAD)
    assert rows_of(live.collect()) == rows_of(snap.collect())
    assert diff.snapshot_diff(snap, nxt).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_diff_is_union_of_three_joins(spark, folder):
    snap = common.snapshot(spark, tables(folder), 1)
    state = common.typed_state(spark, tables(folder))
    whole = diff.snapshot_diff(snap, state)
    parts = (diff.detect_inserts(snap, state).withColumn(FLAG, F.lit("new data"))
             .unionByName(diff.detect_updates(snap, state).withColumn(FLAG, F.lit("updated")))
             .unionByName(diff.detect_deletes(snap, state).withColumn(FLAG, F.lit("deleted"))))
    assert rows_of(whole.collect()) == rows_of(parts.collect())


def _fold(catalog_rows, requests):
    """Apply requests one by one in request order, as a plain Python loop."""
    cat = {r["show_id"]: r for r in catalog_rows}
    outcomes = {}
    for q in sorted(requests, key=lambda q: q["request_id"]):
        k, op = q["show_id"], q["op"]
        row = {c: q[c] for c in ["show_id", *PAYLOAD]}
        if k is None:
            outcomes[q["request_id"]] = "rejected"
            continue
        present = k in cat
        if op == "upsert":
            outcomes[q["request_id"]] = "replaced" if present else "inserted"
            cat[k] = row
        elif op == "insert":
            valid = (k != "" and q["title"] not in (None, "") and q["type"] not in (None, "")
                     and q["release_year_raw"] is not None)
            if not valid:
                outcomes[q["request_id"]] = "rejected"
            elif present:
                outcomes[q["request_id"]] = "exists"
            else:
                outcomes[q["request_id"]] = "inserted"
                cat[k] = row
        elif op == "replace":
            outcomes[q["request_id"]] = "replaced" if present else "not_found"
            if present:
                cat[k] = row
        elif op == "delete":
            outcomes[q["request_id"]] = "deleted" if present else "not_found"
            cat.pop(k, None)
    return cat, outcomes


@pytest.mark.parametrize("folder", FOLDERS)
def test_edit_batch_equals_sequential_fold(spark, folder, tmp_path):
    from titlewave.operators.catalog import with_allocated_ids
    cat = common.catalog(spark, tables(folder))
    edits = common.edits(spark, tables(folder))
    nxt, out = mutations.edit_batch(cat, edits, str(tmp_path / "n1"))
    req = with_allocated_ids(cat, edits, str(tmp_path / "n2")).withColumn("release_year_raw", F.col("release_year"))
    req = req.select("request_id", "op", "release_year_raw", *mutations.typed_payload())
    want_cat, want_out = _fold([r.asDict() for r in cat.collect()], [r.asDict() for r in req.collect()])
    assert {r.request_id: r.outcome for r in out.collect()} == want_out
    assert rows_of(nxt.collect()) == rows_of(tuple(r[c] for c in ["show_id", *PAYLOAD]) for r in want_cat.values())


@pytest.fixture(scope="module")
def hot_key_rows(spark):
    rnd = random.Random(7)
    # One key holds about a third of the rows; values and gaps are random.
    rows = [(i * 3 + rnd.randint(0, 2), "hot" if rnd.random() < 0.34 else f"k{rnd.randint(0, 40)}",
             rnd.choice(["A", "B", None])) for i in range(3000)]
    return spark.createDataFrame(rows, "seq long, key string, v string")


def test_bucketed_last_before_equals_window(hot_key_rows):
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = hot_key_rows.withColumn("p", F.last("v", ignorenulls=True).over(w))
    got = last_before(hot_key_rows, ["key"], ["seq"], integer_buckets("seq", 50), F.col("v"), "p")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_bucketed_running_sum_equals_window(hot_key_rows):
    df = hot_key_rows.withColumn("x", F.when(F.col("v") == "A", 1).otherwise(0))
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("x").over(w).cast("long"))
    got = running_sum(df, ["key"], ["seq"], integer_buckets("seq", 64), F.col("x"), "s").withColumn(
        "s", F.col("s").cast("long"))
    assert rows_of(got.collect()) == rows_of(want.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_results_do_not_depend_on_partitioning(spark, folder, tmp_path):
    state = common.text_state(spark, tables(folder))
    subs = common.subscribers(spark, tables(folder))
    ledger = common.ledger(spark, tables(folder))
    a, _, _ = notify.notify_cycle(state, subs, ledger, str(tmp_path / "a"))
    b, _, _ = notify.notify_cycle(state.repartition(7, "logg"), subs.repartition(3), ledger.repartition(5),
                                  str(tmp_path / "b"))
    assert rows_of(a.collect()) == rows_of(b.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_second_cycle_sends_nothing(spark, folder, tmp_path):
    state = common.text_state(spark, tables(folder))
    subs = common.subscribers(spark, tables(folder))
    out, nxt, led = notify.notify_cycle(state, subs, common.ledger(spark, tables(folder)), str(tmp_path / "a"))
    nxt, led = nxt.persist(), led.persist()
    out.count()
    again, _, _ = notify.notify_cycle(nxt, subs, led, str(tmp_path / "b"))
    assert again.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_snapshot_parses_back_to_the_catalog(spark, folder):
    from titlewave.schema import FEED_SCHEMA, TITLE_COLUMNS
    from titlewave.sources import catalog as cat_src
    from titlewave.sources import feed as feed_src
    cat = common.catalog(spark, tables(folder))
    msgs = cat_src.publish_messages(cat, 13)
    as_feed = msgs.select(F.lit("titles").alias("topic"), F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"),
                          F.current_timestamp().alias("timestamp"), F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"), "snapshot_id")
    back = feed_src.conform_records(feed_src.records(as_feed.select(*FEED_SCHEMA.names)))
    assert rows_of(back.select(*TITLE_COLUMNS).collect()) == rows_of(cat.collect())


def test_import_csv_round_trip(spark, tmp_path):
    from titlewave.sources import catalog as cat_src
    from titlewave.sources.tables import read_table
    raw = read_table(spark, tables("odd"), "title_import")
    path = str(tmp_path / "import.csv")
    (raw.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = cat_src.read_import_csv(spark, path)
    assert rows_of(back.collect()) == rows_of(raw.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_allocated_ids_are_new_and_consecutive(spark, folder, tmp_path):
    from titlewave.operators.catalog import allocate_ids
    cat = common.catalog(spark, tables(folder))
    got = allocate_ids(cat, common.edits(spark, tables(folder)), str(tmp_path / "ids")).collect()
    keys = {r.show_id for r in cat.collect()}
    numbers = sorted(int(r.show_id[1:]) for r in got)
    assert not keys & {r.show_id for r in got}
    assert numbers == list(range(numbers[0], numbers[0] + len(numbers))) if numbers else True


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_rows_equal_its_distinct_keys(spark, folder):
    from titlewave.operators.feed import batch_counts
    from titlewave.sources import feed as feed_src
    counts = {r.snapshot_id: r.n_keys for r in
              batch_counts(feed_src.classify(common.messages(spark, tables(folder)))).collect()}
    sizes = {r.snapshot_id: r[1] for r in common.all_snapshots(spark, tables(folder))
             .groupBy("snapshot_id").count().collect()}
    assert sizes == {k: v for k, v in counts.items() if v > 0}
