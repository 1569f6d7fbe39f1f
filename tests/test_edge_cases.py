"""Hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from titlewave.functions import wire
from titlewave.functions.ids import id_number, id_sort_key
from titlewave.operators import catalog, diff, mutations, notify
from titlewave.plans import common
from titlewave.schema import PAYLOAD, TYPED_STATE_SCHEMA, TYPED_TITLE_SCHEMA
from titlewave.sources import feed as feed_src
from titlewave.sources import subscribers as subs_src
from tests.conftest import tables


def _title(key, title="A", director="X", **kw):
    row = dict.fromkeys(PAYLOAD)
    row.update(type="Movie", title=title, director=director, release_year=2020, **kw)
    return (key, *[row[c] for c in PAYLOAD])


def _state(key, title, director, flag):
    return _title(key, title, director) + (flag,)


# Stored rows, flags and snapshot rows of the fourteen diff cases; "-" is absent.
DIFF_CASES = [
    ("s1", ("A", "X", "no changes"), ("A", "X"), None, None),
    ("s2", ("A", "X", "no changes"), ("B", "X"), "updated", "updated"),
    ("s3", ("A", "X", "no changes"), None, "deleted", "deleted"),
    ("s4", None, ("A", "X"), "new data", "new data"),
    ("s5", ("A", None, "no changes"), ("A", "X"), None, "updated"),
    ("s6", ("A", "X", "no changes"), ("A", None), None, "updated"),
    ("s7", ("A", None, "no changes"), ("B", "X"), "updated", "updated"),
    ("s8", ("A", None, "no changes"), ("A", None), None, None),
    ("s9", ("A", "X", "deleted"), ("A", "X"), None, "new data"),
    ("s10", ("A", "X", "deleted"), ("B", "X"), "updated", "new data"),
    ("s11", ("A", "X", "deleted"), None, "deleted", None),
    ("s12", ("A", "X", "new data"), ("A", "X"), None, None),
    ("s13", ("A", "X", "new data"), ("B", "X"), "updated", "updated"),
    ("s14", ("A", "X", "new data"), None, "deleted", "deleted"),
]


@pytest.fixture(scope="module")
def diff_inputs(spark):
    state = spark.createDataFrame(
        [_state(k, *s) for k, s, _, _, _ in DIFF_CASES if s], TYPED_STATE_SCHEMA)
    snap = spark.createDataFrame([_title(k, *n) for k, _, n, _, _ in DIFF_CASES if n], TYPED_TITLE_SCHEMA)
    return snap, state


@pytest.mark.parametrize("compat", [True, False])
def test_diff_cases(diff_inputs, compat):
    snap, state = diff_inputs
    got = {r.show_id: r.logg for r in diff.snapshot_diff(snap, state, compat=compat).collect()}
    want = {k: (c if compat else d) for k, _, _, c, d in DIFF_CASES if (c if compat else d)}
    assert got == want


def test_deleted_rows_keep_stored_columns(diff_inputs):
    snap, state = diff_inputs
    rows = {r.show_id: r for r in diff.snapshot_diff(snap, state).collect()}
    assert rows["s3"].title == "A" and rows["s2"].title == "B"


def test_empty_snapshot_changes_nothing(spark, diff_inputs):
    _, state = diff_inputs
    empty = spark.createDataFrame([], TYPED_TITLE_SCHEMA)
    changes, nxt = diff.apply_snapshot(state, empty)
    assert changes.count() == 0 and nxt.count() == state.count()


def test_bootstrap_flags_nothing(spark, diff_inputs):
    snap, _ = diff_inputs
    changes, nxt = diff.apply_snapshot(spark.createDataFrame([], TYPED_STATE_SCHEMA), snap)
    assert changes.count() == 0
    assert {r.logg for r in nxt.collect()} == {"no changes"}


def test_changed_columns_in_catalog_order(spark):
    state = spark.createDataFrame([_state("s1", "A", "X", "no changes")], TYPED_STATE_SCHEMA)
    snap = spark.createDataFrame([_title("s1", "B", None)], TYPED_TITLE_SCHEMA)
    assert diff.changed_columns(snap, state).first().changed == ["title", "director"]


def _feed(spark, values):
    rows = [("titles", 0, i, dt.datetime(2026, 3, 2, 0, 0, i), None,
             None if v is None else (v if isinstance(v, bytes) else v.encode()), 1)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, feed_src.FEED_SCHEMA)


def test_json_messages(spark):
    values = [
        '{"show_id":"s1","release_year":"2020","title":"t"}',
        '{"show_id":7,"title":["a"]}',
        '{"show_id":""}',
        '{"SHOW_ID":"s1"}',
        '{"show_id":"s1","title":',
        '[{"show_id":"s1"}]',
        '{"content":[{"show_id":"s1"}]}',
        "",
        None,
        b'\xff{"show_id":"s9"}',
        "plain words",
        '{"show_id":"s2","release_year":2019}',
    ]
    c = {r.offset: r for r in feed_src.classify(_feed(spark, values)).collect()}
    assert (c[0].reason, c[0].show_id, c[0].release_year, c[0].corrupt) == (None, "s1", None, True)
    assert (c[1].reason, c[1].show_id, c[1].title) == (None, "7", '["a"]')
    assert (c[2].reason, c[2].show_id) == (None, "")
    assert [c[i].reason for i in (3, 4, 5, 6, 7, 8, 9, 10)] == [
        "missing_key", "malformed", "malformed", "missing_key", "empty", "empty", "malformed", "malformed"]
    assert (c[11].reason, c[11].release_year, c[11].corrupt) == (None, 2019, False)


def test_dates_in_both_spellings(spark):
    from titlewave.functions.conform import parse_date, parse_int
    df = spark.createDataFrame([("2021-09-25", " 2019"), (" September 25, 2021", "2019.0"),
                                ("February 30, 2021", "n/a"), ("31/12/2020", ""), (None, "+7")], "d string, y string")
    got = [(r[0], r[1]) for r in df.select(parse_date("d"), parse_int("y")).collect()]
    assert got == [(dt.date(2021, 9, 25), 2019), (dt.date(2021, 9, 25), None), (None, None), (None, None),
                   (None, 7)]


IDS = [("s10", 10, 10), ("s007", 7, 7), ("s1a2", 12, 1), ("s-5", 5, -5), ("x7", 7, None),
       ("S4", 4, None), ("ss3", 3, None), ("abc", None, None)]


def test_id_numbers(spark):
    df = spark.createDataFrame([(i,) for i, _, _ in IDS], "show_id string")
    got = df.select("show_id", id_sort_key("show_id").alias("k"), id_number("show_id").alias("n")).collect()
    assert [(r.show_id, r.k, r.n) for r in got] == IDS


def test_natural_order_and_next_id(spark, tmp_path):
    cat = spark.createDataFrame([_title(k) for k in ["s10", "abc", "s2", "s1"]], TYPED_TITLE_SCHEMA)
    rows = catalog.natural_sort(cat, str(tmp_path / "n")).orderBy("position").collect()
    assert [r.show_id for r in rows] == ["s1", "s2", "s10", "abc"]
    assert catalog.next_id(cat).first().next_id == "s11"
    assert catalog.next_id(cat.limit(0)).first().next_id == "s1"


def test_large_numbering_matches_window(spark, tmp_path):
    from titlewave.operators.ordered import number_rows
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    got = number_rows(df, [F.col("v")], "n", str(tmp_path / "big"))
    assert sorted((r.v, r.n) for r in got.collect()) == [(v, i + 1) for i, v in
                                                         enumerate(sorted(r.v for r in df.collect()))]


def _edits(spark, rows):
    cols = ["request_id", "requested_at", "op", "show_id", *PAYLOAD]
    full = []
    for rid, op, key, title in rows:
        t = _title(key, title)
        full.append((rid, dt.datetime(2026, 3, 5), op, key, *[
            None if c == "date_added" else v for c, v in zip(PAYLOAD, t[1:])]))
    schema = ("request_id long, requested_at timestamp, op string, show_id string, type string, title string, "
              "director string, cast string, country string, date_added string, release_year int, rating string, "
              "duration string, listed_in string, description string")
    return spark.createDataFrame(full, schema).select(*cols)


def test_mutation_outcomes(spark):
    cat = spark.createDataFrame([_title("s1")], TYPED_TITLE_SCHEMA)
    e = _edits(spark, [(1, "upsert", "s1", "A"), (2, "upsert", "s2", "A"), (3, "upsert", None, "A"),
                       (4, "replace", "s1", "A"), (5, "replace", "s2", "A"), (6, "replace", None, "A"),
                       (7, "delete", "s1", None), (8, "delete", "s2", None), (9, "delete", None, None)])
    _, up = mutations.upsert_rows(cat, e)
    _, rep = mutations.replace_existing(cat, e)
    _, dele = mutations.delete_existing(cat, e)
    outcome = {r.request_id: r.outcome for d in (up, rep, dele) for r in d.collect()}
    assert outcome == {1: "replaced", 2: "inserted", 3: "rejected", 4: "replaced", 5: "not_found",
                       6: "rejected", 7: "deleted", 8: "not_found", 9: "rejected"}


def test_insert_rules_and_superseded(spark, tmp_path):
    cat = spark.createDataFrame([_title("s1")], TYPED_TITLE_SCHEMA)
    e = _edits(spark, [(1, "insert", "s1", "A"), (2, "insert", "s5", ""), (3, "insert", "s6", "A"),
                       (4, "insert", "s6", "B"), (5, "insert", None, "C")])
    nxt, out = mutations.insert_if_absent(cat, e, str(tmp_path / "ids"))
    assert {r.request_id: (r.show_id, r.outcome) for r in out.collect()} == {
        1: ("s1", "exists"), 2: ("s5", "rejected"), 3: ("s6", "superseded"), 4: ("s6", "inserted"),
        5: ("s2", "inserted")}
    assert {r.show_id: r.title for r in nxt.collect()} == {"s1": "A", "s6": "B", "s2": "C"}


def test_replace_stores_nulls_and_zero_year(spark):
    cat = spark.createDataFrame([_title("s1")], TYPED_TITLE_SCHEMA)
    e = _edits(spark, [(1, "replace", "s1", "B")]).withColumn("director", F.lit(None).cast("string")) \
        .withColumn("release_year", F.lit(None).cast("int"))
    nxt, _ = mutations.replace_existing(cat, e)
    row = nxt.first()
    assert (row.title, row.director, row.release_year) == ("B", None, 0)


MESSAGE = (
    "✨ *New Data:*\n\n*show_id:* s1\n*cast:* Actor One, Actor Two\n*country:* Norway\n"
    "*date_added:* 2021-09-25\n*description:* A ferry is late.\n*director:* null\n*duration:* 90 min\n"
    "*listed_in:* Dramas, Comedies\n*rating:* PG\n*release_year:* 2020\n*title:* Paper Harbour\n*type:* Movie\n"
)


def _text_state(spark, rows):
    from titlewave.schema import TEXT_STATE_SCHEMA
    return spark.createDataFrame(rows, TEXT_STATE_SCHEMA)


def _text_row(key, flag, title="Paper Harbour"):
    # show_id, cast, country, date_added, description, director, duration, listed_in, rating,
    # release_year, title, type, logg
    return (key, "Actor One, Actor Two", "Norway", "2021-09-25", "A ferry is late.", None, "90 min",
            "Dramas, Comedies", "PG", "2020", title, "Movie", flag)


def test_message_text_is_exact(spark):
    st = _text_state(spark, [_text_row("s1", "new data")])
    assert notify.render(st).first().message == MESSAGE


def test_cycle_two_subscribers(spark, tmp_path):
    st = _text_state(spark, [_text_row("s1", "new data"), _text_row("s2", "updated"),
                             _text_row("s3", "deleted"), _text_row("s4", "no changes")])
    subs = spark.createDataFrame([(10,), (-20,)], "chat_id long")
    ledger = spark.createDataFrame([], "chat_id long, show_id string, fingerprint string")
    out, nxt, led = notify.notify_cycle(st, subs, ledger, str(tmp_path / "a"))
    got = sorted((r.chat_id, r.seq, r.show_id) for r in out.collect())
    assert got == [(-20, 1, "s1"), (-20, 2, "s2"), (-20, 3, "s3"), (10, 1, "s1"), (10, 2, "s2"), (10, 3, "s3")]
    assert {r.show_id: r.logg for r in nxt.collect()} == {"s1": "no changes", "s2": "no changes",
                                                          "s4": "no changes"}
    out2, _, _ = notify.notify_cycle(nxt, subs, led, str(tmp_path / "b"))
    assert out2.count() == 0


def test_repeat_is_suppressed_but_acknowledged(spark, tmp_path):
    st = _text_state(spark, [_text_row("s1", "new data"), _text_row("s2", "updated")])
    subs = spark.createDataFrame([(10,), (11,)], "chat_id long")
    fp = notify.fingerprints(notify.render(st)).filter("show_id = 's1'").first().fingerprint
    ledger = spark.createDataFrame([(10, "s1", fp)], "chat_id long, show_id string, fingerprint string")
    out, nxt, _ = notify.notify_cycle(st, subs, ledger, str(tmp_path / "c"))
    assert sorted((r.chat_id, r.seq, r.show_id) for r in out.collect()) == [
        (10, 1, "s2"), (11, 1, "s1"), (11, 2, "s2")]
    assert {r.logg for r in nxt.collect()} == {"no changes"}


def test_no_subscribers_sends_and_acknowledges_nothing(spark, tmp_path):
    st = _text_state(spark, [_text_row("s1", "new data"), _text_row("s3", "deleted")])
    subs = spark.createDataFrame([], "chat_id long")
    ledger = spark.createDataFrame([], "chat_id long, show_id string, fingerprint string")
    out, nxt, _ = notify.notify_cycle(st, subs, ledger, str(tmp_path / "d"))
    assert out.count() == 0
    assert sorted((r.show_id, r.logg) for r in nxt.collect()) == [("s1", "new data"), ("s3", "deleted")]


def test_subscriber_lines(spark, tmp_path):
    # Made-up list lines, including padding, a carriage return and junk.
    lines = spark.createDataFrame([(" 12 ",), ("12\r",), ("+4412",), ("",), ("1e9",), ("-7",),
                                   ("99999999999999999999",), ("abc",)], "line string")
    assert sorted(r.chat_id for r in subs_src.chat_ids(lines).collect()) == [-7, 12, 4412]
    assert sorted(r.line for r in subs_src.rejects(lines).collect()) == sorted(
        ["", "1e9", "99999999999999999999", "abc"])
    assert subs_src.read_lines(spark, str(tmp_path / "missing")).count() == 0
    path = str(tmp_path / "saved")
    subs_src.save(subs_src.chat_ids(lines), path)
    assert sorted(r.chat_id for r in subs_src.chat_ids(subs_src.read_lines(spark, path)).collect()) == [-7, 12, 4412]


def test_missing_subscriber_table_is_an_empty_list(spark, tmp_path):
    from titlewave.plans import common
    assert common.subscribers(spark, str(tmp_path)).count() == 0


def test_an_empty_snapshot_deletes_nothing(spark):
    state = common.typed_state(spark, tables("sf0.001"))
    empty = state.limit(0)
    assert diff.detect_deletes(empty, state).isEmpty()
    assert diff.snapshot_diff(empty, state).isEmpty()


def test_only_one_whole_json_object_is_a_record(spark):
    # made-up messages: junk behind an object, two objects, single quotes, a list, a keyless object
    texts = ['{"show_id":"s1"}', '{"show_id":"s1"} trailing', '{"show_id":"s1"} {"show_id":"s2"}', "{'show_id':'s1'}",
             '[{"show_id":"s1"}]', '{"show_id":"s1"}] junk', '{"show_id":"s1"}} junk', '{"title":"x"} junk', '{"title":"x"}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("v", F.col("t").cast("binary"))
    parsed = rows.withColumn("key", wire.parse_record("t")["show_id"])
    reasons = [r[0] for r in parsed.orderBy("i").select(wire.reject_reason("v", "t", "key")).collect()]
    assert reasons == [None, *[wire.MALFORMED] * 7, wire.MISSING_KEY]
