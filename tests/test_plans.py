"""Physical plans: filters reach the scan, the diff is one join, nothing runs in Python."""

from __future__ import annotations

import pytest

from tests.conftest import tables
from titlewave.operators import catalog, diff, notify
from titlewave.plans import common
from titlewave.plans.registry import JOBS

FOLDER = "sf0.001"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pending_filter_is_pushed_to_the_scan(spark):
    plan = _plan(notify.pending(common.text_state(spark, tables(FOLDER))))
    assert "PushedFilters: [In(logg" in plan


def test_lookup_reads_only_what_it_needs(spark):
    cat = common.catalog(spark, tables(FOLDER))
    plan = _plan(catalog.lookup(cat, common.edits(spark, tables(FOLDER))))
    assert "IsNotNull(show_id)" in plan
    assert "ReadSchema: struct<show_id:string>" in plan


def test_snapshot_filter_is_pushed_to_the_feed_scan(spark):
    plan = _plan(common.snapshot(spark, tables(FOLDER), 3))
    assert "EqualTo(snapshot_id,3)" in plan


def test_diff_is_one_join(spark):
    d = diff.snapshot_diff(common.snapshot(spark, tables(FOLDER), 1), common.typed_state(spark, tables(FOLDER)))
    plan = _plan(d)
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") == 1


def test_feed_is_parsed_once(spark):
    plan = _plan(common.records(spark, tables(FOLDER)))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("name", ["snapshot_diff", "feed_batch_counts", "catalog_edit_batch",
                                  "suppress_repeats", "getlatest_replies", "csv_import_catalog",
                                  "feed_change_log", "subscribe"])
def test_no_python_evaluation(spark, name):
    plan = _plan(JOBS[name](spark, tables(FOLDER)))
    assert not any(node in plan for node in PYTHON_NODES)
