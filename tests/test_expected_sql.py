"""Every job with a plain-SQL statement returns exactly what DuckDB returns for it."""

from __future__ import annotations

import pytest

from tests.conftest import duck_for, duck_rows, rows_of, tables
from titlewave.plans.expected_sql import BY_QUERY
from titlewave.plans.registry import JOBS

FOLDERS = ["sf0.001", "odd"]
_CONNECTIONS = {}


def _con(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_for(tables(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, folder, name):
    cols, expected = duck_rows(_con(folder), BY_QUERY[name])
    df = JOBS[name](spark, tables(folder))
    assert df.columns == cols
    assert rows_of(df.collect()) == expected
