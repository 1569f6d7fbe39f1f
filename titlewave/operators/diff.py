"""Snapshot diff: compare a complete snapshot of the catalog with stored state.

A snapshot holds one typed row per key. Stored state holds the last known row
per key and its flag (``logg``). Rows are flagged ``new data``, ``updated`` or
``deleted``; unchanged keys give no row.

The default rules compare null-safely (a change to or from null is a change)
and diff against live rows only, so a tombstone is never deleted twice and a
returning title is new. ``compat=True`` selects the compatibility rules instead: a
null on either side hides a change, and tombstones count as stored rows.

The whole diff is one full outer equi-join on the key, so each side is
shuffled once; keys are unique on both sides, so no key is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlewave.schema import DELETED, FLAG, KEY, NEW, PAYLOAD, UNCHANGED, UPDATED
from titlewave.sources.state import live_rows


def _field(side: str, c: str) -> Column:
    return F.col(side).getField(c)


def row_changed(left: str, right: str, columns: list[str] = PAYLOAD, compat: bool = False) -> Column:
    """True when any column differs between two struct columns.

    Null-safe by default. With ``compat`` a column counts only when it is
    non-null on both sides and differs.
    """
    if compat:
        parts = [F.coalesce(_field(left, c) != _field(right, c), F.lit(False)) for c in columns]
    else:
        parts = [~_field(left, c).eqNullSafe(_field(right, c)) for c in columns]
    return reduce(lambda a, b: a | b, parts)


def _sides(snapshot: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    s = snapshot.select(*keys, F.struct(*[F.col(c) for c in PAYLOAD]).alias("_s"))
    t = stored.select(*keys, F.struct(*[F.col(c) for c in PAYLOAD]).alias("_t"))
    return s.join(t, keys, "full_outer")


def _flag(compat: bool) -> Column:
    return (
        F.when(F.col("_t").isNull(), F.lit(NEW))
        .when(F.col("_s").isNull(), F.lit(DELETED))
        .when(row_changed("_s", "_t", compat=compat), F.lit(UPDATED))
    )


def diff_joined(snapshot: DataFrame, stored: DataFrame, keys: list[str], compat: bool) -> DataFrame:
    """Changed rows of a full outer join on ``keys``: keys, eleven columns, flag."""
    j = _sides(snapshot, stored, keys).withColumn(FLAG, _flag(compat)).filter(F.col(FLAG).isNotNull())
    pick = F.when(F.col(FLAG) == DELETED, F.col("_t")).otherwise(F.col("_s"))
    return j.select(*keys, *[pick.getField(c).alias(c) for c in PAYLOAD], FLAG)


def _unless_empty(stored: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The stored rows, or none when the snapshot has no rows: an empty snapshot deletes nothing."""
    filled = snapshot.limit(1).select(F.lit(1).alias("_filled"))
    return stored.withColumn("_filled", F.lit(1)).join(F.broadcast(filled), "_filled", "left_semi").drop("_filled")


def snapshot_diff(snapshot: DataFrame, state: DataFrame, compat: bool = False, filled: bool = False) -> DataFrame:
    """Flag each changed key: snapshot columns for new and updated rows, stored ones for deletions.

    An empty snapshot changes nothing. Callers that know the snapshot has rows
    say so with ``filled`` and save the check.
    """
    stored = state if compat else live_rows(state)
    stored = stored if filled else _unless_empty(stored, snapshot)
    return diff_joined(snapshot, stored, [KEY], compat)


def detect_inserts(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Snapshot rows whose key has no live stored row."""
    return snapshot.join(live_rows(state).select(KEY), KEY, "left_anti").select(KEY, *PAYLOAD)


def detect_deletes(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Live stored rows whose key the snapshot no longer holds, with stored columns; none for an empty snapshot."""
    return _unless_empty(live_rows(state), snapshot).join(snapshot.select(KEY), KEY, "left_anti").select(KEY, *PAYLOAD)


def detect_updates(snapshot: DataFrame, state: DataFrame, compat: bool = False) -> DataFrame:
    """Snapshot rows whose content differs from their live stored row."""
    s = snapshot.select(KEY, F.struct(*[F.col(c) for c in PAYLOAD]).alias("_s"))
    t = live_rows(state).select(KEY, F.struct(*[F.col(c) for c in PAYLOAD]).alias("_t"))
    j = s.join(t, KEY, "inner").filter(row_changed("_s", "_t", compat=compat))
    return j.select(KEY, *[F.col("_s").getField(c).alias(c) for c in PAYLOAD])


def changed_columns(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """For each updated key, the names of the columns that differ, in catalog order."""
    s = snapshot.select(KEY, F.struct(*[F.col(c) for c in PAYLOAD]).alias("_s"))
    t = live_rows(state).select(KEY, F.struct(*[F.col(c) for c in PAYLOAD]).alias("_t"))
    names = F.array_compact(F.array(*[
        F.when(~_field("_s", c).eqNullSafe(_field("_t", c)), F.lit(c)) for c in PAYLOAD]))
    return (s.join(t, KEY, "inner").select(KEY, names.alias("changed"))
            .filter(F.size("changed") > 0))


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The next state: a key with a change row takes it, every other stored row stays."""
    cols = [KEY, *PAYLOAD, FLAG]
    kept = state.join(changes.select(KEY), KEY, "left_anti")
    return kept.select(*cols).unionByName(changes.select(*cols))


def bootstrap(snapshot: DataFrame) -> DataFrame:
    """A first load into an empty state: every row stored with ``no changes``."""
    return snapshot.select(KEY, *PAYLOAD, F.lit(UNCHANGED).alias(FLAG))


def apply_snapshot(state: DataFrame, snapshot: DataFrame, snapshot_empty: bool | None = None,
                   state_empty: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply one complete snapshot to the state: ``(changes, next_state)``.

    An empty snapshot changes nothing (it is not a deletion of everything),
    and a snapshot loaded into an empty state flags nothing. Callers that
    already know whether either side is empty pass it and save a scan.
    """
    none = state.limit(0).select(KEY, *PAYLOAD, FLAG)
    if snapshot.isEmpty() if snapshot_empty is None else snapshot_empty:
        return none, state
    if state.isEmpty() if state_empty is None else state_empty:
        return none, bootstrap(snapshot)
    changes = snapshot_diff(snapshot, state, filled=True)
    return changes, apply_changes(state, changes)
