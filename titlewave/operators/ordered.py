"""Ordered scans within keys that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task. When a key may hold a large share of all rows, the scans here split
each key's rows into buckets of a monotone bucket expression (for example the
sequence number divided by a width). Each bucket is scanned in its own window
partition, and the value carried in from earlier buckets is computed from one
summary row per bucket, so the largest window partition holds at most one
bucket of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlewave.session import materialize

BUCKET = "_tw_bucket"

# Default bucket width for dense integer orders (ids, sequence numbers, ranks).
DEFAULT_WIDTH = 65536


def integer_buckets(order_col: str, width: int = DEFAULT_WIDTH) -> Column:
    """Bucket expression for a dense integer order column."""
    return F.floor(F.col(order_col) / F.lit(width))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``right`` (keys prefixed ``_r_``) on keys and bucket, null keys matching."""
    renamed = right
    for k in list(keys) + [BUCKET]:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in list(keys) + [BUCKET]]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in list(keys) + [BUCKET]])


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the latest earlier row with the same keys where it is not null.

    "Earlier" follows ``order`` (ascending, plain expressions), which must be a
    total order within the keys;
    ``bucket`` must not decrease along that order. The first row of a key, and
    rows with no earlier non-null value, get null. ``lag`` is the special
    case of a value that is never null.
    """
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    d = df.withColumn(BUCKET, bucket).withColumn("_tw_v", value)
    w_in = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_tw_in", F.last("_tw_v", ignorenulls=True).over(w_in))
    ord_key = F.struct(*order)
    tails = d.groupBy(*keys, BUCKET).agg(
        F.max_by(F.col("_tw_v"), F.when(F.col("_tw_v").isNotNull(), ord_key)).alias("_tw_tail"))
    w_b = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, BUCKET,
                         F.last("_tw_tail", ignorenulls=True).over(w_b).alias("_tw_carry"))
    joined = _join_on_keys(d, carry, keys)
    return joined.withColumn(out, F.coalesce("_tw_in", "_tw_carry")).drop(
        BUCKET, "_tw_v", "_tw_in", "_tw_carry")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows with the same keys up to this row.

    With ``include_current=False`` the sum covers strictly earlier rows only.
    ``order`` is ascending, as plain expressions.
    """
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    d = df.withColumn(BUCKET, bucket).withColumn("_tw_v", F.coalesce(value, F.lit(0)))
    end = 0 if include_current else -1
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_tw_in", F.sum("_tw_v").over(w_in))
    totals = d.groupBy(*keys, BUCKET).agg(F.sum("_tw_v").alias("_tw_total"))
    w_b = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BUCKET, F.sum("_tw_total").over(w_b).alias("_tw_carry"))
    joined = _join_on_keys(d, carry, keys)
    return joined.withColumn(
        out, F.coalesce("_tw_in", F.lit(0)) + F.coalesce("_tw_carry", F.lit(0))
    ).drop(BUCKET, "_tw_v", "_tw_in", "_tw_carry")


def number_rows(df: DataFrame, order: Sequence[Column], out: str, scratch: str) -> DataFrame:
    """Add ``out``: consecutive numbers 1..n following ``order`` (a total order).

    Rows are range-partitioned and sorted by ``order``; each partition numbers
    its own rows, and a partition's offset is the count of rows in the
    partitions before it. No step gathers all rows in one task. The tagged
    rows are written to ``scratch`` once, so the numbering stays fixed even if
    an executor is lost and work is redone.
    """
    order = list(order)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_tw_part", F.spark_partition_id())
        .withColumn("_tw_id", F.monotonically_increasing_id())
    )
    tagged = tagged.withColumn(
        "_tw_local", F.col("_tw_id") - F.shiftleft(F.col("_tw_part").cast("long"), 33) + 1
    ).drop("_tw_id")
    stable = materialize(tagged, scratch)
    # One row per partition: the offsets table is bounded by the partition count.
    counts = stable.groupBy("_tw_part").agg(F.count(F.lit(1)).alias("_tw_n"))
    w = Window.orderBy("_tw_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_tw_part", F.coalesce(F.sum("_tw_n").over(w), F.lit(0)).alias("_tw_off"))
    numbered = stable.join(F.broadcast(offsets), "_tw_part", "left")
    return numbered.withColumn(out, (F.col("_tw_off") + F.col("_tw_local")).cast("long")).drop(
        "_tw_part", "_tw_local", "_tw_off")


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among strictly earlier rows with the same keys, or null."""
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    d = df.withColumn(BUCKET, bucket).withColumn("_tw_v", value)
    earlier = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_tw_in", F.max("_tw_v").over(earlier))
    tops = d.groupBy(*keys, BUCKET).agg(F.max("_tw_v").alias("_tw_top"))
    w_b = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*keys, BUCKET, F.max("_tw_top").over(w_b).alias("_tw_carry"))
    joined = _join_on_keys(d, carry, keys)
    return joined.withColumn(out, F.greatest("_tw_in", "_tw_carry")).drop(BUCKET, "_tw_v", "_tw_in", "_tw_carry")
