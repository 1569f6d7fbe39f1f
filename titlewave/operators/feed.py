"""Operators over parsed feed messages: winners per key, snapshot tables, counts.

Every per-key step here is an aggregate with map-side partial results, so a
key that is re-sent constantly (a third of all messages, say) is reduced
inside each input partition before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlewave.schema import KEY, PAYLOAD

MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def _order() -> F.Column:
    return F.struct(*[F.col(c) for c in MESSAGE_ORDER])


def snapshot_titles(typed_records: DataFrame, snapshot_id: int | None = None) -> DataFrame:
    """The catalog as snapshots published it: the last record per key wins.

    Records are ordered by publish time, then partition, then offset. Late
    records count in the snapshot they are stamped with. With ``snapshot_id``
    one snapshot is returned (without the stamp column); otherwise all of
    them, with ``snapshot_id``.
    """
    recs = typed_records
    if snapshot_id is not None:
        recs = recs.filter(F.col("snapshot_id") == F.lit(snapshot_id))
    win = recs.groupBy("snapshot_id", KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in PAYLOAD]), _order()).alias("_w"))
    cols = [KEY, *[F.col("_w").getField(c).alias(c) for c in PAYLOAD]]
    if snapshot_id is not None:
        return win.select(*cols)
    return win.select("snapshot_id", *cols)


def dedup_latest(recs: DataFrame) -> DataFrame:
    """Per snapshot and key: the winning message's position and the number of distinct messages."""
    per_msg = recs.groupBy("snapshot_id", KEY, "partition", "offset").agg(
        F.max("timestamp").alias("timestamp"))
    return per_msg.groupBy("snapshot_id", KEY).agg(
        F.max_by(F.struct("partition", "offset"), _order()).alias("_w"),
        F.count(F.lit(1)).alias("n_messages"),
    ).select("snapshot_id", KEY, F.col("_w.partition").alias("partition"),
             F.col("_w.offset").alias("offset"), "n_messages")


def batch_counts(classified: DataFrame) -> DataFrame:
    """Per snapshot: messages, records, rejects and distinct keys among records.

    ``classified`` holds one row per message (replays removed) with ``reason``
    null for records.
    """
    return classified.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("reason").isNull()).alias("n_records"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejects"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col(KEY))).alias("n_keys"),
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Messages published after a later snapshot had already begun.

    ``first_later_ts`` is the earliest publish time among messages of any
    later snapshot. The per-snapshot table has one row per snapshot, so
    Spark broadcasts it at run time when it is small.
    """
    starts = messages.groupBy("snapshot_id").agg(F.min("timestamp").alias("_start"))
    w = Window.orderBy(F.col("snapshot_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = starts.select("snapshot_id", F.min("_start").over(w).alias("first_later_ts"))
    return (messages.join(later, "snapshot_id", "inner")
            .filter(F.col("timestamp") > F.col("first_later_ts"))
            .select("partition", "offset", "snapshot_id", "timestamp", "first_later_ts"))


def key_conflicts(typed_records: DataFrame) -> DataFrame:
    """Keys with two or more different contents within one snapshot."""
    content = F.struct(*[F.col(c) for c in PAYLOAD])
    versions = typed_records.select("snapshot_id", KEY, content.alias("_c")).distinct()
    return (versions.groupBy("snapshot_id", KEY).agg(F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_versions") >= 2))


def approx_key_counts(recs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per snapshot (HyperLogLog++, relative error ``rsd``)."""
    return recs.groupBy("snapshot_id").agg(
        F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_keys"))


def late_records(classified: DataFrame, grace: dt.timedelta) -> DataFrame:
    """Records that a stream would miss if it applied each snapshot ``grace`` after the next one began.

    ``classified`` holds one row per message, rejects included: they count for
    the times. ``missed`` tells that no record of the key came in time.
    ``arrival_batch`` is the newest snapshot begun when the record came. The last
    snapshot is applied at the end of the feed, so nothing is late for it.
    """
    starts = classified.groupBy("snapshot_id").agg(F.min("timestamp").alias("_start"))
    after = Window.orderBy(F.col("snapshot_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    applied = starts.select("snapshot_id", (F.min("_start").over(after) + F.lit(grace)).alias("_applied"))
    recs = classified.where("reason is null").join(F.broadcast(applied), "snapshot_id").withColumn(
        "_late", F.coalesce(F.col("timestamp") > F.col("_applied"), F.lit(False)))
    late = recs.where("_late").select("partition", "offset", "snapshot_id", KEY, "timestamp")
    timely = recs.where("not _late").select("snapshot_id", KEY).distinct().withColumn("_timely", F.lit(True))
    # One row per snapshot: which snapshots had begun by a given time is a lookup in a short list.
    begun = starts.agg(F.collect_list(F.struct("snapshot_id", "_start")).alias("_begun"))
    newest = F.array_max(F.transform(F.filter("_begun", lambda s: s["_start"] <= F.col("timestamp")),
                                     lambda s: s["snapshot_id"]))
    return (late.join(timely, ["snapshot_id", KEY], "left").join(F.broadcast(begun))
            .select("partition", "offset", "snapshot_id", KEY, newest.alias("arrival_batch"),
                    F.col("_timely").isNull().alias("missed")))
