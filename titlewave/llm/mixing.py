"""Mix document sources to target weights by systematic sampling.

The mix holds a given multiple of all words, shared among the sources by weight. No
source gives more than a fixed multiple of its own words; what it cannot give is
shared among the others by weight. Each document of a source is expected equally
often. The expected copies are summed along the source's documents in order of size,
one random offset is added, and a document is taken once for every whole number its
sum crosses. Neighbours in that order are alike in size, so the words taken stay
close to the target, within about one largest document.

Null and empty texts have size 0 and may be taken, at no cost. Null is a source of its
own, last in order. Repeated rows are separate documents. Reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from titlewave.session import materialize, run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: Documents that one task puts in order.
ORDERED_ROWS = 1_000_000


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: int) -> DataFrame:
    """``source, source_size, target`` with one row per source; ``sizes`` holds ``source, size``.

    Sources fill up in order of capacity by weight. The level at which the words
    that are left just suffice is the highest found at any place in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    so_far, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    given = F.array(*(F.lit(float(w)) for w in weights))
    filled = F.coalesce(F.sum("most").over(so_far), F.lit(0.0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(given, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(most_copies))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(every) * total_share - filled) / F.sum("weight").over(after))
        .withColumn("target", F.least("most", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``total_share`` must not exceed ``most_copies``. ``weights`` repeat along the
    sources in code point order.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows, run_folder(docs.sparkSession, "sizes"))
    targets = source_targets(rows, weights, total_share, most_copies)

    # place along the source: rows in earlier parts, then the row's own place in its part
    parts = 1 + rows.count() // ORDERED_ROWS
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    part = ["source", "size", "part"]
    earlier = Window.partitionBy("source").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(part).agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    first = before.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "n")
    first = first.select(*(F.col(c).alias(f"_{c}") for c in part), "before", "source_size", "target")
    same = F.lit(True)
    for c in part:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    place = F.col("before") + F.row_number().over(Window.partitionBy(part).orderBy("doc_id", "row"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(expected * F.col("place") + offset) - F.floor(expected * (F.col("place") - 1) + offset)
    return (
        rows.join(first, same)
        .withColumn("place", place)
        .withColumn("copies", F.least(crossed, F.lit(most_copies)).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Rows that share id, source and size are taken equally often: as often as the most taken of them.
    """
    taken = mix_sources(docs, weights, total_share).where("copies > 0")
    key = F.struct("doc_id", "source", "size")
    taken = taken.groupBy(key.alias("key")).agg(F.max("copies").alias("copies"))
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    keyed = docs.select(F.struct("doc_id", "source", size.alias("size")).alias("key"), F.struct("*").alias("doc"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return keyed.join(taken, "key").select("doc", copies).select("doc.*")
