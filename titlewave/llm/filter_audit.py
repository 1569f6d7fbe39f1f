"""Which of five text filters removes what, for every order in which they can run.

A document's failures form one of 32 masks. With filters applied left to right, a
document goes at the first filter it fails, and all orders that begin alike remove it
alike. In lexicographic order those orders lie side by side, so each removal of a mask
covers one interval of ranks: its count is added at the interval's start and taken off
behind its end, and a prefix sum over the 120 ranks gives every order's totals.

Documents are read once. Copies are recognised by a digest of the text: only the
smallest id of a text passes the copy filter, and all rows with that id. Null texts
count as empty, so they are copies of each other. A row without id is no copy of
anything. A document labelled twice counts as good, or toxic, if any label says so.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from titlewave.session import materialize, run_folder

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKS = "[#$%&*|]"

_SPACES = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failure_mask(text: Column) -> Column:
    """Bits of the failed filters A to D: too short, repetitive, too many capitals, odd marks."""
    words = F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    failed = [
        n_words < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words,
        100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.length(text).cast("long"),
        text.rlike(MARKS),
    ]
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failed)), F.lit(0))


def removal_intervals() -> list[tuple[int, int, int, int]]:
    """``mask, step, start, end``: the ranks of the orders that remove a mask at a step.

    Orders that share their first ``step`` filters are neighbours, so they are named by
    that beginning: filters the mask passes, then one it fails.
    """
    found = []
    for step in range(1, len(FILTERS) + 1):
        width = factorial(len(FILTERS) - step)
        for place, beginning in enumerate(permutations(range(len(FILTERS)), step)):
            for mask in range(1, 1 << len(FILTERS)):
                if mask >> beginning[-1] & 1 and not any(mask >> f & 1 for f in beginning[:-1]):
                    found.append((mask, step, place * width, (place + 1) * width))
    return found


def _masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones of each part and failure mask."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), failure_mask(F.col("text")).alias("mask"))
    rows = materialize(rows, run_folder(docs.sparkSession, "filter-masks"))
    # Whether a row is the first of its text is asked by id, so that copies don't gather.
    named = rows.where("doc_id is not null")
    firsts = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.col("digest").alias("first_digest"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("good"), F.max("toxic").alias("toxic"))
    judged = named.join(marks, "doc_id", "left").join(firsts.groupBy("doc_id").agg(
        F.collect_set("first_digest").alias("firsts")), "doc_id", "left")
    is_first = F.coalesce(F.array_contains("firsts", F.col("digest")), F.lit(False))
    copied = F.when(is_first, F.col("mask")).otherwise(F.col("mask") + (1 << 4))
    one = lambda c: F.coalesce((F.col(c) == 1).cast("long"), F.lit(0)).alias(c)
    parts = judged.select("part", copied.alias("mask"), one("good"), one("toxic")).unionByName(
        rows.where("doc_id is null").select("part", "mask", F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("toxic")))
    return parts.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step, with what that step keeps, removes and loses.

    ``docs`` holds ``doc_id, text, source`` and ``labels`` ``doc_id, quality, toxic``; a
    part is one source, and rows without source form the part ``''``. Returns ``part,
    filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley``. A table without rows gives no parts.
    """
    spark = docs.sparkSession
    masks = materialize(_masks(docs, labels), run_folder(spark, "filter-mask-counts"))
    intervals = spark.createDataFrame(removal_intervals(), "mask int, step int, start int, end int")
    orders = spark.createDataFrame(
        [(rank, "".join(order)) for rank, order in enumerate(permutations(FILTERS))], "rank int, filter_order string")

    measures = ["removed", "good_lost", "toxic_lost"]
    covered = masks.join(F.broadcast(intervals), "mask")
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))).alias("at")
    changes = covered.select("part", "step", "n", "good", "toxic", ends).select(
        "part", "step", "at.rank", *[(F.col(c) * F.col("at.sign")).alias(m) for c, m in zip(("n", "good", "toxic"), measures)])
    passes = F.lit(0).cast("long")
    grid = masks.select("part").distinct().select(
        "part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(len(FILTERS)) - 1))).alias("rank"),
        *[passes.alias(m) for m in measures])
    steps = changes.unionByName(grid).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in measures])
    along_ranks = Window.partitionBy("part", "step").orderBy("rank")
    totals = steps.select("part", "step", "rank", *[F.sum(m).over(along_ranks).alias(m) for m in measures])

    fails = lambda f: F.sum(F.when(F.col("mask").bitwiseAND(1 << f) != 0, F.col("n")).otherwise(0))
    only = lambda f: F.sum(F.when(F.col("mask") == 1 << f, F.col("n")).otherwise(0))
    per_filter = masks.groupBy("part").agg(
        F.sum("n").alias("documents"),
        F.map_from_arrays(F.array(*map(F.lit, FILTERS)), F.array(*[
            F.struct(fails(f).alias("failing"), only(f).alias("unique")) for f in range(len(FILTERS))])).alias("filters"))

    own = F.element_at("filters", F.col("filter"))
    earlier = Window.partitionBy("part", "rank").orderBy("step")
    named = totals.join(F.broadcast(orders), "rank").join(per_filter, "part").withColumn(
        "filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.sum("removed").over(earlier)).alias("kept"),
        "removed",
        (own["failing"] - F.col("removed")).alias("redundant"),
        own["unique"].alias("unique_fails"),
        "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
