"""A Merkle manifest: one digest that vouches for every row of a table, with a proof per row.

Every row is a leaf. The leaves of one language, in id order, form a tree, and the roots
of the languages form the tree above. Positions are worked out without gathering a
language, and aligned runs of leaves go to builders. A builder appends each node to its
log the moment its children are complete, which is postorder. The place of any node in
such a log follows from the sizes of the subtrees before it, so siblings are addressed
without an index. The roots of the runs are the leaves of the next, much shorter, tier.

Null fields are part of a leaf like any value. Repeated ids keep a fixed order by leaf;
rows without id come first. A table without rows has no root and gives no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titlewave.operators.ordered import number_rows
from titlewave.session import materialize, run_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Leaves of one builder: a power of two, so runs are whole subtrees.
RUN = 4096

STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes and its value, or ``-`` for null."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def join_digests(digests: str) -> str:
    """The parent of nodes whose hexadecimal digests are given end to end."""
    return sha256(digests.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return (leaves - 1).bit_length()


def write_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a subtree in the order in which they are complete; the root comes last."""
    log, waiting = [], ["" for _ in range(levels + 1)]
    for place, digest in enumerate(leaves):
        log.append(digest)
        level = 0
        # A pair is complete with its odd member, a run's rest with the last leaf.
        while level < levels and (place >> level & 1 or place == len(leaves) - 1):
            digest = join_digests(waiting[level] + digest)
            waiting[level] = ""
            log.append(digest)
            level += 1
        waiting[level] = digest
    return log


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where a log of ``leaves`` leaves holds the node ``index`` of ``level``.

    Before it stand the nodes of its own subtree and of all before it, up to its level,
    and the higher nodes that were complete when its first leaf came.
    """
    first, end = index << level, min(index + 1 << level, leaves)
    below = sum(-(-end >> j) for j in range(level + 1))
    return below + sum(first >> j for j in range(level + 1, levels + 1)) - 1


def sibling_steps(log: list[str], place: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """What stands before and after a leaf's ancestors, level by level; both are empty for a node alone."""
    steps = []
    for level in range(levels):
        index = place >> level
        beside = index ^ 1
        text = log[log_position(level, beside, leaves, levels)] if beside << level < leaves else ""
        steps.append({"before": text, "after": ""} if index & 1 else {"before": "", "after": text})
    return steps


def _build_run(nodes: pa.Table, size: int) -> pa.Table:
    nodes = nodes.sort_by("place")
    tree, run, count = (nodes[c][0].as_py() for c in ("tree", "run", "count"))
    log = write_log(nodes["digest"].to_pylist(), height(min(count, size)))
    return pa.table({"tree": [tree], "run": [run], "count": [count], "log": [log], "digest": [log[-1]]})


def _extend_steps(nodes: pa.Table, logs: pa.Table, size: int) -> pa.Table:
    """Add each node's steps through its run to those of the run's root."""
    log, above = logs["log"][0].as_py(), logs["steps"][0].as_py()
    levels = height(min(nodes["count"][0].as_py(), size))
    steps = [sibling_steps(log, place % size, nodes.num_rows, levels) + above for place in nodes["place"].to_pylist()]
    nodes = nodes.append_column("steps", pa.array(steps, pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.repeat(logs[name][0], nodes.num_rows))
    return nodes


def _with_steps(nodes: DataFrame, largest: int, above_roots) -> DataFrame:
    """Add ``steps, subroot, root`` to the nodes of one tier: ``tree, place, count, digest`` and more.

    ``largest`` is the node count of the largest tree; ``above_roots`` gives, for the
    root of every tree, the same three columns.
    """
    spark, size = nodes.sparkSession, RUN
    nodes = nodes.withColumn("run", F.floor(F.col("place") / size).cast("long"))
    logs = nodes.select("tree", "run", "count", "place", "digest").groupBy("tree", "run").applyInArrow(
        lambda run: _build_run(run, size), "tree long, run long, count long, log array<string>, digest string")
    logs = materialize(logs, run_folder(spark, "manifest-log"))
    roots = logs.select("tree", F.col("run").alias("place"), F.ceil(F.col("count") / size).cast("long").alias("count"), "digest")
    if largest > size:
        above = _with_steps(roots, -(-largest // size), above_roots)
    else:
        above = above_roots(roots)
    logs = logs.select("tree", "run", "log").join(
        above.select("tree", F.col("place").alias("run"), "steps", "subroot", "root"), ["tree", "run"])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.groupBy("tree", "run").cogroup(logs.groupBy("tree", "run")).applyInArrow(
        lambda run, log: _extend_steps(run, log, size), f"{schema}, steps {STEPS}, subroot string, root string").drop("run")


def _above_languages(roots: DataFrame) -> DataFrame:
    """``steps, subroot, root`` for the root of every language: its way through the tree of languages."""
    spark = roots.sparkSession
    numbered = number_rows(roots.select("tree", "digest"), [F.col("tree")], "number", run_folder(spark, "manifest-languages"))
    n = roots.count()
    nodes = numbered.select(F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"),
                            F.lit(n).cast("long").alias("count"), "digest", F.col("tree").alias("language"))
    top = lambda root: root.select("tree", "place", F.array().cast(STEPS).alias("steps"),
                                   F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    found = _with_steps(nodes, n, top)
    return found.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), "steps",
                        F.col("digest").alias("subroot"), "root")


def prove_rows(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """Every row's leaf with the steps that lead from it to the root of the table.

    Returns ``doc_id, leaf, claimed, subroot, root, steps``. ``claimed`` is a second leaf
    digest worked out while the row is read, for rows to be checked against the manifest.
    """
    spark = docs.sparkSession
    leaves = docs.select("doc_id", "lang", leaf_digest().alias("digest"), (claimed if claimed is not None else leaf_digest()).alias("claimed"))
    leaves = materialize(leaves, run_folder(spark, "manifest-leaves"))
    order = [F.col(c).asc_nulls_first() for c in ("lang", "doc_id", "digest", "claimed")]
    numbered = number_rows(leaves, order, "number", run_folder(spark, "manifest-order"))
    languages = materialize(numbered.groupBy("lang").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("count")),
                            run_folder(spark, "manifest-sizes"))
    largest = languages.agg(F.max("count")).first()[0] or 0
    languages = languages.withColumnRenamed("lang", "of_lang")
    nodes = numbered.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "count", "digest", "doc_id", "claimed")
    found = _with_steps(nodes, largest, _above_languages)
    return found.select("doc_id", F.col("digest").alias("leaf"), "claimed", "subroot", "root", "steps")


def folded(leaf: str, steps: str = "steps") -> Column:
    """The root that follows from a leaf digest and its steps."""
    return F.aggregate(steps, F.col(leaf), lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def sibling_text(steps: str = "steps") -> Column:
    """The digests of a proof, end to end, from the leaf to the root."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
