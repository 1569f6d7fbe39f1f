"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlewave.session import materialize, run_folder


def _to_least(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them (and the node itself) instead of to the node.

    With ``all_neighbours`` the larger neighbours move, otherwise the smaller ones
    and the node. The least comes from partial minima, so no node's links gather.
    """
    if all_neighbours:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if all_neighbours:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` holds ``a, b``. The two steps alternate until the links form stars; the
    number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared work folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = materialize(links, run_folder(spark, name))
    mark = None
    while True:
        links = materialize(_to_least(_to_least(links, True), False), run_folder(spark, name))
        last, mark = mark, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
