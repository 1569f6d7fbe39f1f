"""Bounded labelled samples for fitting classifiers, and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def likely_chosen(known: DataFrame, per_class: int) -> DataFrame:
    """The rows of ``doc_id, label`` whose hash may be among the ``per_class`` smallest of their label.

    A threshold per label, from its number of rows, leaves a few more than ``per_class``
    rows of each; ten standard errors are added, so that none of the smallest is lost.
    """
    enough = per_class + 10 * per_class**0.5 + 100
    limits = known.groupBy("label").agg((F.lit(enough) / F.count(F.lit(1))).alias("share"))
    # The hash as a number from 0 to 1.
    place = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    return known.join(F.broadcast(limits), "label").where(place <= F.col("share")).drop("share")


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` documents of each label: ``doc_id, label, text``.

    ``labels`` holds ``doc_id, label``; a document labelled twice counts once, with
    its largest label. Documents are taken in the order of a hash of their id, so
    reruns agree, and only those that may be chosen are sorted. The ids are at most
    ``per_class`` times the number of labels and are broadcast; the texts stay distributed.
    """
    known = (
        labels.where("doc_id is not null and label is not null")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = likely_chosen(known, per_class).withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.drop("place")), "doc_id")
