"""Prepare a training corpus: drop toxic texts and copies, mix the sources, encode.

Each stage takes the documents that the one before it kept; ``run`` writes them in
between, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlewave.llm import byte_pairs, exact_copies, mixing, near_copies, queries, toxicity
from titlewave.session import materialize, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, taught by ``labels``, does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    return toxicity.without_toxic(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each equal text."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_copies.without_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return byte_pairs.encode_texts(docs, queries.vocabulary(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), run_folder(spark, name.replace(" ", "-")))
    return docs
