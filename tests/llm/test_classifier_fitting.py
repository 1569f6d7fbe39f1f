"""Labelled samples, and the counts and accuracy of the toxicity models."""

import os

import numpy as np
from pyspark.sql import functions as F

from titlewave.llm import queries, samples, toxicity


def test_sample_equals_a_plain_sort_and_sorts_few_rows(spark):
    labels = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 300 == 0, "rare").otherwise("common").alias("label"))
    odd = spark.createDataFrame([(None, "common"), (7, None), (8, "rare"), (8, "rare")], "doc_id long, label string")
    labels = labels.unionByName(odd)
    docs = labels.select("doc_id", F.lit("x").alias("text")).distinct()
    found = {(r.doc_id, r.label) for r in samples.labelled_texts(docs, labels, 500).collect()}
    hashed = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    rows = sorted((r.h, r.doc_id, r.label) for r in hashed.withColumn("h", F.xxhash64("doc_id")).collect())
    expected = {(i, label) for kind in ("rare", "common") for _, i, label in [r for r in rows if r[2] == kind][:500]}
    assert found == expected
    sorted_rows = {r.label: r["count"] for r in samples.likely_chosen(hashed, 500).groupBy("label").count().collect()}
    assert sorted_rows["rare"] == 201 and 500 <= sorted_rows["common"] < 1000


def test_sketches_count_different_words_before_a_word(spark):
    # made-up words: "last" follows 3,000 different words twice, "once" follows one word many times
    text = " ".join(f"w{i} last" for i in range(3000))
    docs = spark.createDataFrame([(text,), (text,), ("the once " * 500,), (None,), ("",)], "text string")
    rows = toxicity.continuation_sketches(docs).toPandas()
    counts = toxicity.sketched_counts(rows[["low", "high"]].to_numpy())
    assert 1500 < counts.max() < 6000
    assert np.median(counts) < 3


def test_copies_of_a_text_count_as_one(spark):
    sample = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (0, "x b c"), (0, "y b c")], "label int, text string")
    counts = sorted((r.ordinary, r.toxic) for r in toxicity.class_counts(sample).collect())
    # "b c" follows x and y in ordinary texts and a in toxic ones
    assert counts[-1] == (2, 1) and sum(t for _, t in counts) == 3


def test_held_out_toxic_texts_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.toxicity_of_texts(spark, folder).where("held_out").join(labels, "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.8 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.01 * n[0, 0]
