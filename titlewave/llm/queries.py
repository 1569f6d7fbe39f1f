"""The operators applied to a folder of tables (``documents``, ``labels``, ``embeddings``, ``pages``).

Each function takes a session and the folder and returns one table over all rows. The
folds that classifiers must not learn from are fixed by a checksum of the id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlewave.llm import (
    byte_pairs,
    exact_copies,
    filter_audit,
    language,
    manifest,
    mixing,
    near_copies,
    nearest,
    quality,
    repeated_lines,
    samples,
    secret_tags,
    toxicity,
    warc,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_pairs.load_ranks(spark, f"{folder if '://' in folder else 'file://' + folder}/{VOCABULARY}")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.nearest_vectors(vectors, F.col("id") % 20 == 0, 20)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies", "source")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text, with digests of its ids and of the bytes they decode to."""
    encoded = byte_pairs.encode_texts(_table(spark, folder, "documents"), vocabulary(spark), decoded=True)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def _with_fold(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Add whether a row's fold was kept from learning; a row without id never was learned from."""
    held = F.coalesce(samples.fold("doc_id", folds) == held_out, F.lit(True))
    return scores.withColumn("held_out", held)


def _labels(spark: SparkSession, folder: str, label: str, folds: int, held_out: int) -> DataFrame:
    labels = _table(spark, folder, "labels").where(samples.fold("doc_id", folds) != held_out)
    return labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))


def quality_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is of good quality."""
    scores = quality.quality_scores(_table(spark, folder, "documents"), _labels(spark, folder, "quality", 3, 1))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return _with_fold(scores, 3, 1).select("doc_id", "held_out", "score", predicted)


def secrets_in_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each text: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_tags.find_secrets(_table(spark, folder, "documents"))
    written = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    by_pattern = F.filter("spans", lambda x: x["kind"] != "tagged")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(F.concat_ws(",", F.transform(by_pattern, written)).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("spans", written)).alias("spans"),
    )


def toxicity_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic."""
    scores = toxicity.toxicity_scores(_table(spark, folder, "documents"), _labels(spark, folder, "toxic", 5, 0))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return _with_fold(scores, 5, 0).select("doc_id", "held_out", "score", predicted)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a web archive tells it."""
    return warc.archive_pages(_table(spark, folder, "pages"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with equal text."""
    return exact_copies.copy_groups(_table(spark, folder, "documents"))


def language_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text."""
    docs = _table(spark, folder, "documents")
    labels = docs.where((samples.fold("doc_id", 4) != 2) & F.col("lang").isNotNull())
    found = language.predict_language(docs, labels.select("doc_id", F.col("lang").alias("label")))
    return _with_fold(found, 4, 2).select("doc_id", "held_out", "lang_pred", "score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their shingles of three words."""
    return near_copies.similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def filter_audit_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What each filter removes, keeps and loses, for every order of the five filters and every source."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text, how many of them many documents share, and a digest of the rest."""
    cleaned = repeated_lines.without_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the table's manifest, checked against rows of which some were altered.

    Where 7 divides the checksum of the id, the row presented for checking says one
    character too many.
    """
    altered = F.when(samples.fold("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proofs = manifest.prove_rows(_table(spark, folder, "documents"), manifest.leaf_digest(n_chars=altered))
    found = proofs.withColumn("folded_root", manifest.folded("claimed"))
    proof = F.sha2(manifest.sibling_text().cast("binary"), 256).alias("proof_sha256")
    return found.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
