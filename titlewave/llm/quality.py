"""Text quality by the votes of similar labelled documents.

A document is a vector of weighted letter trigrams, reduced to its latent semantic
directions. The vectors of a bounded labelled sample are broadcast; every document
is compared with all of them by exact cosine, block by block, and its nearest
neighbours vote with their similarity as weight.

Null and empty texts, and texts similar to nothing labelled, get the share of good
labels. Of equally similar neighbours any may vote. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlewave.llm import codes
from titlewave.llm.samples import labelled_texts

#: Labelled documents of each label that are compared with.
DOCUMENTS_PER_LABEL = 1500
NEIGHBOURS = 25
DIRECTIONS = 48
SLOT_BITS = 12


class Model(NamedTuple):
    weights: np.ndarray  # by trigram slot: rarity among the labelled documents
    directions: np.ndarray  # by trigram slot and latent direction
    vectors: np.ndarray  # by labelled document and latent direction, of length 1
    labels: np.ndarray
    shares: np.ndarray  # vote of a neighbour by its label, so that the sample votes as all labels are spread


def trigram_counts(block: codes.Block) -> np.ndarray:
    """Trigrams of each text by slot."""
    slots = codes.trigram_slots(block.codes, SLOT_BITS)
    lengths = np.diff(np.r_[block.begins, len(block.codes)])
    counts = np.empty((len(block.texts), 1 << SLOT_BITS), np.float32)
    for row, (begin, n) in enumerate(zip(block.begins, lengths)):
        counts[row] = np.bincount(slots[begin : begin + n - 1], minlength=1 << SLOT_BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in codes.text_blocks(batches):
        counts = [row.astype(np.float16).tobytes() for row in np.log1p(trigram_counts(block))]
        yield pa.RecordBatch.from_arrays([block.rows.column("label"), pa.array(counts, pa.binary())], ["label", "counts"])


def fit(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> Model:
    """Latent directions and labelled vectors; ``labels`` holds ``doc_id, label`` (1 good, 0 poor).

    The driver holds one row of fixed size for each of at most ``2 * per_label`` documents.
    """
    good = labels.agg(F.avg("label")).first()[0]
    good = 0.5 if good is None else good
    sample = labelled_texts(docs, labels.withColumn("label", F.col("label").cast("int")), per_label)
    found = sample.select("label", "text").mapInArrow(_counted, "label int, counts binary").toArrow()
    y = found["label"].to_numpy()
    x = np.frombuffer(b"".join(found["counts"].to_pylist()), np.float16).astype(np.float32).reshape(len(y), 1 << SLOT_BITS)
    weights = np.log((1 + len(y)) / (1 + np.count_nonzero(x, axis=0))).astype(np.float32) + 1
    x = _unit(x * weights)
    # leading right singular vectors, by repeated multiplication of a random start
    basis = np.random.default_rng(7).normal(size=(x.shape[1], DIRECTIONS)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    present = np.bincount(y, minlength=2)[:2] / max(len(y), 1)
    shares = np.array([1 - good, good]) / np.maximum(present, 1e-9) * (present > 0)
    return Model(weights, basis, _unit(x @ basis), y, shares.astype(np.float32))


def votes(block: codes.Block, model: Model) -> np.ndarray:
    """Weighted share of good labels among each text's neighbours; nan where it has none."""
    if not len(model.labels):
        return np.full(len(block.texts), np.nan)
    vectors = _unit((np.log1p(trigram_counts(block)) * model.weights) @ model.directions)
    similar = vectors @ model.vectors.T
    k = min(NEIGHBOURS, similar.shape[1])
    nearest = np.argpartition(-similar, k - 1, 1)[:, :k]
    weight = np.maximum(np.take_along_axis(similar, nearest, 1), 0) ** 4 * model.shares[model.labels[nearest]]
    total = weight.sum(1)
    return np.where(total > 1e-12, (weight * model.labels[nearest]).sum(1) / np.maximum(total, 1e-12), np.nan)


def quality_scores(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its whole text is good, from 0 to 1."""
    model = fit(docs, labels, per_label)
    good = float(model.shares[1] * (model.labels == 1).mean()) if len(model.labels) else 0.5
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in codes.text_blocks(batches):
            scores = votes(block, shipped.value).astype(float)
            empty = np.fromiter((not text for text in block.texts), bool, len(block.texts))
            scores = np.where(np.isnan(scores) | empty, good, np.clip(scores, 0, 1))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
