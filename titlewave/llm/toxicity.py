"""Toxic texts found by two language models that share their smoothing.

One Kneser-Ney model is counted on toxic documents and one on ordinary documents. Both
back off from word pairs to one shared pair model, from there to their own single words,
and at last to the number of different words that each word follows in all documents.
Pairs and words count once for every different context, so a passage copied a thousand
times counts like one text. The discount follows from how many counts are 1 and 2. An
expression that is rare everywhere, or hardly more frequent in one class than chance
allows, says nothing about either class. A document's score compares the
two log-likelihoods, divided by its length, through a logistic curve fitted on
labelled documents that neither model has counted.

Null and empty texts have no words; their score is the share of toxic labels.
Repeated rows are scored alike. Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from titlewave.llm import codes
from titlewave.llm.samples import labelled_texts

#: Labelled documents of each class that the class models and the curve are fitted on.
DOCUMENTS_PER_CLASS = 3000

WORD_BITS = 20
PAIR_BITS = 21
#: A class's count speaks for it only beyond this multiple of the rate among all documents,
MARGIN = 3.0
#: and by this many standard errors.
CERTAINTY = 3.0
#: Share of toxic texts assumed at most for that rate.
RARE = 0.1


class Model(NamedTuple):
    """Tables by slot; the last axis holds the ordinary, the toxic and the shared model."""

    words: np.ndarray  # probability of a word without its context
    pairs: np.ndarray  # discounted contexts of a word pair
    contexts: np.ndarray  # after a word: weights of the pair counts, then weights of the smoothing
    curve: np.ndarray  # slope for the length-normalised difference, slope for its scaled sum, offset


def _words(block: codes.Block) -> tuple[np.ndarray, np.ndarray]:
    """Slot and document of every word, letters A-Z in lower case and edge punctuation kept apart."""
    letters = codes.lower_ascii(block.codes)
    letters = np.where(np.isin(letters, _MARKS), np.uint32(32), letters)
    starts, ends = codes.word_spans(letters)
    slots = (codes.word_numbers(letters, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return slots, codes.owners(block.begins, starts)


_MARKS = np.array([ord(c) for c in ".,;:!?\"()[]{}<>|*"], np.uint32)


def _pairs(slots: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Key of each word with the word before it, and the positions of the second words."""
    second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    return (slots[second - 1] << WORD_BITS) | slots[second], second


def _pair_slots(keys: np.ndarray) -> np.ndarray:
    return (codes.mix(keys.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _followed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word, eight sketches of the words before it: each has bit ``n`` set if some hash ended in ``n`` zeros."""
    sketch = np.zeros(2 << WORD_BITS, np.uint64)
    for block in codes.text_blocks(batches):
        slots, owner = _words(block)
        keys, second = _pairs(slots, owner)
        mixed = codes.mix(keys.astype(np.uint64) + np.uint64(1))
        part, rest = (mixed >> np.uint64(61)).astype(np.int64), mixed & np.uint64(0x7FFF) | np.uint64(0x8000)
        zeros = np.log2((rest & (~rest + np.uint64(1))).astype(float)).astype(np.int64)
        bits = np.uint64(1) << (part % 4 * 16 + zeros).astype(np.uint64)
        np.bitwise_or.at(sketch, slots[second] * 2 + part // 4, bits)
    sketch = sketch.reshape(-1, 2)
    held = np.flatnonzero(sketch.any(1))
    low, high = np.ascontiguousarray(sketch[held].T).view(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(low), pa.array(high)], ["slot", "low", "high"])


def continuation_sketches(docs: DataFrame) -> DataFrame:
    """``slot, low, high``: a sketch of the different words that stand before each word in all documents.

    Sketches of parts combine bit by bit, so no pair of words is shuffled.
    """
    sketches = docs.select("text").mapInArrow(_followed, "slot int, low long, high long")
    return sketches.groupBy("slot").agg(F.bit_or("low").alias("low"), F.bit_or("high").alias("high"))


def sketched_counts(sketches: np.ndarray) -> np.ndarray:
    """About how many different things went into each sketch; rows are its two 64-bit halves."""
    parts = np.ascontiguousarray(sketches).view(np.uint16).astype(np.int64)
    lowest_unset = ~parts & (parts + 1)
    rank = np.log2(lowest_unset).mean(1)
    return parts.shape[1] / 0.77351 * (2.0**rank - 2.0 ** (-1.75 * rank))


def _class_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in codes.text_blocks(batches):
        slots, owner = _words(block)
        before = [np.where(np.r_[np.full(n, -1), owner[:-n]][: len(slots)] == owner, np.roll(slots, n), 0) for n in (1, 2)]
        toxic = np.asarray(block.rows.column("label")).astype(np.int64)[owner]
        # Three words of 20 bits and the class share one number.
        found = np.unique(toxic << (3 * WORD_BITS) | before[1] << (2 * WORD_BITS) | before[0] << WORD_BITS | slots)
        yield pa.RecordBatch.from_arrays([pa.array(found)], ["words"])


def class_counts(sample: DataFrame) -> DataFrame:
    """``pair, ordinary, toxic``: how many different words stand before each pair in labelled texts.

    Slot 0 stands for the places before a text.
    """
    contexts = sample.select("label", "text").mapInArrow(_class_contexts, "words long").distinct()
    toxic = F.shiftright("words", 3 * WORD_BITS) == 1
    pair = F.col("words").bitwiseAND((1 << 2 * WORD_BITS) - 1).alias("pair")
    return contexts.groupBy(pair).agg(F.count_if(~toxic).alias("ordinary"), F.count_if(toxic).alias("toxic"))


def estimated_discount(counts: np.ndarray) -> float:
    """Kneser and Ney's discount, from the numbers of ones and twos among the counts."""
    ones, twos = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
    return ones / (ones + 2 * twos) if ones else 0.5


def _excess(counts: list[np.ndarray], toxic_share: float) -> list[np.ndarray]:
    """What each class counts beyond ``MARGIN`` times the rate among all documents, less the discount.

    The rest of a count backs off, and all of it does where chance explains the excess: a
    word that merely happens to be more frequent in one class, such as those of one
    language, says nothing.
    """
    totals = [max(n.sum(), 1) for n in counts]
    toxic_share = min(toxic_share, RARE)  # else no toxic word could exceed the rate that it sets itself
    rate = (1 - toxic_share) * counts[0] / totals[0] + toxic_share * counts[1] / totals[1]
    found = []
    for n, total in zip(counts, totals):
        expected = total * rate
        certain = n > MARGIN * expected + CERTAINTY * np.sqrt(expected + 1)
        found.append(np.where(certain, np.maximum(n - estimated_discount(n) - MARGIN * expected, 0), 0))
    return found


def build_tables(pairs: pa.Table, continuations: pa.Table, toxic_share: float) -> Model:
    """Kneser-Ney tables of the ordinary, the toxic and the shared model."""
    size, keys = 1 << WORD_BITS, pairs["pair"].to_numpy()
    first, second, places = keys >> WORD_BITS, keys & (size - 1), _pair_slots(keys)
    continued = np.full(size, 0.5)
    sketches = np.stack([continuations["low"].to_numpy(), continuations["high"].to_numpy()], 1)
    continued[continuations["slot"].to_numpy()] += sketched_counts(sketches)
    continued /= continued.sum()
    counts = [pairs[name].to_numpy().astype(float) for name in ("ordinary", "toxic")]
    words, contexts = np.empty((size, 2), np.float32), np.empty((size, 6), np.float32)
    table = np.zeros((1 << PAIR_BITS, 3), np.float32)
    singles = [np.bincount(second[n > 0], minlength=size) for n in counts]
    for kind, own in enumerate(_excess(singles, toxic_share)):
        own = own / max(singles[kind].sum(), 1)
        words[:, kind] = own + (1 - own.sum()) * continued
    together = sum(counts)
    often = together > CERTAINTY  # else the one other text that has a pair would hide what its words say
    kept = [*_excess(counts, toxic_share), np.where(often, together - estimated_discount(together), 0)]
    for kind, (n, own) in enumerate(zip([*counts, together], kept)):
        follows = np.maximum(np.bincount(first, n, size), 1)
        contexts[:, kind] = 1 / follows
        contexts[:, 3 + kind] = 1 - np.bincount(first, own, size) / follows
        table[:, kind] = np.bincount(places, own, len(table))
    return Model(words, table, contexts, np.zeros(3))


def differences(block: codes.Block, model: Model) -> np.ndarray:
    """Per text: toxic less ordinary log-likelihood per word, and the same sum by the root of the length."""
    slots, owner = _words(block)
    likely = model.words[slots]
    keys, second = _pairs(slots, owner)
    context = model.contexts[slots[second - 1]]
    counted, left = model.pairs[_pair_slots(keys)] * context[:, :3], context[:, 3:]
    shared = counted[:, 2:] + left[:, 2:] * likely[second]
    likely[second] = counted[:, :2] + left[:, :2] * shared
    logs = np.log(likely)
    n = np.bincount(owner, minlength=len(block.texts))
    total = np.bincount(owner, logs[:, 1] - logs[:, 0], len(block.texts))
    return np.stack([total / np.maximum(n, 1), total / np.sqrt(np.maximum(n, 1)), (n > 0).astype(float)], 1)


def fit_curve(x: np.ndarray, y: np.ndarray, toxic_share: float) -> np.ndarray:
    """Logistic curve by Newton steps, its classes weighted as they occur among all labels."""
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    found = max(y.mean(), 1e-4) if len(y) else 0.5
    weight = np.where(y == 1, share / found, (1 - share) / max(1 - found, 1e-4))
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * beta
        beta = beta + np.linalg.solve((x.T * (weight * p * (1 - p) + 1e-9)) @ x + 0.01 * np.eye(3), slope)
    return beta


def fit(docs: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS) -> tuple[Model, float]:
    """The model, and the share of toxic documents among all labels.

    ``labels`` holds ``doc_id, label`` (1 toxic, 0 ordinary). A fifth of the sample
    fits the curve and is left out of the class counts.
    """
    spark = docs.sparkSession
    share = labels.agg(F.avg("label")).first()[0] or 0.0
    part = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5))
    sample = labelled_texts(docs, labels, per_class).withColumn("part", part)
    pairs, continuations = class_counts(sample.where("part > 0")).toArrow(), continuation_sketches(docs).toArrow()
    model = build_tables(pairs, continuations, share)
    shipped = spark.sparkContext.broadcast(model)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in codes.text_blocks(batches):
            x = differences(block, shipped.value)
            columns = [block.rows.column("label").cast(pa.int32()), *map(pa.array, x.T)]
            yield pa.RecordBatch.from_arrays(columns, ["label", "a", "b", "c"])

    apart = sample.where("part = 0").select("label", "text")
    found = apart.mapInArrow(compare, "label int, a double, b double, c double").toArrow()
    shipped.unpersist()
    x = np.stack([found[c].to_numpy() for c in "abc"], 1)
    return model._replace(curve=fit_curve(x, found["label"].to_numpy(), share)), share


def score_blocks(
    docs: DataFrame,
    model: Model,
    share: float,
    emit: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``emit(rows, scores)`` to every block of documents and their scores."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in codes.text_blocks(batches):
            x = differences(block, shipped.value)
            scores = 1 / (1 + np.exp(-np.clip(x @ shipped.value.curve, -30, 30)))
            yield emit(block.rows, np.where(x[:, 2] > 0, scores, share))

    return docs.mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its whole text is toxic, from 0 to 1."""

    def emit(rows: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return score_blocks(docs, *fit(docs, labels, per_class), emit, "doc_id long, score double")


def without_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    per_class: int = DOCUMENTS_PER_CLASS,
) -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns."""

    def emit(rows: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return rows.filter(pa.array(scores < threshold))

    return score_blocks(docs, *fit(docs, labels, per_class), emit, docs.schema)
