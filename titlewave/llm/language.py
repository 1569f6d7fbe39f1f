"""The language of whole texts, with spans of mixed languages kept apart.

Each word gets a score per language from its letter trigrams. Its script first
narrows the candidates to the languages written in that script. The best path
through all words, at a fixed cost per change of language, labels spans; the text
takes the language that holds most of its letters, and its score is that share.

Null texts and texts without a letter are ``und`` with score 0. Equal shares go to
the language that comes first in code point order.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlewave.llm import chain, codes
from titlewave.llm.samples import labelled_texts

#: Labelled documents of each language that the trigram scores are fitted on.
DOCUMENTS_PER_LANGUAGE = 1500
SLOT_BITS = 16
#: Log-likelihood that a change of language must gain.
SWITCH_COST = 12.0

#: First and last code point of the scripts that separate languages; letters elsewhere count as Latin.
SCRIPTS = [
    (0x0370, 0x03FF),  # Greek
    (0x0400, 0x052F),  # Cyrillic
    (0x0530, 0x058F),  # Armenian
    (0x0590, 0x05FF),  # Hebrew
    (0x0600, 0x077F),  # Arabic
    (0x0900, 0x097F),  # Devanagari
    (0x0980, 0x09FF),  # Bengali
    (0x0B80, 0x0BFF),  # Tamil
    (0x0E00, 0x0E7F),  # Thai
    (0x10A0, 0x10FF),  # Georgian
    (0x3040, 0x30FF),  # Kana
    (0x3400, 0x9FFF),  # Han
    (0xAC00, 0xD7AF),  # Hangul
]


class Model(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log-likelihood by slot and language
    scripts: np.ndarray  # whether a language is written in a script, by script and language


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)


@cache
def _script_of() -> np.ndarray:
    """Script of each code point: 0 for Latin and others, else its place in SCRIPTS plus one."""
    table = np.zeros(0x110000, np.uint8)
    for number, (first, last) in enumerate(SCRIPTS, 1):
        table[first : last + 1] = number
    return table


def _lower(letters: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and the accented Latin capitals."""
    accented = (letters >= 0xC0) & (letters <= 0xDE) & (letters != 0xD7)
    return codes.lower_ascii(letters) + accented.astype(np.uint32) * np.uint32(32)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``label, slot, n``: trigrams around letters, and letters by script in the slots after them."""
    size = 1 << SLOT_BITS
    for block in codes.text_blocks(batches):
        letter = _letters()[block.codes]
        slots = codes.trigram_slots(_lower(block.codes), SLOT_BITS)[letter]
        scripts = size + _script_of()[block.codes][letter].astype(np.int64)
        names, place = np.unique(block.rows.column("label").to_numpy(zero_copy_only=False), return_inverse=True)
        row = place[codes.owners(block.begins, np.flatnonzero(letter))] * (2 * size)
        keys, n = np.unique(np.concatenate([row + slots, row + scripts]), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[keys // (2 * size)].tolist(), pa.string()), pa.array(keys % (2 * size)), pa.array(n)],
            ["label", "slot", "n"],
        )


def fit(docs: DataFrame, labels: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> Model:
    """Trigram scores of every language in ``labels`` (``doc_id, label``)."""
    sample = labelled_texts(docs, labels, per_language).select("label", "text")
    counts = sample.mapInArrow(_counts, "label string, slot long, n long")
    found = counts.groupBy("label", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = found["label"].to_pylist()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    table = np.zeros((2 << SLOT_BITS, len(languages)))
    table[found["slot"].to_numpy(), [place[name] for name in names]] = found["n"].to_numpy()
    trigrams, scripts = table[: 1 << SLOT_BITS], table[1 << SLOT_BITS :][: len(SCRIPTS) + 1]
    likely = (trigrams + 0.5) / (trigrams + 0.5).sum(0)
    return Model(languages, np.log(likely).astype(np.float32), scripts >= 0.01 * np.maximum(scripts.sum(0), 1))


def word_scores(block: codes.Block, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word with a letter: a score per language, its letters and its text."""
    starts, ends = codes.word_spans(block.codes)
    letter = _letters()[block.codes]
    sums = np.concatenate([[0], np.cumsum(letter)])
    letters = sums[ends] - sums[starts]
    starts, letters = starts[letters > 0], letters[letters > 0]
    if not len(starts):
        return np.zeros((0, len(model.languages))), letters, starts
    at = np.flatnonzero(letter)
    slots = codes.trigram_slots(_lower(block.codes), SLOT_BITS)[at]
    first = np.searchsorted(at, starts)
    scores = np.add.reduceat(model.trigrams[slots], first, 0)
    allowed = model.scripts[_script_of()[block.codes[at[first]]]]
    scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores - 1000)
    return scores, letters, codes.owners(block.begins, starts)


def spans(block: codes.Block, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language (its place in the model), letters and text of every word that has a letter."""
    scores, letters, owner = word_scores(block, model)
    begins = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
    return chain.best_path(scores, begins, chain.switch_cost(SWITCH_COST)), letters, owner


def predict_language(docs: DataFrame, labels: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``; ``labels`` holds ``doc_id, label``."""
    model = fit(docs, labels, per_language)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        names = np.array([*model.languages, "und"], object)
        for block in codes.text_blocks(batches):
            held = np.zeros((len(block.texts), len(names)))
            if model.languages:
                language, letters, owner = spans(block, model)
                np.add.at(held, (owner, language), letters)
            total = held.sum(1)
            best = np.where(total > 0, held.argmax(1), len(names) - 1)
            score = held.max(1) / np.maximum(total, 1)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
