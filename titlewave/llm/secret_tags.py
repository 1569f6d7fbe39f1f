"""Secrets in whole texts: fixed patterns, and a linear-chain model for what they miss.

Assigned passwords and keys, access keys and long hexadecimal runs are found by
pattern. A conditional random field then tags every word as the begin of a secret,
its inside, or outside. It sees the word's shape, the neighbouring words and shapes
and features of the whole file, is trained on words the patterns mark, and is decoded
exactly (Viterbi). Words it tags that no pattern covers are reported as kind ``tagged``.

In a part of the training windows everything around the secret is hidden, so that the
model also learns what a secret looks like without a keyword beside it, and the secret is
respelled without quotes in other usual alphabets: capitals or both cases, with digits.
Other words with digits, such as addresses, dates and numbers, teach it what to leave alone.

Spans are ``kind:start:end`` in code points, end exclusive. Null texts count as
empty and have none. Spans of different kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlewave.llm import chain, codes
from titlewave.llm.samples import labelled_texts

KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "tagged")

#: Documents that hold a pattern match, and as many others, on which the tagger is trained.
TRAINING_DOCUMENTS = 1000
#: Words on either side of a match that are kept for training.
WINDOW = 6
#: Secrets, and other words with digits, that one text adds to the training windows at most.
WINDOWS_PER_TEXT = 2

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES, WORDS, FILES = 1024, 4096, 8
#: A shape is five levels of 0 to 3: length, digits, capitals, small letters, other characters.
LEVELS = 5
#: Levels of digits, capitals and small letters of secrets in alphabets that a corpus may not show.
RESPELLED = ((2, 3, 0), (2, 2, 2), (2, 3, 2))


class Model(NamedTuple):
    shape: np.ndarray  # scores by shape (own, left neighbour's, right neighbour's) and tag
    word: np.ndarray  # scores by neighbouring word (left, right) and tag
    file: np.ndarray  # scores by feature of the file and tag
    moves: np.ndarray  # scores by tag and next tag


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all pattern matches, in order."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def features(block: codes.Block) -> tuple[np.ndarray, ...]:
    """Of every word: start, end, text, shape, word slot and the file's feature."""
    x = block.codes
    starts, ends = codes.word_spans(x)
    kinds = ((x >= 48) & (x <= 57), (x >= 65) & (x <= 90), (x >= 97) & (x <= 122))
    counts = []
    for kind in kinds:
        sums = np.concatenate([[0], np.cumsum(kind, dtype=np.int32)])
        counts.append(sums[ends] - sums[starts])
    length = ends - starts
    other = length - sum(counts)
    level = [np.searchsorted(edges, n, "right") for edges, n in (((1, 3, 6), counts[0]), ((1, 2, 5), counts[1]), ((1, 4, 9), counts[2]), ((1, 2, 4), other))]
    shape = np.searchsorted((8, 12, 20), length, "right")
    for part in level:
        shape = shape * 4 + part
    words = (codes.word_numbers(codes.lower_ascii(x), starts, ends) >> np.uint64(52)).astype(np.int64)
    owner = codes.owners(block.begins, starts)
    total = np.maximum(np.bincount(owner, minlength=len(block.texts)), 1)
    digits = np.bincount(owner, counts[0] > 0, len(block.texts)) / total
    signs = np.bincount(owner, other > 1, len(block.texts)) / total
    file = np.searchsorted((0.01, 0.05, 0.2), digits, "right") * 2 + (signs > 0.1)
    return starts, ends, owner, shape, words, file[owner]


def _beside(values: np.ndarray, owner: np.ndarray, step: int, none: int) -> np.ndarray:
    """Value of the word before (step 1) or after (-1) in the same text."""
    return np.where(np.roll(owner, step) == owner, np.roll(values, step), none) if len(owner) > 1 else np.full(len(owner), none)


def _indices(owner: np.ndarray, shape: np.ndarray, word: np.ndarray, file: np.ndarray) -> list[np.ndarray]:
    """Row of each feature of each word in the stacked score table."""
    parts = [shape, _beside(shape, owner, 1, 0), _beside(shape, owner, -1, 0), _beside(word, owner, 1, 0), _beside(word, owner, -1, 0), file]
    offsets = np.cumsum([0, SHAPES, SHAPES, SHAPES, WORDS, WORDS])
    return [part + offset for part, offset in zip(parts, offsets)]


def _levels(shape: np.ndarray) -> np.ndarray:
    """For each shape, the number of each of its levels among all levels; one more axis."""
    return np.stack([4 * i + (shape >> 2 * (LEVELS - 1 - i) & 3) for i in range(LEVELS)], -1)


def train(rows: np.ndarray, tags: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Fit score table and moves by maximum likelihood on windows of equal length.

    ``rows`` holds the feature rows by window, word and feature; ``tags`` the tags. The
    levels of a word's own shape have scores of their own, so that shapes no training
    text has are judged by what they share with others. They are added to the table.
    """
    windows, length = tags.shape
    size = 3 * SHAPES + 2 * WORDS + FILES
    rows = np.concatenate([rows, size + _levels(rows[..., 0])], 2)
    table, moves = np.zeros((size + 4 * LEVELS, 3)), np.zeros((3, 3))
    squares, move_squares = np.full_like(table, 1e-6), np.full_like(moves, 1e-6)
    gold, gold_moves = np.eye(3)[tags], np.zeros((3, 3))
    np.add.at(gold_moves, (tags[:, :-1], tags[:, 1:]), 1)
    flat = rows.reshape(-1, rows.shape[2])
    for _ in range(rounds):
        scores = table[rows].sum(2)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for i in range(1, length):
            ahead[:, i] = np.logaddexp.reduce(ahead[:, i - 1, :, None] + moves, 1) + scores[:, i]
        for i in range(length - 2, -1, -1):
            back[:, i] = np.logaddexp.reduce(moves + (scores[:, i + 1] + back[:, i + 1])[:, None], 2)
        whole = np.logaddexp.reduce(ahead[:, -1], 1)
        wrong = gold - np.exp(ahead + back - whole[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - whole[:, None, None, None])
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(wrong[..., tag].ravel(), rows.shape[2]), len(table)) for tag in range(3)], 1)
        slope, move_slope = slope / windows - 1e-4 * table, (gold_moves - pairs.sum((0, 1))) / windows - 1e-4 * moves
        squares += slope**2
        move_squares += move_slope**2
        table += 0.3 * slope / np.sqrt(squares)
        moves += 0.3 * move_slope / np.sqrt(move_squares)
    table[:SHAPES] += table[size:][_levels(np.arange(SHAPES))].sum(1)
    return table[:size], moves


def _marked(block: codes.Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tag of every word by the secrets that the patterns find: the value of an assignment, or the whole match."""
    tags = np.zeros(len(starts), np.int64)
    for text, begin in zip(block.texts, block.begins):
        for start, kind, end in pattern_spans(text):
            if kind == 0:
                start = ASSIGN.match(text, start).start(2)
            first, last = np.searchsorted(ends, begin + start, "right"), np.searchsorted(starts, begin + end)
            tags[first:last] = INSIDE
            tags[first : first + 1] = BEGIN
    return tags


def _few(places: np.ndarray, owner: np.ndarray, word: np.ndarray) -> np.ndarray:
    """At most ``WINDOWS_PER_TEXT`` of the places in each text, different words first."""
    again = np.ones(len(places), bool)
    again[np.unique(owner[places] * WORDS + word[places], return_index=True)[1]] = False
    order = np.lexsort((places, again, owner[places]))
    sorted_owner = owner[places][order]
    rank = np.arange(len(places)) - np.searchsorted(sorted_owner, sorted_owner)
    return places[order][rank < WINDOWS_PER_TEXT]


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature rows and tags around secrets, plain and with hidden neighbours, and around other words of each text."""
    size = 2 * WINDOW + 1
    for block in codes.text_blocks(batches):
        starts, ends, owner, shape, word, file = features(block)
        if len(starts) < size:
            continue
        tags = _marked(block, starts, ends)
        rows = np.stack(_indices(owner, shape, word, file), 1).astype(np.int32)
        firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        has_digits = shape // 64 % 4 > 0
        secrets = _few(np.flatnonzero(tags == BEGIN), owner, word)
        others = _few(np.flatnonzero((tags == OUTSIDE) & has_digits), owner, word)
        middles = np.unique(np.r_[secrets, others, (firsts + np.r_[firsts[1:], len(owner)]) // 2])
        around = lambda places: np.clip(places - WINDOW, 0, len(starts) - size)[:, None] + np.arange(size)
        # Without neighbours, a word looks like the only one of its text.
        alone = rows.copy()
        alone[:, 1:5] = np.cumsum([SHAPES, SHAPES, SHAPES, WORDS])
        parts = [(rows, middles), (alone, np.r_[secrets, others])]
        for digits, capitals, small in RESPELLED:
            other_alphabet = alone.copy()
            spelled = shape & 0b1100000000 | digits << 6 | capitals << 4 | small << 2
            other_alphabet[:, 0] = np.where(tags == OUTSIDE, shape, spelled)
            parts.append((other_alphabet, secrets))
        shown = np.concatenate([r[around(places)] for r, places in parts])
        marks = np.concatenate([tags[around(places)] for _, places in parts]).astype(np.int8)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes() for x in shown], pa.binary()), pa.array([x.tobytes() for x in marks], pa.binary())],
            ["rows", "tags"],
        )


def fit(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Train the tagger on a bounded sample: texts with something like a secret, and as many others."""
    marked = F.col("text").rlike(f"AKIA[A-Z0-9]{{14}}|[0-9a-f]{{16}}|(?i)({'|'.join(KEYWORDS)})[\"']? *[:=]")
    sample = labelled_texts(docs, docs.select("doc_id", marked.cast("int").alias("label")), documents)
    found = sample.select("text").mapInArrow(_windows, "rows binary, tags binary").toArrow()
    size = 2 * WINDOW + 1
    if found.num_rows:
        rows = np.frombuffer(b"".join(found["rows"].to_pylist()), np.int32).reshape(found.num_rows, size, 6)
        tags = np.frombuffer(b"".join(found["tags"].to_pylist()), np.int8).reshape(found.num_rows, size).astype(np.int64)
        table, moves = train(rows, tags)
    else:  # nothing to learn from: everything is outside
        table, moves = np.zeros((3 * SHAPES + 2 * WORDS + FILES, 3)), np.zeros((3, 3))
        table[-FILES:, OUTSIDE] = 10
    shape, word, file = np.split(table.astype(np.float32), [3 * SHAPES, 3 * SHAPES + 2 * WORDS])
    return Model(shape, word, file, moves)


def tag_words(block: codes.Block, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every word, and its tag on the best path.

    A word whose outside score leads by more than any two moves can repay is outside
    on every best path. Runs of such words shrink to one, which leaves the path exact.
    """
    starts, ends, owner, shape, word, file = features(block)
    table = np.concatenate([model.shape, model.word, model.file])
    scores = sum(table[rows] for rows in _indices(owner, shape, word, file)) if len(starts) else np.zeros((0, 3), np.float32)
    certain = scores[:, OUTSIDE] - scores[:, 1:].max(1, initial=-1e9) > 2 * (model.moves.max() - model.moves.min())
    open_ = ~certain
    near = open_ | np.r_[False, open_[:-1]][: len(open_)] | np.r_[open_[1:], False][: len(open_)]
    kept = np.flatnonzero(near)
    begins = np.r_[True, (owner[kept][1:] != owner[kept][:-1])][: len(kept)]
    tags = np.zeros(len(starts), np.int64)
    tags[kept] = chain.best_path(scores[kept], begins, chain.transitions(model.moves))
    return starts, ends, owner, tags


def find_secrets(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: an array of ``kind, start, end`` in order of start, then kind."""
    shipped = docs.sparkSession.sparkContext.broadcast(fit(docs, documents))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in codes.text_blocks(batches):
            spans = [pattern_spans(text) for text in block.texts]
            starts, ends, owner, tags = tag_words(block, shipped.value)
            inside = np.flatnonzero(tags)
            opens = (tags[inside] == BEGIN) | (tags[inside - 1] == OUTSIDE) | (owner[inside - 1] != owner[inside])
            for i in inside[opens].tolist():
                last = i
                while last + 1 < len(tags) and tags[last + 1] == INSIDE and owner[last + 1] == owner[i]:
                    last += 1
                text, begin = owner[i], block.begins[owner[i]]
                start, end = int(starts[i] - begin), int(ends[last] - begin)
                if not any(a < end and start < b for a, _, b in spans[text]):
                    spans[text].append((start, 3, end))
            found = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(x)] for x in spans]
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
