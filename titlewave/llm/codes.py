"""Texts as arrays of code points: words, word numbers and shingles without a Python loop per word.

Words are runs of characters other than blank, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text gathered before a block is processed; bounds a worker's memory for any number of short texts.
BLOCK_CHARS = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Some rows and the code points of their texts, laid end to end with one newline after each."""

    rows: pa.RecordBatch
    texts: list[str]
    codes: np.ndarray
    begins: np.ndarray


def row_groups(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``size`` bytes each, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths + 1) // size
    first = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(first, [*first[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_CHARS) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``size`` bytes; null texts count as empty."""
    for batch in batches:
        for rows in row_groups(batch, column, size):
            texts = [text or "" for text in rows.column(column).to_pylist()]
            yield Block(rows, texts, *code_points(texts))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts with a newline after each, and where each text begins."""
    joined = "".join(text + "\n" for text in texts).encode("utf-32-le", "surrogatepass")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return np.frombuffer(joined, np.uint32), np.cumsum(lengths) - lengths


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last position of every word."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """The code points with A-Z in lower case and all others unchanged."""
    return codes + ((codes >= 65) & (codes <= 90)).astype(np.uint32) * np.uint32(32)


class Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown when a longer text arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), BLOCK_CHARS * 2)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE_INVERSE, np.uint64)])


_POWERS = Powers()


def mix(numbers: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on all bits of the input."""
    x = numbers ^ (numbers >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_numbers(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number per word that depends only on its characters.

    The prefix sums of a polynomial over the whole block give every word's own
    polynomial by one subtraction and one multiplication.
    """
    _POWERS.reach(len(codes) + 1)
    spread = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    spread ^= spread >> np.uint64(32)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(spread * _POWERS.up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


def owners(begins: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Index of the text that holds each position."""
    return np.searchsorted(begins, positions, "right") - 1


def trigram_slots(codes: np.ndarray, bits: int) -> np.ndarray:
    """A slot below ``2**bits`` for the three characters around each position."""
    x = codes.astype(np.uint64)
    padded = np.concatenate([x[:1] * 0 + np.uint64(10), x, x[:1] * 0 + np.uint64(10)])
    key = (padded[:-2] << np.uint64(42)) ^ (padded[1:-1] << np.uint64(21)) ^ padded[2:]
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
