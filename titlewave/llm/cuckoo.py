"""Cuckoo filters: small tables of 16-bit tags that tell whether a key may be in a set, and let keys go again.

A tag lies in one of two buckets of four slots, and each bucket follows from the other
and the tag. A filter that fills up gets another layer of the same size, so nothing is
ever turned away. Only keys that were added may be removed.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 200


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A tag (never 0) and a bucket number per row of two 64-bit words."""
    return (keys[:, 0] % np.uint64(65535)).astype(np.int64) + 1, (keys[:, 1] >> np.uint64(20)).astype(np.int64)


def _partner(bucket, tag, mask):
    return (bucket ^ (tag * 0x5BD1E995)) & mask


class CuckooFilter:
    """Layers of buckets; ``table`` has the shape layers, buckets, slots."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = table.shape[1] - 1

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter that holds ``keys`` keys at half load."""
        buckets = 1 << max(4, (max(keys, 1) * 2 // SLOTS).bit_length())
        return cls(np.zeros((1, buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes, buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, buckets, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; never false for a key that is."""
        tags, buckets = split_keys(keys)
        first = buckets & self.mask
        found = np.zeros(len(keys), bool)
        for place in (first, _partner(first, tags, self.mask)):
            found |= (self.table[:, place] == tags[:, None]).any(axis=(0, 2))
        return found

    def add(self, keys: np.ndarray) -> None:
        for tag, bucket in zip(*(part.tolist() for part in split_keys(keys))):
            self._place(tag, bucket & self.mask)

    def _place(self, tag: int, bucket: int) -> None:
        layer = self.table[-1]
        for move in range(MAX_MOVES):
            for place in (bucket, _partner(bucket, tag, self.mask)):
                free = np.flatnonzero(layer[place] == 0)
                if len(free):
                    layer[place, free[0]] = tag
                    return
            slot = (tag + move) % SLOTS
            tag, layer[place, slot] = int(layer[place, slot]), tag
            bucket = _partner(place, tag, self.mask)
        self.table = np.concatenate([self.table, np.zeros_like(self.table[:1])])
        self._place(tag, bucket)

    def remove(self, keys: np.ndarray) -> None:
        """Take away one tag per key; every key must have been added."""
        for tag, bucket in zip(*(part.tolist() for part in split_keys(keys))):
            first = bucket & self.mask
            layers, slots = np.nonzero(self.table[:, first] == tag)
            if not len(layers):
                first = _partner(first, tag, self.mask)
                layers, slots = np.nonzero(self.table[:, first] == tag)
            self.table[layers[0], first, slots[0]] = 0
