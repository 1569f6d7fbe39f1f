"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

A text is split by the vocabulary's pattern and each piece is merged on its own. A
segment tree over the byte positions of a piece keeps the lowest pair rank, leftmost
first, at its root; a merge changes three leaves, so a piece of n bytes takes
O(n log n) steps however long it is. Special tokens are ordinary text here.

Null texts count as empty and have no tokens. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from titlewave.llm import codes

#: Split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode defines it; Python's own class also holds the separators U+001C to U+001F.
WHITE_SPACE = r"\t-\r\x20\x85\xa0  -     　"

#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 400_000
#: Pieces of up to so many bytes are merged side by side, longer ones one by one.
SHORT_BYTES = 62
SIDE_BY_SIDE = 4096
#: Texts longer than this are split part by part.
PART_CHARS = 1 << 20

_NONE = 1 << 62


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line[0].split() for line in lines if line[0])}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: always merge the pair of lowest rank, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    ends = list(range(1, n + 1))  # of the token that starts at each position
    before = list(range(-1, n - 1))  # start of the token to the left
    tree = [_NONE] * (2 * size)  # rank and position of the lowest pair below each node
    rank_of = ranks.get
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * n + i
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def put(position: int, value: int) -> None:
        node = size + position
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            if other < value:
                value = other
            if tree[node] == value:
                return
            tree[node] = value

    while tree[1] != _NONE:
        start = tree[1] % n
        middle = ends[start]
        end = ends[start] = ends[middle]
        put(middle, _NONE)
        if end < n:
            before[end] = start
            rank = rank_of(piece[start : ends[end]])
            put(start, _NONE if rank is None else rank * n + start)
        else:
            put(start, _NONE)
        left = before[start]
        if left >= 0:
            rank = rank_of(piece[left:end])
            put(left, _NONE if rank is None else rank * n + left)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class PairRanks:
    """Rank of the token that two neighbouring tokens merge into, for arrays of ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs) + [_NONE])
        self.ranks = np.array([pairs[key] for key in self.keys[:-1].tolist()] + [-1])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks, or -1 where the pair does not merge; an id of -1 merges with nothing."""
        key = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self.keys, key)
        return np.where((self.keys[place] == key) & (left >= 0) & (right >= 0), self.ranks[place], -1)


def merge_pieces(pieces: list[bytes], byte_ids: np.ndarray, pair_ranks: PairRanks) -> list[bytes]:
    """Ids of many short pieces as packed 32-bit numbers; every piece has its own tree, all take a step together."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    size = 1 << int(lengths.max() + 1).bit_length()  # room for an empty position at either end
    place = np.arange(size)
    inside = (place > 0) & (place <= lengths[:, None])
    ids = np.full((len(pieces), size), -1, np.int32)
    ids[inside] = byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.minimum(place + 1, size - 1).astype(np.int8), (len(pieces), 1))
    before = np.tile(np.maximum(place - 1, 0).astype(np.int8), (len(pieces), 1))
    none = np.iinfo(np.int32).max
    tree = np.full((len(pieces), 2 * size), none, np.int32)

    def key(left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        rank = pair_ranks(left, right)
        return np.where(rank >= 0, rank * size + position, none).astype(np.int32)

    tree[:, size:-1] = key(ids[:, :-1], ids[:, 1:], place[:-1])
    level = size
    while level > 1:
        level //= 2
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
    row = np.flatnonzero(tree[:, 1] != none)
    while len(row):
        rank, start = np.divmod(tree[row, 1], size)
        middle = after[row, start]
        end, left = after[row, middle], before[row, start]
        ids[row, start], ids[row, middle] = rank, -1
        after[row, start], before[row, end] = end, start
        tree[row, size + middle] = none
        tree[row, size + start] = key(rank, ids[row, end], start)
        tree[row, size + left] = key(ids[row, left], rank, left)
        rows, node = np.tile(row, 3), size + np.concatenate([middle, start, left])
        while node[0] > 1:
            node = node // 2
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        row = row[tree[row, 1] != none]
    kept = ids >= 0
    packed, ends = ids[kept].astype(np.int32).tobytes(), np.cumsum(kept.sum(1) * 4).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


class Encoder:
    """Encodes texts; the ids of words are remembered up to a fixed number, so memory stays bounded."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.pair_ranks = PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)])
        self.known: dict[str, bytes] = {}
        exact = pattern.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]")
        self.pieces = regex.compile(exact.replace(r"\S", f"[^{WHITE_SPACE}]")).findall
        self.words = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall
        self.cut = re.compile(f"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts that the pattern splits as it splits the whole: each begins with a first white space."""
        start = 0
        while len(text) - start > PART_CHARS:
            found = self.cut.search(text, start + PART_CHARS)
            if not found:
                break
            yield text[start : found.start()]
            start = found.start()
        yield text[start:] if start else text

    def learn(self, words: set[str]) -> None:
        """Remember the ids of all ``words``, each with the white space before it."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, words
        pieces = {word: [p.encode("utf-8", "surrogatepass") for p in self.pieces(word)] for word in new}
        ids: dict[bytes, bytes] = {}
        short: dict[int, list[bytes]] = {}
        for piece in set(chain.from_iterable(pieces.values())):
            if piece in self.ranks or len(piece) > SHORT_BYTES:
                ids[piece] = np.array(merge_piece(piece, self.ranks), np.int32).tobytes()
            else:
                short.setdefault((len(piece) + 1).bit_length(), []).append(piece)
        for group in short.values():
            for first in range(0, len(group), SIDE_BY_SIDE):
                some = group[first : first + SIDE_BY_SIDE]
                ids.update(zip(some, merge_pieces(some, self.byte_ids, self.pair_ranks)))
        self.known.update((word, b"".join([ids[p] for p in parts])) for word, parts in pieces.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        found: list[list[bytes]] = [[] for _ in texts]
        held: list[tuple[int, list[str]]] = []  # words of a part and the text it belongs to
        chars = 0

        def finish() -> None:
            self.learn(set().union(*(words for _, words in held)))
            for number, words in held:
                found[number].append(b"".join(map(self.known.__getitem__, words)))

        for number, text in enumerate(texts):
            for part in self.parts(text):
                held.append((number, self.words(part)))
                chars += len(part)
                if chars >= PART_CHARS:
                    finish()
                    held, chars = [], 0
        finish()
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]


class Decoder:
    """Bytes of a list of ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``; with ``decoded``, also ``data``, the bytes the ids stand for.

    ``ranks`` is a vocabulary, whose size does not depend on the documents.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shipped.value), Decoder(shipped.value)
        for batch in batches:
            for part in codes.row_groups(batch):
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                columns = [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array(map(decoder.decode, ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "data"][: len(columns)])

    schema = "doc_id long, ids array<int>" + ", data binary" * decoded
    return docs.select("doc_id", "text").mapInArrow(encode, schema)
