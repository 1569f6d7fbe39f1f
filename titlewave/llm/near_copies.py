"""Documents linked by the Jaccard similarity of their word shingles, and the groups they form.

Equal shingle sets are one class from the start. Classes that may be similar are
dealt to search groups: each class draws min-hash keys, and classes that share a key
meet in a group. The number of keys is set so that two classes at the very threshold
miss each other with a chance below ``MISS``.

Inside a group an inverted list of classes per shingle answers, for each class, which
others reach the required overlap (T-occurrence): the short lists are merged by a heap,
the longest are only probed by binary search for the candidates that are left
(DivideSkip), and the exact similarity decides. Classes that link with their group's
first class are already joined, so only the others search; large groups are searched in
blocks of bounded size. Links that join nothing new are not reported.

Null texts and texts without words have an empty set and link with nothing. Texts
with fewer words than a shingle have one shingle, the whole text. Rows that repeat an
id count as one document with several texts. A null id forms no group.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlewave.llm import codes
from titlewave.llm.components import connected_components
from titlewave.session import materialize, run_folder

WORDS, PERCENT = 5, 80
#: Chance that two classes at the threshold share no key.
MISS = 1e-7
#: Min-hash values in one key.
KEY_VALUES = 8
#: Shingles that one search block holds.
BLOCK_SHINGLES = 1 << 21
#: Classes up to which a table of ids is broadcast; beyond, it is shuffled.
BROADCAST_IDS = 1_000_000


def key_count(percent: int) -> int:
    """Keys that keep the chance of a miss at the threshold below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** KEY_VALUES))


def shingle_sets(block: codes.Block, words: int) -> list[np.ndarray]:
    """Sorted numbers of the distinct shingles of each text; letters A-Z count as lower case."""
    letters = codes.lower_ascii(block.codes)
    starts, ends = codes.word_spans(letters)
    numbers = codes.word_numbers(letters, starts, ends)
    bounds = np.searchsorted(starts, np.r_[block.begins, len(letters)]).tolist()
    count = max(len(numbers) - words + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for i in range(words):
        rolled = codes.mix(rolled + numbers[i : i + count] + np.uint64(i + 1))
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(rolled[first : last - words + 1]))
        else:  # the whole short text is one shingle
            whole = np.zeros(int(last > first), np.uint64)
            for number in numbers[first:last]:
                whole = codes.mix(whole + number)
            sets.append(whole)
    return sets


def _draws(keys: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    n = keys * KEY_VALUES
    return rng.integers(0, 1 << 32, n, np.uint32), rng.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)


def min_hash_keys(shingles: np.ndarray, draws: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Keys of one set; each mixes the least values under ``KEY_VALUES`` random orders."""
    flips, factors = draws
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(flips), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(small), 256):
        least = np.minimum(least, ((small[start : start + 256, None] ^ flips) * factors).min(0))
    rows = least.reshape(-1, KEY_VALUES).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        keys = codes.mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.astype(np.int64)


def _signatures(words: int, percent: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _draws(key_count(percent))
        for block in codes.text_blocks(batches):
            sets = shingle_sets(block, words)
            same = [f"{int(s.sum()):016x}{int(codes.mix(s).sum()):016x}" if len(s) else None for s in sets]
            keys = [min_hash_keys(s, draws) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(same, pa.string()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "keys"],
            )

    return sign


def _sets(words: int):
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in codes.text_blocks(batches):
            sets = shingle_sets(block, words)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("team"), block.rows.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["team", "doc_id", "n", "shingles"],
            )

    return collect


def reaches(shared: int, n: int, m: int, percent: int) -> bool:
    """Whether sets of ``n`` and ``m`` shingles with ``shared`` common ones are similar enough."""
    return 100 * shared >= percent * (n + m - shared)


def _with_first(percent: int):
    """Whether each class links with the first class of its group."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, first = (batch.column(c) for c in ("shingles", "first"))
            linked = []
            for a, b in zip(own, first):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                place = np.minimum(np.searchsorted(b, a), len(b) - 1)
                linked.append(reaches(int((b[place] == a).sum()), len(a), len(b), percent))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("team", "doc_id", "n", "shingles")), pa.array(linked, pa.bool_())],
                ["team", "doc_id", "n", "shingles", "joined"],
            )

    return compare


class InvertedLists:
    """For every shingle, the sorted places of the classes that hold it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        numbers = np.concatenate(sets)
        holders = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(numbers, kind="stable")
        self.holders = holders[order]
        self.numbers, self.first = np.unique(numbers[order], return_index=True)
        self.last = np.r_[self.first[1:], len(numbers)]

    def search(self, shingles: np.ndarray, needed: int) -> dict[int, int]:
        """Classes that hold at least ``needed`` of the shingles, and how many they hold."""
        place = np.minimum(np.searchsorted(self.numbers, shingles), len(self.numbers) - 1)
        place = place[self.numbers[place] == shingles]
        if len(place) < needed:
            return {}
        length = self.last[place] - self.first[place]
        place = place[np.argsort(length, kind="stable")]
        longest = int(length.max())
        # this many lists are only probed; a class must appear in the merged ones to reach the rest
        probed = min(needed - 1, int(needed / (0.01 * math.log2(longest + 1) + 1)))
        lists = [self.holders[self.first[p] : self.last[p]] for p in place.tolist()]
        short, long = lists[: len(lists) - probed], lists[len(lists) - probed :]
        counts = {}
        for holder, run in groupby(heapq.merge(*(s.tolist() for s in short))):
            count = sum(1 for _ in run)
            if count >= needed - probed:
                counts[holder] = count
        candidates = np.array(list(counts), np.int64)
        total = np.array(list(counts.values()), np.int64)
        for i, holders in enumerate(long):
            alive = total + len(long) - i >= needed
            candidates, total = candidates[alive], total[alive]
            if not len(candidates):
                return {}
            at = np.minimum(np.searchsorted(holders, candidates), len(holders) - 1)
            total = total + (holders[at] == candidates)
        return {c: t for c, t in zip(candidates.tolist(), total.tolist()) if t >= needed}


def _search(percent: int):
    """Links found in one block: the classes that search, against those that are held."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        ids, joined = rows["doc_id"].tolist(), rows["joined"].tolist()
        held, asks = np.flatnonzero(rows["held"]), np.flatnonzero(rows["asks"])
        lists = InvertedLists([sets[i] for i in held])
        top = list(range(len(ids)))

        def root(i: int) -> int:
            while top[i] != i:
                top[i] = top[top[i]]
                i = top[i]
            return i

        already = [i for i in range(len(ids)) if joined[i]]
        for i in already:
            top[i] = already[0]
        place = {doc: i for i, doc in reversed(list(enumerate(ids)))}
        links = []
        for i in asks.tolist():
            needed = max(1, -(-percent * len(sets[i]) // 100))
            for found, shared in lists.search(sets[i], needed).items():
                j = int(held[found])
                if root(place[ids[i]]) != root(place[ids[j]]) and reaches(shared, len(sets[i]), len(sets[j]), percent):
                    top[root(place[ids[i]])] = root(place[ids[j]])
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return search


def similar_links(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b``: links that join all similar classes; ``classes`` holds ``doc_id, keys``, ``docs`` the texts."""
    spark = docs.sparkSession
    postings = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    meetings = postings.join(shared.select("key", "least"), "key").where("doc_id > least")
    teams = connected_components(meetings.select(F.col("doc_id").alias("a"), F.col("least").alias("b")), "teams")
    teams = teams.select(F.col("node").alias("doc_id"), F.col("component").alias("team"))
    if teams.count() <= BROADCAST_IDS:
        teams = F.broadcast(teams)

    sets = docs.select("doc_id", "text").join(teams, "doc_id").select("team", "doc_id", "text")
    sets = sets.mapInArrow(_sets(words), "team long, doc_id long, n long, shingles binary").where("n > 0")
    sets = materialize(sets, run_folder(spark, "shingles"))
    first = sets.where("doc_id = team").groupBy("team").agg(F.max("shingles").alias("first"))
    compared = sets.join(first, "team").mapInArrow(
        _with_first(percent), "team long, doc_id long, n long, shingles binary, joined boolean"
    )
    compared = materialize(compared, run_folder(spark, "compared"))

    size = compared.groupBy("team").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("held_blocks"),
        F.ceil(F.sum(F.when(~F.col("joined"), F.col("n"))) / BLOCK_SHINGLES).alias("asking_blocks"),
    )
    work = compared.join(size.where("asking_blocks > 0"), "team")
    place = F.xxhash64("doc_id")
    columns = ["team", "doc_id", "shingles", "joined", "held", "asks", "held_block", "asking_block"]
    held = (
        work.withColumn("held_block", F.pmod(place, "held_blocks"))
        .withColumn("asking_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("asking_blocks") - 1)))
        .withColumns({"held": F.lit(True), "asks": F.lit(False)})
    )
    asking = (
        work.where("not joined")
        .withColumn("asking_block", F.pmod(place, "asking_blocks"))
        .withColumn("held_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("held_blocks") - 1)))
        .withColumns({"held": F.lit(False), "asks": F.lit(True)})
    )
    found = held.select(columns).unionByName(asking.select(columns))
    found = found.groupBy("team", "held_block", "asking_block").applyInPandas(_search(percent), "a long, b long")
    joined = compared.where("joined and doc_id != team").select(F.col("doc_id").alias("a"), F.col("team").alias("b"))
    return joined.unionByName(found)


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents link when ``100 * common >= percent * all`` of their distinct shingles of
    ``words`` words; the component is the smallest id that links lead to.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(_signatures(words, percent), "doc_id long, n_shingles long, same string, keys array<long>")
    signed = materialize(signed, run_folder(spark, "signatures"))
    named = signed.where("doc_id is not null and same is not null")
    classes = named.groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    one_each = named.join(classes, ["same", "doc_id"], "left_semi").dropDuplicates(["same", "doc_id"])
    one_each = materialize(one_each.select("doc_id", "keys"), run_folder(spark, "classes"))
    links = similar_links(one_each, docs.join(classes.select("doc_id"), "doc_id", "left_semi"), words, percent)
    # documents of equal sets link with the first of them
    equal = named.join(classes.withColumnRenamed("doc_id", "least"), "same").where("doc_id > least")
    links = links.unionByName(equal.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    return signed.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def without_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, with all their columns."""
    dropped = similar_groups(docs, words, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
