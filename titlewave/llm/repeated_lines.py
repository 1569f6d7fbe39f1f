"""Lines that many documents share are dropped, and documents can come and go.

A line counts by its key: the line without outer white space, A-Z in lower case. Keys of
at least 20 characters that stand in at least 3 documents lose their lines everywhere
but in the document with the largest id.

``LineIndex`` keeps the exact truth in tables: which document refers to which key, and
how many documents and which last one refer to each repeated key. One cuckoo filter per
shard of keys repeats only which keys are repeated. It screens the lines of all
documents where they lie, so that only likely hits are looked up. Documents can be added
and removed; counts and filters follow, and the remaining texts come out as if a removed
document had never been there.

A null or empty text is one empty line. Rows that share an id count as one document.
Rows without an id refer to no key and keep all their lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titlewave.llm.codes import text_blocks
from titlewave.llm.cuckoo import CuckooFilter
from titlewave.session import materialize, run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3
#: Keys that a shard's filter is first sized for.
SHARD_KEYS = 100_000
#: Filters are sent to all tasks up to this size; beyond it every line is looked up instead.
FILTER_BYTES = 64 << 20
#: Keys with at least this share of all references are looked up by broadcast: at most its inverse in number.
FREQUENT_SHARE = 0.001


def line_key(line: str) -> bytes | None:
    """A digest of the line's key, or None when the key is too short to count."""
    line = line.strip(WHITE_SPACE)
    # On UTF-8 bytes, lower() changes A-Z alone.
    return blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest() if len(line) >= MIN_CHARS else None


def _words(keys: pa.Array) -> np.ndarray:
    """Keys as rows of two 64-bit words."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys[:, 1] % np.uint64(1 << 20)).astype(np.int64) % shards


def _references(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        ids, keys = [], []
        for doc_id, text in zip(block.rows.column("doc_id").to_pylist(), block.texts):
            found = set(map(line_key, text.split("\n"))) - {None}
            ids.extend([doc_id] * len(found))
            keys.extend(found)
        yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys, pa.binary())})


def references(docs: DataFrame) -> DataFrame:
    """``doc_id, key`` once for every document and line key that counts."""
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(_references, "doc_id long, key binary").distinct()


def _counted(refs: DataFrame) -> DataFrame:
    """Documents and last document of every repeated key."""
    counts = refs.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last"))
    return counts.where(F.col("documents") >= MIN_DOCS)


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("shard", pa.array(_shard(_words(batch.column("key")), shards)))

    return keys.mapInArrow(deal, "key binary, added boolean, shard long")


def _change_filter(old: pa.Table, changes: pa.Table) -> pa.Table:
    if not changes.num_rows:
        return old
    added = changes["added"].to_numpy()
    keys = _words(changes["key"].combine_chunks())
    held = (CuckooFilter.from_bytes(old["slots"][0].as_py(), old["buckets"][0].as_py()) if old.num_rows
            else CuckooFilter.sized(max(len(keys), SHARD_KEYS // 16)))
    held.remove(keys[~added])
    held.add(keys[added])
    return pa.table({"shard": [changes["shard"][0].as_py()], "buckets": [held.mask + 1], "slots": [held.to_bytes()]})


@dataclass(frozen=True)
class LineIndex:
    """References, counts of repeated keys, and the filters that screen for them."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def of(cls, docs: DataFrame) -> LineIndex:
        """The index of a first set of documents."""
        spark = docs.sparkSession
        refs = materialize(references(docs), run_folder(spark, "line-references"))
        repeated = materialize(_counted(refs), run_folder(spark, "repeated-lines"))
        shards = repeated.count() // SHARD_KEYS + 1
        none = spark.createDataFrame([], "shard long, buckets long, slots binary")
        return cls(refs, repeated, none, shards)._with_filters(repeated.select("key", F.lit(True).alias("added")))

    def _with_filters(self, changes: DataFrame) -> LineIndex:
        changed = _sharded(changes, self.shards).groupBy("shard")
        filters = self.filters.groupBy("shard").cogroup(changed).applyInArrow(
            _change_filter, "shard long, buckets long, slots binary")
        filters = materialize(filters, run_folder(self.references.sparkSession, "line-filters"))
        return LineIndex(self.references, self.repeated, filters, self.shards)

    def _changed(self, refs: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with new references, where only ``touched`` keys can have other counts."""
        spark = refs.sparkSession
        refs = materialize(refs, run_folder(spark, "line-references"))
        touched = materialize(touched.select("key").distinct(), run_folder(spark, "touched-lines"))
        counted = _counted(refs.join(touched, "key", "left_semi"))
        repeated = materialize(self.repeated.join(touched, "key", "left_anti").unionByName(counted), run_folder(spark, "repeated-lines"))
        risen = repeated.join(self.repeated, "key", "left_anti").select("key", F.lit(True).alias("added"))
        fallen = self.repeated.join(repeated, "key", "left_anti").select("key", F.lit(False).alias("added"))
        return LineIndex(refs, repeated, self.filters, self.shards)._with_filters(risen.unionByName(fallen))

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; what it already knows of them counts once."""
        new = references(docs)
        return self._changed(self.references.unionByName(new).distinct(), new)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is given; all their lines are let go."""
        gone = self.references.join(ids, "doc_id", "left_semi")
        return self._changed(self.references.join(ids, "doc_id", "left_anti"), gone)

    def _screened(self) -> DataFrame:
        """References to keys that may be repeated."""
        size = self.filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
        if size > FILTER_BYTES:
            return self.references
        rows = self.filters.collect()
        filters = self.references.sparkSession.sparkContext.broadcast({r.shard: (bytes(r.slots), r.buckets) for r in rows})
        shards = self.shards

        def screen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = {shard: CuckooFilter.from_bytes(*parts) for shard, parts in filters.value.items()}
            for batch in batches:
                if not batch.num_rows:
                    continue
                keys = _words(batch.column("key"))
                of, hit = _shard(keys, shards), np.zeros(len(keys), bool)
                for shard in np.unique(of).tolist():
                    if shard in held:
                        hit[of == shard] = held[shard].holds(keys[of == shard])
                yield batch.filter(pa.array(hit))

        return self.references.mapInArrow(screen, self.references.schema)

    def drops(self) -> DataFrame:
        """``doc_id, keys``: the keys whose lines a document loses."""
        hits = self._screened()
        frequent = F.col("documents") >= F.greatest(F.lit(MIN_DOCS), F.lit(FREQUENT_SHARE * self.references.count()))
        found = hits.join(F.broadcast(self.repeated.where(frequent)), "key").unionByName(
            hits.join(self.repeated.where(~frequent), "key"))
        return found.where("doc_id < last").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``doc_id, text, n_lines, n_dropped``: the texts of indexed documents without their repeated lines."""
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(self.drops(), "doc_id", "left")
        return rows.mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_dropped long")


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts, sizes, dropped = [], [], []
        for text, keys in zip(block.texts, block.rows.column("keys").to_pylist()):
            lines = text.split("\n")
            gone = set(keys or ())
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            texts.append("\n".join(kept))
            sizes.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.record_batch({"doc_id": block.rows.column("doc_id"), "text": pa.array(texts, pa.string()),
                               "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` without the lines that many of them share; see ``LineIndex.clean``."""
    return LineIndex.of(docs).clean(docs)
