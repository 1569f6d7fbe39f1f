"""Nearest vectors by inner product, screened by one-bit codes.

Every vector is rotated at random and kept as one sign bit per dimension, its length
and one correction factor. From these a query's inner product with the vector is
estimated, with an error bound that holds but for a small chance. A vector is
measured exactly only where its upper bound reaches the scores of the best guesses.

Queries and vectors are packed into blocks of bounded size and every query block
meets every vector block in a task of its own; a task returns no more than the
nearest few of each query.

Vectors that are null, zero or hold a null, infinite or undefined component take no
part. Vectors of different lengths are never compared. Ties go to the smaller id.
A row never answers a query of its own id, so repeated rows of one id do not find
each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries in one block. A task measures so many queries of its block at a time.
VECTOR_BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 16384, 2048, 512
#: Standard deviations that the error bound allows.
BOUND = 2.0
SEED = 11

_BLOCK = "dims int, ids binary, vectors binary, bits binary, lengths binary, corrections binary"


def rotation(dims: int, seed: int = SEED) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng([seed, dims]).normal(size=(dims, dims)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and corrections: the cosine between each rotated vector and its signs."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def bounds(
    queries: np.ndarray, bits: np.ndarray, lengths: np.ndarray, corrections: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products by query and vector, and how far each may be off."""
    dims = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dims).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(dims)).astype(np.float32)
    guess = (turned @ signs.T) * (lengths / (corrections * np.sqrt(dims))).astype(np.float32)
    spread = lengths * np.sqrt(np.maximum(1 / corrections**2 - 1, 0)) * BOUND / np.sqrt(max(dims - 1, 1))
    return guess, np.linalg.norm(queries, axis=1).astype(np.float32)[:, None] * spread.astype(np.float32)


def _pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            ids, dims = part.column("id").to_numpy(), part.column("dims").to_numpy()
            flat = part.column("vector").flatten().to_numpy()
            begins = np.cumsum(dims) - dims
            for n in np.unique(dims).tolist():
                chosen = np.flatnonzero(dims == n)
                vectors = flat[begins[chosen][:, None] + np.arange(n)]
                packed = (ids[chosen], vectors, *encode(vectors))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                    ["dims", "ids", "vectors", "bits", "lengths", "corrections"],
                )


def _search(k: int, asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, codes: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    guess, off = bounds(queries, *codes)
    guess[asked[:, None] == ids] = -np.inf
    # the best guesses, measured exactly, set the score that all others must be able to reach
    first = np.argpartition(-guess, min(k, len(ids)) - 1, 1)[:, :k]
    every = np.repeat(np.arange(len(asked)), first.shape[1])
    measured = np.einsum("ij,ij->i", queries[every], vectors[first.ravel()]).reshape(first.shape)
    measured[np.isneginf(np.take_along_axis(guess, first, 1))] = -np.inf
    least = (measured.min(1) - 1e-5 * np.abs(measured.min(1))).astype(np.float32)
    off += guess
    able = (off >= least[:, None]) & (guess > -np.inf)
    found = []
    for query, vector, few in zip(asked, queries, able):
        some = np.flatnonzero(few)
        scores = np.einsum("ij,j->i", vectors[some], vector)
        if len(some) > k:
            best = scores >= -np.partition(-scores, k - 1)[k - 1]
            some, scores = some[best], scores[best]
        order = np.lexsort((ids[some], -scores))[:k]
        found.append((np.full(len(order), query), ids[some[order]], scores[order]))
    columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
    return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def _nearest(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                n = part["dims"]
                asked, ids = np.frombuffer(part["query_ids"], np.int64), np.frombuffer(part["ids"], np.int64)
                queries = np.frombuffer(part["queries"]).reshape(-1, n)
                vectors = np.frombuffer(part["vectors"]).reshape(-1, n)
                bits = np.frombuffer(part["bits"], np.uint8).reshape(len(ids), -1)
                codes = (bits, np.frombuffer(part["lengths"]), np.frombuffer(part["corrections"]))
                for start in range(0, len(asked), QUERIES_AT_ONCE):
                    some = slice(start, start + QUERIES_AT_ONCE)
                    yield _search(k, asked[some], queries[some], ids, vectors, codes)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest inner product for every query row.

    ``vectors`` holds ``id`` and ``vector``, an array of numbers.
    """
    usable = vectors.where("id is not null").select("id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = usable.where(fine & F.exists("vector", lambda x: x != 0)).withColumn("dims", F.size("vector"))
    queries = usable.where("asks")
    n_queries, n_vectors = queries.count(), usable.count()
    query_parts, vector_parts = 1 + n_queries // QUERY_BLOCK, 1 + n_vectors // VECTOR_BLOCK

    def blocks(rows: DataFrame, parts: int, size: int) -> DataFrame:
        packed = rows.select("id", "vector", "dims").repartition(parts).mapInArrow(lambda it: _pack(it, size), _BLOCK)
        return packed.withColumn("block", F.spark_partition_id())

    # each side is repeated for the blocks of the other, so a pair of blocks has a key of its own
    asked = blocks(queries, query_parts, QUERY_BLOCK).select(
        F.col("dims"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("block").alias("query_block"),
        F.explode(F.sequence(F.lit(0), F.lit(vector_parts - 1))).alias("block"),
    )
    held = blocks(usable, vector_parts, VECTOR_BLOCK).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1)))
    )
    # Spark takes the repeated blocks for as small as they were before, and would gather them to broadcast them.
    pairs = asked.hint("merge").join(held, ["dims", "query_block", "block"])
    found = pairs.mapInArrow(_nearest(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
