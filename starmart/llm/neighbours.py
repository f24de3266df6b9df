"""Nearest neighbours by inner product, found with one-bit codes.

A vector is turned by a random rotation and stored as the signs of its components, with its length and
the share of it that the signs keep. From these alone an inner product is estimated with a known
error. Only vectors whose estimate could still beat the best found so far are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import usable_vector

ERRORS = 3.0
QUERY_PLANES = 6
QUERY_BLOCK = 8_192
VECTOR_BLOCK = 32_768
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def rotation(dim: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def _packed(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(padded, axis=1).view(np.uint64)


class Codes:
    """One-bit codes of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray):
        self.dim = vectors.shape[1]
        turned = vectors @ rotation(self.dim)
        self.bits = _packed(turned > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int32)
        norm = np.linalg.norm(vectors, axis=1)
        kept = np.abs(turned).sum(axis=1) / np.sqrt(self.dim) / norm
        self.scale = (norm / kept / np.sqrt(self.dim)).astype(np.float32)
        self.error = (norm * np.sqrt(np.maximum(1 - kept**2, 0) / max(self.dim - 1, 1)) / kept).astype(np.float32)

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Estimated inner products; the queries' turned components are rounded to a few bits."""
        turned = queries @ rotation(self.dim)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_PLANES - 1), 1e-30)
        level = np.rint((turned - low) / step).astype(np.uint8)
        total = np.zeros((len(queries), len(self.bits)), np.float32)
        for plane in range(QUERY_PLANES):
            for at, word in enumerate(_packed((level >> plane) & 1 == 1).T):
                total += np.bitwise_count(word[:, None] & self.bits[None, :, at]) * np.float32(2**plane)
        positive = total * step.astype(np.float32) + low.astype(np.float32) * self.ones
        signed = 2 * positive - (level * step + low).sum(axis=1, keepdims=True).astype(np.float32)
        return signed * self.scale


def nearest(query_ids, queries: np.ndarray, ids, vectors: np.ndarray, k: int, errors: float = ERRORS):
    """(query row, vector row, score) of each query's k nearest vectors, best first."""
    codes = Codes(vectors)
    for begin in range(0, len(queries), 64):
        part = queries[begin : begin + 64]
        estimates = codes.estimate(part)
        bounds = errors * codes.error
        for row, (query, estimate) in enumerate(zip(part, estimates), begin):
            reach = estimate + bounds * np.float32(np.linalg.norm(query))
            others = ids != query_ids[row]
            reach[~others] = -np.inf
            first = np.argpartition(-estimate, min(8 * k, len(ids) - 1))[: 8 * k]
            first = first[others[first]]
            best = np.sort(vectors[first] @ query)[::-1]
            chosen = np.flatnonzero(others if len(best) < k else reach >= best[k - 1])
            chosen = np.union1d(chosen, first)
            scores = np.einsum("ij,j->i", vectors[chosen], query)
            order = np.lexsort((ids[chosen], -scores))[:k]
            yield row, chosen[order], scores[order]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks])
    return np.asarray(flat).astype(np.float64).reshape(len(column), -1)


def _search(k: int, errors: float):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(vectors):
            return empty
        query_ids, ids = np.asarray(queries["vec_id"]), np.asarray(vectors["vec_id"])
        found = [(np.full(len(at), query_ids[row]), ids[at], scores) for row, at, scores in nearest(
            query_ids, _matrix(queries["embedding"]), ids, _matrix(vectors["embedding"]), k, errors)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)))))

    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, errors: float = ERRORS) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both sides have vec_id and embedding. A query's own vec_id is no candidate; ties go to the smaller
    vec_id; with fewer candidates than k, all are returned. Null and zero vectors, vectors
    with null or non-finite components and null ids take no part. Only vectors of equal length meet. If a vec_id
    repeats, its smallest vector counts. `errors` is the width of the error bound in standard
    deviations: larger finds more and compares more. Both sides are dealt into blocks, so a
    task holds one block of each.
    """
    one = [x.select("vec_id", "embedding").where(usable_vector()).groupBy("vec_id").agg(F.min("embedding").alias("embedding")) for x in (queries, vectors)]
    blocks = [max(1, -(-x.count() // size)) for x, size in zip(one, (QUERY_BLOCK, VECTOR_BLOCK))]
    dealt = []
    for side, name, other in ((0, "q", "v"), (1, "v", "q")):
        dealt.append(one[side].withColumns({
            "dim": F.size("embedding"),
            name: F.pmod(F.xxhash64("vec_id"), F.lit(blocks[side])),
            other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[1 - side] - 1).cast("long"))),
        }))
    found = dealt[0].groupBy("dim", "q", "v").cogroup(dealt[1].groupBy("dim", "q", "v")).applyInArrow(_search(k, errors), FOUND_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every embedding whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
