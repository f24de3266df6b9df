"""Near-duplicate embeddings, brought together by lattice hashing.

Each of several tables projects unit vectors at random onto eight dimensions, where the E8 lattice
packs space most evenly. A vector goes to its nearest lattice point and to the nearest point of the
other half of the lattice. Vectors that share a point are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed, components, in_blocks, usable_vector
from starmart.llm.words import MULTIPLIER, mix

TABLES = 6  # finds all of 20,000 random pairs whose cosine is 0.98
SCALE = 0.6
CELL_BLOCK = 4_096


def _even_point(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number point whose coordinates have an even sum."""
    point = np.rint(x)
    worst = np.argmax(np.abs(x - point), axis=1)
    row = np.flatnonzero(point.sum(axis=1) % 2)
    worst = worst[row]
    point[row, worst] += np.where(x[row, worst] >= point[row, worst], 1, -1)
    return point


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point and the nearest point of the other coset, doubled to whole numbers."""
    whole, half = 2 * _even_point(x), 2 * _even_point(x - 0.5) + 1
    nearer = (np.square(2 * x - whole).sum(axis=1) <= np.square(2 * x - half).sum(axis=1))[:, None]
    return np.where(nearer, whole, half).astype(np.int64), np.where(nearer, half, whole).astype(np.int64)


def cells(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE) -> np.ndarray:
    """Two cell numbers for each vector and table."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng, out = np.random.default_rng(vectors.shape[1]), []
    for table in range(tables):
        for point in lattice_points(scale * unit @ rng.standard_normal((vectors.shape[1], 8))):
            key = np.full(len(vectors), np.uint64(table + 1))
            for axis in point.T:
                key = mix(key * MULTIPLIER + axis.view(np.uint64))
            out.append(key)
    return np.stack(out, axis=1).view(np.int64)


def _hashed(tables: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(np.asarray(batch["embedding"].offsets))
            for dim in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dim))
                found = cells(np.asarray(part["embedding"].flatten()).astype(np.float64).reshape(-1, dim), tables, scale)
                bounds = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_pydict({**{n: part[n] for n in part.schema.names}, "cells": pa.ListArray.from_arrays(bounds, found.ravel())})

    return run


def _merge(root: np.ndarray, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Joins the groups of all pairs (p, q), where `root` names the first vector of each one's group."""
    while True:
        low, high = np.minimum(root[p], root[q]), np.maximum(root[p], root[q])
        apart = low < high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _compared(threshold: float):
    """Each vector's links within one cell and the first vector they lead to; a pair counts in the smallest cell it shares."""

    def run(key: tuple, rows: pa.Table) -> pa.Table:
        cell, i, j = (k.as_py() for k in (key[1], key[2], key[3]))
        rows = rows.combine_chunks()
        x = np.stack([np.asarray(v.values, np.float64) for v in rows["embedding"]])
        own = np.stack([np.asarray(v.values) for v in rows["cells"]])
        block, copies = np.asarray(rows["block"]), np.asarray(rows["copies"])
        norm = np.linalg.norm(x, axis=1)
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))
        for a in range(0, len(x), 512):
            cosine = x[a : a + 512] @ x.T / (norm[a : a + 512, None] * norm)
            left, right = np.nonzero(cosine >= threshold)
            left += a
            use = (left < right) & (np.minimum(block[left], block[right]) == i) & (np.maximum(block[left], block[right]) == j)
            left, right = left[use], right[use]
            for b in range(0, len(left), 20_000):
                p, q = left[b : b + 20_000], right[b : b + 20_000]
                shared = own[p][:, :, None] == own[q][:, None, :]
                least = np.where(shared.any(axis=2), own[p], np.iinfo(np.int64).max).min(axis=1)
                p, q = p[least == cell], q[least == cell]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                root = _merge(root, p, q)
        member = np.asarray(rows["member"])
        return pa.table({"a": member, "b": member[root], "links": links})

    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = TABLES, scale: float = SCALE) -> DataFrame:
    """Links vectors of equal label whose cosine reaches the threshold.

    `vectors` has vec_id, embedding and label. Returns for every row vec_id, n_links (other vectors linked
    to it), component_id (smallest vec_id that links reach) and kept (it is that vec_id). Rows with a null
    label, a null or zero vector or null or non-finite components link with nothing. Equal vectors are
    compared once for all their copies. More tables find more pairs near the threshold; a larger
    scale makes cells smaller, which suits larger corpora.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    usable = rows.where(usable_vector() & F.col("label").isNotNull()).select("vec_id", "label", F.transform("embedding", lambda x: x + F.lit(0.0).cast("float")).alias("embedding"))
    members = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("member"), F.count("*").alias("copies"))
    members = checkpointed(members.mapInArrow(
        _hashed(tables, scale), f"label {dict(rows.dtypes)['label']}, embedding {dict(members.dtypes)['embedding']}, member long, copies long, cells array<long>"
    ), "cells")
    # A vec_id may stand for several vectors; then each of them is a member of its own.
    name = F.xxhash64("label", "embedding")
    placed = members.withColumn("member", name).withColumn("cell", F.explode(F.array_distinct("cells")))
    placed = placed.withColumn("cell_key", F.xxhash64("label", "cell", F.size("embedding")))
    shared = placed.groupBy("cell_key").count().where("count > 1").drop("count")
    dealt = in_blocks(placed.join(shared, "cell_key"), "cell_key", "member", CELL_BLOCK)
    found = checkpointed(dealt.groupBy("cell_key", "cell", "i", "j").applyInArrow(_compared(threshold), "a long, b long, links long"), "links")
    groups = components(found.select("a", "b").where("a != b")).withColumnRenamed("node", "member")
    links = found.groupBy(F.col("a").alias("member")).agg(F.sum("links").alias("links"))
    known = members.select(name.alias("member"), "copies").join(links, "member", "left").join(groups, "member", "left")
    known = known.select("member", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "member").alias("group"))
    joined = usable.select("vec_id", name.alias("member")).join(known, "member")
    names = joined.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    linked = joined.join(names, "group").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable_vector() & F.col("label").isNotNull(), F.lit(False)))
    out = linked.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the folder's embeddings that are nearly equal and share a label."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
