"""Compression of vectors to short codes, with one learned codebook for each part of a vector.

Every part of every vector is a member of its codebook entry. Members lie in files by (position, entry, salt), so an
entry's new centre is summed where its members are, and a hot entry is shared by many files. In each pass only the parts
that change their entry are shuffled to new owners; all others stay in the file that they are in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed

POSITIONS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26
OWNED_PARTS = 1 << 20
MEMBER = "row long, vec_id long, label {label}, position int, part array<int>, entry int"


def whole_parts(vectors: DataFrame, positions: int = POSITIONS) -> DataFrame:
    """Vectors as integers: row, vec_id, label and values, for those of finite components that can be cut evenly.

    Only vectors as long as the one of the smallest vec_id are kept, so that all share their codebooks.
    """
    usable = vectors.where(F.expr("embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), F.size("embedding")).select(F.size("embedding")).first()
    length = first[0] if first else positions
    if length % positions:
        raise ValueError(f"vectors of {length} components cannot be cut into {positions} equal parts")
    value = f"cast(greatest(-{LARGEST}, least({LARGEST}, floor({SCALE} * cast(x as double)))) as int)"
    return usable.where(F.size("embedding") == length).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "label", F.expr(f"transform(embedding, x -> {value})").alias("values")
    )


def first_codebooks(vectors: DataFrame, positions: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as codebooks[position, entry, component]."""
    rows = vectors.select("vec_id", "values").orderBy(F.col("vec_id").asc_nulls_last(), "values").limit(entries).collect()
    if not rows:
        return np.empty((positions, 0, 1), np.int64)
    return np.array([r["values"] for r in rows], np.int64).reshape(len(rows), positions, -1).swapaxes(0, 1)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equally near ones, and its squared distance; exact in integers."""
    reach = max(np.abs(parts).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if parts.shape[1] * (2 * int(reach)) ** 2 < 2**53 else np.int64
    parts, book = parts.astype(kind), book.astype(kind)
    distances = (parts**2).sum(axis=1)[:, None] - 2 * parts @ book.T + (book**2).sum(axis=1)
    entry = distances.argmin(axis=1)
    return entry, distances[np.arange(len(parts)), entry].astype(np.int64)


def _assign(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.asarray(batch["part"].flatten()).reshape(batch.num_rows, -1).astype(np.int64)
            positions, before = np.asarray(batch["position"]), np.asarray(batch["entry"])
            entry, error = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.int64)
            for position in np.unique(positions):
                at = np.flatnonzero(positions == position)
                entry[at], error[at] = nearest_entries(parts[at], books[position])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("row", "vec_id", "label", "position", "part")), pa.array(entry), pa.array(error), pa.array(entry != before)],
                ["row", "vec_id", "label", "position", "part", "entry", "error", "moved"],
            )

    return run


def _assigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    schema = MEMBER.format(label=members.schema["label"].dataType.simpleString())
    return members.mapInArrow(_assign(books), f"{schema}, error long, moved boolean")


def _owned(parts: DataFrame, salts: int) -> DataFrame:
    """Sends parts to the owners of their entries and writes them there."""
    salt = F.pmod(F.xxhash64("row"), F.lit(salts))
    return checkpointed(parts.select("row", "vec_id", "label", "position", "part", "entry").repartition("position", "entry", salt), "members")


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of its members, rounded down; entries without members stay.

    Owners sum their members first; what reaches the driver is as large as the codebooks, whatever the number of rows.
    """
    width = books.shape[2]
    sums = [F.sum(F.col("part")[i].cast("long")).alias(f"s{i}") for i in range(width)]
    books = books.copy()
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        books[position, entry] = np.array(total, np.int64) // count
    return books


def learn_codebooks(vectors: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[np.ndarray, DataFrame]:
    """Codebooks after `rounds` passes over all of whole_parts' vectors, and every part with its final entry and error."""
    books = first_codebooks(vectors, positions, entries)
    width = books.shape[2]
    part = F.expr(f"posexplode(transform(sequence(0, {positions - 1}), p -> slice(values, p * {width} + 1, {width})))").alias("position", "part")
    members = vectors.select("row", "vec_id", "label", part).withColumn("entry", F.lit(-1))
    if not books.size:
        return books, _assigned(members.limit(0), books)
    salts = -(-vectors.count() // OWNED_PARTS)
    stays: list[DataFrame] = []
    for step in range(rounds):
        found = _assigned(members, books)
        if step:  # written where it is, then only what moved is read for the shuffle
            found = checkpointed(found, "assigned")
            stays = [found.where("not moved").select(*members.columns)]
            found = found.where("moved")
        members = _owned(found, salts)
        for stay in stays:
            members = members.unionByName(stay)
        books = _updated(members, books)
    return books, _assigned(members, books)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by position, entry and place in the part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def _total(column: Column) -> Column:
    return F.sum(column).cast("long")


def compress_vectors(vectors: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Each vector's code: vec_id, code, error, label_error and codebooks_sha256.

    `vectors` has vec_id, embedding and label; other columns are ignored. Components count in steps of 1/256, rounded
    down. The code names the entry of each part by two hex digits; error is the squared distance between the vector
    and what its code stands for, label_error its sum over equal labels, null being one of them. Codebooks start
    from the vectors with the smallest ids. Vectors that are null or empty, hold null or non-finite components
    or differ in length from the first are left out; components beyond 2**18 count as that. Repeated rows
    and rows without a vec_id are encoded like any other. With no vectors at all the result is empty.
    """
    if entries > 256:
        raise ValueError("two hex digits name at most 256 entries")
    whole = checkpointed(whole_parts(vectors, positions), "vectors")
    books, parts = learn_codebooks(whole, positions, entries, rounds)
    code = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda p: F.lower(F.lpad(F.hex(p["entry"]), 2, "0"))), "")
    coded = parts.groupBy("row").agg(F.first("vec_id").alias("vec_id"), F.first("label").alias("label"), code.alias("code"), _total(F.col("error")).alias("error"))
    coded = checkpointed(coded, "codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(_total(F.col("error")).alias("label_error"))
    found = coded.join(labels, coded["label"].eqNullSafe(labels["_label"]))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all the folder's embeddings: 16 parts with 64 entries each, after two passes."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
