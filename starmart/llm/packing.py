"""Packing tokenised documents into training sequences of one length.

A document's tokens are cut into full sequences and pieces of a whole fraction of one (a half, a third
and so on); the short end left over belongs to the class of the largest fraction that it fits in. A
sequence holds a fixed number of pieces of one class, so each class fills its sequences by
counting, on all workers at once. Only what fills no sequence, a bounded number of pieces, is
packed piece by piece.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed
from starmart.llm.words import text_slices

CAPACITY = 4096
END_ID = 2
SHORTEST_CUT = 16
SHARDS = 256
CACHED_WORDS = 900_000
SIGN = re.compile(rb"(?<=[a-z])([.,])(?=[\x20\x09-\x0D]|\Z)")
_ENCODERS: dict[int, tuple[object, dict[bytes, bytes], list[bytes]]] = {}


def cuts(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(length, pieces in a sequence) of a document's pieces, in order."""
    out = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest >= max(1, capacity // SHORTEST_CUT):
        parts = -(-capacity // rest)
        out.append((capacity // parts, parts))
        rest -= capacity // parts
    return [*out, (rest, capacity // rest)] if rest else out


def _encoder(tokenizer: str) -> tuple[object, dict[bytes, bytes], list[bytes]]:
    """The tokenizer, the ids of words met so far and the special strings in lower case; a worker keeps them from task to task."""
    key = zlib.crc32(tokenizer.encode())
    if key not in _ENCODERS:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(tokenizer)
        _ENCODERS[key] = encoder, {}, [t.content.lower().encode() for t in encoder.get_added_tokens_decoder().values()]
    return _ENCODERS[key]


def encoded(texts: list[bytes], tokenizer: str) -> list[bytes]:
    """Each text's ids as little-endian 32-bit numbers.

    For tokenizers in lower case whose tokens hold no white space and either letters or signs: then a
    text's ids are those of its words in turn.
    """
    encoder, known, special = _encoder(tokenizer)
    if len(known) > CACHED_WORDS:
        known.clear()
    # Tokens are in lower case and end between a letter and a sign, so fewer words stay to be looked up.
    lower = [text.lower() for text in texts]
    # Special strings count only in their own case, so texts that may hold one stay as they are.
    lower = [text if any(s in low for s in special) else low for text, low in zip(texts, lower)]
    split = [SIGN.sub(rb" \1", text).split() for text in lower]
    missing = list(set().union(*split).difference(known))
    for begin in range(0, len(missing), 10_000):
        part = missing[begin : begin + 10_000]
        for word, found in zip(part, encoder.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)):
            known[word] = np.array(found.ids, "<u4").tobytes()
    return [b"".join(map(known.__getitem__, words)) for words in split]


def _pieces(tokenizer: str, end_id: int, capacity: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part["text"]]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoded(texts, tokenizer)):
                    ids += end
                    start = 0
                    for length, parts in cuts(len(ids) // 4, capacity):
                        rows.append((doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4, parts))
                        start += length
                names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "parts")
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return run


def _best_fit(capacity: int):
    """Packs the pieces that filled no sequence, longest first, each where it leaves the least room."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        room: list[tuple[int, int]] = []
        sequences, offsets, count = [], [], 0
        for length in rows["length"].to_pylist():
            at = bisect_left(room, (length, -1))
            if at < len(room):
                free, sequence = room.pop(at)
            else:
                free, sequence, count = capacity, count, count + 1
            sequences.append(sequence)
            offsets.append(capacity - free)
            if free > length:
                insort(room, (free - length, sequence))
        out = rows.drop_columns(["sequence_id", "offset"])
        return out.append_column("sequence_id", pa.array([-1 - s for s in sequences], pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    return run


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes.

    `documents` has doc_id and text; `tokenizer` is the text of a tokenizer file. Returns for every piece doc_id,
    start (in the document), length, ids_crc32, doc_tokens (with the end id), sequence_id and offset (in the
    sequence). A null or empty text is just its end id. Repeated rows are packed as often as they come.
    Sequence ids are unique but not consecutive; those below zero hold the left-over pieces.
    """
    pieces = checkpointed(documents.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, end_id, capacity), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, parts long"
    ), "pieces").withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SHARDS)))
    counts = pieces.groupBy("parts", "shard").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("parts").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("parts", "shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("parts")).alias("all"))
    order = Window.partitionBy("parts", "shard").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    placed = pieces.withColumn("at", F.row_number().over(order) - 1).join(counts, ["parts", "shard"]).withColumn("at", F.col("at") + F.col("before"))
    size = F.col("parts")
    placed = checkpointed(placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "parts", "at",
        (F.floor(F.col("at") / size) * (capacity + 1) + size).alias("sequence_id"),
        (F.col("at") < F.col("all") - F.col("all") % size).alias("full"),
    ), "placed")
    slots = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    full = placed.where("full").withColumn("offset", F.coalesce(F.sum("length").over(slots), F.lit(0)))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    left = placed.where("not full").withColumn("offset", F.lit(0).cast("long")).select(*columns)
    schema = ", ".join(f"{c} long" for c in columns)
    return full.select(*columns).unionByName(left.groupBy().applyInArrow(_best_fit(capacity), schema))


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file at `path`, by default the word BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_text())
