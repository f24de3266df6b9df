"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import work_dir

KEY_BITS = 1 << 27


def checkpointed(frame: DataFrame, name: str = "step") -> DataFrame:
    """Writes the rows once to the cluster's shared checkpoint folder and reads them from there."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Adds text_key, so that (doc_id, text_key) names a document even if its doc_id repeats."""
    return documents.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))


def split_by_key(documents: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents whose text_key may be among those of `keys`, and those whose text_key is surely not.

    A join with `keys` then shuffles the first part's texts alone. Every task gets a bitmap of hashed keys: 16 MB at most,
    however many keys there are. A key that shares its bit with another only puts more documents in the first part.
    """
    place = F.pmod("text_key", F.lit(KEY_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    places = keys.select(part.alias("_part"), bit.alias("bit")).repartition("_part")
    bitmaps = places.groupBy("_part").agg(F.bitmap_construct_agg("bit").alias("_bits"))
    marked = documents.withColumn("_part", part).join(F.broadcast(bitmaps), "_part", "left")
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return marked.where(found).drop("_part", "_bits"), marked.where(~found).drop("_part", "_bits")


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The rows with the largest n, at most `limit` of them: all whose n passes a common bound.

    The bound comes from counts by size class, so neither a task nor the driver sorts all rows.
    """
    size = F.floor(F.log2(F.col("n")) * 16).cast("int")
    bound, room = None, limit
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        bound = row["size"]
    return counts.where(size >= bound if bound is not None else F.lit(False)).toArrow()


def grouped_rows(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, list[dict]]]:
    """Rows of each key, from a partition that is sorted by the key."""
    current, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row[key] != current:
                yield current, rows
                rows = []
            current = row[key]
            rows.append(row)
    if rows:
        yield current, rows


def in_blocks(rows: DataFrame, key: str, member: str, limit: int, weight: str | None = None) -> DataFrame:
    """Deals keys with more than `limit` rows into blocks, so that no group (key, i, j) is larger.

    Adds block, i and j. Rows of one key meet in the group whose i and j are their two blocks; a key
    within the limit is one group. With `weight`, the limit is on the sum of that column.
    """
    amount = F.sum(weight) if weight else F.count("*")
    large = rows.groupBy(key).agg(amount.alias("count")).where(F.col("count") > limit)
    blocks = F.coalesce(F.ceil(F.col("count") / (limit // 2)), F.lit(1)).cast("int")
    dealt = rows.join(large, key, "left").withColumn("_blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(member, F.lit(1)), "_blocks").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")}).drop("count", "_blocks", "_other")


def usable_vector() -> Column:
    """Whether a row has a vec_id and an embedding of finite components that are not all zero."""
    return F.expr(
        "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)"
    )


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: (node, component) from links (a, b).

    Every step first hangs a node's larger neighbours on its smallest neighbour, then all its
    smaller ones, until only stars are left. No step holds more rows than there are links.
    Links between a node and itself keep the node in the result; null ends are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null")
    edges = checkpointed(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("root"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        own = edges.where("u = v")
        large = large.unionByName(own).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(root, "u").select(F.when(F.col("v") == F.col("root"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("root").alias("v"))
        edges = checkpointed(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.unionByName(edges.select(F.col("v").alias("u"), "v"))
    return nodes.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
