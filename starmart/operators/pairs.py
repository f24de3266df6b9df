"""Pairs of items that share a group, with large groups split across tasks.

Counting co-occurrence needs the pairs themselves, and a group of k items
has k(k-1)/2 of them. So that no single task has to form all pairs of a
large group, each group's items are dealt into chunks of about
``chunk_size`` by a hash, and the pairs are formed block by block: chunk i
against chunk j is its own join key. Every unordered pair of distinct items
comes out exactly once (from the block of its two chunks), and no join key
yields more than about ``chunk_size`` squared pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_SIZE = 256


def pairs_within_groups(df: DataFrame, group: str, item: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """(group, a, b) for every unordered pair a < b of distinct items of a group."""
    items = df.select(group, item).distinct()
    sizes = items.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    chunks = F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(chunk_size)).cast("int"))
    dealt = items.join(sizes, group).select(
        group,
        item,
        chunks.alias("_n"),
        F.pmod(F.xxhash64(F.col(group), F.col(item)), chunks).cast("int").alias("_c"),
    )
    low = dealt.select(
        group,
        F.col(item).alias("_a"),
        F.col("_c").alias("_lo"),
        F.explode(F.sequence(F.col("_c"), F.col("_n") - 1)).alias("_hi"),
    )
    high = dealt.select(
        group,
        F.col(item).alias("_b"),
        F.col("_c").alias("_hi"),
        F.explode(F.sequence(F.lit(0), F.col("_c"))).alias("_lo"),
    )
    joined = low.join(high, [group, "_lo", "_hi"]).where(
        (F.col("_lo") != F.col("_hi")) | (F.col("_a") < F.col("_b"))
    )
    return joined.select(group, F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
