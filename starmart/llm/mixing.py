"""Mixing sources to target weights, in whole blocks of words.

Sources get a share of the mix by weight, up to a multiple of their own size. Blocks of equal size are
then given to sources, and within a source to its shards, by highest quotients (Sainte-Lague), and
each shard takes its quota of blocks from its documents in a seeded order.

All of this is worked out on word counts. What comes back to the texts is one small row for each shard, which says
where in the seeded order its quota ends, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
LARGEST_BLOCK = 64
BLOCKS_OF_SMALLEST = 16
SHARD_WORDS = 1 << 21
MOST_SHARDS = 4096


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds target to (source, source_size): words by weight, at most `most` times the source's size.

    Weights repeat over the sources in code point order, null last. Sources that fill up first are those with
    the least room for their weight; what they leave is shared by the weights of the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sources.withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    ranked = ranked.withColumns({"level": level, "place": F.row_number().over(order)})
    common = F.min_by("level", F.when(F.col("level") * F.col("weight") < F.col("room"), F.col("place"))).over(everything)
    target = F.coalesce(F.least("room", common * F.col("weight")), F.col("room"))
    return ranked.withColumn("target", target).drop("weight", "room", "level", "place")


def apportion(parties: DataFrame, within: list[str], name: str, votes: Column, seats: Column) -> DataFrame:
    """Adds quota: `seats` seats given one by one to the party with the highest votes / (2 * seats so far + 1).

    `within` names the columns that separate elections; `name` orders parties with equal quotients. A party's seats
    differ from its share by a known bound, so each election ranks a few quotients for each party and no
    more than it has seats.
    """
    election = Window.partitionBy(*within)
    rows = parties.withColumns({"_votes": votes.cast("double"), "_seats": seats.cast("long")})
    rows = rows.withColumns({"_n": F.count("*").over(election), "_total": F.sum("_votes").over(election)})
    share = F.when(F.col("_total") > 0, F.col("_votes") / F.col("_total") * F.col("_seats")).otherwise(0.0)
    rows = rows.withColumns({"_share": share, "_slack": F.col("_n") / F.greatest("_seats", F.lit(1))})
    low = F.greatest(F.lit(0), F.floor(F.col("_share") * (1 - F.col("_slack") / 2) - 0.5)).cast("long")
    high = F.least("_seats", F.ceil(F.col("_share") * (1 + F.col("_slack")) + 1.5)).cast("long")
    rows = rows.withColumns({"_low": low, "_high": high}).withColumn("_left", F.col("_seats") - F.sum("_low").over(election))
    quotients = rows.withColumn("_seat", F.explode(F.sequence("_low", F.greatest("_low", "_high"))))
    place = F.row_number().over(election.orderBy(F.desc(F.col("_votes") / (2 * F.col("_seat") + 1)), F.col(name).asc_nulls_last(), "_seat"))
    won = quotients.withColumn("_won", ((place <= F.col("_left")) & (F.col("_votes") > 0)).cast("long"))
    return won.groupBy(*parties.columns).agg((F.first("_low") + F.sum("_won")).alias("quota"))


def sized(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Adds size (words of the text, 0 for null) and _key, the document's place in the seeded order."""
    return documents.drop("size", "source_size", "target", "taken").withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_key": F.xxhash64(F.lit(seed), "doc_id", "text"),
    })


def _shard(shards: Column) -> Column:
    return F.pmod(F.xxhash64("_key"), shards)


def quotas(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """What the mix takes, from (source, _key, size): one row for each source and one for each shard.

    Blocks have up to 64 words, but no more than a sixteenth of the smallest target, so that small sources
    get their part. A shard is taken `rounds` times whole; then documents before `end_key` once more, and `end_words`
    words of the one at it. Documents with one key share those words.
    """
    sources = targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(LARGEST_BLOCK), F.floor(F.coalesce(smallest, F.lit(1.0)) / BLOCKS_OF_SMALLEST))).cast("long")
    sources = sources.withColumn("_block", block).withColumn("_blocks", F.round(F.sum("target").over(everything) / F.col("_block")))
    sources = apportion(sources, ["_block", "_blocks"], "source", F.col("target"), F.col("_blocks"))
    shards = F.least(F.lit(MOST_SHARDS), F.ceil((F.col("source_size") + 1) / SHARD_WORDS)).cast("int")
    sources = checkpointed(sources.select(F.col("source").alias("_source"), "source_size", "target", "_block", "quota", shards.alias("_shards")), "sources")
    dealt = sizes.where("size > 0").join(sources, sizes["source"].eqNullSafe(sources["_source"])).withColumn("_shard", _shard(F.col("_shards")))
    parts = dealt.groupBy("_source", "_block", "quota", "_shard").agg(F.sum("size").alias("_words")).withColumnRenamed("quota", "_won_blocks")
    parts = apportion(parts, ["_source"], "_shard", F.col("_words"), F.col("_won_blocks"))
    taken = F.least(F.col("quota") * F.col("_block"), F.floor(F.col("_words") * most)).cast("long")
    parts = parts.withColumn("_taken", taken).select(
        F.col("_source").alias("_from"), F.col("_shard").alias("_number"),
        F.floor(F.col("_taken") / F.col("_words")).alias("rounds"), (F.col("_taken") % F.col("_words")).alias("_rest"),
    )
    keys = dealt.groupBy("_source", "_shard", "_key").agg(F.sum("size").alias("size"), F.count("*").alias("copies"))
    order = Window.partitionBy("_source", "_shard").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("_before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    here = keys["_source"].eqNullSafe(parts["_from"]) & (keys["_shard"] == parts["_number"])
    ends = keys.join(parts, here).where("_before <= _rest and _rest < _before + size")
    shard = ends.select("_from", "_number", "rounds", F.col("_key").alias("end_key"), F.floor((F.col("_rest") - F.col("_before")) / F.col("copies")).alias("end_words"))
    return sources, checkpointed(shard, "shards")


def taken(documents: DataFrame, sources: DataFrame, shards: DataFrame) -> DataFrame:
    """Adds source_size, target and taken to documents with size and _key.

    Both small tables are read from files, so Spark knows their size and sends them to the documents while they are small.
    """
    known = documents.join(sources.drop("_block", "quota"), documents["source"].eqNullSafe(sources["_source"])).withColumn("_shard", _shard(F.col("_shards")))
    placed = known.join(shards, known["_source"].eqNullSafe(shards["_from"]) & (known["_shard"] == shards["_number"]), "left")
    more = F.when(F.col("_key") < F.col("end_key"), F.col("size")).when(F.col("_key") == F.col("end_key"), F.col("end_words")).otherwise(0)
    return placed.withColumn("taken", F.when(F.col("size") > 0, F.col("rounds") * F.col("size") + more).otherwise(0).cast("long")).select(
        *[F.col(f"`{c}`") for c in documents.columns if c != "_key"], "source_size", "target", "taken"
    )


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How much of each document the mix takes.

    Adds size (words; 0 for null), source_size, target (of its source) and taken (words, repeats counted,
    never over twice the size); columns of these names are replaced. A null source is a source. A document
    at the end of a quota is taken in part. Equal input and seed give equal results: order depends on ids
    and texts alone, and repeated rows are taken alike.
    """
    if not 0 <= share <= most <= 2:
        raise ValueError("share must not exceed most, and most must not exceed 2")
    counted = sized(documents, seed)
    sizes = checkpointed(counted.select("source", "_key", "size"), "sizes")
    return taken(counted, *quotas(sizes, weights, share, most))


def mixed_texts(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps only its first words.

    Columns are those of `documents`; n_chars, if there, is the length of the text in the mix. Null and empty texts are
    never taken.
    """
    columns = documents.columns
    rows = mix_sources(documents.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"])).select("doc_id", "source", "text", "_row"), **options)
    rest = F.col("taken") % F.col("size")
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, rest.cast("int")), "")
    texts = F.concat(F.array_repeat("text", (F.col("taken") / F.col("size")).cast("int")), F.when(rest > 0, F.array(part)).otherwise(F.array()))
    rows = rows.where("taken > 0").select("_row", F.explode(texts).alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(f"_row.`{c}`").alias(c) for c in columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times the folder's documents takes of each, sources weighing 3, 1, 2 in turn."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    counted = checkpointed(sized(documents).drop("text"), "sizes")
    return taken(counted, *quotas(counted)).select("doc_id", "size", "source_size", "target", "taken")
