"""Related content by overlap of category sets (Jaccard), top five per item.

Many items share exactly the same set of categories, so distinct sets are
compared, not items. A set looks for its neighbours through its rarest
categories first. A set that shares none of the first ``p`` of ``n`` categories
can reach a similarity of (n - p) / n at most, so the search of a set ends once
it knows enough items above that, and only sets still open go on to more common
categories. A set held by more than five items ends before it starts. So the
categories that nearly every set has are hardly ever looked up, and the number of
compared pairs follows the rare categories instead of the square of the sets.

Pairs are dealt to tasks by their number, as few bytes can make very many, and a
pair that cannot be among a set's best is dropped before anything is sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

TOP = 5
PAIRS_PER_TASK = 2_000_000


def _smallest(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def _category_sets(items: DataFrame) -> DataFrame:
    """Each distinct set: its smallest item, which names it, its number of items and its categories from rare to common."""
    sets = items.groupBy("cats").agg(F.min("content_id").alias("set_id"), F.count("*").alias("items"))
    tagged = sets.select("set_id", F.explode("cats").alias("category_id"))
    common = tagged.groupBy("category_id").agg(F.count("*").alias("sets"))
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("sets", "category_id"))), lambda c: c["category_id"])
    return sets.join(tagged.join(common, "category_id").groupBy("set_id").agg(rarest.alias("rarest")), "set_id")


def _known(found: Column, above: Column) -> Column:
    """Number of items in the found sets whose similarity is above a bound."""
    return F.aggregate(found, F.lit(0).cast("bigint"), lambda n, s: n + F.when(s["similarity"] > above, s["items"]).otherwise(0))


def _dealt(probes: DataFrame, index: DataFrame, per_task: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of the lookup, with each category's probes cut into blocks of about ``per_task`` pairs."""
    pairs = probes.groupBy("category_id").count().join(index.groupBy("category_id").agg(F.count("*").alias("_sets")), "category_id")
    blocks = pairs.select("category_id", F.ceil(F.col("count") * F.col("_sets") / per_task).cast("int").alias("_blocks")).checkpoint()
    tasks = blocks.agg(F.sum("_blocks")).first()[0] or 1
    block = F.pmod(F.xxhash64("set_id"), "_blocks").cast("int").alias("block")
    left = probes.join(blocks, "category_id").select(*probes.columns, block)
    right = index.join(blocks, "category_id").select(*index.columns, F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"))
    return left.repartition(tasks, "category_id", "block"), right.repartition(tasks, "category_id", "block")


def _neighbours(searching: DataFrame, index: DataFrame, done: int, upto: int, most: int, per_task: int) -> DataFrame:
    """The sets with their ``most`` best neighbours, after looking up their categories from ``done`` to ``upto``."""
    weakest = F.when(_known(F.col("found"), F.lit(0.0)) >= most, F.array_min(F.transform("found", lambda s: s["similarity"]))).otherwise(0.0)
    probes = searching.select(
        "set_id", "rarest", weakest.alias("weakest"), F.posexplode(F.slice("rarest", done + 1, upto - done)).alias("at", "category_id")
    )
    probes, index = _dealt(probes, index, per_task)
    both = F.size("rarest") + F.size("other_rarest")
    # A pair counts at the first category that it shares, so it comes out once, and shares no more than what follows there.
    first_shared = ~F.arrays_overlap(F.slice("rarest", F.lit(1), F.col("at") + done), F.col("other_rarest"))
    most_shared = F.least(F.size("rarest") - F.col("at") - done, F.size("other_rarest") - F.col("other_at"))
    pairs = probes.join(index, ["category_id", "block"]).where(
        (F.col("set_id") != F.col("other")) & (most_shared / (both - most_shared) >= F.col("weakest")) & first_shared
    )
    shared = F.size(F.array_intersect("rarest", "other_rarest"))
    new = pairs.select("set_id", (shared / (both - shared)).alias("similarity"), "other", shared.alias("shared"), "items", "weakest")
    new = new.where(F.col("similarity") >= F.col("weakest")).drop("weakest")
    old = searching.select("set_id", F.inline("found"))
    # As each set is named by its smallest item, the best items lie in as many of the best sets.
    best = _smallest(old.unionByName(new), ["set_id"], [F.col("similarity").desc(), F.col("other")], most)
    found = best.groupBy("set_id").agg(F.collect_list(F.struct("similarity", "other", "shared", "items")).alias("found"))
    return searching.drop("found").join(found, "set_id")


def related_sets(sets: DataFrame, most: int, per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(set_id, similarity, other, shared, items): for each set the sets, itself included, that hold its ``most`` most similar items."""
    itself = F.struct(F.lit(1.0).alias("similarity"), F.col("set_id").alias("other"), F.size("rarest").alias("shared"), "items")
    index = sets.select(
        F.posexplode("rarest").alias("other_at", "category_id"), F.col("rarest").alias("other_rarest"), F.col("set_id").alias("other"), "items"
    )
    state = sets.select("set_id", "rarest", F.array(itself).alias("found"))
    size, finished, done = F.size("rarest"), [], 0
    while True:
        # The highest similarity that a set not seen yet can have.
        bound = (size - done) / size if done else size / (size + 1)
        ends = (size <= done) | (_known(F.col("found"), bound) >= most)
        finished.append(state.where(ends))
        searching = state.where(~ends)
        if searching.isEmpty():
            return reduce(DataFrame.unionByName, finished).select("set_id", F.inline("found"))
        upto = max(1, 2 * done)
        state = _neighbours(searching, index, done, upto, most, per_task).checkpoint()
        done = upto


def similar_content_by_tags(rollup: DataFrame, top: int = TOP, per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The ``top`` items most similar to each item, ties to the smaller id; items without categories take no part."""
    checkpoint_root(rollup.sparkSession)
    items = rollup.groupBy("content_id").agg(F.array_sort(F.collect_set("ancestor_category_id")).alias("cats")).where(F.size("cats") > 0)
    sets = _category_sets(items).checkpoint()
    items = items.join(sets.select("cats", "set_id"), "cats").select("content_id", "set_id")
    # One more than asked for, so that an item can skip itself.
    related = related_sets(sets, top + 1, per_task).select("set_id", "similarity", "other", "shared")
    members = _smallest(items, ["set_id"], [F.col("content_id")], top + 1)
    candidates = related.join(members.select(F.col("set_id").alias("other"), F.col("content_id").alias("similar_content_id")), "other")
    best = _smallest(candidates, ["set_id"], [F.col("similarity").desc(), F.col("similar_content_id")], top + 1)
    ranked = items.join(best, "set_id").where(F.col("content_id") != F.col("similar_content_id"))
    order = Window.partitionBy("content_id").orderBy(F.col("similarity").desc(), F.col("similar_content_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("content_id", "rank", "similar_content_id", "similarity", F.col("shared").cast("bigint").alias("shared"))
    )
