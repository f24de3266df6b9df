"""The category hierarchy: closure, paths, integrity and content rollups.

The hierarchy is an adjacency list of any depth. Its closure is computed by
walking every node's chain of parents one level per step: each step is one
equi-join of the frontier to the parent links, and the frontier is
checkpointed so that the plan of step k does not replay steps 1 to k-1. The
number of steps is the depth of the hierarchy, not its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


class HierarchyCycleError(RuntimeError):
    """Following parent links returned to a node already on the chain."""


def parent_links(nodes: DataFrame, id_col: str = "category_id", parent_col: str = "parent_category_id") -> DataFrame:
    """(child, parent) pairs whose parent exists as a node."""
    ids = nodes.select(F.col(id_col).alias("parent")).distinct()
    links = nodes.where(F.col(parent_col).isNotNull()).select(
        F.col(id_col).alias("child"), F.col(parent_col).alias("parent")
    )
    return links.join(ids, "parent", "left_semi").distinct()


def expand_parents(frontier: DataFrame, links: DataFrame) -> DataFrame:
    """Move each path one link up: its current ancestor is replaced by its parent."""
    return frontier.join(links, frontier["ancestor"] == links["child"], "inner").select(
        F.col("parent").alias("ancestor"),
        "descendant",
        (F.col("depth") + 1).alias("depth"),
    )


def _step_stats(frontier: DataFrame):
    return frontier.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ancestor") == F.col("descendant")).alias("returns"),
    ).first()


def category_closure(
    nodes: DataFrame,
    id_col: str = "category_id",
    parent_col: str = "parent_category_id",
    max_depth: int | None = None,
) -> DataFrame:
    """Every (ancestor, descendant, depth) pair, self-pairs at depth 0.

    A chain stops at a NULL parent or a parent id that no node has. A chain
    that returns to its own start is a cycle and raises ``HierarchyCycleError``;
    every node starts a chain, so every cycle is found within its length.
    """
    checkpoint_root(nodes.sparkSession)
    links = parent_links(nodes, id_col, parent_col).checkpoint()
    frontier = (
        nodes.select(F.col(id_col).alias("ancestor"))
        .distinct()
        .select("ancestor", F.col("ancestor").alias("descendant"), F.lit(0).alias("depth"))
        .checkpoint()
    )
    levels = [frontier]
    depth = 0
    while True:
        frontier = expand_parents(frontier, links).checkpoint()
        depth += 1
        stats = _step_stats(frontier)
        if stats["returns"]:
            raise HierarchyCycleError(
                f"the category hierarchy has a cycle ({stats['returns']} nodes return to themselves)"
            )
        if stats["rows"] == 0:
            break
        if max_depth is not None and depth > max_depth:
            raise HierarchyCycleError(f"the hierarchy is deeper than {max_depth} levels")
        levels.append(frontier)
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select(
        F.col("ancestor").alias("ancestor_category_id"),
        F.col("descendant").alias("descendant_category_id"),
        F.col("depth").cast("int").alias("depth"),
    )


def category_paths(category_dim: DataFrame, closure: DataFrame) -> DataFrame:
    """Each node's root, depth, ids from the root and ' > '-joined names.

    A node's ancestors are at most the hierarchy's depth, so gathering them per
    node is a small, bounded group.
    """
    names = category_dim.select(
        F.col("category_id").alias("ancestor_category_id"), F.col("category_name").alias("name")
    )
    steps = closure.join(names, "ancestor_category_id", "left")
    per_node = steps.groupBy(F.col("descendant_category_id").alias("category_id")).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("depth")).alias("order"),
                    F.col("ancestor_category_id").alias("id"),
                    F.coalesce(F.col("name"), F.lit("")).alias("name"),
                )
            )
        ).alias("chain"),
        F.max("depth").alias("depth"),
    )
    return per_node.select(
        "category_id",
        F.col("chain")[0]["id"].alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        F.transform("chain", lambda s: s["id"]).alias("path_ids"),
        F.array_join(F.transform("chain", lambda s: s["name"]), " > ").alias("path"),
    )


def cycle_members(nodes: DataFrame, id_col: str = "category_id", parent_col: str = "parent_category_id") -> DataFrame:
    """Ids of nodes whose parent chain returns to themselves, without failing.

    Chains that reach a known cycle member are dropped, so the walk ends after
    the longest acyclic chain or the longest cycle, whichever is longer.
    """
    checkpoint_root(nodes.sparkSession)
    links = parent_links(nodes, id_col, parent_col).checkpoint()
    frontier = (
        nodes.select(F.col(id_col).alias("ancestor"))
        .distinct()
        .select("ancestor", F.col("ancestor").alias("descendant"), F.lit(0).alias("depth"))
    )
    found = None
    while True:
        frontier = expand_parents(frontier, links)
        returned = frontier.where(F.col("ancestor") == F.col("descendant")).select(
            F.col("descendant").alias("member")
        )
        found = returned if found is None else found.unionByName(returned)
        found = found.distinct().checkpoint()
        frontier = (
            frontier.where(F.col("ancestor") != F.col("descendant"))
            .join(found, frontier["ancestor"] == found["member"], "left_anti")
            .join(found, frontier["descendant"] == found["member"], "left_anti")
            .checkpoint()
        )
        if frontier.isEmpty():
            break
    return found.select(F.col("member").alias(id_col))


KNOWN_LEVELS = ["sport", "league", "division", "team"]


def hierarchy_integrity_report(stg_categories: DataFrame) -> DataFrame:
    """Nodes that break the hierarchy, one row per (category_id, issue)."""
    ids = stg_categories.select(F.col("category_id").alias("parent_category_id")).distinct()
    missing = (
        stg_categories.where(F.col("parent_category_id").isNotNull())
        .join(ids, "parent_category_id", "left_anti")
        .select(
            "category_id",
            F.lit("missing_parent").alias("issue"),
            F.col("parent_category_id").cast("string").alias("detail"),
        )
    )
    cycles = cycle_members(stg_categories).select(
        "category_id", F.lit("cycle").alias("issue"), F.lit(None).cast("string").alias("detail")
    )
    duplicates = (
        stg_categories.groupBy("category_id")
        .count()
        .where("count > 1")
        .select("category_id", F.lit("duplicate_id").alias("issue"), F.lit(None).cast("string").alias("detail"))
    )
    unknown = stg_categories.where(
        ~F.coalesce(F.col("category_level").isin(*KNOWN_LEVELS), F.lit(False))
    ).select("category_id", F.lit("unknown_level").alias("issue"), F.col("category_level").alias("detail"))
    return missing.unionByName(cycles).unionByName(duplicates).unionByName(unknown).distinct()


def content_category_rollup(tags: DataFrame, closure: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Each content item with every category at or above any of its tags, once.

    Repeated tags and tags sharing an ancestor collapse in one aggregate, so a
    rollup through this table counts each interaction once per category.
    """
    reached = tags.select("content_id", "category_id").join(
        closure, tags["category_id"] == closure["descendant_category_id"], "inner"
    )
    per_pair = reached.groupBy("content_id", "ancestor_category_id").agg(
        F.min("depth").cast("int").alias("min_depth")
    )
    levels = stg_categories.groupBy(F.col("category_id").alias("ancestor_category_id")).agg(
        F.min("category_level").alias("ancestor_level")
    )
    return per_pair.join(levels, "ancestor_category_id", "left").select(
        "content_id", "ancestor_category_id", "ancestor_level", "min_depth"
    )


def content_under_category(tags: DataFrame, closure: DataFrame, category_id: int) -> DataFrame:
    """Content tagged with the node or anything beneath it."""
    below = closure.where(F.col("ancestor_category_id") == F.lit(category_id)).select(
        F.col("descendant_category_id").alias("category_id"), "depth"
    )
    return (
        tags.select("content_id", "category_id")
        .join(below, "category_id", "inner")
        .groupBy("content_id")
        .agg(F.min("depth").cast("int").alias("min_depth"), F.count(F.lit(1)).alias("tag_rows"))
    )
