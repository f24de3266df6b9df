"""The warehouse run: staged views, the ten marts written together, and the gate.

All ten marts of a run are written to new folders and published in one
snapshot, so readers switch from the previous complete set of marts to the
new one at once. The checks then run over the published marts, which are
kept whatever the checks find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.operators.cleaning import KEPT, judge_all
from starmart.operators.quality import enforce_gate, quality_report
from starmart.plans.inputs import Warehouse
from starmart.session import work_dir
from starmart.sources.schemas import RAW_TABLES
from starmart.sources.snapshots import SnapshotStore, partitioned_entry

MART_NAMES = (
    "user_dim",
    "content_dim",
    "content_type_dim",
    "platform_dim",
    "geo_dim",
    "date_dim",
    "category_dim",
    "content_category_bridge",
    "category_closure_bridge",
    "user_content_interaction_fact",
)


def mart_frames(w: Warehouse) -> dict[str, DataFrame]:
    """The ten marts of the staged inputs, as lazy DataFrames."""
    return {
        "user_dim": dims.user_dim(w.users),
        "content_dim": dims.content_dim(w.content),
        "content_type_dim": dims.content_type_dim(w.content),
        "platform_dim": dims.platform_dim(w.sessions),
        "geo_dim": dims.geo_dim(w.sessions),
        "date_dim": w.date_dim,
        "category_dim": w.category_dim,
        "content_category_bridge": dims.content_category_bridge(w.tags),
        "category_closure_bridge": w.closure,
        "user_content_interaction_fact": w.fact,
    }


def staged_models(w: Warehouse) -> dict[str, DataFrame]:
    return {
        "stg_users": w.users,
        "stg_content": w.content,
        "stg_sessions": w.sessions,
        "stg_user_content_events": w.events,
        "stg_categories": w.categories,
        "stg_content_category": w.tags,
    }


def write_marts(store: SnapshotStore, w: Warehouse, meta: dict | None = None) -> dict[str, DataFrame]:
    """Write all ten marts (the fact rebuilt in full) and publish them together.

    The closure is computed first, so a cyclic hierarchy fails the run before
    anything is written.
    """
    frames = mart_frames(w)
    folders = {name: store.write(frames[name], name) for name in MART_NAMES}
    store.publish(folders, meta=meta)
    return {name: store.read(name) for name in MART_NAMES}


def check_models(w: Warehouse, marts: dict[str, DataFrame]) -> DataFrame:
    return quality_report({**staged_models(w), **marts})


def quality_gate(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Write the marts, then report the 64 declared checks over them.

    Returns the stored report. ``run_quality_gate`` also fails the run when
    any check has failures; the marts stay published either way.
    """
    w = Warehouse(spark, base_dir)
    store = SnapshotStore(spark, store_root or work_dir(spark, "warehouse"))
    marts = write_marts(store, w)
    report = check_models(w, marts)
    store.publish({"quality_report": store.write(report.coalesce(1), "quality_report")})
    return store.read("quality_report")


def run_quality_gate(spark: SparkSession, base_dir: str, store_root: str | None = None) -> list:
    """``quality_gate``, failing with ``QualityGateFailed`` if any check fails."""
    report = quality_gate(spark, base_dir, store_root)
    return enforce_gate(report)


def build_clean_warehouse(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Marts that pass all 64 checks, built from the raw rows that allow it; the others are set aside with a reason.

    Publishes the kept raw tables (``raw/<table>``), the rows set aside whole (``set_aside/<table>``), the ten marts and
    the check report together, and only if every check passes; otherwise the run fails and the store stays
    as it was. Returns how many rows were set aside: table_name, row_key, reason and rows.
    """
    landed = Warehouse(spark, base_dir)
    store = SnapshotStore(spark, store_root or work_dir(spark, "warehouse"))
    tables, kept = {}, {}

    def keep(name: str, judged: DataFrame) -> DataFrame:
        parts = store.write_partitions(judged, f"judged_{name}", "reason")
        columns = judged.drop("reason")
        tables[f"raw/{name}"] = parts.pop(KEPT, None) or store.write(columns.limit(0), f"raw_{name}")
        tables[f"set_aside/{name}"] = partitioned_entry(judged.schema, "reason", parts)
        kept[name] = spark.read.schema(columns.schema).parquet(tables[f"raw/{name}"])
        return kept[name]

    judge_all(landed.raw, keep)
    clean = Warehouse(spark, raw_tables=kept)
    frames = mart_frames(clean)
    folders = {name: store.write(frames[name], name) for name in MART_NAMES}
    report = store.write(check_models(clean, {name: spark.read.parquet(f) for name, f in folders.items()}).coalesce(1), "quality_report")
    enforce_gate(spark.read.parquet(report))
    store.publish({**tables, **folders, "quality_report": report}, replace_all=True)
    return set_aside_report(store)


def set_aside_report(store: SnapshotStore) -> DataFrame:
    parts = None
    for spec in RAW_TABLES:
        rows = store.read(f"set_aside/{spec.name}").groupBy(F.col(spec.column_names[0]).cast("string").alias("row_key"), "reason")
        part = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(spec.name).alias("table_name"), "row_key", "reason", "rows")
        parts = part if parts is None else parts.unionByName(part)
    return parts


# -- reference SQL -------------------------------------------------------------------------


_REPEATED = "CASE WHEN reason IS NULL AND row_number() OVER (PARTITION BY k, reason IS NULL) > 1 THEN 'repeated_key' ELSE reason END"
_JUDGED = {"users": "users1", "content": "content1", "categories": "categories1", "sessions": "sessions1", "user_content_events": "events1"}

# Which of several rows with one key stays does not show in the counts.
BUILD_CLEAN_WAREHOUSE_SQL = f"""
WITH users1 AS (SELECT user_id AS k, CAST(NULL AS VARCHAR) AS reason FROM users),
content1 AS (SELECT content_id AS k, CASE WHEN nullif(content_type, '') IS NULL THEN 'missing_value' END AS reason FROM content),
categories1 AS (SELECT category_id AS k, CASE WHEN nullif(category_level, '') IS NULL THEN 'missing_value' END AS reason FROM categories),
sessions1 AS (SELECT session_id AS k, CASE WHEN nullif(session_id, '') IS NULL THEN 'missing_value'
    WHEN user_id NOT IN (SELECT k FROM users1) THEN 'orphan' END AS reason FROM sessions),
events1 AS (SELECT event_id AS k, CASE WHEN nullif(session_id, '') IS NULL THEN 'missing_value'
    WHEN user_id NOT IN (SELECT k FROM users1) OR session_id NOT IN (SELECT k FROM sessions1 WHERE reason IS NULL)
      OR content_id NOT IN (SELECT k FROM content1 WHERE reason IS NULL) THEN 'orphan' END AS reason FROM user_content_events),
tags1 AS (SELECT content_id AS k, CASE WHEN content_id NOT IN (SELECT k FROM content1 WHERE reason IS NULL)
      OR category_id NOT IN (SELECT k FROM categories1 WHERE reason IS NULL) THEN 'orphan' END AS reason FROM content_category),
keyed AS (
    {" UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(k AS VARCHAR) AS row_key, {_REPEATED} AS reason FROM {cte}" for t, cte in _JUDGED.items())}
    UNION ALL SELECT 'content_category', CAST(k AS VARCHAR), reason FROM tags1
)
SELECT table_name, row_key, reason, count(*) AS rows FROM keyed WHERE reason IS NOT NULL GROUP BY ALL
"""
