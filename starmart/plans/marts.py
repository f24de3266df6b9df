"""Jobs that build the staging views and the ten marts of one raw folder.

Each job takes the session and the folder holding the raw tables. Staging
views are returned lazily; mart jobs write their mart into a snapshot store
(by default a new folder under the session's checkpoint folder) and return the
published table, so what a reader sees is what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as dims
from starmart.plans.inputs import Warehouse
from starmart.plans.staging_sql import (
    CLOSURE_CTES,
    with_staged,
)
from starmart.session import work_dir
from starmart.sources.snapshots import SnapshotStore


def write_mart(spark: SparkSession, df: DataFrame, name: str, store_root: str | None = None) -> DataFrame:
    """Write one mart as a new snapshot of the store and return the published table."""
    store = SnapshotStore(spark, store_root or work_dir(spark, "marts"))
    store.publish({name: store.write(df, name)})
    return store.read(name)


# -- staging views ----------------------------------------------------------------


def stage_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).users


def stage_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).content


def stage_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).sessions


def stage_user_content_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).events


def stage_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).categories


def stage_content_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).tags


# -- marts ------------------------------------------------------------------------


def user_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(spark, dims.user_dim(Warehouse(spark, base_dir).users), "user_dim")


def content_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(spark, dims.content_dim(Warehouse(spark, base_dir).content), "content_dim")


def content_type_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(
        spark, dims.content_type_dim(Warehouse(spark, base_dir).content), "content_type_dim"
    )


def platform_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(spark, dims.platform_dim(Warehouse(spark, base_dir).sessions), "platform_dim")


def geo_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(spark, dims.geo_dim(Warehouse(spark, base_dir).sessions), "geo_dim")


def date_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(spark, Warehouse(spark, base_dir).date_dim, "date_dim")


def category_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(spark, Warehouse(spark, base_dir).category_dim, "category_dim")


def content_category_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_mart(
        spark, dims.content_category_bridge(Warehouse(spark, base_dir).tags), "content_category_bridge"
    )


def category_closure_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fails on a cycle before anything is written."""
    return write_mart(spark, Warehouse(spark, base_dir).closure, "category_closure_bridge")


def interaction_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).fact


def daily_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows per calendar day of their first event, zero on idle days.

    The per-day counts are a partial-then-final aggregate of the fact; the
    calendar is one row per day, so joining it is cheap at any scale.
    """
    w = Warehouse(spark, base_dir)
    per_day = w.fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("interactions"))
    return (
        w.date_dim.select("date_id", "date")
        .join(per_day, "date_id", "left")
        .select("date_id", "date", F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"))
    )


# -- reference SQL ------------------------------------------------------------------

INTERACTION_FACT_SQL = with_staged("SELECT * FROM fact")

DAILY_INTERACTIONS_SQL = with_staged(
    """
SELECT d.date_id, d.date, CAST(coalesce(f.n, 0) AS BIGINT) AS interactions
FROM date_dim d LEFT JOIN (SELECT date_id, count(*) AS n FROM fact GROUP BY date_id) f
  ON d.date_id = f.date_id
"""
)

DATE_DIM_SQL = with_staged("SELECT * FROM date_dim")

USER_DIM_BODY_SQL = """
SELECT md5(CAST(user_id AS VARCHAR) || '|' || strftime(signup_ts, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN epoch_us(signup_ts) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad(CAST(((epoch_us(signup_ts) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0')
              END || '+00') AS user_sk,
       user_id, signup_ts, country, marketing_channel, fav_sport,
       signup_ts AS row_active_start_ts,
       TIMESTAMP '9999-12-31 00:00:00' AS row_active_end_ts,
       true AS is_current
FROM stg_users
"""

USER_DIM_SQL = with_staged(USER_DIM_BODY_SQL)

CONTENT_DIM_BODY_SQL = """
SELECT content_id, content_title, publish_ts, content_type AS content_type_id, author_id, content_url
FROM stg_content
"""

CONTENT_DIM_SQL = with_staged(CONTENT_DIM_BODY_SQL)

# Title case: capitalise each run of letters and digits after '_' becomes a space.
CONTENT_TYPE_LABEL_SQL = (
    "array_to_string(list_transform(regexp_extract_all(replace({c}, '_', ' '), "
    "'[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), lambda x: upper(x[1]) || lower(x[2:])), '')"
)

CONTENT_TYPE_DIM_BODY_SQL = f"""
SELECT content_type AS content_type_id, content_type,
       {CONTENT_TYPE_LABEL_SQL.format(c='content_type')} AS content_type_desc
FROM (SELECT DISTINCT content_type FROM stg_content WHERE content_type IS NOT NULL)
"""

CONTENT_TYPE_DIM_SQL = with_staged(CONTENT_TYPE_DIM_BODY_SQL)

PLATFORM_DIM_BODY_SQL = """
SELECT platform_type AS platform_id, platform_type, platform_type AS platform_desc
FROM (SELECT DISTINCT platform_type FROM stg_sessions WHERE platform_type IS NOT NULL)
"""

PLATFORM_DIM_SQL = with_staged(PLATFORM_DIM_BODY_SQL)

GEO_DIM_BODY_SQL = """
SELECT md5(coalesce(country, '') || '|' || coalesce(state_province, '') || '|' || coalesce(city, '')) AS geo_id,
       country, state_province, city
FROM (SELECT DISTINCT country, state_province, city FROM stg_sessions WHERE country IS NOT NULL)
"""

GEO_DIM_SQL = with_staged(GEO_DIM_BODY_SQL)

CATEGORY_DIM_BODY_SQL = (
    "SELECT category_id, category_name, category_level, parent_category_id, category_desc FROM stg_categories"
)

CATEGORY_DIM_SQL = with_staged(CATEGORY_DIM_BODY_SQL)

CONTENT_CATEGORY_BRIDGE_SQL = with_staged("SELECT * FROM stg_tags")

CATEGORY_CLOSURE_BRIDGE_SQL = with_staged("SELECT * FROM closure", CLOSURE_CTES)

# Every mart as a named CTE, for reference SQL that reads several marts.
MART_CTES = f"""
user_dim AS ({USER_DIM_BODY_SQL}),
content_dim AS ({CONTENT_DIM_BODY_SQL}),
content_type_dim AS ({CONTENT_TYPE_DIM_BODY_SQL}),
platform_dim AS ({PLATFORM_DIM_BODY_SQL}),
geo_dim AS ({GEO_DIM_BODY_SQL}),
category_dim AS ({CATEGORY_DIM_BODY_SQL}),
content_category_bridge AS (SELECT * FROM stg_tags),
category_closure_bridge AS (SELECT * FROM closure),
user_content_interaction_fact AS (SELECT * FROM fact)
"""
