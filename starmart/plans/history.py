"""Jobs for the versioned (type-2) user dimension.

The stored dimension is a list of segments. The first holds every user's
versions; each merge appends one segment with the complete, re-derived
versions of just the users its batch touches, so rows of other users are
never rewritten. A reader keeps, per user, the rows of the newest segment
holding that user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import scd2
from starmart.plans.inputs import Warehouse
from starmart.plans.marts import write_mart
from starmart.plans.staging_sql import with_staged
from starmart.session import work_dir
from starmart.sources.snapshots import SnapshotStore

DIM = "user_dim_scd2"
DEFAULT_CUT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def read_segments(store: SnapshotStore) -> DataFrame:
    """The current dimension: per user, the rows of its newest segment."""
    segments = store.entry(DIM)["segments"]
    rows = None
    for i, folder in enumerate(segments):
        part = store.spark.read.parquet(folder).withColumn("_segment", F.lit(i))
        rows = part if rows is None else rows.unionByName(part)
    newest = rows.groupBy("user_id").agg(F.max("_segment").alias("_segment"))
    return rows.join(newest, ["user_id", "_segment"], "left_semi").select(*scd2.VERSION_COLUMNS)


def append_segment(store: SnapshotStore, versions: DataFrame) -> None:
    current = store.entry(DIM)["segments"] if store.has(DIM) else []
    folder = store.write(versions, DIM)
    store.publish({DIM: {"segments": current + [folder]}})


def compact_dimension(store: SnapshotStore) -> DataFrame:
    """Fold the dimension's segments into one; readers switch when it is published."""
    folder = store.write(read_segments(store), DIM)
    store.publish({DIM: {"segments": [folder]}})
    return read_segments(store)


def merge_profile_batch(store: SnapshotStore, stg_users: DataFrame, all_updates: DataFrame, batch: DataFrame) -> None:
    """Apply a batch of profile changes: re-derive and append only its users."""
    touched = scd2.users_in_batch(scd2.stage_profile_updates(batch))
    append_segment(store, scd2.rebuild_users(stg_users, all_updates, touched))


def user_dim_scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return write_mart(spark, scd2.user_dim_scd2_history(w.users, w.profile_updates), DIM)


def user_dim_scd2_merge(
    spark: SparkSession, base_dir: str, cut=DEFAULT_CUT, store_root: str | None = None
) -> DataFrame:
    """Store the dimension of changes before the cut, then merge the later ones."""
    w = Warehouse(spark, base_dir)
    store = SnapshotStore(spark, store_root or work_dir(spark, "scd2"))
    updates = w.profile_updates
    before = updates.where(F.col("changed_ts") < F.lit(cut))
    batch = updates.where(F.col("changed_ts") >= F.lit(cut))
    append_segment(store, scd2.user_dim_scd2_history(w.users, before))
    merge_profile_batch(store, w.users, updates, batch)
    return read_segments(store)


def fact_user_version_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return scd2.version_as_of(w.fact, scd2.user_dim_scd2_history(w.users, w.profile_updates))


# -- reference SQL -------------------------------------------------------------------------

SCD2_CTES = """
upd AS (
    SELECT update_id, user_id, changed_ts AT TIME ZONE 'UTC' AS changed_ts,
           nullif(country, '') AS country, nullif(marketing_channel, '') AS marketing_channel,
           nullif(fav_sport, '') AS fav_sport
    FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS rn FROM user_profile_updates) WHERE rn = 1
),
cand AS (
    SELECT DISTINCT user_id, signup_ts AS start_ts, 0 AS source, CAST(NULL AS BIGINT) AS update_id,
           country, marketing_channel, fav_sport
    FROM stg_users
    UNION ALL
    SELECT user_id, changed_ts, 1, update_id, country, marketing_channel, fav_sport
    FROM upd WHERE user_id IN (SELECT user_id FROM stg_users)
),
walked AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(country) OVER w AS pc, lag(marketing_channel) OVER w AS pm, lag(fav_sport) OVER w AS pf
    FROM cand
    WINDOW w AS (PARTITION BY user_id ORDER BY start_ts, source, update_id NULLS FIRST,
                 country NULLS FIRST, marketing_channel NULLS FIRST, fav_sport NULLS FIRST)
),
kept AS (
    SELECT * FROM walked
    WHERE rn = 1 OR country IS DISTINCT FROM pc OR marketing_channel IS DISTINCT FROM pm
       OR fav_sport IS DISTINCT FROM pf
),
history AS (
    SELECT md5(CAST(user_id AS VARCHAR) || '|' || strftime(start_ts, '%Y-%m-%d %H:%M:%S')
               || CASE WHEN epoch_us(start_ts) % 1000000 = 0 THEN ''
                       ELSE '.' || rtrim(lpad(CAST(((epoch_us(start_ts) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0'), '0')
                  END || '+00') AS user_sk,
           user_id,
           CAST(row_number() OVER v AS INTEGER) AS version_no,
           country, marketing_channel, fav_sport,
           start_ts AS row_active_start_ts,
           coalesce(lead(start_ts) OVER v, TIMESTAMP '9999-12-31 00:00:00') AS row_active_end_ts,
           lead(start_ts) OVER v IS NULL AS is_current
    FROM kept
    WINDOW v AS (PARTITION BY user_id ORDER BY start_ts, source, update_id NULLS FIRST,
                 country NULLS FIRST, marketing_channel NULLS FIRST, fav_sport NULLS FIRST)
)
"""

USER_DIM_SCD2_HISTORY_SQL = with_staged("SELECT * FROM history", SCD2_CTES)

USER_DIM_SCD2_MERGE_SQL = USER_DIM_SCD2_HISTORY_SQL

FACT_USER_VERSION_AS_OF_SQL = with_staged(
    """
SELECT f.user_id, f.session_id, f.content_id, f.first_event_ts,
       h.user_sk, h.version_no, h.country, h.marketing_channel, h.fav_sport
FROM fact f LEFT JOIN history h
  ON f.user_id = h.user_id AND h.row_active_start_ts <= f.first_event_ts AND f.first_event_ts < h.row_active_end_ts
""",
    SCD2_CTES,
)
