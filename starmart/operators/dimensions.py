"""Dimensions and the tag bridge of the star schema.

Lookups are deduplicated on their natural values first and derived afterwards,
so the hash or label is computed once per distinct value instead of once per
input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import (
    date_key,
    far_future_ts,
    iso_dow,
    iso_week,
    month_label,
    readable_label,
    surrogate_key,
    timestamp_text,
    weekend_flag,
)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows that have no lookup key."""
    return df.where(F.col(column).isNotNull())


def user_dim(stg_users: DataFrame) -> DataFrame:
    """One current version per staged user row, valid from signup onwards.

    ``user_sk`` hashes the user id with the start time printed as UTC text.
    """
    return stg_users.select(
        surrogate_key("user_id", timestamp_text("signup_ts")).alias("user_sk"),
        "user_id",
        "signup_ts",
        "country",
        "marketing_channel",
        "fav_sport",
        F.col("signup_ts").alias("row_active_start_ts"),
        far_future_ts().alias("row_active_end_ts"),
        F.lit(True).alias("is_current"),
    )


def content_dim(stg_content: DataFrame) -> DataFrame:
    """Current-state content dimension; the type becomes the lookup key."""
    return stg_content.select(
        "content_id",
        "content_title",
        "publish_ts",
        F.col("content_type").alias("content_type_id"),
        "author_id",
        "content_url",
    )


def content_type_dim(stg_content: DataFrame) -> DataFrame:
    types = filter_not_null(stg_content, "content_type").select("content_type").distinct()
    return types.select(
        F.col("content_type").alias("content_type_id"),
        "content_type",
        readable_label("content_type").alias("content_type_desc"),
    )


def platform_dim(stg_sessions: DataFrame) -> DataFrame:
    platforms = (
        filter_not_null(stg_sessions, "platform_type").select("platform_type").distinct()
    )
    return platforms.select(
        F.col("platform_type").alias("platform_id"),
        "platform_type",
        F.col("platform_type").alias("platform_desc"),
    )


def geo_dim(stg_sessions: DataFrame) -> DataFrame:
    geos = (
        filter_not_null(stg_sessions, "country")
        .select("country", "state_province", "city")
        .distinct()
    )
    return geos.select(
        surrogate_key("country", "state_province", "city", null_as_empty=True).alias("geo_id"),
        "country",
        "state_province",
        "city",
    )


def date_bounds(*inputs: tuple[DataFrame, str]) -> DataFrame:
    """One row (lo, hi): the earliest and latest date over all inputs.

    The inputs' date columns are unioned and reduced by one global aggregate,
    which Spark computes partially in every scan task; NULL dates and empty
    inputs are skipped by ``min`` and ``max``.
    """
    dates = None
    for df, column in inputs:
        d = df.select(F.col(column).alias("d"))
        dates = d if dates is None else dates.unionAll(d)
    return dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from lo to hi inclusive, idle days included."""
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date")
    )


def date_dim(stg_events: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Dense calendar over event and session dates with ISO and calendar parts.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year, so
    2025-12-29 is week 1 of year 2025.
    """
    spine = date_spine(date_bounds((stg_events, "event_date"), (stg_sessions, "session_date")))
    d = F.col("date")
    return spine.select(
        date_key(d).alias("date_id"),
        d.alias("date"),
        iso_dow(d).alias("iso_dow"),
        iso_week(d).alias("week_of_year"),
        F.month(d).cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        month_label(d).alias("month_year"),
        weekend_flag(d).alias("is_weekend"),
    )


def category_dim(stg_categories: DataFrame) -> DataFrame:
    """Every node of the hierarchy, of every level, as staged."""
    return stg_categories.select(
        "category_id", "category_name", "category_level", "parent_category_id", "category_desc"
    )


def content_category_bridge(stg_tags: DataFrame) -> DataFrame:
    """Tags as delivered: repeats kept and weights not normalised."""
    return stg_tags.select(
        "content_id",
        "category_id",
        "relationship_type",
        "source",
        "confidence_score",
        "attribution_weight",
    )
