"""Staging models: one typed, lightly cleaned view per raw table.

Staging never drops, trims or deduplicates rows. It casts to the declared
types, turns the empty string into NULL in text columns, and adds the UTC date
of the session start and of each event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import blank_to_null, strict_cast, to_day


def stage_users(users: DataFrame) -> DataFrame:
    return users.select(
        strict_cast("user_id", "bigint").alias("user_id"),
        strict_cast("signup_ts", "timestamp").alias("signup_ts"),
        blank_to_null("country").alias("country"),
        blank_to_null("marketing_channel").alias("marketing_channel"),
        blank_to_null("fav_sport").alias("fav_sport"),
    )


def stage_content(content: DataFrame) -> DataFrame:
    return content.select(
        strict_cast("content_id", "bigint").alias("content_id"),
        blank_to_null("content_title").alias("content_title"),
        strict_cast("publish_ts", "timestamp").alias("publish_ts"),
        blank_to_null("content_type").alias("content_type"),
        strict_cast("author_id", "bigint").alias("author_id"),
        blank_to_null("content_url").alias("content_url"),
    )


def stage_sessions(sessions: DataFrame) -> DataFrame:
    start = strict_cast("session_start_ts", "timestamp")
    return sessions.select(
        blank_to_null("session_id").alias("session_id"),
        strict_cast("user_id", "bigint").alias("user_id"),
        start.alias("session_start_ts"),
        to_day(start).alias("session_date"),
        blank_to_null("platform_type").alias("platform_type"),
        blank_to_null("country").alias("country"),
        blank_to_null("state_province").alias("state_province"),
        blank_to_null("city").alias("city"),
    )


def stage_user_content_events(events: DataFrame) -> DataFrame:
    """Typed events; ``ingested_ts`` is carried through when the input has it."""
    ts = strict_cast("event_ts", "timestamp")
    cols = [
        strict_cast("event_id", "bigint").alias("event_id"),
        strict_cast("user_id", "bigint").alias("user_id"),
        blank_to_null("session_id").alias("session_id"),
        strict_cast("content_id", "bigint").alias("content_id"),
        ts.alias("event_ts"),
        to_day(ts).alias("event_date"),
        blank_to_null("event_type").alias("event_type"),
        strict_cast("time_spent_seconds", "int").alias("time_spent_seconds"),
        strict_cast("scroll_count", "int").alias("scroll_count"),
        strict_cast("completion_pct", "int").alias("completion_pct"),
        strict_cast("completed_flag", "smallint").alias("completed_flag"),
        strict_cast("live_game_flag", "smallint").alias("live_game_flag"),
        strict_cast("major_tournament_flag", "smallint").alias("major_tournament_flag"),
    ]
    if "ingested_ts" in events.columns:
        cols.append(strict_cast("ingested_ts", "timestamp").alias("ingested_ts"))
    return events.select(*cols)


def stage_categories(categories: DataFrame) -> DataFrame:
    parent = F.col("parent_category_id")
    if dict(categories.dtypes)["parent_category_id"] == "string":
        parent = blank_to_null(parent)
    return categories.select(
        strict_cast("category_id", "bigint").alias("category_id"),
        blank_to_null("category_name").alias("category_name"),
        blank_to_null("category_level").alias("category_level"),
        strict_cast(parent, "bigint").alias("parent_category_id"),
        blank_to_null("category_desc").alias("category_desc"),
    )


def stage_content_category(tags: DataFrame) -> DataFrame:
    return tags.select(
        strict_cast("content_id", "bigint").alias("content_id"),
        strict_cast("category_id", "bigint").alias("category_id"),
        blank_to_null("relationship_type").alias("relationship_type"),
        blank_to_null("source").alias("source"),
        strict_cast("confidence_score", "decimal(5,3)").alias("confidence_score"),
        strict_cast("attribution_weight", "decimal(6,3)").alias("attribution_weight"),
    )


STAGERS = {
    "users": stage_users,
    "content": stage_content,
    "sessions": stage_sessions,
    "user_content_events": stage_user_content_events,
    "categories": stage_categories,
    "content_category": stage_content_category,
}
