"""The interaction fact and its maintenance.

The fact sits at user x session x content grain. It is one hash aggregate:
Spark computes partial aggregates map-side, shuffles once on the three grain
columns and hashes the key once per output row, so a content item that draws a
tenth of all events is no hot spot (its rows spread over users and sessions).

Maintenance comes in three forms, chosen by ``mode``:

* ``replace`` keeps only rows newer than the stored high watermark, aggregates
  them and replaces matched rows whole. A key with events on both sides of the
  watermark then holds only its newer events, and late events are ignored.
* ``recompute`` re-aggregates every event of each key touched by a newer event,
  so keys spanning the watermark stay whole.
* ``arrival`` picks touched keys by arrival time (``ingested_ts``), so late
  events reach their interactions and the result equals a full build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import date_key, surrogate_key, to_day

GRAIN = ["user_id", "session_id", "content_id"]
KEY = "content_session_id"
FACT_COLUMNS = [
    "content_session_id",
    "user_id",
    "session_id",
    "content_id",
    "first_event_ts",
    "last_event_ts",
    "max_event_ts",
    "date_id",
    "time_spent_seconds",
    "scroll_count",
    "completion_pct_max",
    "completed_flag",
    "live_game_flag",
    "major_tournament_flag",
]
WATERMARK_FLOOR = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def interaction_fact(events: DataFrame) -> DataFrame:
    """Aggregate staged events to one row per (user_id, session_id, content_id).

    Nothing is deduplicated or filtered by type; a NULL session_id forms its own
    group, whose hashed key is NULL. Sums are narrowed to int, so an overflow
    fails the job rather than wrapping.
    """
    agg = events.groupBy(*GRAIN).agg(
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
        F.sum("time_spent_seconds").alias("time_spent_sum"),
        F.sum("scroll_count").alias("scroll_sum"),
        F.max("completion_pct").alias("completion_pct_max"),
        F.max("completed_flag").alias("completed_flag"),
        F.max("live_game_flag").alias("live_game_flag"),
        F.max("major_tournament_flag").alias("major_tournament_flag"),
    )
    return agg.select(
        surrogate_key(*GRAIN).alias(KEY),
        *GRAIN,
        "first_event_ts",
        F.col("max_event_ts").alias("last_event_ts"),
        "max_event_ts",
        date_key(to_day("first_event_ts")).alias("date_id"),
        F.col("time_spent_sum").cast("int").alias("time_spent_seconds"),
        F.col("scroll_sum").cast("int").alias("scroll_count"),
        "completion_pct_max",
        "completed_flag",
        "live_game_flag",
        "major_tournament_flag",
    )


def high_watermark(target: DataFrame, column: str = "max_event_ts") -> dt.datetime:
    """Latest stored event time, or 1900-01-01 for an empty target.

    Returned as a driver-side value so that the following filter is a literal
    that the Parquet reader can push down and use to skip row groups.
    """
    row = target.agg(F.max(column).alias("w")).first()
    return row["w"] if row and row["w"] is not None else WATERMARK_FLOOR


def filter_after_watermark(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly newer than the watermark."""
    return df.where(F.col(column) > F.lit(mark))


def merge_upsert(target: DataFrame, delta: DataFrame, key: str = KEY) -> DataFrame:
    """Replace matched rows whole and insert new keys; nothing is deleted.

    A NULL key never matches, so NULL-key rows of both sides are kept.
    """
    matched = delta.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(matched, on=key, how="left_anti")
    return kept.unionByName(delta.select(*target.columns))


def grain_match(left: DataFrame, keys: DataFrame) -> Column:
    return (
        (left["user_id"] == keys["k_user_id"])
        & left["session_id"].eqNullSafe(keys["k_session_id"])
        & (left["content_id"] == keys["k_content_id"])
    )


def touched_grain(events: DataFrame) -> DataFrame:
    """Distinct grain keys of the given events, renamed for a join."""
    return events.select(
        F.col("user_id").alias("k_user_id"),
        F.col("session_id").alias("k_session_id"),
        F.col("content_id").alias("k_content_id"),
    ).distinct()


def events_of_keys(events: DataFrame, keys: DataFrame) -> DataFrame:
    """All events whose grain key is among ``keys`` (NULL session matches NULL)."""
    return events.join(keys, grain_match(events, keys), "left_semi")


def drop_keys(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """Fact rows whose grain key is not among ``keys`` (NULL session matches NULL)."""
    return fact.join(keys, grain_match(fact, keys), "left_anti")


def merge_fact_rows(old: DataFrame, delta: DataFrame, how: str = "full") -> DataFrame:
    """Combine two fact rows of one key: the fact's aggregates are all mergeable.

    ``how`` is ``full``, or ``right`` for the keys of ``delta`` only.
    """
    o, d = old.alias("o"), delta.alias("d")
    cond = (
        (F.col("o.user_id") == F.col("d.user_id"))
        & F.col("o.session_id").eqNullSafe(F.col("d.session_id"))
        & (F.col("o.content_id") == F.col("d.content_id"))
    )

    def add(c):
        return F.when(F.col(f"o.{c}").isNull(), F.col(f"d.{c}")).when(
            F.col(f"d.{c}").isNull(), F.col(f"o.{c}")
        ).otherwise(F.col(f"o.{c}") + F.col(f"d.{c}"))

    first = F.least("o.first_event_ts", "d.first_event_ts")
    last = F.greatest("o.max_event_ts", "d.max_event_ts")
    merged = o.join(d, cond, how).select(
        F.coalesce("o.content_session_id", "d.content_session_id").alias("content_session_id"),
        F.coalesce("o.user_id", "d.user_id").alias("user_id"),
        F.coalesce("o.session_id", "d.session_id").alias("session_id"),
        F.coalesce("o.content_id", "d.content_id").alias("content_id"),
        first.alias("first_event_ts"),
        last.alias("last_event_ts"),
        last.alias("max_event_ts"),
        date_key(F.to_date(first)).alias("date_id"),
        add("time_spent_seconds").cast("int").alias("time_spent_seconds"),
        add("scroll_count").cast("int").alias("scroll_count"),
        F.greatest("o.completion_pct_max", "d.completion_pct_max").alias("completion_pct_max"),
        F.greatest("o.completed_flag", "d.completed_flag").alias("completed_flag"),
        F.greatest("o.live_game_flag", "d.live_game_flag").alias("live_game_flag"),
        F.greatest("o.major_tournament_flag", "d.major_tournament_flag").alias("major_tournament_flag"),
    )
    return merged


MATCH_RULES = {"replace": "content_session_id", "recompute": "content_session_id", "arrival": "grain"}


def incremental_delta(events: DataFrame, target: DataFrame, mode: str, since=None) -> DataFrame:
    """The fact rows one incremental run writes: the aggregates of the touched keys.

    ``mode`` is required: ``replace``, ``recompute`` or ``arrival`` (see the
    module docstring). For ``arrival``, ``since`` is the arrival time from which
    rows are new. Which stored rows a delta row replaces is ``MATCH_RULES[mode]``.
    """
    if mode == "replace":
        mark = high_watermark(target)
        return interaction_fact(filter_after_watermark(events, "event_ts", mark))
    if mode == "recompute":
        mark = high_watermark(target)
        keys = touched_grain(filter_after_watermark(events, "event_ts", mark))
        return interaction_fact(events_of_keys(events, keys))
    if mode == "arrival":
        if since is None:
            raise ValueError("mode 'arrival' needs the arrival time 'since'")
        keys = touched_grain(events.where(F.col("ingested_ts") >= F.lit(since)))
        return interaction_fact(events_of_keys(events, keys))
    raise ValueError(f"unknown mode {mode!r}; use 'replace', 'recompute' or 'arrival'")


def arrival_delta(events: DataFrame, target: DataFrame, since) -> DataFrame:
    """What ``incremental_delta`` gives for ``arrival``, read from the new arrivals alone.

    Holds only if each row of ``target`` covers all events of its key that landed before ``since``: then
    the aggregates of the new arrivals are merged into the stored rows, and no older event is read.
    """
    delta = interaction_fact(events.where(F.col("ingested_ts") >= since))
    keys = touched_grain(delta)
    return merge_fact_rows(target.join(keys, grain_match(target, keys), "left_semi"), delta, "right")


def apply_delta(target: DataFrame, delta: DataFrame, rule: str) -> DataFrame:
    """The fact after ``delta`` replaced its matching rows of ``target``.

    ``content_session_id``: rows with the same non-NULL key are replaced and a
    NULL key never matches. ``grain``: rows with the same (user, session,
    content) are replaced, a NULL session matching a NULL session.
    """
    if rule == "content_session_id":
        return merge_upsert(target, delta)
    if rule == "grain":
        return drop_keys(target, touched_grain(delta)).unionByName(delta.select(*target.columns))
    raise ValueError(f"unknown match rule {rule!r}")


def incremental_fact(events: DataFrame, target: DataFrame, mode: str, since=None) -> DataFrame:
    """One incremental run over ``events`` against ``target``: the whole fact after it."""
    return apply_delta(target, incremental_delta(events, target, mode, since), MATCH_RULES[mode])
