"""Event-level operators: deduplication, sessionisation and navigation paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.pairs import CHUNK_SIZE, pairs_within_groups
from starmart.sources.schemas import USER_CONTENT_EVENTS


def _nulls_last(*cols: str) -> list[Column]:
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    return out


def copy_order() -> list[Column]:
    """The order of an event's copies in which ``dedupe_events`` keeps the first."""
    rest = [c for c in USER_CONTENT_EVENTS.column_names if c not in ("event_id", "ingested_ts", "time_spent_seconds")]
    return [F.col(c).asc_nulls_last() for c in ("ingested_ts", "time_spent_seconds", *rest)]


def dedupe_events(landed: DataFrame) -> DataFrame:
    """One row per event_id: the copy that landed first, plus the number of copies.

    Copies sharing the earliest ``ingested_ts`` are resolved by the smallest
    ``time_spent_seconds``, then by every column in table order, NULL last. The
    choice is one ``min`` over a struct that holds all columns in that order; Spark
    computes it partially before the shuffle, so an id with many copies is no hot spot.
    """
    columns = USER_CONTENT_EVENTS.column_names
    rest = [c for c in columns if c not in ("event_id", "ingested_ts", "time_spent_seconds")]
    order = F.struct(*_nulls_last("ingested_ts", "time_spent_seconds", *rest))
    kept = landed.groupBy("event_id").agg(F.min(order).alias("kept"), F.count(F.lit(1)).alias("copies"))
    return kept.select("event_id", *[F.col(f"kept.{c}").alias(c) for c in columns if c != "event_id"], "copies")


def first_landed_copies(landed: DataFrame) -> DataFrame:
    """The kept copy of every event id, with the thirteen landed columns only."""
    return dedupe_events(landed).drop("copies")


def sessionize_by_inactivity(
    events: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 3600
) -> DataFrame:
    """Visits derived from each user's inactivity gaps.

    A visit starts at a user's first event and at every event more than the
    gap after the previous one. Users' activity is heavily skewed, so the
    events are never gathered per user: each user's timeline is cut into
    time buckets, the previous event is found inside the bucket, or for a
    bucket's first event, as the last event of the user's previous non-empty
    bucket. Visit numbers are a running count of starts within the bucket
    plus the starts of the user's earlier buckets. Only per-bucket summaries,
    at most one per user and bucket, are ordered per user.
    """
    bucket_us = bucket_seconds * 1_000_000
    gap_us = gap_seconds * 1_000_000
    ev = events.select(
        "user_id",
        "event_ts",
        "content_id",
        "session_id",
        F.floor(F.unix_micros("event_ts") / F.lit(bucket_us)).cast("bigint").alias("bucket"),
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("event_ts")
    ev = ev.withColumn("prev_ts", F.lag("event_ts").over(in_bucket))

    user_buckets = Window.partitionBy("user_id").orderBy("bucket")
    buckets = (
        ev.groupBy("user_id", "bucket")
        .agg(F.max("event_ts").alias("last_ts"))
        .withColumn("prev_bucket_last", F.lag("last_ts").over(user_buckets))
        .drop("last_ts")
    )
    prev = F.coalesce(F.col("prev_ts"), F.col("prev_bucket_last"))
    flagged = ev.join(buckets, ["user_id", "bucket"]).withColumn(
        "start",
        F.when(prev.isNull(), 1)
        .when(F.unix_micros("event_ts") - F.unix_micros(prev) > F.lit(gap_us), 1)
        .otherwise(0),
    )
    # Events of one time count together, so their order does not matter.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("starts_in_bucket", F.sum("start").over(running))

    earlier = user_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        flagged.groupBy("user_id", "bucket")
        .agg(F.sum("start").alias("n"))
        .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n")
    )
    visits = flagged.join(offsets, ["user_id", "bucket"]).withColumn(
        "visit_no", (F.col("offset") + F.col("starts_in_bucket")).cast("int")
    )
    return visits.groupBy("user_id", "visit_no").agg(
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("content_id").alias("items"),
        F.countDistinct("session_id").alias("session_ids"),
    )


def next_content_transitions(fact: DataFrame) -> DataFrame:
    """Counts of item-to-next-item steps within each visit.

    A visit's fact rows are its distinct (user, item) pairs, a handful per
    visit, so ordering them per session is a small window.
    """
    order = Window.partitionBy("session_id").orderBy("first_event_ts", "content_id", "user_id")
    steps = (
        fact.where(F.col("session_id").isNotNull())
        .select(
            "session_id",
            F.col("content_id").alias("from_content_id"),
            F.lead("content_id").over(order).alias("to_content_id"),
        )
        .where(F.col("to_content_id").isNotNull())
    )
    return steps.groupBy("from_content_id", "to_content_id").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("session_id").alias("sessions")
    )


def coview_pairs(fact: DataFrame, top: int = 100, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """The most frequent pairs of items consumed in the same visit.

    Pairs are formed within each visit from its distinct items, with large
    visits split into blocks across tasks; the top pairs are taken with a
    per-partition top-N before one small final sort.
    """
    items = fact.where(F.col("session_id").isNotNull()).select("session_id", "content_id")
    pairs = (
        pairs_within_groups(items, "session_id", "content_id", chunk_size)
        .groupBy(F.col("a").alias("content_a"), F.col("b").alias("content_b"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    best = pairs.orderBy(F.col("sessions").desc(), "content_a", "content_b").limit(top)
    order = Window.orderBy(F.col("sessions").desc(), "content_a", "content_b")
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"), "content_a", "content_b", "sessions"
    )
