"""Type-2 user dimension: one version per change of a user's profile.

Candidates are the user's distinct staged rows (starting at sign-up) and its
profile updates (starting at the change). Walking them in order, a candidate
whose attributes equal the previous one's is dropped; the rest are versions,
each valid until the next version starts. A user's candidates are a handful,
so every window here is partitioned by user over a small group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import blank_to_null, far_future_ts, surrogate_key, timestamp_text

ATTRIBUTES = ["country", "marketing_channel", "fav_sport"]
VERSION_COLUMNS = [
    "user_sk",
    "user_id",
    "version_no",
    "country",
    "marketing_channel",
    "fav_sport",
    "row_active_start_ts",
    "row_active_end_ts",
    "is_current",
]


def stage_profile_updates(updates: DataFrame) -> DataFrame:
    """Updates with empty strings as NULL and repeated update_ids counted once."""
    return updates.dropDuplicates(["update_id"]).select(
        "update_id", "user_id", "changed_ts", *[blank_to_null(c).alias(c) for c in ATTRIBUTES]
    )


def profile_candidates(stg_users: DataFrame, updates: DataFrame) -> DataFrame:
    """Version candidates: staged user rows first, then updates of known users."""
    rows = stg_users.select(
        "user_id",
        F.col("signup_ts").alias("start_ts"),
        F.lit(0).alias("source"),
        F.lit(None).cast("bigint").alias("update_id"),
        *ATTRIBUTES,
    ).distinct()
    known = stg_users.select("user_id").distinct()
    changes = updates.join(known, "user_id", "left_semi").select(
        "user_id",
        F.col("changed_ts").alias("start_ts"),
        F.lit(1).alias("source"),
        "update_id",
        *ATTRIBUTES,
    )
    return rows.unionByName(changes)


def versions_from_candidates(candidates: DataFrame) -> DataFrame:
    order = Window.partitionBy("user_id").orderBy(
        "start_ts",
        "source",
        F.col("update_id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ATTRIBUTES],
    )
    same = None
    for c in ATTRIBUTES:
        eq = F.col(c).eqNullSafe(F.lag(c).over(order))
        same = eq if same is None else same & eq
    first = F.row_number().over(order) == 1
    kept = candidates.withColumn("changed", first | ~same).where("changed")
    by_start = Window.partitionBy("user_id").orderBy(
        "start_ts", "source", F.col("update_id").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in ATTRIBUTES]
    )
    nxt = F.lead("start_ts").over(by_start)
    return kept.select(
        surrogate_key("user_id", timestamp_text("start_ts")).alias("user_sk"),
        "user_id",
        F.row_number().over(by_start).cast("int").alias("version_no"),
        *ATTRIBUTES,
        F.col("start_ts").alias("row_active_start_ts"),
        F.coalesce(nxt, far_future_ts()).alias("row_active_end_ts"),
        nxt.isNull().alias("is_current"),
    )


def user_dim_scd2_history(stg_users: DataFrame, updates: DataFrame) -> DataFrame:
    """Every profile version of every user, with validity ranges and a current flag."""
    return versions_from_candidates(profile_candidates(stg_users, stage_profile_updates(updates)))


def users_in_batch(batch: DataFrame) -> DataFrame:
    return batch.select("user_id").distinct()


def rebuild_users(stg_users: DataFrame, all_updates: DataFrame, users: DataFrame) -> DataFrame:
    """Full version history of just the given users."""
    return user_dim_scd2_history(
        stg_users.join(users, "user_id", "left_semi"), all_updates.join(users, "user_id", "left_semi")
    )


def version_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the user's version valid when the interaction began.

    An equi-join on user_id with the validity range as a join condition; a
    user's versions are few, so each fact row meets only a handful.
    """
    v = history.select(
        F.col("user_id").alias("v_user_id"),
        "user_sk",
        "version_no",
        *ATTRIBUTES,
        "row_active_start_ts",
        "row_active_end_ts",
    )
    cond = (
        (fact["user_id"] == v["v_user_id"])
        & (v["row_active_start_ts"] <= fact["first_event_ts"])
        & (fact["first_event_ts"] < v["row_active_end_ts"])
    )
    return fact.join(v, cond, "left").select(
        "user_id", "session_id", "content_id", "first_event_ts", "user_sk", "version_no", *ATTRIBUTES
    )
