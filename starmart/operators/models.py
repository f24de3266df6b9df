"""Predictive analyses: recommendations, completion propensity, churn risk, forecasts.

Every model trains only on what is known before its cut. Features are built
with DataFrame aggregates and joins; the models are Spark ML estimators that
fit in parallel over the partitions, and fitted models are written out so a
scoring run can reload them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import date_from_key

UTC = dt.timezone.utc
NO_TYPE = "(none)"


def primary_types(stg_content: DataFrame) -> DataFrame:
    """One type per content id: the smallest non-NULL staged type."""
    return stg_content.groupBy("content_id").agg(
        F.coalesce(F.min("content_type"), F.lit(NO_TYPE)).alias("content_type")
    )


# -- recommendations --------------------------------------------------------------------------


def fit_recommender(train: DataFrame, stg_content: DataFrame, affinity_weight: float = 1.0):
    """Popularity within content type, weighted by each user's taste for the type.

    ``score(u, i) = interactions(i) * (1 + w * share of u's interactions in type(i))``.
    Returns (items, tastes): item popularity with its rank inside its type,
    and each user's interaction share per type.
    """
    types = primary_types(stg_content)
    pop = train.groupBy("content_id").agg(F.count(F.lit(1)).alias("pop"))
    catalogue = types.select("content_id").unionByName(pop.select("content_id")).distinct()
    items = (
        catalogue.join(types, "content_id", "left")
        .join(pop, "content_id", "left")
        .select(
            "content_id",
            F.coalesce("content_type", F.lit(NO_TYPE)).alias("content_type"),
            F.coalesce("pop", F.lit(0)).cast("double").alias("pop"),
        )
    )
    by_type = Window.partitionBy("content_type").orderBy(F.col("pop").desc(), F.col("content_id").asc())
    items = items.withColumn("type_rank", F.row_number().over(by_type))
    user_type = train.join(items.select("content_id", "content_type"), "content_id").groupBy(
        "user_id", "content_type"
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = user_type.groupBy("user_id").agg(F.sum("n").alias("total"))
    tastes = user_type.join(totals, "user_id").select(
        "user_id",
        "content_type",
        (F.lit(1.0) + F.lit(affinity_weight) * F.col("n") / F.col("total")).alias("weight"),
    )
    return items, tastes


def recommend(train: DataFrame, items: DataFrame, tastes: DataFrame, types: list[str], k: int = 10) -> DataFrame:
    """Top ``k`` unseen items per user under the fitted scores, exactly.

    Inside one type a user's scores follow popularity, so the user's best
    unseen items of a type are among the first (k + items seen in that type)
    of it; the candidates are those prefixes, generated as (type, rank) keys
    and equi-joined to the items. Work per user grows with its history only.
    """
    seen = train.select("user_id", "content_id").distinct()
    seen_per_type = (
        seen.join(items.select("content_id", "content_type"), "content_id")
        .groupBy("user_id", "content_type")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    users = seen.select("user_id").distinct()
    user_types = users.select("user_id", F.explode(F.array(*[F.lit(t) for t in types])).alias("content_type"))
    prefixes = (
        user_types.join(seen_per_type, ["user_id", "content_type"], "left")
        .join(tastes, ["user_id", "content_type"], "left")
        .select(
            "user_id",
            "content_type",
            F.coalesce("weight", F.lit(1.0)).alias("weight"),
            F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("seen", F.lit(0)))).alias("type_rank"),
        )
    )
    candidates = (
        prefixes.join(items, ["content_type", "type_rank"])
        .join(seen, ["user_id", "content_id"], "left_anti")
        .withColumn("score", F.col("pop") * F.col("weight"))
    )
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("content_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "content_id", "score")
    )


# -- completion propensity ------------------------------------------------------------------------


def propensity_features(fact: DataFrame, stg_content: DataFrame, stg_sessions: DataFrame, cut) -> DataFrame:
    """Per fact row: what is known when the interaction begins.

    The user's history is its interactions that ended before the cut; a
    training row's own outcome is taken out of it (leave one out).
    """
    known = fact.where(F.col("last_event_ts") < F.lit(cut))
    history = known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("h_n"), F.sum("completed_flag").cast("double").alias("h_done")
    )
    platforms = (
        stg_sessions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("platform_type").alias("platform_type"))
    )
    own = F.col("last_event_ts") < F.lit(cut)
    rows = (
        fact.join(history, "user_id", "left")
        .join(primary_types(stg_content), "content_id", "left")
        .join(platforms, "session_id", "left")
        .select(
            "user_id",
            "session_id",
            "content_id",
            "first_event_ts",
            F.col("completed_flag").cast("double").alias("label"),
            (F.coalesce("h_n", F.lit(0)) - F.when(own, 1).otherwise(0)).cast("double").alias("prior_n"),
            (F.coalesce("h_done", F.lit(0.0)) - F.when(own, F.col("completed_flag")).otherwise(0)).alias("prior_done"),
            F.coalesce("content_type", F.lit(NO_TYPE)).alias("content_type"),
            F.coalesce("platform_type", F.lit(NO_TYPE)).alias("platform_type"),
            F.hour("first_event_ts").cast("string").alias("hour"),
            F.dayofweek("first_event_ts").cast("string").alias("weekday"),
        )
    )
    return rows


def propensity_pipeline(prior_rate: float) -> Pipeline:
    cats = ["content_type", "platform_type", "hour", "weekday"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["user_rate", "log_prior_n", *[f"{c}_oh" for c in cats]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def with_user_rate(rows: DataFrame, prior_rate: float, strength: float = 5.0) -> DataFrame:
    """Smoothed prior completion rate of the user and the log of its history size."""
    return rows.withColumn(
        "user_rate", (F.col("prior_done") + F.lit(strength * prior_rate)) / (F.col("prior_n") + F.lit(strength))
    ).withColumn("log_prior_n", F.log1p("prior_n"))


def probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


# -- churn risk ------------------------------------------------------------------------------------


def churn_features(fact: DataFrame, stg_users: DataFrame, stg_sessions: DataFrame, cut, window_days: int = 28) -> DataFrame:
    """Per user active before ``cut``: behaviour measured from rows before it."""
    before = fact.where(F.col("first_event_ts") < F.lit(cut))
    recent_start = cut - dt.timedelta(days=window_days)
    day = date_from_key("date_id")
    cut_day = F.to_date(F.lit(cut))
    per_user = before.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.countDistinct("date_id").alias("active_days"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("content_id").alias("items"),
        F.avg("completed_flag").alias("completion_rate"),
        F.sum(F.coalesce("time_spent_seconds", F.lit(0))).alias("time_spent"),
        F.count_if(F.col("first_event_ts") >= F.lit(recent_start)).alias("recent_interactions"),
        F.countDistinct(F.when(F.col("first_event_ts") >= F.lit(recent_start), F.col("date_id"))).alias("recent_days"),
        F.max(day).alias("last_day"),
        F.min(day).alias("first_day"),
    )
    signups = stg_users.where(F.col("signup_ts") < F.lit(cut)).groupBy("user_id").agg(F.min("signup_ts").alias("signup_ts"))
    return per_user.join(signups, "user_id", "left").select(
        "user_id",
        F.datediff(cut_day, "last_day").cast("double").alias("recency_days"),
        F.datediff(cut_day, "first_day").cast("double").alias("tenure_days"),
        F.coalesce(F.datediff(cut_day, F.to_date("signup_ts")), F.lit(-1)).cast("double").alias("signup_age_days"),
        F.log1p("interactions").alias("log_interactions"),
        F.col("active_days").cast("double").alias("active_days"),
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("items").alias("log_items"),
        F.coalesce("completion_rate", F.lit(0.0)).cast("double").alias("completion_rate"),
        F.log1p("time_spent").alias("log_time_spent"),
        F.col("recent_interactions").cast("double").alias("recent_interactions"),
        F.col("recent_days").cast("double").alias("recent_days"),
    )


CHURN_FEATURES = [
    "recency_days",
    "tenure_days",
    "signup_age_days",
    "log_interactions",
    "active_days",
    "log_sessions",
    "log_items",
    "completion_rate",
    "log_time_spent",
    "recent_interactions",
    "recent_days",
]


def churn_labels(fact: DataFrame, users: DataFrame, start, end) -> DataFrame:
    """1 for users with no interaction starting in [start, end)."""
    back = (
        fact.where((F.col("first_event_ts") >= F.lit(start)) & (F.col("first_event_ts") < F.lit(end)))
        .select("user_id")
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    return users.join(back, "user_id", "left").withColumn(
        "label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0)
    ).drop("returned")


def churn_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, scaler, model])


# -- forecast ------------------------------------------------------------------------------------


def daily_type_counts(fact: DataFrame, stg_content: DataFrame, first_day, last_day) -> DataFrame:
    """Interactions per content type and calendar day, zero on idle days.

    Each type's days are generated from the calendar bounds (driver-side
    scalars), so no grid of all types and days is joined.
    """
    per = (
        fact.join(primary_types(stg_content), "content_id", "left")
        .select(F.coalesce("content_type", F.lit(NO_TYPE)).alias("content_type"), date_from_key("date_id").alias("date"))
        .groupBy("content_type", "date")
        .agg(F.count(F.lit(1)).alias("interactions"))
    )
    days = per.select("content_type").distinct().select(
        "content_type", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date")
    )
    return days.join(per, ["content_type", "date"], "left").select(
        "content_type",
        "date",
        (F.weekday("date") + 1).cast("int").alias("iso_dow"),
        F.coalesce("interactions", F.lit(0)).cast("double").alias("interactions"),
    )


def seasonal_forecast(daily: DataFrame, last_day, horizon: int = 7, half_life: float = 2.0) -> DataFrame:
    """Next ``horizon`` days per type: the mean of the same weekday over the whole history.

    A week counts half as much as the one ``half_life`` weeks after it. ``daily`` has
    (content_type, date, iso_dow, interactions) for every day.
    """
    weeks_ago = F.floor(F.datediff(F.lit(last_day), "date") / 7)
    weighted = daily.withColumn("weight", F.pow(F.lit(0.5), weeks_ago / half_life))
    mean = F.sum(F.col("interactions") * F.col("weight")) / F.sum("weight")
    level = weighted.groupBy("content_type").agg(mean.alias("level"))
    profile = weighted.groupBy("content_type", "iso_dow").agg(mean.alias("dow_mean"))
    days = level.select(
        "content_type",
        "level",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"),
    ).withColumn("forecast_date", F.date_add(F.lit(last_day), F.col("ahead")))
    days = days.withColumn("iso_dow", (F.weekday("forecast_date") + 1).cast("int"))
    return days.join(profile, ["content_type", "iso_dow"], "left").select(
        "content_type",
        "forecast_date",
        F.when(F.col("level") > 0, F.coalesce("dow_mean", F.lit(0.0))).otherwise(F.lit(0.0)).alias("forecast_interactions"),
    )
