"""Jobs for the predictive analyses; each fits before its cut and stores what it fitted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import models as m
from starmart.plans.inputs import Warehouse
from starmart.session import work_dir

UTC = dt.timezone.utc
RECOMMEND_CUT = dt.datetime(2026, 5, 18, tzinfo=UTC)
PROPENSITY_CUT = dt.datetime(2026, 5, 15, tzinfo=UTC)
CHURN_CUT = dt.datetime(2026, 5, 4, tzinfo=UTC)


def content_recommendations(
    spark: SparkSession, base_dir: str, cut=RECOMMEND_CUT, k: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Ten unseen items per user, scored by type-weighted popularity before the cut."""
    w = Warehouse(spark, base_dir)
    train = w.fact.where(F.col("first_event_ts") < F.lit(cut))
    items, tastes = m.fit_recommender(train, w.content)
    root = model_dir or work_dir(spark, "recommender")
    items.write.mode("overwrite").parquet(f"{root}/items")
    tastes.write.mode("overwrite").parquet(f"{root}/tastes")
    items, tastes = spark.read.parquet(f"{root}/items"), spark.read.parquet(f"{root}/tastes")
    types = [r["content_type"] for r in items.select("content_type").distinct().collect()]
    return m.recommend(train, items, tastes, types, k)


def completion_propensity_model(
    spark: SparkSession, base_dir: str, cut=PROPENSITY_CUT, model_dir: str | None = None
) -> DataFrame:
    """Probability that an interaction ends completed, from what is known when it starts."""
    w = Warehouse(spark, base_dir)
    rows = m.propensity_features(w.fact, w.content, w.sessions, cut)
    train = rows.where(F.col("first_event_ts") < F.lit(cut))
    prior = train.agg(F.avg("label").alias("r")).first()["r"] or 0.0
    train = m.with_user_rate(train, prior)
    fitted = m.propensity_pipeline(prior).fit(train)
    fitted.write().overwrite().save(model_dir or work_dir(spark, "propensity"))
    scored = fitted.transform(m.with_user_rate(rows.where(F.col("first_event_ts") >= F.lit(cut)), prior))
    return scored.select("user_id", "session_id", "content_id", m.probability(scored).alias("score"))


def user_churn_risk(
    spark: SparkSession, base_dir: str, cut=CHURN_CUT, horizon_days: int = 28, model_dir: str | None = None
) -> DataFrame:
    """Risk that a user active before the cut does not return in the next four weeks.

    The model learns from an earlier cut, four weeks before, whose outcome is
    fully known before the real cut; it then scores features at the real cut.
    """
    w = Warehouse(spark, base_dir)
    fit_cut = cut - dt.timedelta(days=horizon_days)
    fit_rows = m.churn_labels(w.fact, m.churn_features(w.fact, w.users, w.sessions, fit_cut), fit_cut, cut)
    fitted = m.churn_pipeline().fit(fit_rows)
    fitted.write().overwrite().save(model_dir or work_dir(spark, "churn"))
    scored = fitted.transform(m.churn_features(w.fact, w.users, w.sessions, cut))
    return scored.select("user_id", m.probability(scored).alias("churn_score"))


def engagement_forecast(spark: SparkSession, base_dir: str, horizon: int = 7, last_day=None, half_life: float = 2.0) -> DataFrame:
    """Daily interactions per content type for the week after the last calendar day.

    ``last_day`` moves the end of the history back, for checking a forecast
    against days that are already known. Weeks count half after ``half_life`` weeks.
    """
    w = Warehouse(spark, base_dir)
    bounds = w.date_dim.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "content_type string, forecast_date date, forecast_interactions double")
    end = last_day or bounds["hi"]
    daily = m.daily_type_counts(w.fact, w.content, bounds["lo"], end)
    return m.seasonal_forecast(daily, end, horizon, half_life)
