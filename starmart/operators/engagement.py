"""Engagement analyses over the interaction fact.

Each function takes the fact and the lookups it needs. Lookups are reduced to
their distinct (key, attribute) pairs before they are joined, so a fact row
belongs once to each distinct attribute value and repeated lookup rows cannot
multiply it. Measures are the same everywhere: interactions (fact rows), users
(exact distinct), time spent and scrolls (sums with NULLs skipped),
completions (sum of ``completed_flag``) and the completion rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import (
    date_from_key,
    iso_dow,
    ratio,
    readable_label,
    week_start,
)


def _interactions() -> Column:
    return F.count(F.lit(1)).alias("interactions")


def _users() -> Column:
    return F.countDistinct("user_id").alias("users")


def _sessions() -> Column:
    return F.countDistinct("session_id").alias("sessions")


def _time() -> Column:
    return F.sum("time_spent_seconds").cast("bigint").alias("time_spent_seconds")


def _scrolls() -> Column:
    return F.sum("scroll_count").cast("bigint").alias("scroll_count")


def _completions() -> Column:
    return F.sum("completed_flag").cast("bigint").alias("completions")


def _rate() -> Column:
    return ratio("completions", "interactions").alias("completion_rate")


def _avg_time() -> Column:
    return F.avg("time_spent_seconds").cast("double").alias("avg_time_spent_seconds")


# -- hierarchy rollups -----------------------------------------------------------------


def engagement_by_category(
    fact: DataFrame, rollup: DataFrame, stg_categories: DataFrame, level: str = "team", top: int = 10
) -> DataFrame:
    """Top categories of one level by time spent, each interaction once per category."""
    at_level = rollup.where(F.col("ancestor_level") == F.lit(level)).select(
        "content_id", F.col("ancestor_category_id").alias("category_id")
    )
    per_cat = (
        fact.select("content_id", "user_id", "time_spent_seconds", "completed_flag")
        .join(at_level, "content_id")
        .groupBy("category_id")
        .agg(_interactions(), _users(), _time(), _completions())
    )
    names = stg_categories.groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    # One row per category of the level: a bounded set, so one ordered window is cheap.
    order = Window.orderBy(F.col("time_spent_seconds").desc_nulls_last(), F.col("category_id").asc())
    return (
        per_cat.join(names, "category_id", "left")
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select(
            "rank",
            "category_id",
            "category_name",
            "interactions",
            "users",
            "time_spent_seconds",
            "completions",
            _rate(),
        )
    )


def item_category_shares(
    stg_tags: DataFrame, stg_categories: DataFrame, closure: DataFrame, level: str
) -> DataFrame:
    """(content_id, category_id, share): each item's normalised tag weight per category of a level."""
    nodes = stg_categories.select("category_id").distinct()
    pairs = (
        stg_tags.join(nodes, "category_id", "left_semi")
        .groupBy("content_id", "category_id")
        .agg(F.max("attribution_weight").alias("weight"))
        .where(F.col("weight").isNotNull())
    )
    # Tags per item are few, so the per-item total is a small group.
    per_item = Window.partitionBy("content_id")
    shares = pairs.withColumn(
        "share", F.col("weight").cast("double") / F.sum(F.col("weight").cast("double")).over(per_item)
    )
    level_nodes = (
        stg_categories.where(F.col("category_level") == F.lit(level))
        .select(F.col("category_id").alias("ancestor_category_id"))
        .distinct()
    )
    up = closure.join(level_nodes, "ancestor_category_id", "left_semi")
    return (
        shares.join(up, shares["category_id"] == up["descendant_category_id"])
        .groupBy("content_id", F.col("ancestor_category_id").alias("category_id"))
        .agg(F.sum("share").alias("share"))
    )


def engagement_by_category_weighted(
    fact: DataFrame, stg_tags: DataFrame, stg_categories: DataFrame, closure: DataFrame, level: str = "league"
) -> DataFrame:
    """Time and interactions attributed to categories by normalised tag weights.

    The fact is first reduced to one row per content item, so the join to the
    shares is per item and a hot item costs no more than any other.
    """
    per_item = fact.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("time_spent_seconds"), F.lit(0))).alias("time"),
    )
    shares = item_category_shares(stg_tags, stg_categories, closure, level)
    names = stg_categories.groupBy("category_id").agg(F.min("category_name").alias("category_name"))
    out = (
        per_item.join(shares, "content_id")
        .groupBy("category_id")
        .agg(
            F.sum(F.col("rows") * F.col("share")).alias("weighted_interactions"),
            F.sum(F.col("time") * F.col("share")).alias("weighted_time_spent"),
        )
        .where((F.col("weighted_interactions") != 0) | (F.col("weighted_time_spent") != 0))
    )
    return out.join(names, "category_id", "left").select(
        "category_id", "category_name", "weighted_interactions", "weighted_time_spent"
    )


def fav_sport_affinity(
    stg_users: DataFrame, fact: DataFrame, rollup: DataFrame, stg_categories: DataFrame
) -> DataFrame:
    """Share of each user's time spent on content under their favourite sport."""
    pairs = stg_users.where(F.col("fav_sport").isNotNull()).select("user_id", "fav_sport").distinct()
    sports = stg_categories.where(F.col("category_level") == "sport").select(
        F.col("category_id").alias("ancestor_category_id"), F.col("category_name").alias("fav_sport")
    )
    content_sport = (
        rollup.join(sports, "ancestor_category_id").select("content_id", "fav_sport").distinct()
    )
    per_user_item = fact.groupBy("user_id", "content_id").agg(
        F.sum("time_spent_seconds").alias("t")
    )
    totals = per_user_item.groupBy("user_id").agg(F.sum("t").cast("bigint").alias("total_time_spent"))
    fav = (
        per_user_item.join(pairs, "user_id")
        .join(content_sport, ["content_id", "fav_sport"], "left_semi")
        .groupBy("user_id", "fav_sport")
        .agg(F.sum("t").cast("bigint").alias("fav_sum"), F.count(F.lit(1)).alias("fav_items"))
    )
    return (
        pairs.join(totals, "user_id")
        .join(fav, ["user_id", "fav_sport"], "left")
        .select(
            "user_id",
            "fav_sport",
            "total_time_spent",
            F.when(F.col("fav_items").isNull(), F.lit(0).cast("bigint"))
            .otherwise(F.col("fav_sum"))
            .alias("fav_time_spent"),
        )
        .withColumn("fav_share", ratio("fav_time_spent", "total_time_spent"))
    )


# -- lookups of the session, content and user ----------------------------------------


def engagement_by_platform(fact: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    platforms = (
        stg_sessions.where(F.col("platform_type").isNotNull() & F.col("session_id").isNotNull())
        .select("session_id", "platform_type")
        .distinct()
    )
    return (
        fact.join(platforms, "session_id")
        .groupBy("platform_type")
        .agg(_interactions(), _users(), _sessions(), _time(), _scrolls(), _completions())
        .select("*", _rate())
    )


GEO_GRAINS = {0: "city", 1: "state", 3: "country", 7: "total"}


def engagement_by_geo(fact: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Measures per city with state, country and grand subtotals (one ``rollup``).

    ``grouping_id`` tells a subtotal's NULL apart from a NULL state or city.
    """
    geos = (
        stg_sessions.where(F.col("country").isNotNull() & F.col("session_id").isNotNull())
        .select("session_id", "country", "state_province", "city")
        .distinct()
    )
    grain = F.create_map(*[x for k, v in GEO_GRAINS.items() for x in (F.lit(k), F.lit(v))])
    return (
        fact.join(geos, "session_id")
        .rollup("country", "state_province", "city")
        .agg(F.grouping_id().alias("gid"), _interactions(), _users(), _time(), _completions())
        .select(
            grain[F.col("gid")].alias("grain"),
            "country",
            "state_province",
            "city",
            "interactions",
            "users",
            "time_spent_seconds",
            "completions",
            _rate(),
        )
    )


def content_types(stg_content: DataFrame) -> DataFrame:
    """Distinct (content_id, content_type) pairs with a type."""
    return (
        stg_content.where(F.col("content_type").isNotNull())
        .select("content_id", "content_type")
        .distinct()
    )


def content_type_performance(fact: DataFrame, stg_content: DataFrame) -> DataFrame:
    return (
        fact.join(content_types(stg_content), "content_id")
        .groupBy("content_type")
        .agg(_interactions(), _users(), _time(), _avg_time(), _scrolls(), _completions())
        .select(
            "content_type",
            readable_label("content_type").alias("content_type_desc"),
            "interactions",
            "users",
            "time_spent_seconds",
            "avg_time_spent_seconds",
            "scroll_count",
            "completions",
            _rate(),
        )
    )


def marketing_channel_engagement(fact: DataFrame, stg_users: DataFrame) -> DataFrame:
    channels = (
        stg_users.where(F.col("marketing_channel").isNotNull())
        .select("user_id", "marketing_channel")
        .distinct()
    )
    return (
        fact.join(channels, "user_id")
        .groupBy("marketing_channel")
        .agg(_users(), _interactions(), _time(), _completions())
        .select(
            "marketing_channel",
            "users",
            "interactions",
            "time_spent_seconds",
            "completions",
            _rate(),
            ratio("interactions", "users").alias("interactions_per_user"),
        )
    )


def author_performance(fact: DataFrame, stg_content: DataFrame) -> DataFrame:
    """Engagement per author, zero for authors whose items nobody opened.

    The fact meets authorship in an inner join, whose hot items Spark can split; only the
    totals per author are joined to the authors.
    """
    authorship = stg_content.select("content_id", "author_id").distinct()
    published = authorship.groupBy("author_id").agg(F.countDistinct("content_id").alias("items_published"))
    engaged = (
        fact.select("content_id", "user_id", "time_spent_seconds", "completed_flag")
        .join(authorship, "content_id")
        .groupBy(F.col("author_id").alias("_author"))
        .agg(
            F.countDistinct("content_id").alias("items_engaged"),
            _interactions(),
            _users(),
            _time(),
            F.sum("completed_flag").alias("completions"),
        )
    )
    columns = ["items_engaged", "interactions", "users", "time_spent_seconds", "completions"]
    # Nothing read is zero interactions, but no measured time.
    values = [F.col(c) if c == "time_spent_seconds" else F.coalesce(c, F.lit(0)) for c in columns]
    return (
        published.join(engaged, F.col("author_id").eqNullSafe(F.col("_author")), "left")
        .select("author_id", "items_published", *[v.cast("bigint").alias(c) for c, v in zip(columns, values)])
        .select("author_id", "items_published", *columns, _rate())
    )


def content_freshness_curve(fact: DataFrame, stg_content: DataFrame) -> DataFrame:
    published = (
        stg_content.where(F.col("publish_ts").isNotNull())
        .groupBy("content_id")
        .agg(F.min("publish_ts").alias("publish_ts"))
    )
    micros = F.unix_micros("first_event_ts") - F.unix_micros("publish_ts")
    return (
        fact.join(published, "content_id")
        .withColumn("age_days", F.floor(micros / F.lit(86_400_000_000)).cast("int"))
        .groupBy("age_days")
        .agg(_interactions(), _users(), _time(), F.countDistinct("content_id").alias("items"))
    )


# -- calendar ------------------------------------------------------------------------


def calendar_rollup(fact: DataFrame, grain: str = "week") -> DataFrame:
    day = date_from_key("date_id")
    if grain == "day":
        period = day
    elif grain == "week":
        period = week_start(day)
    elif grain == "month":
        period = F.trunc(day, "month")
    else:
        raise ValueError(f"grain must be 'day', 'week' or 'month', not {grain!r}")
    return (
        fact.groupBy(period.alias("period_start"))
        .agg(_interactions(), _users(), _sessions(), _time(), _scrolls(), _completions())
        .select("*", _rate())
    )


def daily_engagement_mart(date_dim: DataFrame, fact: DataFrame, stg_users: DataFrame) -> DataFrame:
    per_day = fact.groupBy("date_id").agg(
        _users().alias("active_users"), _sessions(), _interactions(), _time(), _completions()
    )
    signups = (
        stg_users.select("user_id", F.to_date("signup_ts").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.countDistinct("user_id").alias("new_users"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        date_dim.select("date_id", "date")
        .join(per_day, "date_id", "left")
        .join(signups, "date", "left")
        .select(
            "date_id",
            "date",
            *[
                F.coalesce(F.col(c), zero).alias(c)
                for c in ("active_users", "sessions", "interactions", "time_spent_seconds", "completions", "new_users")
            ],
        )
    )


ROLLING_WINDOWS = (("dau", 1), ("wau", 7), ("mau", 30))


def rolling_active_deltas(active: DataFrame, windows=ROLLING_WINDOWS) -> DataFrame:
    """Per day and window length: change in the number of users active within it.

    ``active`` holds distinct (user_id, date) pairs. A user counts for day D
    when one of its active days lies in [D - days + 1, D]; those days form one
    interval per active day, cut short by the user's next active day, so each
    user adds +1 where an interval opens and -1 where it closes, and a running
    sum over the calendar gives the exact count. A user's active days are at
    most the calendar's length, so ordering them per user is a small window,
    and all window lengths share that one pass.
    """
    nxt = Window.partitionBy("user_id").orderBy("date")
    spans = active.withColumn("next_date", F.lead("date").over(nxt))
    marks = spans.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("w"), F.col("date").alias("at"), F.lit(1).alias("delta"))
                    for name, _ in windows
                ],
                *[
                    F.struct(
                        F.lit(name).alias("w"),
                        F.least(F.date_add("date", days), F.coalesce("next_date", F.date_add("date", days))).alias("at"),
                        F.lit(-1).alias("delta"),
                    )
                    for name, days in windows
                ],
            )
        ).alias("m")
    ).select("m.*")
    return (
        marks.groupBy(F.col("at").alias("date"))
        .pivot("w", [name for name, _ in windows])
        .agg(F.sum("delta"))
    )


def active_users_rolling(date_dim: DataFrame, fact: DataFrame) -> DataFrame:
    active = fact.select("user_id", date_from_key("date_id").alias("date")).distinct()
    deltas = rolling_active_deltas(active)
    # The calendar has one row per day: a single ordered window over it is small.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = date_dim.select("date_id", "date").join(deltas, "date", "left")
    return out.select(
        "date_id",
        "date",
        *[
            F.sum(F.coalesce(F.col(n), F.lit(0))).over(running).cast("bigint").alias(n)
            for n, _ in ROLLING_WINDOWS
        ],
    )


def signup_cohort_retention(
    stg_users: DataFrame, fact: DataFrame, first_day, last_day
) -> DataFrame:
    """Weekly sign-up cohorts and the share active in each following ISO week.

    ``first_day`` and ``last_day`` are the calendar's bounds (driver-side scalars).
    """
    first_week = F.date_trunc("week", F.lit(first_day)).cast("date")
    last_week = F.date_trunc("week", F.lit(last_day)).cast("date")
    cohorts = (
        stg_users.groupBy("user_id")
        .agg(F.min("signup_ts").alias("signup_ts"))
        .where(F.col("signup_ts").isNotNull())
        .select("user_id", week_start(F.to_date("signup_ts")).alias("cohort_week"))
        .where(F.col("cohort_week") >= first_week)
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = sizes.where(F.col("cohort_week") <= last_week).select(
        "cohort_week",
        "cohort_size",
        F.explode(
            F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7).cast("int"))
        ).alias("week_offset"),
    )
    active_weeks = fact.select("user_id", week_start(date_from_key("date_id")).alias("week")).distinct()
    active = (
        cohorts.join(active_weeks, "user_id")
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
            "user_id",
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return (
        weeks.join(active, ["cohort_week", "week_offset"], "left")
        .select(
            "cohort_week",
            F.col("week_offset").cast("int").alias("week_offset"),
            F.col("cohort_size").cast("bigint").alias("cohort_size"),
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        )
        .withColumn("retention", ratio("active_users", "cohort_size"))
    )


HEATMAP_CELLS = 7 * 24


def hourly_engagement_heatmap(stg_events: DataFrame) -> DataFrame:
    """All 168 (ISO weekday, hour) cells, empty ones included."""
    cells = (
        stg_events.groupBy(iso_dow("event_ts").alias("iso_dow"), F.hour("event_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), _users(), _time())
    )
    grid = (
        stg_events.sparkSession.range(HEATMAP_CELLS)
        .select(
            (F.col("id") / 24 + 1).cast("int").alias("iso_dow"),
            (F.col("id") % 24).cast("int").alias("hour"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return grid.join(cells, ["iso_dow", "hour"], "left").select(
        "iso_dow",
        "hour",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("users", zero).alias("users"),
        F.coalesce("time_spent_seconds", zero).alias("time_spent_seconds"),
    )


# -- per-entity summaries -------------------------------------------------------------------


def content_engagement_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("content_id").agg(
        _interactions(),
        _users(),
        _sessions(),
        _time(),
        F.avg("completion_pct_max").cast("double").alias("avg_completion_pct"),
        _completions(),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    )


def user_engagement_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id").agg(
        _sessions(),
        _interactions(),
        F.countDistinct("content_id").alias("content_items"),
        _time(),
        _completions(),
        F.min("first_event_ts").alias("first_seen_ts"),
        F.max("last_event_ts").alias("last_seen_ts"),
        F.countDistinct("date_id").alias("active_days"),
    )


def live_event_engagement(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("live_game_flag", "major_tournament_flag")
        .agg(_interactions(), _users(), _time(), _avg_time(), _completions())
        .select("*", _rate())
    )


def top_content_by_day(fact: DataFrame, top: int = 10) -> DataFrame:
    """Top items per day; Spark limits each day's window before the shuffle."""
    per_item = fact.groupBy("date_id", "content_id").agg(_interactions(), _users())
    order = Window.partitionBy("date_id").orderBy(F.col("interactions").desc(), F.col("content_id").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("date_id", "rank", "content_id", "interactions", "users")
    )


def session_summary(stg_events: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    visits = (
        stg_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("content_id").alias("items"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            _time(),
            F.countDistinct(F.when(F.col("completed_flag") == 1, F.col("content_id"))).alias("completed_items"),
            _users(),
        )
    )
    starts = (
        stg_sessions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("session_start_ts").alias("session_start_ts"), F.min("platform_type").alias("platform_type"))
    )
    duration = F.floor(
        (F.unix_micros("last_event_ts") - F.unix_micros("first_event_ts")) / F.lit(1_000_000)
    ).cast("bigint")
    return visits.join(starts, "session_id", "left").select(
        "session_id",
        "events",
        "items",
        "first_event_ts",
        "last_event_ts",
        duration.alias("duration_seconds"),
        "time_spent_seconds",
        "completed_items",
        "users",
        "session_start_ts",
        "platform_type",
    )


def platform_switching_users(stg_sessions: DataFrame) -> DataFrame:
    """Users seen on two or more exact platform values.

    Each user's platform set is bounded by the number of distinct platform
    spellings, so gathering it per user is safe.
    """
    platforms = (
        stg_sessions.where(F.col("platform_type").isNotNull())
        .select("user_id", "platform_type")
        .distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("platform_type")).alias("platforms"))
        .withColumn("platform_count", F.size("platforms").cast("int"))
        .where(F.col("platform_count") >= 2)
    )
    sessions = stg_sessions.groupBy("user_id").agg(_sessions())
    return platforms.join(sessions, "user_id").select("user_id", "platforms", "platform_count", "sessions")


def completion_funnel(stg_events: DataFrame, stg_content: DataFrame) -> DataFrame:
    """Interactions per content type reaching each event step.

    Events are reduced to one row per interaction first, then joined to the
    item's distinct types.
    """
    def reached(step: str) -> Column:
        return F.max(F.when(F.col("event_type") == step, 1).otherwise(0)).alias(step)

    per_interaction = stg_events.groupBy("user_id", "session_id", "content_id").agg(
        reached("open"),
        reached("scroll"),
        reached("watch"),
        reached("complete"),
        F.max(F.when(F.col("completed_flag") == 1, 1).otherwise(0)).alias("done"),
    )
    return (
        per_interaction.join(content_types(stg_content), "content_id")
        .groupBy("content_type")
        .agg(
            _interactions(),
            F.sum("open").cast("bigint").alias("opened"),
            F.sum("scroll").cast("bigint").alias("scrolled"),
            F.sum("watch").cast("bigint").alias("watched"),
            F.sum("complete").cast("bigint").alias("completed_events"),
            F.sum("done").cast("bigint").alias("completed"),
        )
    )


def fact_event_reconciliation(stg_events: DataFrame, fact: DataFrame) -> DataFrame:
    """Per content item, event totals beside fact totals; both sides pre-aggregated."""
    ev = stg_events.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.sum("time_spent_seconds").cast("bigint").alias("event_time_spent"),
        F.sum("scroll_count").cast("bigint").alias("event_scrolls"),
    )
    fa = fact.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("time_spent_seconds").cast("bigint").alias("fact_time_spent"),
        F.sum("scroll_count").cast("bigint").alias("fact_scrolls"),
    )
    zero = F.lit(0).cast("bigint")
    cols = ["event_rows", "event_time_spent", "event_scrolls", "fact_rows", "fact_time_spent", "fact_scrolls"]
    out = ev.join(fa, "content_id", "full").select(
        "content_id", *[F.coalesce(F.col(c), zero).alias(c) for c in cols]
    )
    return out.withColumn(
        "balanced",
        (F.col("event_time_spent") == F.col("fact_time_spent"))
        & (F.col("event_scrolls") == F.col("fact_scrolls")),
    )


# -- the cube ----------------------------------------------------------------------------

CUBE_DIMENSIONS = ("platform", "country", "content_type", "sport_id")


def engagement_cube(fact: DataFrame, stg_sessions: DataFrame, stg_content: DataFrame, rollup: DataFrame) -> DataFrame:
    """Monthly measures for each combination of values of each subset of the four dimensions.

    A session has one platform and one country, the smallest known ones; an item may have several types and sports. An
    interaction is therefore copied into every cell that it belongs to, at most once into each, and no cell
    can be summed up from finer ones. Users are counted by first grouping a cell's rows by user, so that
    even the cell of a whole month is spread over many tasks. ``dims`` names the subset; NULL is a value of its own
    for dimensions in it.
    """
    sessions = stg_sessions.where("session_id is not null").groupBy(F.col("session_id").alias("_session")).agg(
        F.min("platform_type").alias("platform"), F.min("country").alias("country")
    )
    types = stg_content.groupBy("content_id").agg(F.collect_set("content_type").alias("types"))
    sports = rollup.where(F.col("ancestor_level") == "sport").groupBy("content_id").agg(F.collect_set("ancestor_category_id").alias("sports"))
    labels = types.join(sports, "content_id", "full").withColumnRenamed("content_id", "_content")
    rows = (
        fact.select("user_id", "session_id", "content_id", "date_id", "time_spent_seconds", "completed_flag")
        .join(sessions, F.col("session_id") == F.col("_session"), "left")
        .join(labels, F.col("content_id") == F.col("_content"), "left")
        .withColumn("month", F.trunc(date_from_key("date_id"), "month"))
    )
    none = "array(named_struct('on', false, 'value', cast(null as {0})))"
    each = "transform(if(size({1}) > 0, {1}, array(cast(null as {0}))), v -> named_struct('on', true, 'value', v))"
    one = "array(named_struct('on', true, 'value', {1}))"
    for column, kind, values, source in (
        ("platform", "string", one, "platform"), ("country", "string", one, "country"),
        ("content_type", "string", each, "types"), ("sport_id", "bigint", each, "sports"),
    ):
        rows = rows.withColumn(f"_{column}", F.explode(F.expr(f"concat({none.format(kind)}, {values.format(kind, source)})")))
    dims = F.concat_ws("+", *[F.when(F.col(f"_{c}.on"), F.lit(c)) for c in CUBE_DIMENSIONS])
    cell = ["dims", "month", *CUBE_DIMENSIONS]
    cells = rows.select(dims.alias("dims"), "month", *[F.col(f"_{c}.value").alias(c) for c in CUBE_DIMENSIONS], "user_id", "time_spent_seconds", "completed_flag")
    by_user = cells.groupBy(*cell, "user_id").agg(_interactions(), _time(), _completions())
    return by_user.groupBy(*cell).agg(
        F.sum("interactions").alias("interactions"), F.count("user_id").alias("users"),
        F.sum("time_spent_seconds").alias("time_spent_seconds"), F.sum("completions").alias("completions"),
    )
