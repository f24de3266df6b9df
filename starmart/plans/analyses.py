"""Analysis jobs over one raw folder: the questions the marts exist to answer.

Each job takes the session and the folder of raw tables and returns a lazy
DataFrame; parameters have the defaults a report would use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import approx
from starmart.operators import engagement as eng
from starmart.operators import hierarchy
from starmart.operators.similarity import similar_content_by_tags as similar_sets
from starmart.plans.inputs import Warehouse
from starmart.plans.marts import CONTENT_TYPE_LABEL_SQL, write_mart
from starmart.plans.staging_sql import CLOSURE_CTES, with_staged


def content_category_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return Warehouse(spark, base_dir).rollup


def engagement_by_category(spark: SparkSession, base_dir: str, level: str = "team", top: int = 10) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.engagement_by_category(w.fact, w.rollup, w.categories, level, top)


def engagement_by_category_weighted(spark: SparkSession, base_dir: str, level: str = "league") -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.engagement_by_category_weighted(w.fact, w.tags, w.categories, w.closure, level)


def content_under_category(spark: SparkSession, base_dir: str, category_id: int = 3) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return hierarchy.content_under_category(w.tags, w.closure, category_id)


def fav_sport_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.fav_sport_affinity(w.users, w.fact, w.rollup, w.categories)


def engagement_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.engagement_by_platform(w.fact, w.sessions)


def engagement_by_geo(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.engagement_by_geo(w.fact, w.sessions)


def content_type_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.content_type_performance(w.fact, w.content)


def calendar_rollup(spark: SparkSession, base_dir: str, grain: str = "week") -> DataFrame:
    return eng.calendar_rollup(Warehouse(spark, base_dir).fact, grain)


def content_engagement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return eng.content_engagement_summary(Warehouse(spark, base_dir).fact)


def author_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.author_performance(w.fact, w.content)


def top_content_by_day(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    return eng.top_content_by_day(Warehouse(spark, base_dir).fact, top)


def active_users_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.active_users_rolling(w.date_dim, w.fact)


def marketing_channel_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.marketing_channel_engagement(w.fact, w.users)


def completion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.completion_funnel(w.events, w.content)


def hourly_engagement_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return eng.hourly_engagement_heatmap(Warehouse(spark, base_dir).events)


def platform_switching_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return eng.platform_switching_users(Warehouse(spark, base_dir).sessions)


def content_freshness_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.content_freshness_curve(w.fact, w.content)


def live_event_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return eng.live_event_engagement(Warehouse(spark, base_dir).fact)


def daily_engagement_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return write_mart(spark, eng.daily_engagement_mart(w.date_dim, w.fact, w.users), "daily_engagement_mart")


def signup_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    bounds = w.date_dim.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        return eng.signup_cohort_retention(w.users.limit(0), w.fact.limit(0), "1970-01-01", "1970-01-01")
    return eng.signup_cohort_retention(w.users, w.fact, bounds["lo"], bounds["hi"])


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.session_summary(w.events, w.sessions)


def user_engagement_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return eng.user_engagement_summary(Warehouse(spark, base_dir).fact)


def fact_event_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return eng.fact_event_reconciliation(w.events, w.fact)


def category_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return hierarchy.category_paths(w.category_dim, w.closure)


def hierarchy_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.hierarchy_integrity_report(Warehouse(spark, base_dir).categories)


def engagement_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored as a mart, since dashboards read its cells far more often than it changes."""
    w = Warehouse(spark, base_dir)
    return write_mart(spark, eng.engagement_cube(w.fact, w.sessions, w.content, w.rollup), "engagement_cube")


# -- reference SQL ---------------------------------------------------------------------

CONTENT_CATEGORY_ROLLUP_SQL = with_staged("SELECT * FROM rollup", CLOSURE_CTES)

ENGAGEMENT_BY_CATEGORY_SQL = with_staged(
    """
SELECT CAST(row_number() OVER (ORDER BY time_spent_seconds DESC NULLS LAST, category_id) AS INTEGER) AS rank,
       category_id, category_name, interactions, users, time_spent_seconds, completions,
       completions / interactions AS completion_rate
FROM (
    SELECT r.ancestor_category_id AS category_id,
           (SELECT min(category_name) FROM stg_categories c WHERE c.category_id = r.ancestor_category_id) AS category_name,
           count(*) AS interactions, count(DISTINCT f.user_id) AS users,
           CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
           CAST(sum(f.completed_flag) AS BIGINT) AS completions
    FROM fact f JOIN rollup r ON f.content_id = r.content_id
    WHERE r.ancestor_level = 'team'
    GROUP BY r.ancestor_category_id
)
QUALIFY rank <= 10
""",
    CLOSURE_CTES,
)

WEIGHTED_SHARES_CTES = """
pairs AS (
    SELECT content_id, category_id, CAST(max(attribution_weight) AS DOUBLE) AS weight
    FROM stg_tags WHERE category_id IN (SELECT category_id FROM stg_categories)
    GROUP BY content_id, category_id HAVING max(attribution_weight) IS NOT NULL
),
shares AS (
    SELECT content_id, category_id, weight / sum(weight) OVER (PARTITION BY content_id) AS share FROM pairs
),
item_share AS (
    SELECT s.content_id, c.ancestor_category_id AS category_id, sum(s.share) AS share
    FROM shares s JOIN closure c ON s.category_id = c.descendant_category_id
    WHERE c.ancestor_category_id IN (SELECT category_id FROM stg_categories WHERE category_level = 'league')
    GROUP BY 1, 2
)
"""

ENGAGEMENT_BY_CATEGORY_WEIGHTED_SQL = with_staged(
    """
SELECT i.category_id,
       (SELECT min(category_name) FROM stg_categories c WHERE c.category_id = i.category_id) AS category_name,
       sum(i.share) AS weighted_interactions,
       sum(coalesce(f.time_spent_seconds, 0) * i.share) AS weighted_time_spent
FROM fact f JOIN item_share i ON f.content_id = i.content_id
GROUP BY i.category_id
HAVING sum(i.share) <> 0 OR sum(coalesce(f.time_spent_seconds, 0) * i.share) <> 0
""",
    CLOSURE_CTES,
    WEIGHTED_SHARES_CTES,
)

CONTENT_UNDER_CATEGORY_SQL = with_staged(
    """
SELECT t.content_id, CAST(min(c.depth) AS INTEGER) AS min_depth, count(*) AS tag_rows
FROM stg_tags t JOIN closure c ON t.category_id = c.descendant_category_id
WHERE c.ancestor_category_id = 3
GROUP BY t.content_id
""",
    CLOSURE_CTES,
)

FAV_SPORT_AFFINITY_SQL = with_staged(
    """
SELECT p.user_id, p.fav_sport, t.total AS total_time_spent,
       CAST(coalesce((SELECT sum(f.time_spent_seconds) FROM fact f
                      WHERE f.user_id = p.user_id AND f.content_id IN (
                          SELECT r.content_id FROM rollup r JOIN stg_categories c
                            ON r.ancestor_category_id = c.category_id
                          WHERE c.category_level = 'sport' AND c.category_name = p.fav_sport)), 0) AS BIGINT)
           AS fav_time_spent,
       CASE WHEN t.total <> 0 THEN
           coalesce((SELECT sum(f.time_spent_seconds) FROM fact f
                     WHERE f.user_id = p.user_id AND f.content_id IN (
                         SELECT r.content_id FROM rollup r JOIN stg_categories c
                           ON r.ancestor_category_id = c.category_id
                         WHERE c.category_level = 'sport' AND c.category_name = p.fav_sport)), 0) / t.total
       END AS fav_share
FROM (SELECT DISTINCT user_id, fav_sport FROM stg_users WHERE fav_sport IS NOT NULL) p
JOIN (SELECT user_id, CAST(sum(time_spent_seconds) AS BIGINT) AS total FROM fact GROUP BY user_id) t
  ON p.user_id = t.user_id
""",
    CLOSURE_CTES,
)

ENGAGEMENT_BY_PLATFORM_SQL = with_staged(
    """
SELECT s.platform_type, count(*) AS interactions, count(DISTINCT f.user_id) AS users,
       count(DISTINCT f.session_id) AS sessions,
       CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       CAST(sum(f.scroll_count) AS BIGINT) AS scroll_count,
       CAST(sum(f.completed_flag) AS BIGINT) AS completions,
       sum(f.completed_flag) / count(*) AS completion_rate
FROM fact f JOIN (SELECT DISTINCT session_id, platform_type FROM stg_sessions
                  WHERE platform_type IS NOT NULL AND session_id IS NOT NULL) s
  ON f.session_id = s.session_id
GROUP BY s.platform_type
"""
)

ENGAGEMENT_BY_GEO_SQL = with_staged(
    """
SELECT CASE grouping(g.country, g.state_province, g.city)
            WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total' END AS grain,
       g.country, g.state_province, g.city,
       count(*) AS interactions, count(DISTINCT f.user_id) AS users,
       CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       CAST(sum(f.completed_flag) AS BIGINT) AS completions,
       sum(f.completed_flag) / count(*) AS completion_rate
FROM fact f JOIN (SELECT DISTINCT session_id, country, state_province, city FROM stg_sessions
                  WHERE country IS NOT NULL AND session_id IS NOT NULL) g
  ON f.session_id = g.session_id
GROUP BY ROLLUP (g.country, g.state_province, g.city)
"""
)

CONTENT_TYPE_PERFORMANCE_SQL = with_staged(
    f"""
SELECT t.content_type, {CONTENT_TYPE_LABEL_SQL.format(c='t.content_type')} AS content_type_desc,
       count(*) AS interactions, count(DISTINCT f.user_id) AS users,
       CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       avg(f.time_spent_seconds) AS avg_time_spent_seconds,
       CAST(sum(f.scroll_count) AS BIGINT) AS scroll_count,
       CAST(sum(f.completed_flag) AS BIGINT) AS completions,
       sum(f.completed_flag) / count(*) AS completion_rate
FROM fact f JOIN (SELECT DISTINCT content_id, content_type FROM stg_content WHERE content_type IS NOT NULL) t
  ON f.content_id = t.content_id
GROUP BY t.content_type
"""
)

CALENDAR_ROLLUP_SQL = with_staged(
    """
SELECT CAST(date_trunc('week', strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS DATE) AS period_start,
       count(*) AS interactions, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       CAST(sum(time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       CAST(sum(scroll_count) AS BIGINT) AS scroll_count,
       CAST(sum(completed_flag) AS BIGINT) AS completions,
       sum(completed_flag) / count(*) AS completion_rate
FROM fact GROUP BY 1
"""
)

CONTENT_ENGAGEMENT_SUMMARY_SQL = with_staged(
    """
SELECT content_id, count(*) AS interactions, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions, CAST(sum(time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       avg(completion_pct_max) AS avg_completion_pct, CAST(sum(completed_flag) AS BIGINT) AS completions,
       min(first_event_ts) AS first_event_ts, max(last_event_ts) AS last_event_ts
FROM fact GROUP BY content_id
"""
)

AUTHOR_PERFORMANCE_SQL = with_staged(
    """
SELECT a.author_id, count(DISTINCT a.content_id) AS items_published,
       count(DISTINCT f.content_id) AS items_engaged, count(f.user_id) AS interactions,
       count(DISTINCT f.user_id) AS users, CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       CAST(coalesce(sum(f.completed_flag), 0) AS BIGINT) AS completions,
       CASE WHEN count(f.user_id) > 0 THEN coalesce(sum(f.completed_flag), 0) / count(f.user_id) END
           AS completion_rate
FROM (SELECT DISTINCT content_id, author_id FROM stg_content) a
LEFT JOIN fact f ON a.content_id = f.content_id
GROUP BY a.author_id
"""
)

TOP_CONTENT_BY_DAY_SQL = with_staged(
    """
SELECT date_id, CAST(row_number() OVER (PARTITION BY date_id ORDER BY interactions DESC, content_id) AS INTEGER)
           AS rank, content_id, interactions, users
FROM (SELECT date_id, content_id, count(*) AS interactions, count(DISTINCT user_id) AS users
      FROM fact GROUP BY date_id, content_id)
QUALIFY rank <= 10
"""
)

ACTIVE_DAYS_CTE = """
active AS (SELECT DISTINCT user_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM fact)
"""

ACTIVE_USERS_ROLLING_SQL = with_staged(
    """
SELECT dd.date_id, dd.date,
       (SELECT count(DISTINCT user_id) FROM active a WHERE a.d = dd.date) AS dau,
       (SELECT count(DISTINCT user_id) FROM active a WHERE a.d BETWEEN dd.date - 6 AND dd.date) AS wau,
       (SELECT count(DISTINCT user_id) FROM active a WHERE a.d BETWEEN dd.date - 29 AND dd.date) AS mau
FROM date_dim dd
""",
    ACTIVE_DAYS_CTE,
)

MARKETING_CHANNEL_ENGAGEMENT_SQL = with_staged(
    """
SELECT c.marketing_channel, count(DISTINCT f.user_id) AS users, count(*) AS interactions,
       CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       CAST(sum(f.completed_flag) AS BIGINT) AS completions,
       sum(f.completed_flag) / count(*) AS completion_rate,
       count(*) / count(DISTINCT f.user_id) AS interactions_per_user
FROM fact f JOIN (SELECT DISTINCT user_id, marketing_channel FROM stg_users WHERE marketing_channel IS NOT NULL) c
  ON f.user_id = c.user_id
GROUP BY c.marketing_channel
"""
)

COMPLETION_FUNNEL_SQL = with_staged(
    """
SELECT t.content_type, count(*) AS interactions,
       CAST(sum(i.o) AS BIGINT) AS opened, CAST(sum(i.s) AS BIGINT) AS scrolled,
       CAST(sum(i.w) AS BIGINT) AS watched, CAST(sum(i.c) AS BIGINT) AS completed_events,
       CAST(sum(i.done) AS BIGINT) AS completed
FROM (SELECT user_id, session_id, content_id,
             max(CASE WHEN event_type = 'open' THEN 1 ELSE 0 END) AS o,
             max(CASE WHEN event_type = 'scroll' THEN 1 ELSE 0 END) AS s,
             max(CASE WHEN event_type = 'watch' THEN 1 ELSE 0 END) AS w,
             max(CASE WHEN event_type = 'complete' THEN 1 ELSE 0 END) AS c,
             max(CASE WHEN completed_flag = 1 THEN 1 ELSE 0 END) AS done
      FROM stg_events GROUP BY user_id, session_id, content_id) i
JOIN (SELECT DISTINCT content_id, content_type FROM stg_content WHERE content_type IS NOT NULL) t
  ON i.content_id = t.content_id
GROUP BY t.content_type
"""
)

HOURLY_ENGAGEMENT_HEATMAP_SQL = with_staged(
    """
SELECT g.iso_dow, g.hour, coalesce(c.events, 0) AS events, coalesce(c.users, 0) AS users,
       coalesce(c.t, 0) AS time_spent_seconds
FROM (SELECT CAST(d AS INTEGER) AS iso_dow, CAST(h AS INTEGER) AS hour
      FROM range(1, 8) r1(d), range(0, 24) r2(h)) g
LEFT JOIN (SELECT CAST(isodow(event_ts) AS INTEGER) AS iso_dow, CAST(hour(event_ts) AS INTEGER) AS hour,
                  count(*) AS events, count(DISTINCT user_id) AS users,
                  CAST(sum(time_spent_seconds) AS BIGINT) AS t
           FROM stg_events GROUP BY 1, 2) c
  ON g.iso_dow = c.iso_dow AND g.hour = c.hour
"""
)

PLATFORM_SWITCHING_USERS_SQL = with_staged(
    """
SELECT p.user_id, p.platforms, CAST(len(p.platforms) AS INTEGER) AS platform_count, s.sessions
FROM (SELECT user_id, list_sort(list(DISTINCT platform_type)) AS platforms
      FROM stg_sessions WHERE platform_type IS NOT NULL GROUP BY user_id
      HAVING count(DISTINCT platform_type) >= 2) p
JOIN (SELECT user_id, count(DISTINCT session_id) AS sessions FROM stg_sessions GROUP BY user_id) s
  ON p.user_id = s.user_id
"""
)

CONTENT_FRESHNESS_CURVE_SQL = with_staged(
    """
SELECT CAST(floor((epoch_us(f.first_event_ts) - epoch_us(p.pub)) / 86400000000.0) AS INTEGER) AS age_days,
       count(*) AS interactions, count(DISTINCT f.user_id) AS users,
       CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       count(DISTINCT f.content_id) AS items
FROM fact f JOIN (SELECT content_id, min(publish_ts) AS pub FROM stg_content
                  WHERE publish_ts IS NOT NULL GROUP BY content_id) p
  ON f.content_id = p.content_id
GROUP BY 1
"""
)

LIVE_EVENT_ENGAGEMENT_SQL = with_staged(
    """
SELECT live_game_flag, major_tournament_flag, count(*) AS interactions, count(DISTINCT user_id) AS users,
       CAST(sum(time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       avg(time_spent_seconds) AS avg_time_spent_seconds,
       CAST(sum(completed_flag) AS BIGINT) AS completions,
       sum(completed_flag) / count(*) AS completion_rate
FROM fact GROUP BY 1, 2
"""
)

DAILY_ENGAGEMENT_MART_SQL = with_staged(
    """
SELECT d.date_id, d.date,
       coalesce(f.active_users, 0) AS active_users, coalesce(f.sessions, 0) AS sessions,
       coalesce(f.interactions, 0) AS interactions, coalesce(f.t, 0) AS time_spent_seconds,
       coalesce(f.completions, 0) AS completions, coalesce(u.new_users, 0) AS new_users
FROM date_dim d
LEFT JOIN (SELECT date_id, count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions,
                  count(*) AS interactions, CAST(sum(time_spent_seconds) AS BIGINT) AS t,
                  CAST(sum(completed_flag) AS BIGINT) AS completions
           FROM fact GROUP BY date_id) f ON d.date_id = f.date_id
LEFT JOIN (SELECT CAST(signup_ts AS DATE) AS sd, count(DISTINCT user_id) AS new_users
           FROM stg_users WHERE signup_ts IS NOT NULL GROUP BY 1) u ON d.date = u.sd
"""
)

COHORT_CTES = """
bounds AS (SELECT CAST(date_trunc('week', min(date)) AS DATE) AS fw, CAST(date_trunc('week', max(date)) AS DATE) AS lw
             FROM date_dim),
cohorts AS (
    SELECT user_id, CAST(date_trunc('week', CAST(min(signup_ts) AS DATE)) AS DATE) AS cw
    FROM stg_users GROUP BY user_id HAVING min(signup_ts) IS NOT NULL
),
kept AS (SELECT c.* FROM cohorts c, bounds b WHERE c.cw >= b.fw),
sizes AS (SELECT cw, count(*) AS n FROM kept GROUP BY cw),
weeks AS (SELECT s.cw, s.n, CAST(unnest(range(0, CAST(datediff('day', s.cw, b.lw) / 7 AS BIGINT) + 1)) AS INTEGER) AS k
          FROM sizes s, bounds b WHERE s.cw <= b.lw),
act AS (SELECT DISTINCT user_id,
               CAST(date_trunc('week', strptime(CAST(date_id AS VARCHAR), '%Y%m%d')) AS DATE) AS wk FROM fact)
"""

SIGNUP_COHORT_RETENTION_SQL = with_staged(
    """
SELECT w.cw AS cohort_week, w.k AS week_offset, w.n AS cohort_size,
       (SELECT count(*) FROM kept c JOIN act a ON c.user_id = a.user_id
        WHERE c.cw = w.cw AND a.wk = w.cw + INTERVAL (7 * w.k) DAY) AS active_users,
       (SELECT count(*) FROM kept c JOIN act a ON c.user_id = a.user_id
        WHERE c.cw = w.cw AND a.wk = w.cw + INTERVAL (7 * w.k) DAY) / w.n AS retention
FROM weeks w
""",
    COHORT_CTES,
)

SESSION_SUMMARY_SQL = with_staged(
    """
SELECT e.session_id, count(*) AS events, count(DISTINCT e.content_id) AS items,
       min(e.event_ts) AS first_event_ts, max(e.event_ts) AS last_event_ts,
       CAST(floor((epoch_us(max(e.event_ts)) - epoch_us(min(e.event_ts))) / 1000000.0) AS BIGINT) AS duration_seconds,
       CAST(sum(e.time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       count(DISTINCT CASE WHEN e.completed_flag = 1 THEN e.content_id END) AS completed_items,
       count(DISTINCT e.user_id) AS users,
       any_value(s.st) AS session_start_ts, any_value(s.pt) AS platform_type
FROM stg_events e
LEFT JOIN (SELECT session_id, min(session_start_ts) AS st, min(platform_type) AS pt
           FROM stg_sessions WHERE session_id IS NOT NULL GROUP BY session_id) s
  ON e.session_id = s.session_id
WHERE e.session_id IS NOT NULL
GROUP BY e.session_id
"""
)

USER_ENGAGEMENT_SUMMARY_SQL = with_staged(
    """
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) AS interactions,
       count(DISTINCT content_id) AS content_items, CAST(sum(time_spent_seconds) AS BIGINT) AS time_spent_seconds,
       CAST(sum(completed_flag) AS BIGINT) AS completions, min(first_event_ts) AS first_seen_ts,
       max(last_event_ts) AS last_seen_ts, count(DISTINCT date_id) AS active_days
FROM fact GROUP BY user_id
"""
)

FACT_EVENT_RECONCILIATION_SQL = with_staged(
    """
SELECT coalesce(e.content_id, f.content_id) AS content_id,
       coalesce(e.n, 0) AS event_rows, coalesce(e.t, 0) AS event_time_spent, coalesce(e.s, 0) AS event_scrolls,
       coalesce(f.n, 0) AS fact_rows, coalesce(f.t, 0) AS fact_time_spent, coalesce(f.s, 0) AS fact_scrolls,
       coalesce(e.t, 0) = coalesce(f.t, 0) AND coalesce(e.s, 0) = coalesce(f.s, 0) AS balanced
FROM (SELECT content_id, count(*) AS n, CAST(sum(time_spent_seconds) AS BIGINT) AS t,
             CAST(sum(scroll_count) AS BIGINT) AS s FROM stg_events GROUP BY content_id) e
FULL JOIN (SELECT content_id, count(*) AS n, CAST(sum(time_spent_seconds) AS BIGINT) AS t,
                  CAST(sum(scroll_count) AS BIGINT) AS s FROM fact GROUP BY content_id) f
  ON e.content_id = f.content_id
"""
)

CATEGORY_PATHS_SQL = with_staged(
    """
SELECT c.descendant_category_id AS category_id,
       arg_max(c.ancestor_category_id, c.depth) AS root_id,
       CAST(max(c.depth) AS INTEGER) AS depth,
       list(c.ancestor_category_id ORDER BY c.depth DESC) AS path_ids,
       array_to_string(list(coalesce(n.category_name, '') ORDER BY c.depth DESC), ' > ') AS path
FROM closure c LEFT JOIN stg_categories n ON c.ancestor_category_id = n.category_id
GROUP BY c.descendant_category_id
""",
    CLOSURE_CTES,
)

HIERARCHY_INTEGRITY_REPORT_SQL = with_staged(
    """
SELECT DISTINCT * FROM (
    SELECT category_id, 'missing_parent' AS issue, CAST(parent_category_id AS VARCHAR) AS detail
    FROM stg_categories
    WHERE parent_category_id IS NOT NULL
      AND parent_category_id NOT IN (SELECT category_id FROM stg_categories)
    UNION ALL
    SELECT descendant, 'cycle', NULL FROM walk WHERE depth > 0 AND ancestor = descendant
    UNION ALL
    SELECT category_id, 'duplicate_id', NULL FROM stg_categories GROUP BY category_id HAVING count(*) > 1
    UNION ALL
    SELECT category_id, 'unknown_level', category_level FROM stg_categories
    WHERE category_level IS NULL OR category_level NOT IN ('sport', 'league', 'division', 'team')
)
""",
    CLOSURE_CTES,
)


# -- approximate and sampled analyses -----------------------------------------------------


def approx_daily_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_unique_users(Warehouse(spark, base_dir).events)


def approx_time_spent_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return approx.approx_time_spent_quantiles(w.fact, w.content)


def approx_heavy_hitter_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_content(Warehouse(spark, base_dir).events)


def sample_interactions_stratified(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return approx.sample_interactions_stratified(w.fact, w.content, fraction, seed)


def similar_content_by_tags(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    return similar_sets(Warehouse(spark, base_dir).rollup, top)


SIMILAR_CONTENT_BY_TAGS_SQL = with_staged(
    """
SELECT content_id, rank, similar_content_id, similarity, shared FROM (
    SELECT a.content_id, b.content_id AS similar_content_id,
           count(*) AS shared,
           count(*) / (max(sa.n) + max(sb.n) - count(*)) AS similarity,
           CAST(row_number() OVER (PARTITION BY a.content_id
                ORDER BY count(*) / (max(sa.n) + max(sb.n) - count(*)) DESC, b.content_id) AS INTEGER) AS rank
    FROM rollup a JOIN rollup b ON a.ancestor_category_id = b.ancestor_category_id AND a.content_id <> b.content_id
    JOIN (SELECT content_id, count(*) AS n FROM rollup GROUP BY 1) sa ON sa.content_id = a.content_id
    JOIN (SELECT content_id, count(*) AS n FROM rollup GROUP BY 1) sb ON sb.content_id = b.content_id
    GROUP BY a.content_id, b.content_id
) WHERE rank <= 5
""",
    CLOSURE_CTES,
)

def _cube_sql() -> str:
    """Each subset of the dimensions written out as its own count."""
    kinds = {"platform": "VARCHAR", "country": "VARCHAR", "content_type": "VARCHAR", "sport_id": "BIGINT"}
    joins = {
        "platform": "LEFT JOIN (SELECT session_id, min(platform_type) AS platform FROM stg_sessions GROUP BY 1) p ON p.session_id = f.session_id",
        "country": "LEFT JOIN (SELECT session_id, min(country) AS country FROM stg_sessions GROUP BY 1) c ON c.session_id = f.session_id",
        "content_type": "LEFT JOIN (SELECT DISTINCT content_id, content_type FROM stg_content WHERE content_type IS NOT NULL) t ON t.content_id = f.content_id",
        "sport_id": "LEFT JOIN (SELECT content_id, ancestor_category_id AS sport_id FROM rollup WHERE ancestor_level = 'sport') s ON s.content_id = f.content_id",
    }
    parts = []
    for bits in range(16):
        chosen = [d for i, d in enumerate(kinds) if bits >> i & 1]
        values = ", ".join(f"{d if d in chosen else 'NULL'}::{kind} AS {d}" for d, kind in kinds.items())
        parts.append(
            f"SELECT '{'+'.join(chosen)}' AS dims, CAST(strptime(CAST(f.date_id // 100 AS VARCHAR) || '01', '%Y%m%d') AS DATE) AS month, {values}, "
            "count(*) AS interactions, count(DISTINCT f.user_id) AS users, CAST(sum(f.time_spent_seconds) AS BIGINT) AS time_spent_seconds, "
            f"CAST(sum(f.completed_flag) AS BIGINT) AS completions FROM fact f {' '.join(joins[d] for d in chosen)} GROUP BY ALL"
        )
    return with_staged("\nUNION ALL\n".join(parts), CLOSURE_CTES)


ENGAGEMENT_CUBE_SQL = _cube_sql()
