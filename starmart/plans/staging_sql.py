"""Reference SQL (DuckDB dialect) for the six staging views.

These state what each staging view returns, over the raw tables registered
under their own names; tests compare the Spark views with them, and the mart
and analysis SQL builds on them. Timestamps come out as UTC wall-clock values.
"""

STAGE_USERS_SQL = """
SELECT user_id,
       signup_ts AT TIME ZONE 'UTC' AS signup_ts,
       nullif(country, '') AS country,
       nullif(marketing_channel, '') AS marketing_channel,
       nullif(fav_sport, '') AS fav_sport
FROM users
"""

STAGE_CONTENT_SQL = """
SELECT content_id,
       nullif(content_title, '') AS content_title,
       publish_ts AT TIME ZONE 'UTC' AS publish_ts,
       nullif(content_type, '') AS content_type,
       author_id,
       nullif(content_url, '') AS content_url
FROM content
"""

STAGE_SESSIONS_SQL = """
SELECT nullif(session_id, '') AS session_id,
       user_id,
       session_start_ts AT TIME ZONE 'UTC' AS session_start_ts,
       CAST(session_start_ts AT TIME ZONE 'UTC' AS DATE) AS session_date,
       nullif(platform_type, '') AS platform_type,
       nullif(country, '') AS country,
       nullif(state_province, '') AS state_province,
       nullif(city, '') AS city
FROM sessions
"""

STAGE_USER_CONTENT_EVENTS_SQL = """
SELECT event_id,
       user_id,
       nullif(session_id, '') AS session_id,
       content_id,
       event_ts AT TIME ZONE 'UTC' AS event_ts,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date,
       nullif(event_type, '') AS event_type,
       time_spent_seconds,
       scroll_count,
       completion_pct,
       completed_flag,
       live_game_flag,
       major_tournament_flag,
       ingested_ts AT TIME ZONE 'UTC' AS ingested_ts
FROM user_content_events
"""

STAGE_CATEGORIES_SQL = """
SELECT category_id,
       nullif(category_name, '') AS category_name,
       nullif(category_level, '') AS category_level,
       parent_category_id,
       nullif(category_desc, '') AS category_desc
FROM categories
"""

STAGE_CONTENT_CATEGORY_SQL = """
SELECT content_id,
       category_id,
       nullif(relationship_type, '') AS relationship_type,
       nullif(source, '') AS source,
       confidence_score,
       attribution_weight
FROM content_category
"""

STAGED_CTES = f"""
stg_users AS ({STAGE_USERS_SQL}),
stg_content AS ({STAGE_CONTENT_SQL}),
stg_sessions AS ({STAGE_SESSIONS_SQL}),
stg_events AS ({STAGE_USER_CONTENT_EVENTS_SQL}),
stg_categories AS ({STAGE_CATEGORIES_SQL}),
stg_tags AS ({STAGE_CONTENT_CATEGORY_SQL})
"""

INTERACTION_FACT_BODY_SQL = """
SELECT md5(CAST(user_id AS VARCHAR) || '|' || session_id || '|' || CAST(content_id AS VARCHAR))
           AS content_session_id,
       user_id, session_id, content_id,
       min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts,
       max(event_ts) AS max_event_ts,
       CAST(strftime(min(event_ts), '%Y%m%d') AS INTEGER) AS date_id,
       CAST(sum(time_spent_seconds) AS INTEGER) AS time_spent_seconds,
       CAST(sum(scroll_count) AS INTEGER) AS scroll_count,
       max(completion_pct) AS completion_pct_max,
       max(completed_flag) AS completed_flag,
       max(live_game_flag) AS live_game_flag,
       max(major_tournament_flag) AS major_tournament_flag
FROM stg_events
GROUP BY user_id, session_id, content_id
"""

DATE_DIM_BODY_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
       d AS date,
       CAST(isodow(d) AS INTEGER) AS iso_dow,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year,
       strftime(d, '%Y-%m') AS month_year,
       CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM (SELECT min(d) AS lo, max(d) AS hi
          FROM (SELECT event_date AS d FROM stg_events
                UNION ALL SELECT session_date FROM stg_sessions))
    WHERE lo IS NOT NULL
)
"""

CLOSURE_BODY_SQL = """
SELECT ancestor AS ancestor_category_id, descendant AS descendant_category_id,
       CAST(depth AS INTEGER) AS depth
FROM walk
"""

# Recursive walk up the parent links; reused by every query over the closure.
CLOSURE_CTES = """
links AS (
    SELECT DISTINCT c.category_id AS child, c.parent_category_id AS parent
    FROM stg_categories c
    WHERE c.parent_category_id IN (SELECT category_id FROM stg_categories)
),
walk AS (
    SELECT DISTINCT category_id AS ancestor, category_id AS descendant, 0 AS depth
    FROM stg_categories
    UNION ALL
    SELECT l.parent, w.descendant, w.depth + 1
    FROM walk w JOIN links l ON w.ancestor = l.child
),
closure AS (
    SELECT ancestor AS ancestor_category_id, descendant AS descendant_category_id,
           CAST(depth AS INTEGER) AS depth
    FROM walk
),
rollup AS (
    SELECT p.content_id, p.ancestor_category_id, lv.ancestor_level, p.min_depth
    FROM (SELECT t.content_id, c.ancestor_category_id, CAST(min(c.depth) AS INTEGER) AS min_depth
          FROM stg_tags t JOIN closure c ON t.category_id = c.descendant_category_id
          GROUP BY t.content_id, c.ancestor_category_id) p
    LEFT JOIN (SELECT category_id, min(category_level) AS ancestor_level
               FROM stg_categories GROUP BY category_id) lv
      ON p.ancestor_category_id = lv.category_id
)
"""


def with_staged(body: str, *extra_ctes: str) -> str:
    """Wrap ``body`` in the staging CTEs, the fact and calendar, and any extras."""
    ctes = [
        STAGED_CTES,
        f"fact AS ({INTERACTION_FACT_BODY_SQL})",
        f"date_dim AS ({DATE_DIM_BODY_SQL})",
        *extra_ctes,
    ]
    recursive = "RECURSIVE " if any("walk AS" in c for c in extra_ctes) else ""
    return f"WITH {recursive}" + ",\n".join(ctes) + "\n" + body
