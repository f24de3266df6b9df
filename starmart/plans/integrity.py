"""Integrity, deduplication and navigation jobs over one raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import events as ev
from starmart.operators import quality
from starmart.operators.quality import WAREHOUSE_CHECKS
from starmart.plans.inputs import Warehouse
from starmart.plans.marts import MART_CTES, write_mart
from starmart.plans.staging_sql import CLOSURE_CTES, with_staged
from starmart.sources.schemas import RAW_TABLES


def dedupe_events(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return write_mart(spark, ev.dedupe_events(w.raw("user_content_events")), "deduplicated_events")


def sessionize_by_inactivity(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    return ev.sessionize_by_inactivity(Warehouse(spark, base_dir).events, gap_seconds)


def next_content_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.next_content_transitions(Warehouse(spark, base_dir).fact)


def coview_pairs(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    return ev.coview_pairs(Warehouse(spark, base_dir).fact, top)


def raw_constraint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return quality.raw_constraint_report({s.name: w.raw(s.name) for s in RAW_TABLES})


def orphan_reference_report(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return quality.orphan_reference_report({s.name: w.staged(s.name) for s in RAW_TABLES})


def event_session_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    w = Warehouse(spark, base_dir)
    return quality.event_session_consistency(w.events, w.sessions)


# -- reference SQL -----------------------------------------------------------------------

DEDUPE_EVENTS_SQL = """
SELECT event_id, user_id, session_id, content_id, event_ts AT TIME ZONE 'UTC' AS event_ts, event_type,
       time_spent_seconds, scroll_count, completion_pct, completed_flag, live_game_flag,
       major_tournament_flag, ingested_ts AT TIME ZONE 'UTC' AS ingested_ts, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS copies,
           row_number() OVER (PARTITION BY event_id ORDER BY ingested_ts NULLS LAST,
               time_spent_seconds NULLS LAST, user_id NULLS LAST, session_id NULLS LAST,
               content_id NULLS LAST, event_ts NULLS LAST, event_type NULLS LAST, scroll_count NULLS LAST,
               completion_pct NULLS LAST, completed_flag NULLS LAST, live_game_flag NULLS LAST,
               major_tournament_flag NULLS LAST) AS rn
    FROM user_content_events
)
WHERE rn = 1
"""

SESSIONIZE_BY_INACTIVITY_SQL = with_staged(
    """
SELECT user_id, CAST(visit_no AS INTEGER) AS visit_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS events, count(DISTINCT content_id) AS items, count(DISTINCT session_id) AS session_ids
FROM (
    SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS visit_no
    FROM (
        SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) IS NULL
                         OR event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                            > INTERVAL 30 MINUTE
                       THEN 1 ELSE 0 END AS s
        FROM stg_events
    )
)
GROUP BY user_id, visit_no
"""
)

NEXT_CONTENT_TRANSITIONS_SQL = with_staged(
    """
SELECT content_id AS from_content_id, nxt AS to_content_id, count(*) AS transitions,
       count(DISTINCT session_id) AS sessions
FROM (SELECT session_id, content_id,
             lead(content_id) OVER (PARTITION BY session_id ORDER BY first_event_ts, content_id, user_id) AS nxt
      FROM fact WHERE session_id IS NOT NULL)
WHERE nxt IS NOT NULL
GROUP BY 1, 2
"""
)

COVIEW_PAIRS_SQL = with_staged(
    """
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, content_a, content_b) AS INTEGER) AS rank,
       content_a, content_b, sessions
FROM (SELECT a.content_id AS content_a, b.content_id AS content_b, count(*) AS sessions
      FROM (SELECT DISTINCT session_id, content_id FROM fact WHERE session_id IS NOT NULL) a
      JOIN (SELECT DISTINCT session_id, content_id FROM fact WHERE session_id IS NOT NULL) b
        ON a.session_id = b.session_id AND a.content_id < b.content_id
      GROUP BY 1, 2)
QUALIFY rank <= 100
"""
)


def _raw_constraint_sql() -> str:
    parts = []
    for spec in RAW_TABLES:
        for c in spec.column_names:
            if (spec.name, c) in quality.NULLABLE_RAW:
                continue
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, 'not_null' AS constraint_kind, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {spec.name}"
            )
        if spec.primary_key:
            k = spec.primary_key
            parts.append(
                f"SELECT '{spec.name}', '{k}', 'primary_key', CAST(coalesce(sum(n), 0) AS BIGINT) "
                f"FROM (SELECT {k}, count(*) AS n FROM {spec.name} WHERE {k} IS NOT NULL "
                f"GROUP BY {k} HAVING count(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts)


RAW_CONSTRAINT_REPORT_SQL = _raw_constraint_sql()


def _orphan_sql() -> str:
    staged = {
        "users": "stg_users",
        "content": "stg_content",
        "sessions": "stg_sessions",
        "user_content_events": "stg_events",
        "categories": "stg_categories",
        "content_category": "stg_tags",
    }
    parts = []
    for child_t, child_c, parent_t, parent_c in quality.RAW_RELATIONSHIPS:
        ch, pa = staged[child_t], staged[parent_t]
        orphan = f"{child_c} IS NOT NULL AND {child_c} NOT IN (SELECT {parent_c} FROM {pa} WHERE {parent_c} IS NOT NULL)"
        parts.append(
            f"SELECT '{child_t}' AS child_table, '{child_c}' AS child_column, '{parent_t}' AS parent_table, "
            f"'{parent_c}' AS parent_column, count(*) FILTER (WHERE {orphan}) AS orphan_rows, "
            f"count(DISTINCT CASE WHEN {orphan} THEN {child_c} END) AS orphan_values, "
            f"count(*) FILTER (WHERE {child_c} IS NULL) AS null_rows FROM {ch}"
        )
    return with_staged("\nUNION ALL\n".join(parts))


ORPHAN_REFERENCE_REPORT_SQL = _orphan_sql()

EVENT_SESSION_CONSISTENCY_SQL = with_staged(
    """
SELECT e.event_id, e.session_id, e.user_id, e.event_ts, i.issue
FROM stg_events e
LEFT JOIN (SELECT session_id, min(session_start_ts) AS st FROM stg_sessions
           WHERE session_id IS NOT NULL GROUP BY session_id) s ON e.session_id = s.session_id
CROSS JOIN LATERAL (
    SELECT 'unknown_session' AS issue WHERE s.session_id IS NULL
    UNION ALL
    SELECT 'user_mismatch' WHERE s.session_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stg_sessions x WHERE x.session_id = e.session_id AND x.user_id = e.user_id)
    UNION ALL
    SELECT 'before_start' WHERE s.session_id IS NOT NULL AND e.event_ts < s.st
) i
WHERE e.session_id IS NOT NULL
"""
)


def _quality_gate_sql() -> str:
    models = {
        "stg_users": "stg_users",
        "stg_content": "stg_content",
        "stg_sessions": "stg_sessions",
        "stg_user_content_events": "stg_events",
        "stg_categories": "stg_categories",
        "stg_content_category": "stg_tags",
    }
    parts = []
    for c in WAREHOUSE_CHECKS:
        rel = models.get(c.model, c.model)
        head = f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
        if c.kind == "not_null":
            parts.append(head + f"CAST(NULL AS VARCHAR) AS target, count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {rel}")
        elif c.kind == "unique":
            parts.append(
                head + f"CAST(NULL AS VARCHAR), (SELECT count(*) FROM (SELECT {c.column} FROM {rel} "
                f"WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1))"
            )
        else:
            t_model, t_col = c.target.split(".", 1)
            t_rel = models.get(t_model, t_model)
            parts.append(
                head + f"'{c.target}', count(*) FILTER (WHERE {c.column} IS NOT NULL AND {c.column} NOT IN "
                f"(SELECT {t_col} FROM {t_rel} WHERE {t_col} IS NOT NULL)) FROM {rel}"
            )
    return with_staged("\nUNION ALL\n".join(parts), CLOSURE_CTES, MART_CTES)


QUALITY_GATE_SQL = _quality_gate_sql()
