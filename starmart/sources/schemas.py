"""Fixed schemas of the six raw tables, with their keys and required columns.

Nothing is inferred from files: each table has one flat schema in CSV column
order, a primary key (the tag table has none) and a set of NOT NULL columns.
A strict load enforces both, since Parquet tables cannot declare them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType, bool], ...]  # name, type, nullable
    primary_key: str | None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t, _ in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [n for n, _, nullable in self.columns if not nullable]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


def _spec(name, pk, *cols):
    return TableSpec(name, tuple(cols), pk)


LONG, INT, SHORT, STR, TS = (
    T.LongType(),
    T.IntegerType(),
    T.ShortType(),
    T.StringType(),
    T.TimestampType(),
)

USERS = _spec(
    "users",
    "user_id",
    ("user_id", LONG, False),
    ("signup_ts", TS, False),
    ("country", STR, False),
    ("marketing_channel", STR, False),
    ("fav_sport", STR, False),
)

CONTENT = _spec(
    "content",
    "content_id",
    ("content_id", LONG, False),
    ("content_title", STR, False),
    ("publish_ts", TS, False),
    ("content_type", STR, False),
    ("author_id", LONG, False),
    ("content_url", STR, False),
)

SESSIONS = _spec(
    "sessions",
    "session_id",
    ("session_id", STR, False),
    ("user_id", LONG, False),
    ("session_start_ts", TS, False),
    ("platform_type", STR, False),
    ("country", STR, False),
    ("state_province", STR, False),
    ("city", STR, False),
)

EVENT_COLUMNS = (
    ("event_id", LONG, False),
    ("user_id", LONG, False),
    ("session_id", STR, False),
    ("content_id", LONG, False),
    ("event_ts", TS, False),
    ("event_type", STR, False),
    ("time_spent_seconds", INT, False),
    ("scroll_count", INT, False),
    ("completion_pct", INT, False),
    ("completed_flag", SHORT, False),
    ("live_game_flag", SHORT, False),
    ("major_tournament_flag", SHORT, False),
)

# The landing table carries the arrival time as a thirteenth column; CSV drops do not.
USER_CONTENT_EVENTS = _spec(
    "user_content_events", "event_id", *EVENT_COLUMNS, ("ingested_ts", TS, True)
)
USER_CONTENT_EVENTS_CSV = _spec("user_content_events", "event_id", *EVENT_COLUMNS)

CATEGORIES = _spec(
    "categories",
    "category_id",
    ("category_id", LONG, False),
    ("category_name", STR, False),
    ("category_level", STR, False),
    ("parent_category_id", LONG, True),
    ("category_desc", STR, True),
)

CONTENT_CATEGORY = _spec(
    "content_category",
    None,
    ("content_id", LONG, False),
    ("category_id", LONG, False),
    ("relationship_type", STR, False),
    ("source", STR, False),
    ("confidence_score", T.DecimalType(5, 3), True),
    ("attribution_weight", T.DecimalType(6, 3), True),
)

USER_PROFILE_UPDATES = _spec(
    "user_profile_updates",
    "update_id",
    ("update_id", LONG, False),
    ("user_id", LONG, False),
    ("changed_ts", TS, False),
    ("country", STR, True),
    ("marketing_channel", STR, True),
    ("fav_sport", STR, True),
)

CSV_LINES = _spec(
    "csv_lines",
    "line_id",
    ("line_id", LONG, False),
    ("drop_id", STR, False),
    ("file_name", STR, False),
    ("line_no", INT, False),
    ("line", STR, False),
)

RAW_TABLES = (USERS, CONTENT, SESSIONS, USER_CONTENT_EVENTS, CATEGORIES, CONTENT_CATEGORY)
# The six files of one landed drop, in load order.
DROP_TABLES = (
    USERS,
    CONTENT,
    SESSIONS,
    USER_CONTENT_EVENTS_CSV,
    CATEGORIES,
    CONTENT_CATEGORY,
)
ALL_TABLES = {s.name: s for s in RAW_TABLES + (USER_PROFILE_UPDATES, CSV_LINES)}
