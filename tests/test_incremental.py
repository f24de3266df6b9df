import datetime as dt

import pytest

from starmart.operators import facts
from starmart.operators.staging import stage_user_content_events


UTC = dt.timezone.utc


def _ts(month, day, hour, minute):
    return dt.datetime(2025, month, day, hour, minute, tzinfo=UTC)


# A small invented event log: the second batch holds a key spanning the
# watermark, a late event and one exactly at the watermark.
BATCH1 = [
    (1, 1, "s1", 10, _ts(12, 28, 23, 50), "scroll", 10, 2, 0, 0, 0, 0),
    (2, 1, "s1", 10, _ts(12, 29, 0, 5), "watch", 30, 0, 96, 1, 1, 0),
    (3, 1, "s1", 11, _ts(12, 29, 0, 10), "open", 0, 0, 0, 0, 0, 0),
    (4, 2, "s2", 10, _ts(12, 31, 10, 0), "watch", 20, 0, 40, 0, 0, 1),
]
BATCH2 = [
    (5, 2, "s2", 10, _ts(12, 31, 10, 5), "scroll", 5, 3, 0, 0, 0, 0),
    (6, 1, "s1", 11, _ts(12, 29, 0, 12), "complete", 0, 0, 80, 1, 0, 0),
    (7, 2, "s2", 11, _ts(12, 31, 10, 0), "watch", 7, 0, 10, 0, 0, 0),
]
SCHEMA = (
    "event_id long, user_id long, session_id string, content_id long, event_ts timestamp, event_type string, "
    "time_spent_seconds int, scroll_count int, completion_pct int, completed_flag short, live_game_flag short, "
    "major_tournament_flag short"
)


def _cells(df):
    return {
        (r["user_id"], r["session_id"], r["content_id"]): (
            r["date_id"], r["time_spent_seconds"], r["scroll_count"], r["completion_pct_max"],
            (r["completed_flag"], r["live_game_flag"], r["major_tournament_flag"]),
        )
        for r in df.collect()
    }


@pytest.fixture()
def batches(spark):
    b1 = stage_user_content_events(spark.createDataFrame(BATCH1, SCHEMA))
    both = stage_user_content_events(spark.createDataFrame(BATCH1 + BATCH2, SCHEMA))
    return b1, both


def test_replace_mode_keeps_the_known_losses(spark, batches):
    b1, both = batches
    out = _cells(facts.incremental_fact(both, facts.interaction_fact(b1), "replace"))
    assert out[(1, "s1", 10)] == (20251228, 40, 2, 96, (1, 1, 0))
    assert out[(1, "s1", 11)] == (20251229, 0, 0, 0, (0, 0, 0))
    assert out[(2, "s2", 10)] == (20251231, 5, 3, 0, (0, 0, 0))
    assert (2, "s2", 11) not in out


def test_recompute_mode_keeps_spanning_keys_whole(spark, batches):
    b1, both = batches
    out = _cells(facts.incremental_fact(both, facts.interaction_fact(b1), "recompute"))
    assert out[(2, "s2", 10)] == (20251231, 25, 3, 40, (0, 0, 1))
    assert out[(1, "s1", 11)] == (20251229, 0, 0, 0, (0, 0, 0))
    assert (2, "s2", 11) not in out


def test_full_build_sees_every_event(spark, batches):
    _, both = batches
    out = _cells(facts.interaction_fact(both))
    assert out[(1, "s1", 11)] == (20251229, 0, 0, 80, (1, 0, 0))
    assert out[(2, "s2", 11)] == (20251231, 7, 0, 10, (0, 0, 0))
    assert out[(1, "s1", 10)][0] == 20251228


def test_hash_keys_match_known_vectors(spark):
    df = spark.createDataFrame([(7, "v12-0a1b2c3d", 42), (1, "s1", 10), (1, None, 10)], "u long, s string, c long")
    keys = [r[0] for r in df.select(facts.surrogate_key("u", "s", "c")).collect()]
    assert keys == ["811f8edbf3fb7b8faa2d21c8c0718c2c", "d84025f8a3321628369d8bf3d2c20805", None]


def test_overflowing_time_fails_the_job(spark):
    rows = [(i, 1, "s", 1, _ts(12, 1, 0, i), "watch", t, 0, 0, 0, 0, 0) for i, t in ((1, 2147483647), (2, 1))]
    with pytest.raises(Exception):
        facts.interaction_fact(spark.createDataFrame(rows, SCHEMA)).collect()


def _made_up(spark, *rows):
    """Invented events: (id, session, minute, seconds, day landed)."""
    frame = [(i, 1, s, 10, _ts(12, 1, 0, m), "watch", t, 0, 0, 0, 0, 0, _ts(12, d, 1, 0)) for i, s, m, t, d in rows]
    return spark.createDataFrame(frame, SCHEMA + ", ingested_ts timestamp")


def _seconds(frame):
    return sorted((r["session_id"] or "", r["time_spent_seconds"]) for r in frame.collect())
