"""Small hand-built inputs with known answers; every row here is made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.expressions import readable_label, surrogate_key, timestamp_text
from starmart.operators import dimensions as dims
from starmart.operators import engagement as eng
from starmart.operators import hierarchy, quality
from starmart.operators.facts import interaction_fact
from starmart.operators.staging import stage_sessions, stage_user_content_events

UTC = dt.timezone.utc
NODES = "category_id long, category_name string, category_level string, parent_category_id long, category_desc string"


def nodes(spark, links):
    return spark.createDataFrame([(i, f"n{i}", "x", p, None) for i, p in links], NODES)


def test_closure_counts_every_anchor_and_skips_missing_parents(spark):
    closure = hierarchy.category_closure(nodes(spark, [(1, None), (2, 1), (3, 2), (4, 2), (5, 99)]))
    rows = sorted((r[0], r[1], r[2]) for r in closure.collect())
    assert len(rows) == 10
    assert sorted(r[2] for r in rows) == [0] * 5 + [1] * 3 + [2] * 2
    assert all(99 not in r[:2] for r in rows)
    assert (1, 3, 2) in rows and (1, 4, 2) in rows


@pytest.mark.parametrize("links", [[(1, 2), (2, 1)], [(1, 1)], [(1, None), (2, 3), (3, 4), (4, 2)]])
def test_closure_fails_on_a_cycle(spark, links):
    with pytest.raises(hierarchy.HierarchyCycleError):
        hierarchy.category_closure(nodes(spark, links))


def test_integrity_report_names_cycle_members_only(spark):
    report = hierarchy.hierarchy_integrity_report(nodes(spark, [(1, None), (2, 3), (3, 2), (4, 2), (5, 77)]))
    got = sorted((r["category_id"], r["issue"]) for r in report.collect())
    assert (2, "cycle") in got and (3, "cycle") in got and (4, "cycle") not in got
    assert (5, "missing_parent") in got


def test_paths_run_from_the_root(spark):
    dim = nodes(spark, [(1, None), (2, 1), (3, 2)])
    paths = {r["category_id"]: r for r in hierarchy.category_paths(dim, hierarchy.category_closure(dim)).collect()}
    assert paths[3]["path_ids"] == [1, 2, 3] and paths[3]["root_id"] == 1 and paths[3]["depth"] == 2
    assert paths[3]["path"] == "n1 > n2 > n3"


def test_labels_capitalise_after_any_separator(spark):
    df = spark.createDataFrame([("game_event",), ("e-sports_live",), ("GAME_EVENT",), (" video ",)], "t string")
    assert [r[0] for r in df.select(readable_label("t")).collect()] == [
        "Game Event", "E-Sports Live", "Game Event", " Video "
    ]


def test_hash_keys(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 6, 1, 3, 0, tzinfo=UTC)), (2, dt.datetime(2025, 7, 4, 12, 30, 0, 120000, tzinfo=UTC))],
        "u long, t timestamp",
    )
    assert [r[0] for r in df.select(surrogate_key("u", timestamp_text("t"))).collect()] == [
        "11521a47f0d9cd2e93c8234e93b4f513",
        "60ca6c8aaf4fde89832cb3c8df2f89c4",
    ]
    geo = spark.createDataFrame(
        [("CA", "ON", "Toronto"), ("US", None, "New York"), ("FR", "IDF", "Saint-Aubin-des-Prés")], "c string, s string, y string"
    )
    assert [r[0] for r in geo.select(surrogate_key("c", "s", "y", null_as_empty=True)).collect()] == [
        "491b884c81972cf6062325f91d6693dc",
        "2e4804402182c8fe1cc7784e55a392a3",
        "4b2ea7327e17f37a3a1af8dd7cbb3718",
    ]


EVENTS = (
    "event_id long, user_id long, session_id string, content_id long, event_ts timestamp, event_type string, "
    "time_spent_seconds int, scroll_count int, completion_pct int, completed_flag short, live_game_flag short, "
    "major_tournament_flag short"
)
SESSIONS = (
    "session_id string, user_id long, session_start_ts timestamp, platform_type string, country string, "
    "state_province string, city string"
)


def _ts(m, d, h, mi):
    return dt.datetime(2025, m, d, h, mi, tzinfo=UTC)


@pytest.fixture()
def small(spark):
    events = stage_user_content_events(
        spark.createDataFrame(
            [
                (1, 1, "s1", 10, _ts(12, 28, 23, 50), "scroll", 10, 2, 0, 0, 0, 0),
                (2, 1, "s1", 10, _ts(12, 29, 0, 5), "watch", 30, 0, 96, 1, 1, 0),
                (3, 1, "s1", 11, _ts(12, 29, 0, 10), "open", 0, 0, 0, 0, 0, 0),
                (4, 2, "s2", 10, _ts(12, 31, 10, 0), "watch", 20, 0, 40, 0, 0, 1),
                (5, 2, "s2", 10, _ts(12, 31, 10, 5), "scroll", 5, 3, 0, 0, 0, 0),
                (6, 1, "s1", 11, _ts(12, 29, 0, 12), "complete", 0, 0, 80, 1, 0, 0),
                (7, 2, "s2", 11, _ts(12, 31, 10, 0), "watch", 7, 0, 10, 0, 0, 0),
                (8, 3, "", 12, _ts(12, 30, 9, 0), "open", 1, 0, 0, 0, 0, 0),
            ],
            EVENTS,
        )
    )
    sessions = stage_sessions(
        spark.createDataFrame(
            [
                ("s1", 1, _ts(12, 28, 23, 45), "iOS", "CA", "ON", "Toronto"),
                ("s2", 2, _ts(12, 31, 9, 59), "", "", "X", "Y"),
                ("s3", 4, _ts(12, 27, 8, 0), "Web", "US", "", "Reno"),
            ],
            SESSIONS,
        )
    )
    return events, sessions


def test_calendar_spans_events_and_sessions_with_iso_weeks(small):
    events, sessions = small
    cal = sorted(dims.date_dim(events, sessions).collect())
    assert [r["date_id"] for r in cal] == [20251227, 20251228, 20251229, 20251230, 20251231]
    assert [r["iso_dow"] for r in cal] == [6, 7, 1, 2, 3]
    assert [r["week_of_year"] for r in cal] == [52, 52, 1, 1, 1]
    assert {r["year"] for r in cal} == {2025}
    assert [r["is_weekend"] for r in cal] == [1, 1, 0, 0, 0]


def test_lookups_skip_blank_platforms_and_countries(small):
    _, sessions = small
    assert sorted(r[0] for r in dims.platform_dim(sessions).collect()) == ["Web", "iOS"]
    geos = {(r["country"], r["state_province"]) for r in dims.geo_dim(sessions).collect()}
    assert geos == {("CA", "ON"), ("US", None)}


def test_blank_session_gives_a_null_key(small):
    events, _ = small
    rows = [r for r in interaction_fact(events).collect() if r["user_id"] == 3]
    assert rows[0]["session_id"] is None and rows[0]["content_session_id"] is None


def test_category_rollup_counts_an_item_once_per_ancestor(spark, small):
    events, _ = small
    dim = nodes(spark, [(1, None), (2, 1), (3, 2), (4, 2)])
    dim = dim.withColumn(
        "category_level",
        F.when(F.col("category_id") == 1, "sport").when(F.col("category_id") == 2, "league").otherwise("team"),
    )
    tags = spark.createDataFrame([(10, 3), (10, 4), (11, 1)], "content_id long, category_id long")
    closure = hierarchy.category_closure(dim)
    rollup = hierarchy.content_category_rollup(tags, closure, dim)
    fact = interaction_fact(events.where(F.col("user_id") != 3))
    sport = {r["category_id"]: r for r in eng.engagement_by_category(fact, rollup, dim, "sport").collect()}
    league = {r["category_id"]: r for r in eng.engagement_by_category(fact, rollup, dim, "league").collect()}
    assert sport[1]["time_spent_seconds"] == 72
    assert league[2]["time_spent_seconds"] == 65


def test_each_check_kind_fails_on_planted_faults(spark):
    child = spark.createDataFrame([(1,), (1,), (1,), (9,), (9,), (None,), (None,)], "v long")
    parent = spark.createDataFrame([(1,)], "v long")
    checks = (
        quality.Check("child", "v", "not_null"),
        quality.Check("child", "v", "unique"),
        quality.Check("child", "v", "relationships", "parent.v"),
    )
    report = {r["check_name"]: r["failures"] for r in quality.quality_report({"child": child, "parent": parent}, checks).collect()}
    assert report == {"not_null": 2, "unique": 2, "relationships": 2}
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce_gate(quality.quality_report({"child": child, "parent": parent}, checks))


@pytest.mark.parametrize("chunk", [1, 2, 3, 1000])
def test_blocked_pairs_equal_all_pairs(spark, chunk):
    from itertools import combinations

    from starmart.operators.pairs import pairs_within_groups

    # Made-up groups: one large group, small ones, a repeated member and a singleton.
    rows = [("g1", i) for i in range(23)] + [("g2", 5), ("g2", 7), ("g2", 7), ("g3", 1)]
    df = spark.createDataFrame(rows, "g string, item long")
    got = sorted(tuple(r) for r in pairs_within_groups(df, "g", "item", chunk).collect())
    groups = {}
    for g, i in rows:
        groups.setdefault(g, set()).add(i)
    want = sorted((g, a, b) for g, items in groups.items() for a, b in combinations(sorted(items), 2))
    assert got == want


def test_authors_nobody_reads_have_no_measured_time(spark):
    content = spark.createDataFrame([(1, 5), (2, 6)], "content_id long, author_id long")
    fact = spark.createDataFrame([(1, 9, None, 1)], "content_id long, user_id long, time_spent_seconds int, completed_flag short")
    rows = {r.author_id: r for r in eng.author_performance(fact, content).collect()}
    assert rows[6].time_spent_seconds is None and (rows[6].interactions, rows[6].completions) == (0, 0)
    assert rows[5].time_spent_seconds is None and rows[5].interactions == 1
