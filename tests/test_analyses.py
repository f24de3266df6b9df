import random

import pytest

from starmart.plans import analyses as an
from tests.oracle import assert_matches

CASES = [
    (an.content_category_rollup, an.CONTENT_CATEGORY_ROLLUP_SQL),
    (an.engagement_by_category, an.ENGAGEMENT_BY_CATEGORY_SQL),
    (an.engagement_by_category_weighted, an.ENGAGEMENT_BY_CATEGORY_WEIGHTED_SQL),
    (an.content_under_category, an.CONTENT_UNDER_CATEGORY_SQL),
    (an.fav_sport_affinity, an.FAV_SPORT_AFFINITY_SQL),
    (an.engagement_by_platform, an.ENGAGEMENT_BY_PLATFORM_SQL),
    (an.engagement_by_geo, an.ENGAGEMENT_BY_GEO_SQL),
    (an.content_type_performance, an.CONTENT_TYPE_PERFORMANCE_SQL),
    (an.calendar_rollup, an.CALENDAR_ROLLUP_SQL),
    (an.content_engagement_summary, an.CONTENT_ENGAGEMENT_SUMMARY_SQL),
    (an.author_performance, an.AUTHOR_PERFORMANCE_SQL),
    (an.engagement_cube, an.ENGAGEMENT_CUBE_SQL),
    (an.top_content_by_day, an.TOP_CONTENT_BY_DAY_SQL),
    (an.active_users_rolling, an.ACTIVE_USERS_ROLLING_SQL),
    (an.marketing_channel_engagement, an.MARKETING_CHANNEL_ENGAGEMENT_SQL),
    (an.completion_funnel, an.COMPLETION_FUNNEL_SQL),
    (an.hourly_engagement_heatmap, an.HOURLY_ENGAGEMENT_HEATMAP_SQL),
    (an.platform_switching_users, an.PLATFORM_SWITCHING_USERS_SQL),
    (an.content_freshness_curve, an.CONTENT_FRESHNESS_CURVE_SQL),
    (an.live_event_engagement, an.LIVE_EVENT_ENGAGEMENT_SQL),
    (an.daily_engagement_mart, an.DAILY_ENGAGEMENT_MART_SQL),
    (an.signup_cohort_retention, an.SIGNUP_COHORT_RETENTION_SQL),
    (an.session_summary, an.SESSION_SUMMARY_SQL),
    (an.user_engagement_summary, an.USER_ENGAGEMENT_SUMMARY_SQL),
    (an.fact_event_reconciliation, an.FACT_EVENT_RECONCILIATION_SQL),
    (an.category_paths, an.CATEGORY_PATHS_SQL),
    (an.hierarchy_integrity_report, an.HIERARCHY_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analysis_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_matches(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_similar_content_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches(an.similar_content_by_tags(spark, base), base, an.SIMILAR_CONTENT_BY_TAGS_SQL)


def test_similar_sets_match_brute_force(spark):
    """Made-up tags: one category in every set, some rare ones, sets with many items and a set like no other."""
    from starmart.operators.similarity import similar_content_by_tags

    draw = random.Random(5)
    tags = {i: {0} | {draw.choice((1, 2, 3, draw.randrange(4, 60))) for _ in range(draw.randrange(6))} for i in range(400)}
    tags |= {i: {0, 1} for i in range(400, 420)} | {500: {900}, 501: {900, 901}, 502: {902}}
    rows = [(i, c) for i, cats in tags.items() for c in cats]
    expected = set()
    for a, mine in tags.items():
        near = sorted((-len(mine & other) / len(mine | other), b, len(mine & other)) for b, other in tags.items() if b != a and mine & other)
        expected |= {(a, rank, b, -s, shared) for rank, (s, b, shared) in enumerate(near[:5], 1)}
    found = similar_content_by_tags(spark.createDataFrame(rows, "content_id long, ancestor_category_id long"))
    assert {tuple(r) for r in found.collect()} == expected
    assert similar_content_by_tags(spark.createDataFrame([], "content_id long, ancestor_category_id long")).count() == 0
    # Pairs of one category dealt over many tasks.
    found = similar_content_by_tags(spark.createDataFrame(rows, "content_id long, ancestor_category_id long"), per_task=500)
    assert {tuple(r) for r in found.collect()} == expected


def test_pairs_of_a_common_category_are_dealt_over_tasks(spark):
    from starmart.operators.similarity import _dealt

    probes = spark.range(1000).selectExpr("id AS set_id", "7L AS category_id")
    index = spark.range(1000).selectExpr("id AS other", "7L AS category_id")
    left, right = _dealt(probes, index, 50_000)
    blocks = left.join(right, ["category_id", "block"]).groupBy("block").count().collect()
    assert sum(r["count"] for r in blocks) == 1_000_000 and max(r["count"] for r in blocks) < 100_000
