import pytest

from starmart.plans import marts
from starmart.plans import staging_sql as ssql
from tests.oracle import assert_matches

CASES = [
    (marts.stage_users, ssql.STAGE_USERS_SQL),
    (marts.stage_content, ssql.STAGE_CONTENT_SQL),
    (marts.stage_sessions, ssql.STAGE_SESSIONS_SQL),
    (marts.stage_user_content_events, ssql.STAGE_USER_CONTENT_EVENTS_SQL),
    (marts.stage_categories, ssql.STAGE_CATEGORIES_SQL),
    (marts.stage_content_category, ssql.STAGE_CONTENT_CATEGORY_SQL),
    (marts.interaction_fact, marts.INTERACTION_FACT_SQL),
    (marts.daily_interactions, marts.DAILY_INTERACTIONS_SQL),
    (marts.date_dim, marts.DATE_DIM_SQL),
    (marts.user_dim, marts.USER_DIM_SQL),
    (marts.content_dim, marts.CONTENT_DIM_SQL),
    (marts.content_type_dim, marts.CONTENT_TYPE_DIM_SQL),
    (marts.platform_dim, marts.PLATFORM_DIM_SQL),
    (marts.geo_dim, marts.GEO_DIM_SQL),
    (marts.category_dim, marts.CATEGORY_DIM_SQL),
    (marts.content_category_bridge, marts.CONTENT_CATEGORY_BRIDGE_SQL),
    (marts.category_closure_bridge, marts.CATEGORY_CLOSURE_BRIDGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_matches(job(spark, base), base, sql)
