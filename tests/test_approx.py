import math
from collections import Counter, defaultdict

from starmart.plans import analyses as an
from starmart.plans.staging_sql import with_staged
from tests.oracle import sql_rows

DAILY_USERS = with_staged("SELECT event_date, count(DISTINCT user_id) FROM stg_events GROUP BY 1")
TYPED_TIMES = with_staged(
    """
SELECT t.content_type, f.time_spent_seconds
FROM fact f JOIN (SELECT DISTINCT content_id, content_type FROM stg_content WHERE content_type IS NOT NULL) t
  ON f.content_id = t.content_id
"""
)
ITEM_DAYS = with_staged("SELECT event_date, content_id, count(*) FROM stg_events GROUP BY 1, 2")
STRATA = with_staged(
    """
SELECT t.content_type, f.user_id, f.session_id, f.content_id
FROM fact f LEFT JOIN (SELECT DISTINCT content_id, content_type FROM stg_content WHERE content_type IS NOT NULL) t
  ON f.content_id = t.content_id
"""
)


def test_daily_unique_users_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.1"
    exact = dict(sql_rows(base, DAILY_USERS)[1])
    got = {r["event_date"]: r["approx_users"] for r in an.approx_daily_unique_users(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, data_root):
    base = f"{data_root}/sf0.1"
    values = defaultdict(list)
    for t, v in sql_rows(base, TYPED_TIMES)[1]:
        values[t].append(v)
    rows = {r["content_type"]: r for r in an.approx_time_spent_quantiles(spark, base).collect()}
    assert set(rows) == set(values)
    for t, vs in values.items():
        vs = [v for v in vs if v is not None]
        n = len(vs)
        assert rows[t]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = rows[t][name]
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n


def test_heavy_hitters_complete_and_accurate(spark, data_root):
    base = f"{data_root}/sf0.01"
    counts = sql_rows(base, ITEM_DAYS)[1]
    day_total = Counter()
    for d, _, n in counts:
        day_total[d] += n
    got = {(r["event_date"], r["content_id"]): r for r in an.approx_heavy_hitter_content(spark, base).collect()}
    for d, c, n in counts:
        if n >= 0.02 * day_total[d]:
            assert (d, c) in got
            assert abs(got[(d, c)]["approx_events"] - n) <= 0.0025 * day_total[d]
            assert got[(d, c)]["day_events"] == day_total[d]
    for (d, c), r in got.items():
        assert r["approx_events"] >= 0.015 * day_total[d]


def test_stratified_sample_size_and_reproducibility(spark, data_root):
    base = f"{data_root}/sf0.1"
    strata = Counter(r[0] for r in sql_rows(base, STRATA)[1])
    first = an.sample_interactions_stratified(spark, base, 0.01, 7).collect()
    again = an.sample_interactions_stratified(spark, base, 0.01, 7).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    keys = [(r["content_type"], r["user_id"], r["session_id"], r["content_id"]) for r in first]
    assert len(keys) == len(set(keys))
    k = Counter(r["content_type"] for r in first)
    for t, n in strata.items():
        f = 0.01
        assert abs(k[t] - f * n) <= 3 * math.sqrt(f * n * (1 - f)) + 1
        assert k[t] >= 1
