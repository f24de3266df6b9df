import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import models
from starmart.plans.inputs import Warehouse


def auc(labels, scores):
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores, dtype=float)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = scores[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_propensity_scores_rank_and_calibrate(spark, sf01):
    scores = models.completion_propensity_model(spark, sf01)
    fact = Warehouse(spark, sf01).fact.select("user_id", "session_id", "content_id", "completed_flag")
    rows = scores.join(fact, ["user_id", "session_id", "content_id"]).collect()
    assert len(rows) >= 5000
    labels = [r["completed_flag"] for r in rows]
    s = [r["score"] for r in rows]
    assert all(0 <= x <= 1 for x in s)
    assert auc(labels, s) >= 0.55
    assert abs(np.mean(s) - np.mean(labels)) <= 0.05


def test_churn_scores_separate_returning_users(spark, sf01):
    cut = models.CHURN_CUT
    scores = {r["user_id"]: r["churn_score"] for r in models.user_churn_risk(spark, sf01).collect()}
    fact = Warehouse(spark, sf01).fact
    back = {r["user_id"] for r in fact.where(F.col("first_event_ts") >= F.lit(cut)).select("user_id").distinct().collect()}
    assert len(scores) >= 2000
    users = sorted(scores)
    assert auc([0 if u in back else 1 for u in users], [scores[u] for u in users]) >= 0.65


def test_recommendations_beat_most_of_the_popularity_baseline(spark, sf01):
    cut = models.RECOMMEND_CUT
    recs = models.content_recommendations(spark, sf01).collect()
    fact = Warehouse(spark, sf01).fact.select("user_id", "content_id", "first_event_ts").collect()
    train = [r for r in fact if r["first_event_ts"] < cut.replace(tzinfo=None)]
    later = [r for r in fact if r["first_event_ts"] >= cut.replace(tzinfo=None)]
    seen, pop = {}, {}
    for r in train:
        seen.setdefault(r["user_id"], set()).add(r["content_id"])
        pop[r["content_id"]] = pop.get(r["content_id"], 0) + 1
    future = {}
    for r in later:
        future.setdefault(r["user_id"], set()).add(r["content_id"])
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    ranked = sorted(pop, key=lambda c: (-pop[c], c))
    users = [u for u in seen if u in future]
    assert len(users) >= 1000
    hits = base = 0
    for u in users:
        mine = by_user[u]
        assert [r["rank"] for r in sorted(mine, key=lambda r: r["rank"])] == list(range(1, len(mine) + 1))
        assert not {r["content_id"] for r in mine} & seen[u]
        hits += bool({r["content_id"] for r in mine} & future[u])
        baseline = [c for c in ranked if c not in seen[u]][:10]
        base += bool(set(baseline) & future[u])
    assert hits >= 0.9 * base


def test_forecast_beats_a_flat_mean_on_the_last_week(spark, sf01):
    w = Warehouse(spark, sf01)
    last = w.date_dim.agg(F.max("date")).first()[0]
    held = last - dt.timedelta(days=7)
    fc = models.engagement_forecast(spark, sf01, last_day=held).collect()
    from starmart.operators import models as m

    first = w.date_dim.agg(F.min("date")).first()[0]
    actual = {
        (r["content_type"], r["date"]): r["interactions"]
        for r in m.daily_type_counts(w.fact, w.content, first, last).collect()
    }
    hist = {}
    for (t, d), v in actual.items():
        if d <= held:
            hist.setdefault(t, []).append(v)
    err = flat = 0.0
    for r in fc:
        a = actual.get((r["content_type"], r["forecast_date"]), 0.0)
        err += abs(r["forecast_interactions"] - a)
        flat += abs(np.mean(hist[r["content_type"]]) - a)
    assert len(fc) == 7 * len(hist)
    assert err <= flat
