import pytest

from starmart.plans import integrity as ig
from starmart.plans import warehouse
from tests.oracle import assert_matches

CASES = [
    (ig.dedupe_events, ig.DEDUPE_EVENTS_SQL),
    (ig.sessionize_by_inactivity, ig.SESSIONIZE_BY_INACTIVITY_SQL),
    (ig.next_content_transitions, ig.NEXT_CONTENT_TRANSITIONS_SQL),
    (ig.coview_pairs, ig.COVIEW_PAIRS_SQL),
    (ig.raw_constraint_report, ig.RAW_CONSTRAINT_REPORT_SQL),
    (ig.orphan_reference_report, ig.ORPHAN_REFERENCE_REPORT_SQL),
    (ig.event_session_consistency, ig.EVENT_SESSION_CONSISTENCY_SQL),
    (warehouse.quality_gate, ig.QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integrity_matches_reference_sql(spark, data_root, job, sql, folder):
    base = f"{data_root}/{folder}"
    assert_matches(job(spark, base), base, sql)


def test_quality_report_has_all_declared_checks(spark, data_root):
    rows = warehouse.quality_gate(spark, f"{data_root}/sf0.01").collect()
    kinds = [r["check_name"] for r in rows]
    assert len(rows) == 64
    assert (kinds.count("not_null"), kinds.count("unique"), kinds.count("relationships")) == (35, 14, 15)


def test_coview_with_small_blocks_matches_reference_sql(spark, data_root):
    from starmart.operators.events import coview_pairs
    from starmart.plans.inputs import Warehouse

    base = f"{data_root}/sf0.01"
    assert_matches(coview_pairs(Warehouse(spark, base).fact, 100, chunk_size=2), base, ig.COVIEW_PAIRS_SQL)
