"""The warehouse of kept rows, and what happens to the others; hand-built rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.cleaning import RULES, judge
from starmart.plans import warehouse
from starmart.sources.schemas import RAW_TABLES, USER_CONTENT_EVENTS
from starmart.sources.snapshots import SnapshotStore
from starmart.sources.tables import read_table
from tests.oracle import assert_matches

AT = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_and_set_aside_rows_equal_the_input(spark, data_root, tmp_path, folder):
    base = f"{data_root}/{folder}"
    root = str(tmp_path / "store")
    assert_matches(warehouse.build_clean_warehouse(spark, base, root), base, warehouse.BUILD_CLEAN_WAREHOUSE_SQL)
    store = SnapshotStore(spark, root)
    assert store.read("quality_report").agg(F.sum("failures"), F.count("*")).first()[:] == (0, 64)
    for spec in RAW_TABLES:
        both = store.read(f"raw/{spec.name}").unionByName(store.read(f"set_aside/{spec.name}").drop("reason"))
        landed = read_table(spark, base, spec.name)
        assert both.count() == landed.count() and both.exceptAll(landed).isEmpty()


def test_a_row_set_aside_takes_others_along(spark):
    events = [(1, 1, "s", 5, 30, 2), (1, 1, "s", 5, 20, 2), (1, 1, "gone", 5, 10, 1), (2, 1, "", 5, 1, 1), (3, 9, "s", 5, 1, 1), (4, 1, "S", 5, 1, 1)]
    frame = spark.createDataFrame(events, "event_id long, user_id long, session_id string, content_id long, time_spent_seconds int, day int")
    frame = frame.withColumn("ingested_ts", F.lit(AT) + F.make_dt_interval("day"))
    rows = frame.select(*[(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in USER_CONTENT_EVENTS.schema])
    kept = {
        "users": spark.createDataFrame([(1,)], "user_id long"),
        "sessions": spark.createDataFrame([("s",)], "session_id string"),
        "content": spark.createDataFrame([(5,)], "content_id long"),
    }
    rule = next(r for r in RULES if r.table == "user_content_events")
    found = {(r.event_id, r.time_spent_seconds): r.reason for r in judge(rows, rule, kept).collect()}
    # The earliest copy of event 1 has lost its session, so the shorter one of the next two stays.
    assert found == {(1, 30): "repeated_key", (1, 20): "kept", (1, 10): "orphan", (2, 1): "missing_value", (3, 1): "orphan", (4, 1): "orphan"}


def test_nothing_is_published_if_a_check_fails(spark, data_root, tmp_path, monkeypatch):
    from starmart.operators.quality import QualityGateFailed

    base, root = f"{data_root}/sf0.001", str(tmp_path / "store")
    monkeypatch.setattr(warehouse, "judge_all", lambda raw, keep: [keep(s.name, raw(s.name).withColumn("reason", F.lit("kept"))) for s in RAW_TABLES])
    with pytest.raises(QualityGateFailed):
        warehouse.build_clean_warehouse(spark, base, root)
    assert SnapshotStore(spark, root).latest_sequence() == 0


def test_a_gated_run_fails_and_keeps_its_marts(spark, data_root, tmp_path):
    from starmart.operators.quality import QualityGateFailed

    root = str(tmp_path / "store")
    with pytest.raises(QualityGateFailed):
        warehouse.run_quality_gate(spark, f"{data_root}/sf0.001", root)
    store = SnapshotStore(spark, root)
    assert store.read("user_dim").count() > 0 and store.read("quality_report").count() == 64
