"""Landed files that overlap in time, long quoted fields and drop names with special characters."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from starmart.sources.schemas import USER_CONTENT_EVENTS
from starmart.sources.snapshots import SnapshotStore
from starmart.streaming import events

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def land(spark, folder, number, rows):
    """Writes made-up events (event_id, landing minute) as one file."""
    values = {"user_id": 1, "session_id": "s", "content_id": 2, "event_type": "open"}
    frame = spark.createDataFrame(rows, "event_id long, minute int")
    landed = (F.lit(START) + F.make_dt_interval(mins=F.col("minute"))).alias("ingested_ts")
    columns = [
        F.col(f.name) if f.name == "event_id" else landed if f.name == "ingested_ts"
        else F.lit(START if f.dataType.typeName() == "timestamp" else values.get(f.name, 0)).cast(f.dataType).alias(f.name)
        for f in USER_CONTENT_EVENTS.schema
    ]
    frame.select(*columns).coalesce(1).write.parquet(f"{folder}-parts-{number}")
    part = next(n for n in os.listdir(f"{folder}-parts-{number}") if n.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{folder}-parts-{number}/{part}", f"{folder}/{number}.parquet")
    os.utime(f"{folder}/{number}.parquet", (1_700_000_000 + number, 1_700_000_000 + number))


def test_files_that_overlap_in_time_lose_no_event(spark, tmp_path):
    folder, store = str(tmp_path / "landing"), None
    land(spark, folder, 1, [(1, 0), (2, 30)])
    land(spark, folder, 2, [(3, 10), (4, 20), (5, 40), (1, 41)])
    for more in ([], [(6, 5), (3, 50)]):  # the second run is a restart
        if more:
            land(spark, folder, 3, more)
        store = events.run_event_stream(spark, folder, str(tmp_path / "store"), str(tmp_path / "state"), [events.dedup_sink])
    kept = events.read_segments(store, "events", USER_CONTENT_EVENTS.schema)
    assert sorted(r.event_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6]


def test_new_events_are_stored_once(spark, tmp_path):
    folder, tables = str(tmp_path / "landing"), []
    land(spark, folder, 1, [(1, 0), (2, 30)])
    land(spark, folder, 2, [(3, 40), (1, 41)])

    def listed(batch):
        tables.append(sorted(os.listdir(tmp_path / "store" / "data")))
        return {}

    events.run_event_stream(spark, folder, str(tmp_path / "store"), str(tmp_path / "state"), [events.dedup_sink, listed])
    assert tables == [[events.NEW_EVENTS]] * 2


def test_the_landing_monitor_keeps_only_ids_and_times(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(spark, folder, 1, [(1, 0), (2, 30), (1, 31)])
    land(spark, folder, 2, [(3, 61), (1, 62)])
    store = events.run_landing_monitor(spark, folder, str(tmp_path / "store"), str(tmp_path / "state"))
    stored = spark.read.parquet(*events.segments(SnapshotStore(spark, f"{store.root}/first_copies"), "events"))
    assert stored.columns == ["event_id", "ingested_ts"]
    found = events.landing_monitor_result(store).orderBy("hour_start").collect()
    assert [(r.rows, r.repeated_ids) for r in found] == [(3, 1), (2, 1)]
