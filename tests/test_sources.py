"""Sources and sinks: CSV round trips, raw table creation and atomic publication."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starmart.sources.snapshots import SnapshotStore
from starmart.sources.tables import ensure_tables, materialize_view

UTC = dt.timezone.utc


def test_ensure_tables_is_idempotent(spark, tmp_path):
    first = ensure_tables(spark, str(tmp_path / "raw"), database="raw_test")
    again = ensure_tables(spark, str(tmp_path / "raw"), database="raw_test")
    assert first == again and len(first) == 6
    assert spark.table("raw_test.users").columns == ["user_id", "signup_ts", "country", "marketing_channel", "fav_sport"]
    assert materialize_view(spark.table("raw_test.users"), "users_view").count() == 0


def test_readers_keep_the_old_snapshot_until_a_new_one_is_published(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    store.publish({"t": store.write(spark.range(3), "t")})
    pending = store.write(spark.range(10), "t")
    assert store.read("t").count() == 3
    store.publish({"t": pending})
    assert store.read("t").count() == 10
    assert store.read("t", sequence=1).count() == 3


def _write_drop(spark, data_root, drop_id, folder):
    lines = spark.read.parquet(f"{data_root}/sf0.01/csv_lines.parquet").where(f"drop_id = '{drop_id}'")
    for r in lines.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("rows")
    ).collect():
        with open(folder / r["file_name"], "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(x["line"] for x in r["rows"]) + "\n")
