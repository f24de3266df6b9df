"""Structured Streaming over the landing table of interaction events.

Landed files are read as a stream in landing order. The first landed copy of
every event id is found by a streaming aggregation keyed on ``event_id``: its
state holds, per id, the best copy so far (earliest ``ingested_ts``, then the
smallest time spent, then every column, NULL last) and the first and last batch
that brought a copy. No id is ever forgotten, so the state grows with the number
of ids; use the RocksDB state store on a cluster.

Each micro-batch then goes to ``foreachBatch`` sinks. An id is new in a batch
when no earlier batch brought it, which its state tells, so each sink sees every
event id exactly once and no batch reads the ids of earlier ones. Sinks write new folders and the batch is published as one
snapshot whose manifest records the batch id, so a batch replayed after a
failure is either skipped (already published) or written again in full:
the results are the same however often the stream is stopped and restarted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import facts
from starmart.operators.staging import stage_user_content_events
from starmart.session import configure
from starmart.sources.schemas import USER_CONTENT_EVENTS
from starmart.sources.snapshots import SnapshotStore, partitioned_entry

EVENT_COLUMNS = USER_CONTENT_EVENTS.column_names
STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch stores its changes, not the whole state, and a write does not look its key up to count rows.
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder's Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(USER_CONTENT_EVENTS.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def first_copies(stream: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Per event id: the kept copy so far, its latest landing time, and the times of the first and last batch with a copy.

    The copy is its own sort key, so that each row is shuffled and stored once. It holds `columns` only.
    """
    order = ["ingested_ts", "time_spent_seconds"]
    copy = []
    for c in [*(c for c in order if c in columns), *(c for c in columns if c not in ("event_id", *order))]:
        copy += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    # In a stream the current time is that of the micro-batch, the same for all its rows and when it is replayed.
    return stream.withColumn("batch", F.current_timestamp()).groupBy("event_id").agg(
        F.min(F.struct(*copy)).alias("kept"),
        F.max("ingested_ts").alias("last_landed"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    )


@dataclass
class Batch:
    """What a sink gets for one micro-batch."""

    spark: SparkSession
    store: SnapshotStore
    batch_id: int
    clock_before: dt.datetime | None
    clock: dt.datetime | None
    new_events: DataFrame  # the kept copy of every id first landed in this batch
    new_events_folder: str  # where they are stored


Sink = Callable[[Batch], dict]
NEW_EVENTS = "new_events"  # every batch's first copies


def _clock(text):
    return dt.datetime.fromisoformat(text) if text else None


def run_event_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_dir: str,
    sinks: list[Sink],
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    columns: Sequence[str] = EVENT_COLUMNS,
):
    """Run the first-copy stream into ``sinks``; returns the store.

    Only ``columns`` are read, kept and stored; ``event_id`` and ``ingested_ts`` must be among them.

    With ``available_now`` the stream processes what has landed and stops,
    which is how a scheduled run or a restart catches up.
    """
    configure(spark)
    if spark.conf.get(f"{STATE_STORE}.providerClass", None) in (None, ""):
        for key, value in STATE_SETTINGS.items():
            spark.conf.set(key, value)
    store = SnapshotStore(spark, store_root)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        meta = store.manifest().get("meta", {})
        if meta.get("batch_id", -1) >= batch_id:
            return
        before = _clock(meta.get("clock"))
        # The new events are written once and read back, so the sinks do not
        # recompute the stateful step and the plan's lineage stays short.
        landed = Observation()
        rows = batch_df.observe(landed, F.max("last_landed").alias("clock"))
        fresh = rows.where(F.col("first_batch") == F.col("last_batch")).select("event_id", "kept.*").select(*columns)
        folder = store.write(fresh, NEW_EVENTS)
        clock = max((c for c in (before, landed.get["clock"]) if c is not None), default=None)
        batch = Batch(spark, store, batch_id, before, clock, spark.read.parquet(folder), folder)
        tables = {NEW_EVENTS: {"segments": segments(store, NEW_EVENTS) + [folder]}}
        for sink in sinks:
            tables.update(sink(batch))
        store.publish(tables, meta={"batch_id": batch_id, "clock": clock.isoformat() if clock else None})
        store.discard_working_tables()

    query = (
        first_copies(landing_stream(spark, landing_dir, files_per_trigger), columns)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
    )
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return store


# -- sinks -------------------------------------------------------------------------------------


def segments(store: SnapshotStore, name: str) -> list[str]:
    return store.entry(name)["segments"] if store.has(name) else []


def read_segments(store: SnapshotStore, name: str, schema) -> DataFrame:
    folders = segments(store, name)
    if not folders:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*folders)


def span_of(stored: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Stored rows within the range of the new rows' dates or times, so a scan skips the files of all others."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    return stored.where(F.col(column).between(F.lit(low), F.lit(high))) if low is not None else stored.limit(0)


def compact_segments(store: SnapshotStore, name: str, schema) -> DataFrame:
    """Fold an append-only table's per-batch folders into one folder.

    Run it between streaming runs (it publishes a snapshot like a batch does,
    keeping the manifest's batch id).
    """
    folder = store.write(read_segments(store, name, schema), name)
    store.publish({name: {"segments": [folder]}})
    return read_segments(store, name, schema)


def dedup_sink(batch: Batch) -> dict:
    """Append each id's first landed copy to the deduplicated events table."""
    return {"events": {"segments": segments(batch.store, "events") + [batch.new_events_folder]}}


FACT = "user_content_interaction_fact"


def fact_sink(batch: Batch) -> dict:
    """Upsert the interactions touched by the batch's new events.

    Only the day partitions holding a touched key's old or new row are read
    and rewritten; the list of those days comes to the driver, the rows do not.
    """
    store = batch.store
    delta = batch.spark.read.parquet(
        store.write(facts.interaction_fact(stage_user_content_events(batch.new_events)), "_fact_delta")
    )
    if not store.has(FACT):
        written = store.write_partitions(delta, FACT, "date_id")
        return {FACT: partitioned_entry(delta.schema, "date_id", written)}
    entry = store.entry(FACT)
    stored = store.read(FACT)
    keys = facts.touched_grain(delta)
    old = stored.join(keys, facts.grain_match(stored, keys), "left_semi")
    merged = facts.merge_fact_rows(old, delta)
    days = [r["date_id"] for r in old.select("date_id").unionByName(merged.select("date_id")).distinct().collect()]
    if not days:
        return {}
    untouched = facts.drop_keys(stored.where(F.col("date_id").isin(days)), keys)
    rewritten = untouched.unionByName(merged.select(*stored.columns))
    written = store.write_partitions(rewritten, FACT, "date_id")
    parts = {k: v for k, v in entry["partitions"].items() if int(k) not in days}
    parts.update(written)
    return {FACT: partitioned_entry(stored.schema, "date_id", parts)}


DAU_PAIRS = "active_pairs"
DAU_EVENTS = "events_per_day"


def daily_active_users_sink(batch: Batch) -> dict:
    """Keep exact (day, user) pairs and event counts; late days are updated too."""
    store, spark = batch.store, batch.spark
    staged = batch.new_events.select(F.to_date("event_ts").alias("event_date"), "user_id", "event_id")
    pairs = staged.select("event_date", "user_id").distinct()
    schema = "event_date date, user_id bigint"
    seen = span_of(read_segments(store, DAU_PAIRS, schema), pairs, "event_date")
    fresh_pairs = pairs.join(seen, ["event_date", "user_id"], "left_anti")
    counts = staged.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))
    p = store.write(fresh_pairs, DAU_PAIRS)
    c = store.write(counts, DAU_EVENTS)
    return {
        DAU_PAIRS: {"segments": segments(store, DAU_PAIRS) + [p]},
        DAU_EVENTS: {"segments": segments(store, DAU_EVENTS) + [c]},
    }


def daily_active_users_result(store: SnapshotStore) -> DataFrame:
    pairs = read_segments(store, DAU_PAIRS, "event_date date, user_id bigint")
    events = read_segments(store, DAU_EVENTS, "event_date date, events bigint")
    users = pairs.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_users"))
    totals = events.groupBy("event_date").agg(F.sum("events").cast("bigint").alias("events"))
    return users.join(totals, "event_date", "full").select(
        "event_date",
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
    )


WINDOW_SECONDS = 300
CLOSE_AFTER_SECONDS = 600
WIN_PARTS = "live_window_parts"
WIN_USERS = "live_window_users"
WIN_CLOSED = "live_windows_closed"
WIN_SCHEMA = (
    "content_id bigint, window_start timestamp, window_end timestamp, events bigint, "
    "users bigint, time_spent_seconds bigint"
)


def live_windows(events: DataFrame) -> DataFrame:
    """Live-game events with their 5-minute window, too-late ones dropped."""
    start_us = F.floor(F.unix_micros("event_ts") / F.lit(WINDOW_SECONDS * 1_000_000)) * F.lit(WINDOW_SECONDS * 1_000_000)
    return (
        events.where(F.col("live_game_flag") == 1)
        .withColumn("window_start", F.timestamp_micros(start_us.cast("bigint")))
        .withColumn("window_end", F.timestamp_micros((start_us + F.lit(WINDOW_SECONDS * 1_000_000)).cast("bigint")))
        .where(F.unix_micros("ingested_ts") <= F.unix_micros("window_end") + F.lit(CLOSE_AFTER_SECONDS * 1_000_000))
    )


def live_window_sink(batch: Batch) -> dict:
    """Partial window counts per batch, and each window emitted once it closes.

    A window closes ten minutes after its end: no row for it is accepted
    later, so the windows whose close falls within this batch's landing
    interval are final and are written to the closed-windows table.
    """
    store = batch.store
    rows = live_windows(batch.new_events)
    parts = rows.groupBy("content_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"), F.sum("time_spent_seconds").cast("bigint").alias("time_spent_seconds")
    )
    users = rows.select("content_id", "window_start", "user_id").distinct()
    seen = span_of(read_segments(store, WIN_USERS, "content_id bigint, window_start timestamp, user_id bigint"), users, "window_start")
    fresh = users.join(seen, ["content_id", "window_start", "user_id"], "left_anti")
    out = {
        WIN_PARTS: {"segments": segments(store, WIN_PARTS) + [store.write(parts, WIN_PARTS)]},
        WIN_USERS: {"segments": segments(store, WIN_USERS) + [store.write(fresh, WIN_USERS)]},
    }
    if batch.clock is not None:
        # Compared by their start, which both tables hold, so that scans skip windows closed before.
        open_for = dt.timedelta(seconds=WINDOW_SECONDS + CLOSE_AFTER_SECONDS)
        closing = F.col("window_start") <= F.lit(batch.clock - open_for)
        if batch.clock_before is not None:
            closing = closing & (F.col("window_start") > F.lit(batch.clock_before - open_for))
        totals = _window_totals(store, out)
        closed = store.write(totals.where(closing), WIN_CLOSED)
        out[WIN_CLOSED] = {"segments": segments(store, WIN_CLOSED) + [closed]}
    return out


def _window_totals(store: SnapshotStore, entries: dict | None = None) -> DataFrame:
    def seg(name):
        return (entries or {}).get(name, {}).get("segments") or segments(store, name)

    spark = store.spark
    part_schema = "content_id bigint, window_start timestamp, window_end timestamp, events bigint, time_spent_seconds bigint"
    parts_folders, user_folders = seg(WIN_PARTS), seg(WIN_USERS)
    parts = spark.read.schema(part_schema).parquet(*parts_folders) if parts_folders else spark.createDataFrame([], part_schema)
    users = (
        spark.read.schema("content_id bigint, window_start timestamp, user_id bigint").parquet(*user_folders)
        if user_folders
        else spark.createDataFrame([], "content_id bigint, window_start timestamp, user_id bigint")
    )
    per_window = parts.groupBy("content_id", "window_start", "window_end").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("time_spent_seconds").cast("bigint").alias("time_spent_seconds"),
    )
    distinct_users = users.groupBy("content_id", "window_start").agg(F.count(F.lit(1)).alias("users"))
    return per_window.join(distinct_users, ["content_id", "window_start"], "left").select(
        "content_id",
        "window_start",
        "window_end",
        "events",
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        "time_spent_seconds",
    )


def live_window_result(store: SnapshotStore) -> DataFrame:
    """Every window with a counted row: the closed ones and those still open."""
    return _window_totals(store)


# -- the landing monitor (every row, repeats included) ---------------------------------------------

MONITOR_PARTS = "landing_hours"


def landing_hour_stats(rows: DataFrame) -> DataFrame:
    lag = F.unix_micros("ingested_ts") - F.unix_micros("event_ts")
    return rows.groupBy(F.date_trunc("hour", "ingested_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > F.lit(3600 * 1_000_000)).alias("late_rows"),
        F.count_if(lag > F.lit(86400 * 1_000_000)).alias("very_late_rows"),
        F.max(F.floor(lag / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
    )


def run_landing_monitor(
    spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str, files_per_trigger: int | None = 1
) -> SnapshotStore:
    """Per landing hour: rows, late rows, very late rows, worst lag, repeated ids.

    Hour statistics come from a stateless stream of every landed row; the
    first landing time of each id comes from the first-copy stream, and
    repeated ids are the rows of an hour beyond the ids that first landed in it.
    """
    configure(spark)
    store = SnapshotStore(spark, store_root)

    def process(batch_df: DataFrame, batch_id: int) -> None:
        meta = store.manifest().get("meta", {})
        if meta.get("hours_batch", -1) >= batch_id:
            return
        folder = store.write(landing_hour_stats(batch_df), MONITOR_PARTS)
        store.publish(
            {MONITOR_PARTS: {"segments": segments(store, MONITOR_PARTS) + [folder]}},
            meta={"hours_batch": batch_id},
        )

    (
        landing_stream(spark, landing_dir, files_per_trigger)
        .writeStream.option("checkpointLocation", f"{checkpoint_dir}/hours")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    run_event_stream(
        spark, landing_dir, store_root + "/first_copies", f"{checkpoint_dir}/first", [dedup_sink], files_per_trigger,
        columns=("event_id", "ingested_ts"),
    )
    return store


def landing_monitor_result(store: SnapshotStore) -> DataFrame:
    spark = store.spark
    parts = read_segments(
        store, MONITOR_PARTS, "hour_start timestamp, rows bigint, late_rows bigint, very_late_rows bigint, max_lag_seconds bigint"
    )
    hours = parts.groupBy("hour_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("very_late_rows").cast("bigint").alias("very_late_rows"),
        F.max("max_lag_seconds").cast("bigint").alias("max_lag_seconds"),
    )
    firsts = SnapshotStore(spark, store.root + "/first_copies")
    kept = read_segments(firsts, "events", "event_id bigint, ingested_ts timestamp")
    first_per_hour = kept.groupBy(F.date_trunc("hour", "ingested_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("first_ids")
    )
    return hours.join(first_per_hour, "hour_start", "left").select(
        "hour_start",
        "rows",
        "late_rows",
        "very_late_rows",
        "max_lag_seconds",
        (F.col("rows") - F.coalesce("first_ids", F.lit(0))).cast("bigint").alias("repeated_ids"),
    )

