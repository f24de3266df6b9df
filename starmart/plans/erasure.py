"""Erasing users from every stored table.

Stored folders never change, so the folders that hold an erased user are written anew without their rows, all tables
switch to the new folders in one snapshot, and the replaced copies are deleted.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.snapshots import SnapshotStore, entry_folders, replace_folders


class CopiesLeft(RuntimeError):
    """Users are gone from all tables, but replaced folders of earlier runs still hold them."""

    def __init__(self, folders: list[str]):
        self.folders = folders
        super().__init__(f"{len(folders)} replaced folders were written by earlier runs and must be deleted by hand: {', '.join(folders[:10])}")


def erase_users(store: SnapshotStore, requests: DataFrame, user_column: str = "user_id") -> DataFrame:
    """Remove all rows of the requested users from every table of the store that has a user column.

    ``requests`` has user_id; repeats and NULLs in it do nothing. Every other row stays as it is, repeats included,
    and folders without a requested user are not touched. Tables may be whole, partitioned or in segments, whose
    rows all count. Returns table_name, rows_before, rows_removed and rows_after.

    The replaced folders that this store object wrote are deleted. Copies that earlier runs left behind are not
    this job's to delete: it raises ``CopiesLeft``, naming them, after the new snapshot is visible.
    """
    spark = store.spark
    users = requests.select(F.col("user_id").alias("_erased")).where("_erased is not null").distinct()
    users = spark.read.parquet(store.write(users, "_erased_users"))
    entries = store.manifest()["tables"]
    counts, changed = [], {}
    for name, entry in sorted(entries.items()):
        folders = entry_folders(entry)
        if not folders or user_column not in spark.read.parquet(folders[0]).columns:
            continue
        before, removed = 0, defaultdict(int)
        for folder, rows, gone in _rows_by_folder(store, folders, users, user_column):
            before += rows
            if gone:
                removed[folder] = gone
        new, together = {}, store.new_folder(name) if isinstance(entry, dict) and "partitions" in entry else None
        for folder in removed:
            rows = spark.read.option("basePath", folder).parquet(folder)
            kept = rows.join(users, rows[user_column] == users["_erased"], "left_anti")
            new[folder] = store.write(kept, name, together, folder.rsplit("/", 1)[1] if together else None)
        if new:
            changed[name] = replace_folders(entry, new)
        gone = sum(removed.values())
        counts.append((name, before, gone, before - gone))
    if changed:
        store.publish(changed)
    store.discard_working_tables()
    left = store.discard_replaced()
    if changed and left:
        raise CopiesLeft(left)
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_removed long, rows_after long")


def _rows_by_folder(store: SnapshotStore, folders: list[str], users: DataFrame, user_column: str) -> list[tuple[str, int, int]]:
    """(folder, rows, rows of requested users); one scan for all folders of a table, and one small row for each."""
    names = {"/".join(f.rsplit("/", 2)[-2:]): f for f in folders}
    path = F.split(F.url_decode("_metadata.file_path"), "/")
    found: dict[str, tuple[int, int]] = {}
    for start in range(0, len(folders), 1000):
        rows = store.spark.read.parquet(*folders[start : start + 1000])
        rows = rows.select(F.col(user_column).alias("_user"), F.slice(path, -4, 3).alias("_folder"))
        per_user = rows.groupBy("_folder", "_user").count()
        joined = per_user.join(users, F.col("_user") == F.col("_erased"), "left")
        gone = F.coalesce(F.sum(F.when(F.col("_erased").isNotNull(), F.col("count"))), F.lit(0))
        for place, count, erased in joined.groupBy("_folder").agg(F.sum("count"), gone).collect():
            # Files lie in the folder itself, or one level below if a segment has partitions.
            folder = names.get("/".join(place[1:])) or names["/".join(place[:2])]
            before = found.get(folder, (0, 0))
            found[folder] = before[0] + count, before[1] + erased
    return [(folder, *counts) for folder, counts in found.items()]
