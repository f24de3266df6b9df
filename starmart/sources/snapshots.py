"""Atomic publication of stored tables over any Hadoop file system.

Parquet folders cannot be updated in place: overwriting a path that the plan
also reads deletes the input first, and several tables cannot share one
commit. A ``SnapshotStore`` therefore never changes written data. Each write
goes to a new folder, and a snapshot becomes visible only when a small
manifest naming all of its tables is created under ``_manifests/`` with a
sequence number one above the last. Readers take the highest manifest, so they
see either the previous complete snapshot or the new one, never a mix.

Tables may be partitioned: a partitioned table's manifest entry maps each
partition value to the folder holding it, so a run can rewrite a few
partitions and keep referring to the untouched ones.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MANIFESTS = "_manifests"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._made: list[str] = []  # folders that this object wrote, the only ones it may delete

    # -- file system helpers -------------------------------------------------
    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        stream = self._fs.create(self._Path(path), overwrite)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def is_complete(self, folder: str) -> bool:
        """A folder written by a Spark job that committed (it holds _SUCCESS)."""
        return self.exists(f"{folder}/_SUCCESS")

    # -- manifests -------------------------------------------------------------
    def latest_sequence(self) -> int:
        names = [n for n in self._list(f"{self.root}/{MANIFESTS}") if n.endswith(".json")]
        return int(names[-1][:-5]) if names else 0

    def manifest(self, sequence: int | None = None) -> dict:
        seq = self.latest_sequence() if sequence is None else sequence
        if seq == 0:
            return {"sequence": 0, "tables": {}, "meta": {}}
        return json.loads(self._read_text(f"{self.root}/{MANIFESTS}/{seq:020d}.json"))

    def publish(self, tables: dict, meta: dict | None = None, replace_all: bool = False) -> int:
        """Make a new snapshot visible; tables not named keep their entries.

        The manifest is created without overwrite, so two writers racing for
        one sequence number cannot both succeed.
        """
        current = self.manifest()
        entries = {} if replace_all else dict(current["tables"])
        entries.update(tables)
        seq = current["sequence"] + 1
        body = {"sequence": seq, "tables": entries, "meta": {**current.get("meta", {}), **(meta or {})}}
        tmp = f"{self.root}/{MANIFESTS}/.tmp-{uuid.uuid4().hex}"
        self._write_text(tmp, json.dumps(body, sort_keys=True))
        final = self._Path(f"{self.root}/{MANIFESTS}/{seq:020d}.json")
        if not self._fs.rename(self._Path(tmp), final):
            raise RuntimeError(f"another writer published snapshot {seq} first")
        return seq

    # -- tables ------------------------------------------------------------------
    def new_folder(self, name: str) -> str:
        return f"{self.root}/data/{name}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, name: str, folder: str | None = None, partition: str | None = None) -> str:
        """Write ``df`` to a folder of its own (not yet visible) and return it.

        ``partition`` names a folder below that one, such as ``date_id=20260301``, for the rows of one partition.
        """
        folder = folder or self.new_folder(name)
        path = f"{folder}/{partition}" if partition else folder
        df.write.mode("overwrite").parquet(path)
        if folder not in self._made:
            self._made.append(folder)
        return path

    def discard_working_tables(self) -> None:
        """Delete the tables with a name starting with "_" that this object wrote; nothing may read them any more."""
        for folder in [f for f in self._made if f.startswith(f"{self.root}/data/_")]:
            self._discard(folder)

    def discard_replaced(self) -> list[str]:
        """Delete the folders that this object wrote and the current snapshot no longer names.

        Returns the replaced folders that are left, because an earlier run wrote them; deleting those is up to
        whoever looks after the storage.
        """
        used = {folder for entry in self.manifest()["tables"].values() for folder in entry_folders(entry)}
        for folder in list(self._made):
            for unused in self._unused(folder, used):
                self._fs.delete(self._Path(unused), True)
                if unused == folder:
                    self._made.remove(folder)
        return [
            unused
            for name in self._list(f"{self.root}/data")
            for folder in self._list(f"{self.root}/data/{name}")
            for unused in self._unused(f"{self.root}/data/{name}/{folder}", used)
        ]

    def _unused(self, folder: str, used: set[str]) -> list[str]:
        """The folder, or those of its partitions that are not in use."""
        if folder in used:
            return []
        if not any(u.startswith(f"{folder}/") for u in used):
            return [folder]
        return [f"{folder}/{n}" for n in self._list(folder) if "=" in n and f"{folder}/{n}" not in used]

    def _discard(self, folder: str) -> None:
        self._made.remove(folder)
        self._fs.delete(self._Path(folder), True)

    def write_partitions(self, df: DataFrame, name: str, column: str, folder: str | None = None) -> dict:
        """Write ``df`` partitioned by ``column`` into a new folder.

        Returns {partition value as text: folder} for the partitions written.
        """
        folder = folder or self.new_folder(name)
        df.write.mode("overwrite").partitionBy(column).parquet(folder)
        self._made.append(folder)
        names = [n for n in self._list(folder) if n.startswith(f"{column}=")]
        # Folder names escape characters such as colons; the keys are the values themselves.
        return {unquote(n.split("=", 1)[1]): f"{folder}/{n}" for n in names}

    def has(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    def entry(self, name: str):
        return self.manifest()["tables"][name]

    def read(self, name: str, sequence: int | None = None) -> DataFrame:
        entry = self.manifest(sequence)["tables"][name]
        if isinstance(entry, str):
            return self.spark.read.parquet(entry)
        column = entry["partition_column"]
        parts = entry["partitions"]
        schema = entry["schema"]
        if not parts:
            return self.spark.createDataFrame([], StructType.fromJson(json.loads(schema)))
        frames = None
        # Partition folders of one write share a parent; read each write as one scan.
        by_parent: dict[str, list[str]] = {}
        for value, folder in parts.items():
            by_parent.setdefault(folder.rsplit("/", 1)[0], []).append(folder)
        full = StructType.fromJson(json.loads(schema))
        for parent, folders in sorted(by_parent.items()):
            scan = (
                self.spark.read.option("basePath", parent)
                .schema(full)
                .parquet(*sorted(folders))
            )
            frames = scan if frames is None else frames.unionByName(scan)
        return frames.select(*[f.name for f in full.fields])


def entry_folders(entry) -> list[str]:
    """All folders that a table's manifest entry names."""
    if isinstance(entry, str):
        return [entry]
    return list(entry["partitions"].values()) if "partitions" in entry else list(entry["segments"])


def replace_folders(entry, new: dict[str, str]):
    """The entry with some of its folders exchanged for others."""
    if isinstance(entry, str):
        return new.get(entry, entry)
    if "partitions" in entry:
        return {**entry, "partitions": {value: new.get(f, f) for value, f in entry["partitions"].items()}}
    return {**entry, "segments": [new.get(f, f) for f in entry["segments"]]}


def partitioned_entry(df_schema, column: str, partitions: dict) -> dict:
    return {
        "partition_column": column,
        "partitions": partitions,
        "schema": df_schema.json(),
    }
