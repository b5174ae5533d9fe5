"""Stored tables, of which one commit makes any number live at once.

A store is a folder. Every write goes to a new folder below it and changes
nothing for readers. A commit then adds one small numbered file, which names the
folders of all live tables; the newest such file counts. A job that stops on the
way, or fails at its last output, thus leaves all earlier outputs as they were.
Nothing is ever overwritten, so readers keep the files that they began with.

Stores lie under the folder that ``spark.checkpoint.dir`` names and are found by
their input folder, so other applications go on where one stopped.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterlens.session import work_path
from quarterlens.sources.files import create_text, files_below, full_path, names_in, read_text
from quarterlens.sources.tables import table_paths

PART = "part"

# A task that writes rows of up to so many parts keeps a file open for each. Only with
# more parts does it sort its rows, which takes memory or disk for all of them.
OPEN_FILES = 32
ROW_GROUP_BYTES = 16 << 20


def write_split(df: DataFrame, by: Iterable[str], path: str) -> None:
    """Write Parquet files in a folder per value of the columns ``by``, without sorting the rows first."""
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(OPEN_FILES))
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(*by).parquet(path)
    finally:
        conf.set(key, before)


class Store:
    """The tables below one folder. A table is whole, or in parts that are replaced one by one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _newest(self) -> tuple[int, dict[str, dict]]:
        commits = [name for name in names_in(self.spark, f"{self.root}/_commits") if name.endswith(".json")]
        return (int(commits[-1][:-5]), json.loads(read_text(self.spark, f"{self.root}/_commits/{commits[-1]}"))) if commits else (0, {})

    def live(self) -> dict[str, dict]:
        """What the newest commit says of each table."""
        return self._newest()[1]

    def new_folder(self, name: str) -> str:
        """A folder, relative to the store, that no one has used."""
        return f"{name}/{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame, key: str = "", partition_by: Iterable[str] = ()) -> dict[str, dict]:
        """Write a whole table; returns the change that a commit makes live. ``key`` says what it was made from."""
        folder = self.new_folder(name)
        if partition_by:
            write_split(df, partition_by, f"{self.root}/{folder}")
        else:
            df.write.parquet(f"{self.root}/{folder}")
        return {name: {"path": folder, "key": key, "schema": df.schema.json()}}

    def write_parts(
        self, name: str, df: DataFrame, by: str, parts: Iterable[str] | None = None, key: str = ""
    ) -> dict[str, dict]:
        """Write the rows that replace ``parts``, the values of column ``by``, or the whole table if none are named.

        A named part may end up without rows.
        """
        folder = self.new_folder(name)
        part = F.coalesce(F.col(by).cast("string"), F.lit("none"))
        write_split(df.withColumn(PART, part), [PART], f"{self.root}/{folder}")
        written = {p.split("=", 1)[1] for p in names_in(self.spark, f"{self.root}/{folder}") if p.startswith(f"{PART}=")}
        places = {p: f"{folder}/{PART}={p}" if p in written else None for p in map(str, written if parts is None else parts)}
        return {name: {"parts": places, "whole": parts is None, "key": key, "schema": df.schema.json()}}

    def commit(self, *changes: dict[str, dict]) -> None:
        """Make all changes live together. Parts that a change doesn't name stay, if they were made with the same key."""
        while True:
            number, tables = self._newest()
            for name, table in (item for change in changes for item in change.items()):
                old = tables.get(name, {})
                if "parts" in table and not table["whole"] and old.get("key") == table["key"]:
                    table = table | {"parts": old.get("parts", {}) | table["parts"]}
                tables[name] = table
            if create_text(self.spark, f"{self.root}/_commits/{number + 1:010}.json", json.dumps(tables)):
                return

    def open(self, change: dict[str, dict], parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of one table of a change, before or after its commit, or of some of its parts."""
        (table,) = change.values()
        schema = StructType.fromJson(json.loads(table["schema"]))
        chosen = table.get("parts", {None: table.get("path")})
        chosen = [path for part, path in chosen.items() if path and (parts is None or part in parts)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{path}" for path in chosen]).select(schema.names)

    def read(self, name: str, key: str | None = None, parts: Iterable[str] | None = None) -> DataFrame | None:
        """A live table; None if there is none, or none made from ``key``."""
        table = self.live().get(name)
        return None if table is None or key not in (None, table["key"]) else self.open({name: table}, parts)

    def publish(self, name: str, df: DataFrame, key: str = "", partition_by: Iterable[str] = ()) -> DataFrame:
        """Write a whole table, make it live and read it back."""
        change = self.write(name, df, key, partition_by)
        self.commit(change)
        return self.open(change)

    def get_or_build(self, name: str, key: str, build: Callable[[], DataFrame], partition_by: Iterable[str] = ()) -> DataFrame:
        """The live table made from ``key``; built and published first if there is none."""
        found = self.read(name, key)
        return self.publish(name, build(), key, partition_by) if found is None else found

    def superseded(self) -> list[str]:
        """Folders that no live table uses. Once no reader or running job needs them, they may be deleted."""
        used = {path for t in self.live().values() for path in (t.get("path"), *t.get("parts", {}).values()) if path}
        used = {f"{self.root}/{path.split(f'/{PART}=')[0]}" for path in used}
        names = {name for number in names_in(self.spark, f"{self.root}/_commits") if number.endswith(".json")
                 for name in json.loads(read_text(self.spark, f"{self.root}/_commits/{number}"))}
        folders = {f"{self.root}/{name}/{folder}" for name in names for folder in names_in(self.spark, f"{self.root}/{name}")}
        return sorted(folders - used)


def input_key(spark: SparkSession, folder: str) -> str:
    """Short stable key of an input folder, used to name its store."""
    return hashlib.sha256(full_path(spark, folder).encode()).hexdigest()[:16]


def store_of(spark: SparkSession, folder: str) -> Store:
    """The store of the tables derived from an input folder."""
    return Store(spark, work_path(spark, "stores", input_key(spark, folder)))


@functools.cache
def code_fingerprint() -> str:
    """Hash of the package's source, so stored tables are rebuilt when the code that made them changes."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for base, _dirs, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith((".py", ".sql")):
                with open(os.path.join(base, f), "rb") as fh:
                    h.update(f.encode())
                    h.update(fh.read())
    return h.hexdigest()[:16]


def input_signature(spark: SparkSession, folder: str, names: tuple[str, ...] = ("sub", "num", "tag", "pre")) -> str:
    """Changes when the files of the input tables change, or the code that derives tables does."""
    found = {name: [files_below(spark, path) for path in table_paths(spark, folder, name)] for name in names}
    return hashlib.sha256(json.dumps([code_fingerprint(), found]).encode()).hexdigest()
