"""Log-structured tables: a write adds only what is new.

A store is a folder of writes and a commit log.  A write holds one or more
tables and becomes visible as a whole with its commit record, so readers never
see half of one.  Writes carry a key, such as the batch they come from; a key
that was committed before is not written again, so replayed work adds nothing.
Reading a table is one scan over all its writes, whose rows are numbered by
write.  Once many writes have gathered, their merged rows may replace them, which
keeps reads short; nothing is deleted.  A single writer per store is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adlens.sources.tables import read_if_exists

COMMIT = "number long, key string, folder string, tables array<string>, replaces string"

# Writes of one table after which its rows are worth merging.
COMPACT_AFTER = 100


class Write:
    """A write in progress; without ``commit`` it never shows."""

    def __init__(self, store: DeltaStore, number: int, key: str | None):
        self.store, self.number, self.key = store, number, key
        self.folder = f"{store.root}/writes/{number:012d}-{uuid.uuid4().hex[:12]}"
        self.tables: list[str] = []

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as part of ``table`` and return them read back."""
        path = f"{self.folder}/{table}"
        rows.withColumn("_write", F.lit(self.number).cast("long")).write.mode("errorifexists").parquet(path)
        self.tables.append(table)
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def commit(self, replaces: str | None = None) -> None:
        commits = self.store.commits()
        record = self.store.spark.createDataFrame([(self.number, self.key, self.folder, self.tables, replaces)], COMMIT).coalesce(1)
        record.write.mode("append").parquet(f"{self.store.root}/commits")
        commits.append(record.first())


class DeltaStore:
    """The tables written under ``root``, as of the first use of this object and with its own writes since."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._records: list[Row] | None = None

    def commits(self) -> list[Row]:
        """Commit records in order, one per write."""
        if self._records is None:
            found = read_if_exists(self.spark, f"{self.root}/commits", COMMIT).collect()
            self._records = sorted(found, key=lambda r: r["number"])
        return self._records

    def begin(self, key: str | None = None) -> Write | None:
        """A new write, or None if one with this ``key`` was committed before."""
        commits = self.commits()
        if key is not None and any(r["key"] == key for r in commits):
            return None
        return Write(self, commits[-1]["number"] + 1 if commits else 0, key)

    def live_folders(self, table: str) -> list[str]:
        """Folders of the writes that make up ``table``."""
        folders: list[str] = []
        for record in self.commits():
            if record["replaces"] == table:
                folders = []
            if table in record["tables"]:
                folders.append(f"{record['folder']}/{table}")
        return folders

    def read(self, table: str, schema: str) -> DataFrame:
        """All rows of ``table`` with the number of their write as ``_write``."""
        schema, folders = f"{schema}, _write long", self.live_folders(table)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def compact_if_due(self, table: str, merged: DataFrame, after: int = COMPACT_AFTER) -> None:
        """Let ``merged``, which says the same as all rows of ``table``, replace
        them if they come from more than ``after`` writes."""
        if len(self.live_folders(table)) > after:
            write = self.begin()
            write.add(table, merged)
            write.commit(replaces=table)
