"""Versioned tables on plain Parquet: lookups, the geo cache and the per-day
profile store.

Plain Parquet has no transactions, so a table is a folder of immutable
versions plus a commit log.  A write puts the new content in a fresh version
folder and only then appends a one-row commit record; readers take the
greatest committed version, so they never see a half-written one.  Nothing
is deleted or overwritten.  A single writer per table is assumed.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.sources.tables import read_if_exists


def _next_version(current: str | None) -> str:
    """A version that sorts after ``current``: a counter, so that no clock decides which is newest."""
    number = int(current.partition("-")[0]) + 1 if current else 1
    return f"{number:012d}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table whose every write is a new, atomically published version.

    ``seed`` is the content the table starts from when nothing has been
    committed yet, so an existing table can be adopted without copying it."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def _commits(self) -> str:
        return f"{self.root}/commits"

    def current_version(self) -> str | None:
        return read_if_exists(self.spark, self._commits(), "version string").agg(F.max("version")).first()[0]

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def exists(self) -> bool:
        return self.current_version() is not None

    def current(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            if self.seed is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.seed
        return self.spark.read.parquet(self.version_path(version))

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version, publish it, and return it read back."""
        version = _next_version(self.current_version())
        df.write.mode("errorifexists").parquet(self.version_path(version))
        record = self.spark.range(1).select(F.lit(version).alias("version"))
        record.write.mode("append").parquet(self._commits())
        return self.spark.read.parquet(self.version_path(version))


def upsert_by_key(old: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """``new``'s rows, plus every ``old`` row whose key ``new`` lacks."""
    keys = [key] if isinstance(key, str) else key
    return new.unionByName(old.join(new.select(*keys).distinct(), keys, "left_anti"))


def publish_app_dictionary(lookup: VersionedTable, apps: DataFrame) -> DataFrame:
    """Upsert the dictionary into the shared app-name lookup: a listed app id
    takes the dictionary's name; every other id keeps its current name."""
    merged = upsert_by_key(lookup.current().select("appid", "appname"), apps.select("appid", "appname"), "appid")
    return lookup.commit(merged)


class DailyProfileStore:
    """User profiles per day: ``(user_id, day, tags)``, one row per user and day.

    A manifest (itself a versioned table) maps every day to the folder that
    holds it, so an upsert writes only the day it changes and reuses every
    other day's files.  A store without a manifest starts from ``seed_path``
    (existing Parquet files holding all days, adopted in place: only their
    ``day`` column is read) or from ``seed`` (a DataFrame, copied once)."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None, seed_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.seed_path = seed_path
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def _create(self) -> None:
        if self.seed_path is not None:
            days = self.spark.read.parquet(self.seed_path).select("day").distinct()
            self.manifest.commit(days.select("day", F.lit(self.seed_path).alias("path")))
            return
        if self.seed is None:
            self.manifest.commit(self.spark.createDataFrame([], "day string, path string"))
            return
        path = f"{self.root}/days/{uuid.uuid4().hex}"
        self.seed.select("user_id", "day", "tags").write.mode("errorifexists").parquet(path)
        days = self.spark.read.parquet(path).select("day").distinct()
        self.manifest.commit(days.select("day", F.lit(path).alias("path")))

    def _entries(self) -> list[tuple[str, list[str]]]:
        """(folder, days) pairs of the current manifest; one row per day."""
        if not self.manifest.exists():
            self._create()
        grouped = self.manifest.current().groupBy("path").agg(F.collect_list("day").alias("days"))
        return [(r["path"], list(r["days"])) for r in grouped.collect()]

    def _read(self, entries: list[tuple[str, list[str]]]) -> DataFrame:
        """The rows of each folder that belong to the days it still holds, in one scan over all folders."""
        if not entries:
            return self.spark.createDataFrame([], "user_id string, day string, tags string")
        # A row's folder is known by its name: that of the file itself, if the store adopted a single file.
        place = F.slice(F.reverse(F.split("_metadata.file_path", "/")), 1, 2)
        rows = self.spark.read.parquet(*[path for path, _ in entries]).select("user_id", "day", "tags", place.alias("_place"))
        held = [(quote(path.rstrip("/").rpartition("/")[2]), day) for path, days in entries for day in days]
        kept = F.broadcast(self.spark.createDataFrame(held, "_folder string, _day string"))  # one row per stored day
        live = (F.col("day") == F.col("_day")) & F.array_contains("_place", F.col("_folder"))
        days = sorted({day for _, day in held})
        return rows.filter(F.col("day").isin(days)).join(kept, live, "left_semi").select("user_id", "day", "tags")

    def current(self) -> DataFrame:
        return self._read(self._entries())

    def upsert(self, profiles: DataFrame, day: str) -> DataFrame:
        """Replace day ``day``'s profile of every user in ``profiles``
        (``user_id, tags``); that day's other users and all other days stay."""
        return self._upsert(profiles.select("user_id", F.lit(day).alias("day"), "tags"), [day])

    def upsert_days(self, profiles: DataFrame) -> DataFrame:
        """Replace the profile of every user and day in ``profiles`` (``user_id,
        day, tags``, read twice); every other profile stays."""
        return self._upsert(profiles, [r["day"] for r in profiles.select("day").distinct().collect()])

    def _upsert(self, profiles: DataFrame, changed: list[str]) -> DataFrame:
        """Only the changed days are written; other days keep their files."""
        entries = self._entries()
        old = self._read([(p, both) for p, ds in entries if (both := [d for d in ds if d in changed])])
        merged = upsert_by_key(old, profiles.select("user_id", "day", "tags"), ["user_id", "day"])
        path = f"{self.root}/days/{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(path)
        kept = [(p, [d for d in ds if d not in changed]) for p, ds in entries]
        new_entries = [(p, ds) for p, ds in kept if ds] + [(path, changed)]
        rows = [(d, p) for p, ds in new_entries for d in ds]
        self.manifest.commit(self.spark.createDataFrame(rows, "day string, path string"))
        return self._read(new_entries)


def profile_tag_text(weights: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., tags)``, by default per ``user_id``, with tags as ``tag,weight,tag,weight,...`` in tag order."""
    pairs = F.sort_array(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(F.transform(pairs, lambda p: F.concat_ws(",", p["tag"], p["weight"].cast("string"))), ",")
    return weights.groupBy(*(keys or ["user_id"])).agg(text.alias("tags"))

