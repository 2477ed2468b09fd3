"""Lookup jobs: the app dictionary and the shared app-name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sinks.stores import VersionedTable, publish_app_dictionary as publish
from adlens.plans.reference_sql import APP_DICTIONARY_SQL
from adlens.sources.lookups import app_dictionary as parse_dictionary
from adlens.sources.tables import read_table
from adlens.workspace import new_run_folder


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the tab-separated dictionary; the last listing wins."""
    return parse_dictionary(read_table(spark, data_dir, "app_dict_lines"))


def versioned_lookup(spark: SparkSession, data_dir: str, table: str, store_root: str | None) -> VersionedTable:
    """The lookup ``table`` as kept in the folder ``store_root``, or in a folder
    of this run's own.  Until a job publishes a version there, it holds the
    rows of the given table."""
    root = store_root or new_run_folder(spark, "stores")
    return VersionedTable(spark, f"{root}/{table}", seed=read_table(spark, data_dir, table))


def publish_app_dictionary(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert the parsed dictionary into the shared app-name lookup, written
    as a new table version; ids the dictionary lacks keep their names."""
    return publish(versioned_lookup(spark, data_dir, "app_lookup", store_root), app_dictionary(spark, data_dir))


# ---------------------------------------------------------------- reference SQL


def lookup_reference_sql() -> dict[str, str]:

    return {
        "app_dictionary": APP_DICTIONARY_SQL,
        "publish_app_dictionary": (
            f"WITH d AS ({APP_DICTIONARY_SQL}) SELECT appid, appname FROM d "
            "UNION ALL SELECT appid, appname FROM app_lookup WHERE appid NOT IN (SELECT appid FROM d)"
        ),
    }
