"""Database export settings come from the session configuration."""

import pytest

from adlens.sinks.jdbc import jdbc_config


def test_settings_are_required_and_read(spark):
    keys = ["url", "table", "user", "password", "driver"]
    for k in keys:
        spark.conf.unset(f"spark.adlens.jdbc.{k}")
    with pytest.raises(ValueError):
        jdbc_config(spark)
    # Connection settings made up for the test; nothing connects to them.
    spark.conf.set("spark.adlens.jdbc.url", "jdbc:example://db/reports")
    spark.conf.set("spark.adlens.jdbc.table", "region_counts")
    spark.conf.set("spark.adlens.jdbc.user", "reporter")
    try:
        assert jdbc_config(spark) == ("jdbc:example://db/reports", "region_counts", {"user": "reporter"})
    finally:
        for k in keys:
            spark.conf.unset(f"spark.adlens.jdbc.{k}")
