"""Run folders and session settings."""

from adlens.workspace import SCALE_SETTINGS, configure_for_scale, new_run_folder, shared_root


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b
    assert a.startswith(root + "/") and b.startswith(root + "/")


def test_scale_settings_keep_the_sessions_own_values(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "32m")
    try:
        configure_for_scale(spark)
        assert spark.conf.get(key) == "32m"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        if previous is not None:
            spark.conf.set(key, previous)
    assert set(SCALE_SETTINGS) >= {"spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"}
