"""Results do not depend on how the log is split into partitions."""

from adlens.operators.graph import identity_components
from adlens.plans.profiles import profile_lookups, tag_weights
from tests.conftest import sf_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_profiles_and_components_ignore_partitioning(spark):
    d = sf_dir("0.001")
    log = spark.read.parquet(f"{d}/adlog.parquet")
    shuffled = log.repartition(11).sortWithinPartitions("sessionid")
    apps, words, cache = profile_lookups(spark, d)
    assert _rows(tag_weights(log, apps, words, cache)) == _rows(tag_weights(shuffled, apps, words, cache))
    assert _rows(identity_components(log)) == _rows(identity_components(shuffled.coalesce(1)))
