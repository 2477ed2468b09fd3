"""Small ad logs built by hand, and settings that show plans for large tables."""

from contextlib import contextmanager

from adlens.schema import LOG_FIELDS, LOG_SCHEMA

_DEFAULTS = {"s": "", "i": 0, "d": 0.0}


def log_rows(spark, rows):
    """A typed log from dicts of the fields that differ from '' / 0 / 0.0."""
    data = [tuple(r.get(name, _DEFAULTS[code]) for name, code in LOG_FIELDS) for r in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


@contextmanager
def skew_settings(spark):
    """Broadcasting off and skew thresholds low, so that small tables show how large ones are joined."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
