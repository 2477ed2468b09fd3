"""Streaming jobs over landing folders of Parquet files.

Each job reads a folder as a stream (``files_per_batch`` files per
micro-batch), keeps its aggregates as Spark state across batches, publishes
the updated rows, and can be stopped and restarted from its checkpoint.
Every job returns its published result once all available input is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.text import nonblank
from adlens.operators.funnel import funnel_aggregates
from adlens.operators.geo import latest_reply_areas
from adlens.operators.ids import with_user_id
from adlens.operators.tags import default_taggers, row_tags
from adlens.plans.profiles import stored_tag_weights, tag_weights_by_day
from adlens.plans.reports import region_counts_of
from adlens.schema import LOG_SCHEMA, MEASURES, REGION_KEYS
from adlens.sinks.deltas import DeltaStore
from adlens.sources.log import complete_records, is_complete, scan_raw_log, typed_log
from adlens.streaming.publish import compact_if_due, published, run_batches, run_to_completion

REPLY_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("geohash", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def log_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The typed ad log arriving as Parquet files in ``landing``."""
    return spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _funnel_schema() -> str:
    counts = ", ".join(f"{m} bigint" for m in MEASURES[:7])
    return f"provincename string, cityname string, {counts}, ad_spend double, ad_cost double"


def _finish(spark: SparkSession, output: str, keys, values, schema: str) -> DataFrame:
    compact_if_due(spark, output, keys, values, schema)
    return published(spark, output, keys, values, schema)


def region_funnel_stream(spark: SparkSession, landing: str, checkpoint: str, output: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the exclusive-rule funnel per province and city over a log stream."""
    agg = log_stream(spark, landing, files_per_batch).groupBy(*REGION_KEYS).agg(*funnel_aggregates("exclusive"))
    run_to_completion(agg, checkpoint, output)
    return _finish(spark, output, REGION_KEYS, MEASURES, _funnel_schema())


def region_counts_stream(spark: SparkSession, landing: str, checkpoint: str, output: str, files_per_batch: int = 1) -> DataFrame:
    """Keep running row counts per province and city over a log stream."""
    agg = region_counts_of(log_stream(spark, landing, files_per_batch))
    run_to_completion(agg, checkpoint, output)
    return _finish(spark, output, REGION_KEYS, ["ct"], "provincename string, cityname string, ct bigint")


def user_tag_weights_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: str,
    apps: DataFrame,
    words: DataFrame,
    cache_areas: DataFrame,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep per-user tag weights current over a log stream; the app
    dictionary, stop list and area cache are fixed lookups joined to it."""
    rows = with_user_id(log_stream(spark, landing, files_per_batch))
    tags = row_tags(rows, default_taggers(apps, words, cache_areas))
    agg = tags.groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("weight"))
    run_to_completion(agg, checkpoint, output)
    return _finish(spark, output, ["user_id", "tag"], ["weight"], "user_id string, tag string, weight bigint")


CELLS = "geohash string, areas string"


def refresh_geo_cache_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    base: DataFrame,
    updates: DeltaStore,
    files_per_batch: int = 1,
) -> DataFrame:
    """Refresh the business-area cache as geocoder replies arrive.

    ``base`` is the cache before any reply (``geohash, areas``); ``updates``
    keeps the cells that replies have changed since.  The state holds each
    cell's latest valid reply (greatest ``fetched_at``, then ``response_id``),
    so a late-arriving older reply never wins, and a cell that had non-blank
    areas before any reply is never overwritten.  A batch writes only the cells
    that it changes, whatever the size of the cache."""
    replies = spark.readStream.schema(REPLY_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    locked = base.filter(nonblank(F.col("areas"))).select("geohash")

    def changed() -> DataFrame:
        return updates.read("cells", CELLS).groupBy("geohash").agg(F.max_by("areas", "_write").alias("areas"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write = updates.begin(f"batch {batch_id}")
        if write is not None:  # otherwise the batch is a replay
            write.add("cells", batch.select("geohash", "areas").join(locked, "geohash", "left_anti"))
            write.commit()
            updates.compact_if_due("cells", changed())

    run_batches(latest_reply_areas(replies).writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    cells = changed()
    return base.select("geohash", "areas").join(cells.select("geohash"), "geohash", "left_anti").unionByName(cells)


DROPPED = "source_file string, value string"
DAY_WEIGHTS = "user_id string, day string, tag string, weight long"


def landing_profiles_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    store: DeltaStore,
    profiles: DataFrame,
    apps: DataFrame,
    words: DataFrame,
    cache_areas: DataFrame,
    files_per_batch: int = 1,
) -> DataFrame:
    """From landing lines (``source_file``, ``value``) to user profiles per day.

    Every batch adds its typed lines to the table ``log`` of ``store``, the lines
    it drops to ``dropped``, and its users' tags to ``weights``, all in one
    commit that a replay skips.  A row counts for the day it is dated, however
    late it lands, and adds to what ``profiles`` (``user_id, day, tags``) holds
    for that day.  Returns ``(user_id, day, tag, weight)`` over both."""
    lines = spark.readStream.schema(DROPPED).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def weights() -> DataFrame:
        return store.read("weights", DAY_WEIGHTS).groupBy("user_id", "day", "tag").agg(F.sum("weight").alias("weight"))

    def add(batch: DataFrame, batch_id: int) -> None:
        write = store.begin(f"batch {batch_id}")
        if write is None:
            return
        split = scan_raw_log(batch)
        write.add("dropped", split.filter(~is_complete()).select("source_file", "value"))
        log = write.add("log", typed_log(complete_records(split)))
        write.add("weights", tag_weights_by_day(log, apps, words, cache_areas))
        write.commit()
        store.compact_if_due("weights", weights())

    run_batches(lines.writeStream.foreachBatch(add), checkpoint)
    both = stored_tag_weights(profiles).unionByName(weights())
    return both.groupBy("user_id", "day", "tag").agg(F.sum("weight").alias("weight"))
