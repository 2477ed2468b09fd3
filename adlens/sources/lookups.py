"""Lookup inputs: the app dictionary, the keyword stop list and the
business-area cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, split_drop_trailing


def app_dictionary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary text files as ``(line_no, value)``.

    ``line_no`` orders lines as they stand in the files: by file path, then by
    the start offset of the file split the line was read from, then by
    position within the split.  Which task reads which split is a detail of
    how Spark packs files into partitions, so the split offset comes before
    ``monotonically_increasing_id``, which only increases within a task."""
    return (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            "value",
        )
        .withColumn("pos", F.monotonically_increasing_id())
        .select(F.struct("file", "split", "pos").alias("line_no"), "value")
    )


def app_dictionary(lines: DataFrame) -> DataFrame:
    """Parse tab-separated dictionary lines into one ``(appid, appname)`` per id.

    Trailing empty fields are dropped before counting, and lines with fewer
    than six fields are skipped.  Field 4 is the id and field 1 the name, both
    unchanged.  When an id is listed more than once, the last line wins."""
    fields = split_drop_trailing(F.col("value"), "\t")
    parsed = (
        lines.select("line_no", fields.alias("f"))
        .filter(F.size("f") >= 6)
        .select(F.get("f", 4).alias("appid"), F.get("f", 1).alias("appname"), "line_no")
    )
    return parsed.groupBy("appid").agg(F.max_by("appname", "line_no").alias("appname"))


def stop_word_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stop list from text files with one word per line."""
    return stop_words(spark.read.text(path).withColumnRenamed("value", "word"))


def stop_words(words: DataFrame) -> DataFrame:
    """The stop list as distinct, untrimmed ``word`` values."""
    return words.select("word").distinct()


def geo_cache_areas(cache: DataFrame) -> DataFrame:
    """The business-area cache as ``(geohash, areas array<string>)``.

    A stored value is split on commas with trailing empty pieces dropped; a
    blank value means the cell has no areas."""
    areas = F.when(is_blank(F.col("areas")), F.array().cast("array<string>")).otherwise(
        split_drop_trailing(F.col("areas"), ",")
    )
    return cache.select("geohash", areas.alias("areas"))
