"""Identity components that are kept from day to day.

The store holds the label each id got when it was first seen, and the newest
name of every label that has since been merged into another.  A day adds its new
ids and the labels it renames; ids seen before are never written again, nor is
an earlier day's log read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.graph import merge_components
from adlens.sinks.deltas import DeltaStore
from adlens.workspace import cut_lineage

IDS = "id string, label string"
NAMES = "label string, component string"
MERGES = "day string, old_component string, component string"


class ComponentStore:
    def __init__(self, spark: SparkSession, root: str):
        self.deltas = DeltaStore(spark, root)

    def _names(self) -> DataFrame:
        """The current component of every label that was renamed."""
        names = self.deltas.read("names", NAMES)
        return names.groupBy("label").agg(F.max_by("component", "_write").alias("component"))

    def _labels(self, ids: DataFrame) -> DataFrame:
        return ids.join(self._names(), "label", "left").select("id", F.coalesce("component", "label").alias("component"))

    def labels(self) -> DataFrame:
        """``(id, component)`` of every id seen so far."""
        return self._labels(self.deltas.read("ids", IDS))

    def merges(self) -> DataFrame:
        """Every component that a day's log merged into another, as ``(day, old_component, component)``."""
        return self.deltas.read("merges", MERGES).drop("_write")

    def add_day(self, day: str, edges: DataFrame) -> None:
        """Add the edges (``src``, ``dst``) of one whole day.  A day that was added before is skipped."""
        write = self.deltas.begin(day)
        if write is None:
            return
        met = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        known = cut_lineage(self._labels(self.deltas.read("ids", IDS).join(met, "id", "left_semi")), "components")
        solved = cut_lineage(merge_components(edges, known), "components")
        write.add("ids", solved.filter("not stored").select("id", F.col("component").alias("label")))
        renamed = solved.filter("stored and id <> component").select(F.col("id").alias("old_component"), "component")
        merges = write.add("merges", renamed.select(F.lit(day).alias("day"), "old_component", "component"))
        # Labels merged into one of these before follow it.
        followers = self._names().withColumnRenamed("component", "old_component").join(merges, "old_component")
        names = merges.select(F.col("old_component").alias("label"), "component").unionByName(followers.select("label", "component"))
        write.add("names", names)
        write.commit()
        self.deltas.compact_if_due("ids", self.deltas.read("ids", IDS).drop("_write"))
        self.deltas.compact_if_due("names", self._names())
