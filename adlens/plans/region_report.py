"""The regional report of funnel and reach, kept up to date file by file.

The stored report holds only what can be added up: the nine measures and a
sketch of the users per province and city, one set per update.  Each update also
records which landing files it counted, in the same commit, so a file is counted
once however often it is handed in, and the log behind the report is never
read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.funnel import funnel_aggregates
from adlens.operators.ids import primary_user_id
from adlens.operators.joins import lookup_join
from adlens.schema import COUNT_MEASURES, MEASURES, MONEY_MEASURES, REGION_KEYS
from adlens.sinks.deltas import DeltaStore
from adlens.sources.log import ingest_log
from adlens.sources.tables import read_table
from adlens.workspace import new_run_folder

# The sketches' size: 2^14 registers estimate with a standard error of 0.8%.
SKETCH_BITS = 14

PARTS = (
    "provincename string, cityname string, " + ", ".join(f"{m} long" for m in COUNT_MEASURES)
    + ", " + ", ".join(f"{m} double" for m in MONEY_MEASURES) + ", users binary"
)
FILES = "source_file string"


class RegionReport:
    def __init__(self, spark: SparkSession, root: str):
        self.store = DeltaStore(spark, root)

    def _parts(self, log: DataFrame) -> DataFrame:
        users = F.hll_sketch_agg(primary_user_id(), SKETCH_BITS)
        return log.groupBy(*REGION_KEYS).agg(*funnel_aggregates("exclusive"), users.alias("users"))

    def _merged(self) -> DataFrame:
        sums = [F.sum(m).alias(m) for m in MEASURES]
        return self.store.read("parts", PARTS).groupBy(*REGION_KEYS).agg(*sums, F.hll_union_agg("users").alias("users"))

    def start_with(self, log: DataFrame) -> None:
        """Count the typed log that was there before any landing file; a second call changes nothing."""
        write = self.store.begin("log")
        if write is not None:
            write.add("parts", self._parts(log))
            write.commit()

    def add_files(self, lines: DataFrame) -> None:
        """Count the lines (``source_file``, ``value``) of files that were not counted before."""
        counted = self.store.read("files", FILES).select("source_file").distinct()
        write = self.store.begin()
        files = write.add("files", lookup_join(lines.select("source_file").distinct(), counted, "source_file", "left_anti"))
        if files.isEmpty():
            return
        write.add("parts", self._parts(ingest_log(lookup_join(lines, files, "source_file", "left_semi"))))
        write.commit()
        self.store.compact_if_due("parts", self._merged())

    def report(self) -> DataFrame:
        """The nine measures and the estimated number of users (``reach``) per province and city."""
        return self._merged().select(*REGION_KEYS, *MEASURES, F.hll_sketch_estimate("users").alias("reach"))


def region_report_update(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Add the landed files to the stored regional report.  A report that does
    not exist yet starts from the typed log."""
    report = RegionReport(spark, f"{store_root or new_run_folder(spark, 'stores')}/region_report")
    report.start_with(read_table(spark, data_dir, "adlog"))
    report.add_files(read_table(spark, data_dir, "adlog_raw").select("source_file", "value"))
    return report.report()
