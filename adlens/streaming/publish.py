"""Running stateful aggregations to a published table.

Spark's state store keeps the running aggregates and the checkpoint folder
records which input has been consumed.  In update mode each micro-batch
emits the keys whose value changed, with their full current value; the
batch is written to its own folder, tagged with its batch id.  The
published result is the row of the greatest batch id per key.  A batch that
is replayed after a failure recomputes the same rows from the same state,
so a restart neither loses nor double-counts input.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _updates_path(output: str) -> str:
    return f"{output.rstrip('/')}/updates"


def batch_writer(output: str):
    """A ``foreachBatch`` function writing each batch's updated rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{_updates_path(output)}/{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)

    return write


# State is kept on the executors' disks, as one row per user and tag outgrows
# their memory, and a batch saves only what it changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with ``STATE_SETTINGS`` where the session has not set them
    itself.  A query takes its settings when it starts, and a checkpoint keeps
    the kind of state that it began with."""
    conf = SparkSession.active().conf
    ours = {key: value for key, value in STATE_SETTINGS.items() if key not in conf.getAll}
    for key, value in ours.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key in ours:
            conf.unset(key)


def run_batches(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input available now, in as many micro-batches as the
    source allows, then stop.  Rerunning with the same checkpoint resumes
    where the last run stopped."""
    query = _start(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_completion(aggregated: DataFrame, checkpoint: str, output: str) -> None:
    """Write the updated rows of every batch of input available now under ``output``."""
    run_batches(aggregated.writeStream.outputMode("update").foreachBatch(batch_writer(output)), checkpoint)


def _snapshots_path(output: str) -> str:
    return f"{output.rstrip('/')}/snapshots"


def _latest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    # One plain number per value is summed up by hashing; a struct of them would have all rows sorted.
    return rows.groupBy(*keys).agg(*[F.max_by(v, "_batch").alias(v) for v in values])


def published(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """The latest value of every key: the newest snapshot, if any, overlaid
    with the batches written after it."""
    try:
        updates = spark.read.option("recursiveFileLookup", "true").parquet(_updates_path(output))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    snapshot = _latest_snapshot(spark, output)
    if snapshot is not None:
        path, upto = snapshot
        base = spark.read.parquet(path).withColumn("_batch", F.lit(upto).cast("long"))
        rows = base.unionByName(updates.filter(F.col("_batch") > upto))
    else:
        rows = updates
    return _latest_per_key(rows, keys, values)


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[str, int] | None:
    try:
        marks = spark.read.schema("path string, upto long").parquet(f"{_snapshots_path(output)}/commits")
    except AnalysisException:
        return None
    row = marks.orderBy(F.desc("upto")).limit(1).first()
    return None if row is None else (row["path"], row["upto"])


def compact(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str], schema: str) -> None:
    """Write the current published result as a snapshot, so that later reads
    start from it and only scan the batches written since.  Batch folders
    are kept; nothing is deleted."""
    try:
        upto = spark.read.option("recursiveFileLookup", "true").parquet(_updates_path(output)).agg(F.max("_batch")).first()[0]
    except AnalysisException:
        return
    if upto is None:
        return
    path = f"{_snapshots_path(output)}/upto-{upto:012d}-{uuid.uuid4().hex[:12]}"
    published(spark, output, keys, values, schema).write.mode("errorifexists").parquet(path)
    mark = spark.range(1).select(F.lit(path).alias("path"), F.lit(upto).cast("long").alias("upto"))
    mark.write.mode("append").parquet(f"{_snapshots_path(output)}/commits")


COMPACT_AFTER_BATCHES = 100


def compact_if_due(
    spark: SparkSession,
    output: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: str,
    after: int = COMPACT_AFTER_BATCHES,
) -> None:
    """Snapshot the published result once more than ``after`` batches have
    been written since the last snapshot."""
    try:
        updates = spark.read.option("recursiveFileLookup", "true").parquet(_updates_path(output))
    except AnalysisException:
        return
    snapshot = _latest_snapshot(spark, output)
    upto = -1 if snapshot is None else snapshot[1]
    pending = updates.filter(F.col("_batch") > upto).select("_batch").distinct().count()
    if pending > after:
        compact(spark, output, keys, values, schema)
