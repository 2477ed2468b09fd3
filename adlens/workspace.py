"""Where jobs put the tables they write.

Written tables and lineage checkpoints go under the shared folder the cluster
names in ``spark.checkpoint.dir``.  Each run takes a fresh, uniquely named
sub-folder, so reruns never collide and nothing is ever deleted.  Only a
local-mode session without that setting gets a new private temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``; a local session
    without that setting gets a private temporary folder, the same one for as
    long as it runs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder path under the shared root for one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_root(spark)}/adlens/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, label: str = "lineage") -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared
    root and return it read back.  The plan then starts from those files, so a
    lost executor never forces a recompute of earlier steps, and each step is
    computed exactly once (a plain reliable checkpoint computes an unpersisted
    result twice: once to count it and once to save it)."""
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Runtime SQL settings the jobs are designed around: adaptive execution
# re-plans joins by measured size, coalesces small shuffle partitions and
# splits a skewed partition (a key holding a large share of rows) across tasks.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure_for_scale(spark: SparkSession) -> None:
    """Apply ``SCALE_SETTINGS`` where the session has not set them itself."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
