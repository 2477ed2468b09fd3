"""The command-line runner writes a job's result."""

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq

from tests.conftest import sf_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runner_writes_the_result():
    out = os.path.join(tempfile.mkdtemp(prefix="adlens-cli-", dir="/tmp"), "region_counts")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    done = subprocess.run(
        [sys.executable, "-m", "adlens", "region_counts", sf_dir("0.001"), "--out", out],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["provincename", "cityname", "ct"]
    assert sum(table.column("ct").to_pylist()) == pq.read_table(os.path.join(sf_dir("0.001"), "adlog.parquet")).num_rows
