"""Each job matches its reference SQL, run in DuckDB over the same tables:
the smallest scale and the small copy with nulls, repeats and repeated keys."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from tests.registry import JOBS, reference_sql

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {f: duck(os.path.join(data_root(), f)) for f in FOLDERS}


def test_every_job_has_reference_sql():
    assert set(JOBS) == set(SQL)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, connections, folder, name):
    data_dir = os.path.join(data_root(), folder)
    assert_same(JOBS[name](spark, data_dir), SQL[name], data_dir, connections[folder])
