"""Each job equals its DuckDB statement over the same tables (as bags of rows)."""

import os

import pytest

from staywatch import jobs
from staywatch.operators import duckdb_statements
from staywatch.testing import diff

SQL = duckdb_statements()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    problem = diff(getattr(jobs, name)(spark, path), path, SQL[name])
    assert problem is None, problem
