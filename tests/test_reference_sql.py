"""Each job with a DuckDB reference statement gives the same rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from proofsheet import jobs
from proofsheet.plans import sql as reference_sql
from proofsheet.sources.tables import INPUT_TABLES
from tests.compare import assert_same_rows


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = _duck(path)
    try:
        expected = con.execute(reference_sql.statement(name)).fetchall()
    finally:
        con.close()
    actual = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    assert_same_rows(actual, expected, f"{name} on {folder}")
