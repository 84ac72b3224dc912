"""The commit-log and store jobs compared with SQL stating the same rules, run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from editscope.plans import jobs
from editscope.plans.duckdb_sql import BY_JOB


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, data_root, folder, name):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in ("commit_log", "blobs", "catalog_entries"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.sql(BY_JOB[name]).fetchall()
    got = getattr(jobs, name)(spark, d).collect()
    assert _rows(got) == _rows(expected)
