"""Every job that has a SQL statement of its result gives the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from timeweave import jobs, statements
from timeweave.streaming import jobs as streaming_jobs

SCALES = ["odd", "sf0.001"]


def _job(name):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    connections = {}
    for scale in SCALES:
        con = duckdb.connect()
        for path in glob.glob(os.path.join(data_dir, scale, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        connections[scale] = con
    return connections


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(statements.ALL))
def test_job_matches_statement(spark, duck, data_dir, scale, name):
    result = _job(name)(spark, os.path.join(data_dir, scale))
    cols = result.columns
    got = collections.Counter(tuple(_norm(r[c]) for c in cols) for r in result.collect())
    rel = duck[scale].sql(statements.ALL[name])
    index = [rel.columns.index(c) for c in cols]
    expected = collections.Counter(tuple(_norm(r[i]) for i in index) for r in rel.fetchall())
    assert got == expected
