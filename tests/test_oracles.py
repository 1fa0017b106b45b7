"""Spark queries against independent DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from starloom.plans import catalogue
from starloom.plans.oracles import ORACLE_SQL

TABLES = ("product", "customer_account", "order_header", "order_line", "run_history", "run_log")
QUERIES = {
    "profile_tables": catalogue.profile_tables,
    "profile_numeric": catalogue.profile_numeric,
    "run_stats": catalogue.run_stats,
    "latest_n": catalogue.latest_n,
    "log_runs": catalogue.log_runs,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    assert _rows(got) == _rows(want)
