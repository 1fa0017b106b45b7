"""Independent DuckDB statements for queries whose result does not depend on
storage order, used to check the Spark queries over the same tables.

The statements live beside this module in ``duckdb/`` as ``<query>.sql``
and read views named after the stored tables.
"""

from __future__ import annotations

from importlib import resources

CHECKED_QUERIES = ("profile_tables", "profile_numeric", "run_stats", "latest_n", "log_runs")


def oracle_text(name: str) -> str:
    return resources.files("starloom.plans").joinpath("duckdb", f"{name}.sql").read_text()


ORACLE_SQL = {name: oracle_text(name) for name in CHECKED_QUERIES}
