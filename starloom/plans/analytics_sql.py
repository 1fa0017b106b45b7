"""The warehouse's analytical SQL statements, run through ``spark.sql``.

The statements live beside this module as ``.sql`` files and read the star
schema through the placeholders ``{fact_sales}``, ``{dim_product}``,
``{dim_customer}``, ``{dim_date}`` and ``{loaded_header}``.  Parameters are bound
as named markers, never pasted into the text.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

STATEMENTS = ("rollup_daily", "rollup_monthly", "rollup_yearly", "drill_quarter", "drill_month",
              "drill_day", "slice_color", "slice_product", "dice", "top_products", "kpis")


def statement_text(name: str) -> str:
    """The SQL text of one named statement."""
    if name not in STATEMENTS:
        raise KeyError(f"unknown statement {name!r}")
    return resources.files("starloom.plans").joinpath("sql", f"{name}.sql").read_text()


def run_statement(spark: SparkSession, statement: str, tables: dict[str, DataFrame], **params) -> DataFrame:
    """Run one statement over the given tables with bound parameters."""
    text = statement_text(statement)
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return spark.sql("\n".join(lines), args=params or None, **tables)
