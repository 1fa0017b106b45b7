"""Physical plans: no Python evaluation, pruned scans, no single-task windows over the fact."""

from __future__ import annotations

import re

import pytest

from starloom.plans import catalogue, quality, reports

PLANNED = {
    "sales_by_year": reports.sales_by_year,
    "top_products": reports.top_products,
    "fact_sales": reports.fact_sales,
    "olap_rollup": reports.olap_rollup,
    "validate_duplicates": reports.validate_duplicates,
    "kpi_summary": reports.kpi_summary,
    "dq_suite": quality.dq_suite,
    "cdc_classify": catalogue.cdc_classify,
    "apply_updates": catalogue.apply_updates,
    "scan_tsv": catalogue.scan_tsv,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_in_plan(spark, small, name):
    plan = _plan(PLANNED[name](spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan, (name, node)


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(reports.sales_by_year(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas
    for schema in schemas:
        assert "rowguid" not in schema and "CarrierTrackingNumber" not in schema
