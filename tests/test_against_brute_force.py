"""The Spark queries against plain-Python versions of the same rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.plans import reports

import brute

FOLDERS = ["small", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_clean_product(spark, folder):
    got = {r["ProductID"]: r.asDict() for r in reports.clean_product(spark, folder).collect()}
    want = {r["ProductID"]: r for r in brute.clean_product(brute.load(folder, "product"))}
    assert set(got) == set(want)
    for pid, w in want.items():
        g = got[pid]
        for c in ("Name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Weight",
                  "ProductLine", "SellStartDate", "SellEndDate", "ModifiedDate", "invalid_price"):
            assert g[c] == w[c], (pid, c, g[c], w[c])


def test_clean_customer(spark, folder):
    got = {r["CustomerID"]: r.asDict() for r in reports.clean_customer(spark, folder).collect()}
    want = {r["CustomerID"]: r for r in brute.clean_customer(brute.load(folder, "customer_account"))}
    assert got == want


def test_sales_lines_and_totals(spark, folder):
    got = reports.sales_lines(spark, folder).collect()
    want = brute.sales_lines(brute.load(folder, "order_header"), brute.load(folder, "order_line"))

    def key(r):
        return (r["SalesOrderID"], r["SalesOrderDetailID"])

    g = {key(r): r for r in got}
    w = {key(r): r for r in want}
    assert set(g) == set(w)
    for k, row in w.items():
        for c in ("ProductID", "OrderQty", "UnitPrice", "LineTotal", "CustomerID", "OrderDate", "TotalDue"):
            assert g[k][c] == row[c], (k, c)
    by_product = {r["ProductID"]: r for r in reports.sales_by_product(spark, folder).collect()}
    total = sum((r["LineTotal"] or Decimal(0)) for r in want)
    assert abs(sum(r["TotalSales"] for r in by_product.values()) - float(total)) < 1e-3


def test_validate_all(spark, folder):
    got = {r["table_name"]: r.asDict() for r in reports.validate_all(spark, folder).collect()}
    want = brute.validate_all(folder)
    for table, w in want.items():
        g = got[table]
        for c in ("raw_rows", "invalid", "duplicates", "valid", "outliers"):
            assert g[c] == w[c], (table, c, g[c], w[c])
        assert g["raw_rows"] == g["invalid"] + g["duplicates"] + g["valid"]


def test_iqr_bounds(spark, folder):
    got = {(r["table_name"], r["column_name"]): r for r in reports.iqr_bounds(spark, folder).collect()}
    for table in ("product", "order_line"):
        kept = brute.keep_first(brute.load(folder, table), brute.KEYS[table])
        for col, (q1, q3, iqr, lo, hi) in brute.fences(kept, table).items():
            g = got[(table, col)]
            assert g["q1"] == pytest.approx(q1) and g["q3"] == pytest.approx(q3)
            assert g["lower"] == pytest.approx(lo) and g["upper"] == pytest.approx(hi)


def test_top_products_order(spark, folder):
    rows = reports.top_products(spark, folder).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["TotalSales"], r["ProductID"]) for r in rows]
    assert keys == sorted(keys)
