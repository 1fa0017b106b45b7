"""Customers who share cards and addresses, and forecasts of demand, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from starloom.operators import behaviour, demand
from starloom.plans import reports

import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_groups(headers):
    uses, found = defaultdict(set), {}
    for r in headers:
        for kind, column in (("card", "CreditCardID"), ("address", "BillToAddressID"), ("address", "ShipToAddressID")):
            uses[r["CustomerID"]].add((kind, r[column]) if r[column] is not None else None)
    users = defaultdict(set)
    for customer, used in uses.items():
        for use in used - {None}:
            users[use].add(customer)
    for start in sorted(uses):
        todo = [start] if start not in found else []
        while todo:
            customer = todo.pop()
            if customer not in found:
                found[customer] = start
                todo += [other for use in uses[customer] - {None} for other in users.pop(use, ())]
    sizes = Counter(found.values())
    return {(customer, group, sizes[group]) for customer, group in found.items()}


def test_linked_customers(spark, folder):
    headers = [r for r in brute.keep_first(brute.load(folder, "order_header"), ["SalesOrderID"]) if r["CustomerID"] is not None]
    got = reports.linked_customers(spark, folder).collect()
    assert {tuple(r) for r in got} == plain_groups(headers) and len(got) == len({r["CustomerID"] for r in headers})


def test_long_chains_and_popular_cards_link_customers(spark):
    rows = [(i, None, i, i + 1) for i in range(1, 90)] + [(i, 7, None, None) for i in range(200, 900)]
    rows += [(1000, 1, None, None), (1001, None, 1000, None), (None, 7, 1, 1), (1002, None, None, None), (1002, None, None, None)]
    columns = ["CustomerID", "CreditCardID", "BillToAddressID", "ShipToAddressID"]
    headers = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns))
    want = plain_groups([dict(zip(columns, r)) for r in rows if r[0] is not None])
    assert {tuple(r) for r in behaviour.linked_customers(headers).collect()} == want
    assert behaviour.linked_customers(headers.limit(0)).count() == 0


def test_demand_forecast(spark, folder):
    sold = brute.sales_lines(brute.load(folder, "order_header"), brute.load(folder, "order_line"))
    orders = defaultdict(set)
    for r in sold:
        if r["OrderDate"]:
            orders[r["ProductID"], r["OrderDate"].year * 12 + r["OrderDate"].month - 1].add(r["SalesOrderID"])
    last, first = max(m for _, m in orders), {}
    for product, month in orders:
        first[product] = min(first.get(product, month), month)
    got = {(r.ProductID, int(r.year_month[:4]) * 12 + int(r.year_month[5:]) - 1): r for r in reports.demand_forecast(spark, folder).collect()}
    assert set(got) == {(p, t) for p in first for t in range(last - 11, last + 2) if first[p] < t}
    error = usual = 0
    for (product, month), r in got.items():
        counts = [len(orders.get((product, month - i), ())) for i in range(1, max(demand.SPANS) + 1)]
        assert any(r.forecast == pytest.approx(sum(counts[:n]) / n) for n in demand.SPANS)
        assert r.actual == (None if month > last else len(orders.get((product, month), ())))
        if month <= last:
            error += (r.forecast - r.actual) ** 2
            usual += (sum(counts[:12]) / 12 - r.actual) ** 2
    assert error <= usual * (1 + 1e-12)


def test_forecasts_ignore_later_orders(spark, small):
    lines = reports._wh(spark, small).lines.select("SalesOrderID", "ProductID", "OrderDate")
    found = {(r.ProductID, r.year_month): r.forecast for r in demand.forecast(lines).collect()}
    month = sorted({m for _, m in found})[-4]
    earlier = demand.forecast(lines.where(f"date_format(OrderDate, 'yyyy-MM') < '{month}'")).where(f"year_month = '{month}'").collect()
    assert earlier and {(r.ProductID, month): r.forecast for r in earlier} == {k: v for k, v in found.items() if k[1] == month}
    assert demand.forecast(lines.limit(0)).count() == 0
