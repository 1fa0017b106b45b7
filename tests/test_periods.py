"""Monthly fences and the order backlog against plain Python."""

from __future__ import annotations

import datetime as dt
import glob
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from starloom.operators import rollups
from starloom.plans import refresh, reports, stored

import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fences_come_from_earlier_months_within_their_error(spark, folder):
    months = defaultdict(list)
    for r in brute.sales_lines(brute.load(folder, "order_header"), brute.load(folder, "order_line")):
        for c in ("UnitPrice", "LineTotal"):
            if r["OrderDate"] and r[c] is not None:
                months[c, f"{r['OrderDate']:%Y-%m}"].append(float(r[c]))
    got = {(r.column_name, r.year_month): r for r in stored.monthly_fences(spark, folder).collect()}
    first = {c: min(m for k, m in months if k == c) for c in ("UnitPrice", "LineTotal")}
    assert set(got) == {k for k in months if k[1] > first[k[0]]}
    for (c, month), r in got.items():
        past = sorted(v for (k, m), own in months.items() if k == c and m < month for v in own)
        n, own = len(past), months[c, month]
        assert (r.history_values, r.month_values) == (n, len(own))
        for q, share in ((r.q1, 0.25), (r.q3, 0.75)):
            at, allowed = (n - 1) * share, 1 + 0.01 * n
            assert q in past and bisect_left(past, q) - allowed <= at <= bisect_right(past, q) - 1 + allowed
        assert (r.lower, r.upper) == (r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1))
        assert r.outliers == sum(v < r.lower or v > r.upper for v in own)


def test_backlog_of_every_day(spark, folder):
    orders = []
    for r in brute.keep_first(brute.load(folder, "order_header"), ["SalesOrderID"]):
        placed, shipped, due = (brute.stamp(r[c]) for c in ("OrderDate", "ShipDate", "DueDate"))
        if placed:
            placed = placed.date()
            orders.append((placed, shipped and max(shipped.date(), placed), due and due.date(), brute.number(r["TotalDue"]) or Decimal(0)))
    days = {d for o in orders for d in o[:2] if d}
    got = {r.day: tuple(r)[1:] for r in reports.order_backlog(spark, folder).collect()}
    assert len(got) == (max(days) - min(days)).days + 1
    for day in sorted(days | {d + dt.timedelta(1) for d in days if d < max(days)}):
        open_ = [o for o in orders if o[0] <= day and (o[1] is None or o[1] > day)]
        assert got[day] == (sum(o[0] == day for o in orders), sum(o[1] == day for o in orders), len(open_),
                            sum(o[2] is not None and o[2] < day for o in open_), sum((o[3] for o in open_), Decimal(0)))


def plain_figures(headers, lines):
    found = defaultdict(lambda: [Decimal(0), 0, set(), set()])
    for r in brute.sales_lines(headers, lines):
        if r["OrderDate"]:
            for grain, form in (("daily", "%Y-%m-%d"), ("monthly", "%Y-%m"), ("yearly", "%Y")):
                own = found[grain, r["OrderDate"].strftime(form)]
                own[0] += r["LineTotal"] or 0
                own[1] += r["OrderQty"] or 0
                own[2].add(r["SalesOrderID"]), own[3].add(r["CustomerID"])
    return {k: (sales, qty, len(orders), len(customers)) for k, (sales, qty, orders, customers) in found.items()}


def test_corrections_bring_stored_figures_up_to_date(spark, folder):
    headers, lines = brute.load(folder, "order_header"), brute.load(folder, "order_line")
    before, after = plain_figures(headers, lines), plain_figures(headers[::-1], lines[::-1])
    none = (0, 0, 0, 0)
    want = {k: tuple(v for pair in zip(before.get(k, none), after.get(k, none)) for v in pair)
            for k in {*before, *after} if before.get(k) != after.get(k)}
    root = refresh.warehouse_root(spark, None, folder)
    runs = lambda: set(glob.glob(f"{root.removeprefix('file:')}/runs/*/rollups/day_and_customer"))
    known = runs()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in stored.backfill_sales(spark, folder).collect()} == want and want
    (path,) = runs() - known
    kept = rollups.figures(spark.read.parquet(path)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in kept} == after
