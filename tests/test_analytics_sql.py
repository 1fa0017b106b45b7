"""The analytical SQL statements against plain Python over the same extracts."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starloom.operators.star import DEFAULT_CALENDAR
from starloom.plans import reports

import brute

CENT = Decimal("0.01")


@pytest.fixture(params=["small", "odd"], scope="module")
def star(request):
    """The folder, its facts with the attributes of their product and customer, and the dimensions."""
    folder = request.getfixturevalue(request.param)
    products = {r["ProductID"]: r for r in brute.clean_product(brute.load(folder, "product"))}
    customers = {r["CustomerID"]: r for r in brute.clean_customer(brute.load(folder, "customer_account"))}
    online = {r["SalesOrderID"]: r["OnlineOrderFlag"] for r in brute.keep_first(brute.load(folder, "order_header"), ["SalesOrderID"])}
    facts = []
    for r in brute.sales_lines(brute.load(folder, "order_header"), brute.load(folder, "order_line")):
        p, c = products.get(r["ProductID"]), customers.get(r["CustomerID"])
        if p and c and r["OrderDate"]:
            day = r["OrderDate"].date()
            known = DEFAULT_CALENDAR[0] <= day.isoformat() <= DEFAULT_CALENDAR[1]
            facts.append({**r, "day": day if known else None, "name": p["Name"], "color": p["Color"], "line": p["ProductLine"],
                          "account": c["AccountNumber"], "online": online[r["SalesOrderID"]]})
    return folder, facts, products, customers


def grouped(facts, key):
    """Sales, quantity, orders and customers of the dated facts by a key."""
    found = defaultdict(list)
    for f in facts:
        if f["day"]:
            found[key(f)].append(f)
    return {k: (float(sum(f["LineTotal"] or 0 for f in own)), sum(f["OrderQty"] or 0 for f in own),
                len({f["SalesOrderID"] for f in own}), len({f["CustomerID"] for f in own})) for k, own in found.items()}


def check(rows, keys, want, figures):
    """Rows in order of their keys, with the wanted figures; sums of no values may be missing."""
    assert [tuple(r)[:keys] for r in rows] == [tuple(k) for k in sorted(want)]
    for r, k in zip(rows, sorted(want)):
        assert [v or 0 for v in tuple(r)[keys:]] == pytest.approx(list(want[k][:figures])), r


def month(f):
    return f"{f['day']:%Y-%m}"


def test_roll_ups(spark, star):
    folder, facts, *_ = star
    check(reports.sql_rollup_daily(spark, folder).collect(), 1, grouped(facts, lambda f: (f["day"],)), 3)
    check(reports.sql_rollup_monthly(spark, folder).collect(), 4,
          grouped(facts, lambda f: (f["day"].year, f["day"].month, f"{f['day']:%B}", month(f))), 3)
    check(reports.sql_rollup_yearly(spark, folder).collect(), 1, grouped(facts, lambda f: (f["day"].year,)), 4)


def test_drill_downs(spark, star):
    folder, facts, *_ = star
    quarter = lambda f: (f["day"].month + 2) // 3
    check(reports.sql_drill_quarter(spark, folder).collect(), 3,
          grouped(facts, lambda f: (f["day"].year, quarter(f), f"{f['day'].year}-Q{quarter(f)}")), 2)
    check(reports.sql_drill_month(spark, folder).collect(), 5,
          grouped(facts, lambda f: (f["day"].year, quarter(f), f["day"].month, f"{f['day']:%B}", month(f))), 2)
    days = grouped(facts, lambda f: (f["day"].year, quarter(f), f["day"].month, f["day"]))
    check(reports.sql_drill_day(spark, folder).collect(), 4, {k: days[k] for k in sorted(days)[:30]}, 2)


def test_slices(spark, star):
    folder, facts, products, _ = star
    black = [f for f in facts if f["color"] == "Black"]
    check(reports.sql_slice_color(spark, folder).collect(), 1, grouped(black, lambda f: (month(f),)), 3)
    name = products.get(1007, {}).get("Name")
    want = grouped([f for f in facts if f["name"] == name and name is not None], lambda f: (f["day"].year, f["day"].month, f"{f['day']:%B}"))
    rows = reports.sql_slice_product(spark, folder).collect()
    assert [(r.year, r.month_name) for r in rows] == [(k[0], k[2]) for k in sorted(want)]
    assert [r.total_qty for r in rows] == [want[k][1] for k in sorted(want)]


def test_dice_and_top_products(spark, star):
    folder, facts, *_ = star
    chosen = [f for f in facts if f["color"] in ("Black", "Silver") and f["online"] == 1 and f["day"] and f["day"].year in (2022, 2023)]
    groups = grouped(chosen, lambda f: (f["name"], f["color"], month(f), f["account"]))
    best = sorted(groups, key=lambda k: (-groups[k][0], *(v or "" for v in k)))[:20]
    rows = reports.sql_dice(spark, folder).collect()
    assert [tuple(r)[:5] for r in rows] == [(i, *k) for i, k in enumerate(best, 1)]
    assert [r.total_sales for r in rows] == pytest.approx([groups[k][0] for k in best])

    by_product = defaultdict(list)
    for f in facts:
        by_product[f["ProductID"], f["name"], f["color"], f["line"]].append(f)
    sales = {k: sum(f["LineTotal"] or 0 for f in own) for k, own in by_product.items()}
    best = sorted(sales, key=lambda k: (-sales[k], k[0]))[:10]
    for i, (r, k) in enumerate(zip(reports.sql_top_products(spark, folder).collect(), best, strict=True), 1):
        prices = [f["UnitPrice"] for f in by_product[k] if f["UnitPrice"] is not None]
        mean = (sum(prices) / len(prices)).quantize(CENT, ROUND_HALF_UP)
        assert (tuple(r)[:5], r.avg_unit_price) == ((i, *k), float(mean))
        assert (r.total_sales, r.order_count) == (pytest.approx(float(sales[k])), len({f["SalesOrderID"] for f in by_product[k]}))


def test_headline_figures(spark, star):
    folder, facts, products, customers = star
    listed = [p["ListPrice"] for p in products.values() if p["ListPrice"] and p["ListPrice"] > 0]
    due = [brute.number(r["TotalDue"]) for r in brute.keep_first(brute.load(folder, "order_header"), ["SalesOrderID"]) if r["CustomerID"] in customers]
    due = [d for d in due if d is not None]
    assert tuple(reports.sql_kpis(spark, folder).first()) == (
        len(products), len(customers), len({f["SalesOrderID"] for f in facts}),
        float(sum(f["LineTotal"] or 0 for f in facts).quantize(CENT, ROUND_HALF_UP)), sum(f["OrderQty"] or 0 for f in facts),
        float((sum(listed) / len(listed)).quantize(CENT, ROUND_HALF_UP)), float((sum(due) / len(due)).quantize(CENT, ROUND_HALF_UP)))
