"""Baskets, cohorts, reconciliation, rule history and catalogue versions against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from starloom.operators import behaviour, history
from starloom.plans import catalogue, reports, stored
from starloom.sources.tables import read_plain

import brute


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def sold(folder):
    return brute.sales_lines(brute.load(folder, "order_header"), brute.load(folder, "order_line"))


def plainly_bought(pairs, most=5):
    orders = defaultdict(set)
    for order, product in pairs:
        orders[order].add(product)
    together, single = Counter(), Counter()
    for products in orders.values():
        single.update(products)
        for a, b in combinations(sorted(products), 2):
            together[a, b] += 1
            together[b, a] += 1
    found = defaultdict(list)
    for (a, b), n in together.items():
        found[a].append((-n, b))
    return {(a, rank, b, -n, -n / single[a]) for a, others in found.items() for rank, (n, b) in enumerate(sorted(others)[:most], 1)}


def test_products_bought_together(spark, folder):
    want = plainly_bought((r["SalesOrderID"], r["ProductID"]) for r in sold(folder))
    assert {tuple(r) for r in reports.bought_together(spark, folder).collect()} == want


def test_baskets_are_joined_from_the_extracts_once(spark, folder):
    files = reports.bought_together(spark, folder).inputFiles()
    assert files and not [f for f in files if "order_line" in f or "order_header" in f]


@pytest.mark.parametrize("block", [200, 7])
def test_one_order_of_thousands_of_lines(spark, block):
    """Made-up orders: one with 3,000 lines, and one product on every order."""
    pairs = [(0, i % 900) for i in range(3000)] + [(o, p) for o in range(1, 300) for p in (5, o % 40 + 10, o % 7 + 100)]
    lines = spark.createDataFrame(pairs, "SalesOrderID long, ProductID long")
    assert {tuple(r) for r in behaviour.bought_together(lines, block=block).collect()} == plainly_bought(pairs)


def test_customer_cohorts(spark, folder):
    first, months = {}, defaultdict(set)
    sales = Counter()
    dated = [r for r in sold(folder) if r["OrderDate"]]
    for r in dated:
        month = r["OrderDate"].year * 12 + r["OrderDate"].month - 1
        first[r["CustomerID"]] = min(first.get(r["CustomerID"], month), month)
    for r in dated:
        start = first[r["CustomerID"]]
        key = start, r["OrderDate"].year * 12 + r["OrderDate"].month - 1 - start
        months[key].add(r["CustomerID"])
        sales[key] += r["LineTotal"] or 0
    size = Counter(first.values())
    got = {(r.cohort_month, r.months_since): r for r in reports.customer_cohorts(spark, folder).collect()}
    assert len(got) == len(months)
    for (start, since), customers in months.items():
        r = got[f"{start // 12}-{start % 12 + 1:02}", since]
        assert (r.customers, r.cohort_size, r.retention) == (len(customers), size[start], len(customers) / size[start])
        assert r.TotalSales == pytest.approx(float(sales[start, since]))


def test_order_amounts_are_reconciled(spark, folder):
    headers = {r["SalesOrderID"]: r for r in brute.keep_first(brute.load(folder, "order_header"), brute.KEYS["order_header"])}
    lines = defaultdict(list)
    for r in brute.keep_first(brute.load(folder, "order_line"), brute.KEYS["order_line"]):
        lines[r["SalesOrderID"]].append(brute.number(r["LineTotal"], 6, 24))
    got = {r.SalesOrderID: r for r in reports.reconcile_amounts(spark, folder).collect()}
    assert set(got) == set(headers) | set(lines)
    for order, r in got.items():
        own, total = lines.get(order, []), sum((x or 0 for x in lines.get(order, [])), Decimal(0))
        sub, tax, freight, due = (brute.number(headers.get(order, {}).get(c)) for c in ("SubTotal", "TaxAmt", "Freight", "TotalDue"))
        status = ("NO_HEADER" if order not in headers else "NO_LINES" if not own else
                  "UNREADABLE" if None in (*own, sub, tax, freight, due) else "LINES_DIFFER" if abs(sub - total) > Decimal("0.01") else
                  "DUE_DIFFERS" if abs(due - sub - tax - freight) > Decimal("0.01") else "OK")
        assert (r.line_count, r.lines_total, r.SubTotal, r.TotalDue, r.status) == (len(own), total, sub, due, status)


def test_rule_history_counts_streaks_in_order(spark, folder):
    rules = defaultdict(set)
    for r in brute.load(folder, "dq_result"):
        try:
            at = dt.datetime.fromisoformat(r["checked_at"]).timestamp()
        except ValueError:
            at = float("-inf")
        rules[r["rule_id"]].add((-at, r["run_id"], r["passed"]))
    got = {r.rule_id: r for r in catalogue.dq_rule_history(spark, folder).collect()}
    assert set(got) == set(rules)
    for rule, results in rules.items():
        order = [(run, passed) for _, run, passed in sorted(results)]
        failed = [run for run, passed in order if not passed]
        streak = next((i for i, (_, passed) in enumerate(order) if passed), len(order))
        r = got[rule]
        assert (r.runs, r.failures, r.failure_ratio) == (len(order), len(failed), len(failed) / len(order))
        assert (r.last_passed, r.failing_streak, r.last_failed_run) == (order[0][1], streak, failed[0] if failed else None)


def test_rule_history_of_ties_and_unreadable_times(spark):
    """Made-up results; equal times go by run id."""
    rows = [("a", "R2", True, "2024-01-02T00:00:00+00:00"), ("a", "R1", False, "2024-01-02T00:00:00+00:00"),
            ("a", "R3", False, "2024-01-03T00:00:00+00:00"), ("a", "R3", False, "2024-01-03T00:00:00+00:00"),
            ("b", "R9", False, "soon"), ("b", "R8", False, "")]
    from starloom.operators.runs import rule_history

    got = {r.rule_id: tuple(r)[1:] for r in rule_history(spark.createDataFrame(rows, "rule_id string, run_id string, passed boolean, checked_at string")).collect()}
    assert got == {"a": (3, 2, 2 / 3, False, 2, "R3"), "b": (2, 2, 1.0, False, 2, "R8")}


def plain_versions(spark, folder):
    """Versions from the audit entries of all edits, taken one after the other."""
    def tracked(row):
        return (brute.strip(row["Name"]) or None, brute.strip(row["Color"]) or None, brute.number(row["StandardCost"]), brute.number(row["ListPrice"]))

    versions = {r["ProductID"]: [[*tracked(r), None, None, True]] for r in brute.keep_first(brute.load(folder, "product"), ["ProductID"])}
    times = {r["change_id"]: r["requested_at"] for r in brute.load(folder, "product_edit")}
    entries = catalogue.audit_trail(spark, folder).where("status = 'SUCCESS'").orderBy("change_id").collect()
    for e in entries:
        own, at = versions.setdefault(int(e.record_id), []), times[e.change_id]
        new = tracked(e.new_value) if e.new_value else None
        if own and own[-1][-1]:
            if new and list(new) == own[-1][:4]:
                continue
            own[-1][-2:] = [at, False]
        if new:
            own.append([*new, at, None, True])
    return {(p, i): tuple(v) for p, own in versions.items() for i, v in enumerate(own, 1)}


@pytest.mark.parametrize("chunk", [1 << 16, 5])
def test_product_versions(spark, folder, chunk, monkeypatch):
    """With small chunks, a product's edits are numbered in several pieces."""
    monkeypatch.setattr(history, "CHUNK_REQUESTS", chunk)
    got = {(r.ProductID, r.version): tuple(r)[2:] for r in stored.product_history(spark, folder).collect()}
    want = plain_versions(spark, folder)
    assert got == want and any(not v[-1] for v in want.values())


def test_sales_at_the_version_of_their_day(spark, folder):
    versions = defaultdict(list)
    for (product, number), v in plain_versions(spark, folder).items():
        versions[product].append((number, *v))
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for r in sold(folder):
        at = r["OrderDate"]
        if at:
            number, cost = next(((v[0], v[3]) for v in versions[r["ProductID"]]
                                 if (v[5] is None or v[5] <= at) and (v[6] is None or at < v[6])), (0, None))
            own = want[r["ProductID"], number]
            own[0] += 1
            own[1] += r["OrderQty"] or 0
            own[2] += r["LineTotal"] or 0
            if None not in (r["LineTotal"], r["OrderQty"], cost):
                own[3] += r["LineTotal"] - r["OrderQty"] * cost
    got = {(r.ProductID, r.version): [r.line_count, r.TotalQty, r.TotalSales, r.Margin] for r in stored.sales_by_version(spark, folder).collect()}
    assert got == dict(want)


def test_loading_twice_gives_the_same_typed_tables(spark, folder):
    """Text stays as stored, and every row kept has its parents."""
    first, again = (stored.load_oltp(spark, folder) for _ in range(2))
    assert first.exceptAll(again).isEmpty() and first.count() == again.count()
    customers = {r["CustomerID"] for r in brute.load(folder, "customer_account")}
    want = {r["SalesOrderID"]: r for r in brute.keep_first(brute.load(folder, "order_header"), ["SalesOrderID"])
            if r["CustomerID"] is not None and r["CustomerID"] in customers}
    got = {r.sales_order_id: r for r in first.collect()}
    assert set(got) == set(want)
    for order, w in want.items():
        r = got[order]
        assert (r.purchase_order_number, r.account_number, r.rowguid) == (w["PurchaseOrderNumber"], w["AccountNumber"], w["rowguid"])
        assert (r.order_date, r.total_due, r.customer_id) == (brute.stamp(w["OrderDate"]), brute.number(w["TotalDue"]), w["CustomerID"])
