"""Stored sales figures that late corrections bring up to date where they change.

What is kept is one row for each day and customer with its lines, sales, quantity and orders.
Such rows can be added and subtracted, and every figure of a day, month or year follows from them,
distinct customers included.  So a correction touches only its own days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import cleaning
from starloom.specs import ORDER_HEADER, ORDER_LINE, ROW_ORDER

ADDED = {"lines": "bigint", "sales": "decimal(34,6)", "qty": "bigint", "orders": "bigint"}
GRAINS = {"daily": "yyyy-MM-dd", "monthly": "yyyy-MM", "yearly": "yyyy"}
FIGURES = ("sales", "qty", "orders", "customers")


def by_day_and_customer(lines: DataFrame) -> DataFrame:
    """Sales lines with an order date, added up by day and customer; ``month`` is there to partition by."""
    orders = lines.where("OrderDate IS NOT NULL").groupBy("SalesOrderID", F.to_date("OrderDate").alias("day"), "CustomerID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("LineTotal").alias("sales"), F.expr("sum(CAST(OrderQty AS BIGINT))").alias("qty"))
    return _added(orders.withColumn("orders", F.lit(1)))


def _added(rows: DataFrame) -> DataFrame:
    """Rows added up by day and customer; what adds up to no line is gone."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in ADDED.items()]
    return rows.groupBy("day", "CustomerID").agg(*sums).where("lines <> 0").withColumn("month", F.date_format("day", "yyyy-MM"))


def corrections(header: DataFrame, line: DataFrame) -> DataFrame:
    """What changes by day and customer if the last row of each key counts and not the first.

    Only orders with repeated rows are looked at.
    """
    def repeated(rows, keys):
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("SalesOrderID")

    touched = repeated(header, ORDER_HEADER.keys).union(repeated(line, ORDER_LINE.keys)).distinct()
    header, line = (rows.join(touched, "SalesOrderID", "left_semi") for rows in (header, line))

    def side(order, sign):
        kept = (cleaning.keep_first(rows, spec.keys, order) for rows, spec in ((header, ORDER_HEADER), (line, ORDER_LINE)))
        rows = by_day_and_customer(cleaning.sales_lines(*kept, deduplicated=True))
        return rows.select("day", "CustomerID", *((F.col(c) * sign).cast(t).alias(c) for c, t in ADDED.items()))

    both = side(F.col(ROW_ORDER).asc(), -1).union(side(F.col(ROW_ORDER).desc(), 1))
    changed = both.groupBy("day", "CustomerID").agg(*(F.sum(c).cast(t).alias(c) for c, t in ADDED.items()))
    return changed.where(reduce(lambda a, b: a | b, (F.col(c) != 0 for c in ADDED)))


def corrected(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored rows with corrections added."""
    columns = ["day", "CustomerID", *ADDED]
    return _added(stored.select(*columns).union(changes.select(*columns)))


def figures(rows: DataFrame) -> DataFrame:
    """Sales, quantity, orders and distinct customers of every day, month and year."""
    periods = ", ".join(f"struct('{grain}' AS grain, date_format(day, '{form}') AS period)" for grain, form in GRAINS.items())
    by_customer = (rows.select(F.explode(F.expr(f"array({periods})")).alias("p"), "CustomerID", "sales", "qty", "orders")
                   .groupBy("p", "CustomerID").agg(*(F.sum(c).alias(c) for c in FIGURES[:3])))
    return by_customer.groupBy("p").agg(F.sum("sales").cast("decimal(34,6)").alias("sales"), F.sum("qty").alias("qty"),
                                        F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers")).select("p.*", *FIGURES)


def differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Periods with any figure that differs; a side without lines has zeros."""
    both = before.alias("b").join(after.alias("a"), ["grain", "period"], "full_outer")
    pairs = {f"{c}_{name}": F.coalesce(F.col(f"{side}.{c}"), F.lit(0)).cast(ADDED.get(c, "bigint"))
             for c in FIGURES for side, name in (("b", "before"), ("a", "after"))}
    rows = both.select("grain", "period", *(value.alias(name) for name, value in pairs.items()))
    return rows.where(reduce(lambda a, b: a | b, (F.col(f"{c}_before") != F.col(f"{c}_after") for c in FIGURES)))
