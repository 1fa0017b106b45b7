"""Cleaning of the source extracts and the sales-line join.

Each cleaner keeps the first row per key in table order, trims text, parses
exported numbers and timestamps (bad values become NULL, the row stays) and
tolerates absent optional columns.  All of it is one projection per table, so
it runs inside a single whole-stage-codegen span after the dedup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.parse import parse_number_sql, parse_timestamp_sql
from starloom.functions.text import ident, standard_color_sql, strip_ws_sql
from starloom.specs import (CUSTOMER, DISCOUNT, LINE_TOTAL, MONEY, ORDER_HEADER, ORDER_LINE,
                            PRODUCT, ROW_ORDER, WEIGHT, TableSpec)


def _money(e):
    return parse_number_sql(e, MONEY)


PRODUCT_PARSERS = {
    "Color": standard_color_sql,
    "StandardCost": _money,
    "ListPrice": _money,
    "Weight": lambda e: parse_number_sql(e, WEIGHT),
    "SellStartDate": parse_timestamp_sql,
    "SellEndDate": parse_timestamp_sql,
    "DiscontinuedDate": parse_timestamp_sql,
    "ModifiedDate": parse_timestamp_sql,
}

CUSTOMER_PARSERS = {
    "PersonID": lambda e: f"coalesce({e}, CAST(-1 AS BIGINT))",
    "StoreID": lambda e: f"coalesce({e}, CAST(-1 AS BIGINT))",
    "AccountNumber": lambda e: f"upper({strip_ws_sql(e)})",
    "ModifiedDate": parse_timestamp_sql,
}

HEADER_PARSERS = {
    "OrderDate": parse_timestamp_sql,
    "DueDate": parse_timestamp_sql,
    "ShipDate": parse_timestamp_sql,
    "ModifiedDate": parse_timestamp_sql,
    "SubTotal": _money,
    "TaxAmt": _money,
    "Freight": _money,
    "TotalDue": _money,
}

LINE_PARSERS = {
    "UnitPrice": _money,
    "UnitPriceDiscount": lambda e: parse_number_sql(e, DISCOUNT),
    "LineTotal": lambda e: parse_number_sql(e, LINE_TOTAL),
    "ModifiedDate": parse_timestamp_sql,
}

# Output columns of the sales-line join, in order.
SALES_LINE_COLUMNS = (
    "SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty", "UnitPrice",
    "UnitPriceDiscount", "LineTotal", "CustomerID", "TerritoryID", "OnlineOrderFlag",
    "OrderDate", "DueDate", "ShipDate", "SubTotal", "TaxAmt", "Freight", "TotalDue",
)


def keep_first(df: DataFrame, keys, order_col: str = ROW_ORDER) -> DataFrame:
    """Drop NULL keys and keep the first row per key in table order.

    Planned as a window group limit: each map task keeps only its first row
    per key before the shuffle, so a key holding a large share of the rows
    costs one row per task, not a hot reducer.
    """
    keys = list(keys)
    complete = " AND ".join(f"{ident(k)} IS NOT NULL" for k in keys)
    w = Window.partitionBy(*keys).orderBy(order_col)
    return (df.where(complete).withColumn("_first", F.row_number().over(w))
            .where("_first = 1").drop("_first"))


def clean_columns(df: DataFrame, spec: TableSpec, parsers: dict, trim: bool = True) -> DataFrame:
    """Trim every text column of the spec (unless told not to) and apply the per-column parsers.

    One projection for the whole table; columns the spec does not know pass
    through unchanged.
    """
    types = dict(spec.columns)
    exprs = []
    for name in df.columns:
        q = ident(name)
        if name in parsers:
            exprs.append(f"{parsers[name](q)} AS {q}")
        elif trim and types.get(name) == "string":
            exprs.append(f"{strip_ws_sql(q)} AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def _stamp(df: DataFrame, run_time) -> DataFrame:
    if run_time is None:
        return df
    stamp = run_time.strftime("%Y-%m-%d %H:%M:%S") if hasattr(run_time, "strftime") else str(run_time)
    return df.selectExpr("*", f"CAST(TIMESTAMP_NTZ '{stamp}' AS TIMESTAMP) AS _transformed_at")


def clean_product(product: DataFrame, run_time=None, deduplicated: bool = False) -> DataFrame:
    """Cleaned catalogue: one row per ProductID with ``invalid_price``.

    ``invalid_price`` is set when ListPrice or StandardCost is negative (NULL
    counting as 0); the row is kept.
    """
    rows = product if deduplicated else keep_first(product, PRODUCT.keys)
    cleaned = clean_columns(rows, PRODUCT, PRODUCT_PARSERS)
    price_cols = [c for c in ("ListPrice", "StandardCost") if c in rows.columns]
    invalid = " OR ".join(f"coalesce({c}, 0) < 0" for c in price_cols) or "false"
    return _stamp(cleaned.selectExpr("*", f"({invalid}) AS invalid_price"), run_time)


def clean_customer(customer: DataFrame, run_time=None, deduplicated: bool = False) -> DataFrame:
    """Cleaned customers: upper-cased accounts, missing person and store ids as -1."""
    rows = customer if deduplicated else keep_first(customer, CUSTOMER.keys)
    return _stamp(clean_columns(rows, CUSTOMER, CUSTOMER_PARSERS), run_time)


def clean_header(header: DataFrame, deduplicated: bool = False) -> DataFrame:
    rows = header if deduplicated else keep_first(header, ORDER_HEADER.keys)
    return clean_columns(rows, ORDER_HEADER, HEADER_PARSERS)


def clean_line(line: DataFrame, deduplicated: bool = False) -> DataFrame:
    rows = line if deduplicated else keep_first(line, ORDER_LINE.keys)
    return clean_columns(rows, ORDER_LINE, LINE_PARSERS)


def typed(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Headers or lines with parsed dates and amounts, and text as it is stored."""
    return clean_columns(rows, spec, HEADER_PARSERS if spec is ORDER_HEADER else LINE_PARSERS, trim=False)


def sales_lines(header: DataFrame, line: DataFrame, run_time=None,
                deduplicated: bool = False) -> DataFrame:
    """Order lines joined to their headers, one row per kept line.

    Header amounts repeat on every line of an order, so they must never be
    summed over these rows.  Carries the line's ``_row_order``.
    """
    h = clean_header(header, deduplicated).select(
        "SalesOrderID", "CustomerID", "TerritoryID", "OnlineOrderFlag", "OrderDate",
        "DueDate", "ShipDate", "SubTotal", "TaxAmt", "Freight", "TotalDue")
    ln = clean_line(line, deduplicated).select(
        "SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty", "UnitPrice",
        "UnitPriceDiscount", "LineTotal", ROW_ORDER)
    joined = (ln.join(h, "SalesOrderID")
              .where("ProductID IS NOT NULL AND CustomerID IS NOT NULL"))
    return _stamp(joined.select(*SALES_LINE_COLUMNS, ROW_ORDER), run_time)


SALES_TOTALS_SQL = ("coalesce(sum(LineTotal), 0) AS sales",
                    "coalesce(CAST(sum(OrderQty) AS BIGINT), 0L) AS qty",
                    "count(DISTINCT SalesOrderID) AS orders")


def sales_totals(lines: DataFrame | None = None) -> list[Column]:
    """sales, qty and orders over sales lines; empty sums are 0."""
    return [F.expr(e) for e in SALES_TOTALS_SQL]
