"""Referential integrity and declared constraints of both warehouse models.

The database that used to enforce keys, NOT NULL, UNIQUE and lengths is
replaced by checks over DataFrames: NOT NULL and length checks of a table are
one aggregate, key uniqueness is a grouped count, foreign keys are anti-joins
against the parent's key set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def with_parent(wh, rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The rows whose ``column`` stands in ``parents``; NULL never does.

    The values without a parent are stored first.  A sound table has few, so its rows, which may
    be wide, are not shuffled to leave them out.
    """
    rows = rows.where(F.col(column).isNotNull())
    unknown = wh.store(rows.select(column).distinct().join(parents.select(column), column, "left_anti"), "without-parent")
    return rows.join(unknown, column, "left_anti")


def fk_filter(wh, include_all_columns: bool = False):
    """Headers with a known customer and lines with a known header and product.

    Returns ``(headers, lines)``; NULL foreign keys never match.  ``lines`` has either all of
    its own columns or its keys and its header's CustomerID.
    """
    if include_all_columns:
        headers = with_parent(wh, wh.kept("order_header"), "CustomerID", wh.customers)
        lines = with_parent(wh, wh.kept("order_line"), "ProductID", wh.products)
        return headers, with_parent(wh, lines, "SalesOrderID", headers)
    customers = wh.customers.select("CustomerID")
    products = wh.products.select("ProductID")
    headers = wh.kept("order_header").join(customers, "CustomerID", "left_semi")
    lines = wh.kept("order_line").join(products, "ProductID", "left_semi")
    lines = lines.select("SalesOrderID", "SalesOrderDetailID", "ProductID").join(
        headers.select("SalesOrderID", "CustomerID"), "SalesOrderID")
    return headers, lines


def fk_orphans(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines whose product or customer has no cleaned parent row."""
    cols = ["SalesOrderID", "SalesOrderDetailID", "ProductID", "CustomerID"]
    no_product = (lines.join(products.select("ProductID"), "ProductID", "left_anti")
                  .select(*cols, F.lit("product").alias("orphan_kind")))
    no_customer = (lines.join(customers.select("CustomerID"), "CustomerID", "left_anti")
                   .select(*cols, F.lit("customer").alias("orphan_kind")))
    return no_product.unionByName(no_customer)


def orphan_counts(orphans: DataFrame) -> DataFrame:
    """Rows per orphan kind, zeros included."""
    got = orphans.agg(F.count_if(F.col("orphan_kind") == "product").alias("product"),
                      F.count_if(F.col("orphan_kind") == "customer").alias("customer"))
    return got.select(F.explode(F.array(
        F.struct(F.lit("product").alias("orphan_kind"), F.col("product").alias("rows")),
        F.struct(F.lit("customer").alias("orphan_kind"), F.col("customer").alias("rows")),
    )).alias("c")).select("c.*")


# Declared constraints, by model and table: NOT NULL columns, maximum text
# lengths, primary or unique keys, and foreign keys (columns, parent, parent
# columns).  Column names are those of the loaded tables.
NORMALISED_CONSTRAINTS = {
    "product": {
        "not_null": ["ProductID", "Name", "ProductNumber", "MakeFlag", "FinishedGoodsFlag", "SellStartDate",
                     "ModifiedDate"],
        "length": {"Name": 200, "ProductNumber": 50, "Color": 50, "Size": 10,
                   "SizeUnitMeasureCode": 3, "WeightUnitMeasureCode": 3, "ProductLine": 2,
                   "Class": 2, "Style": 2},
        "keys": [("primary_key", ["ProductID"])],
        "foreign": [],
    },
    "customer": {
        "not_null": ["CustomerID", "AccountNumber", "ModifiedDate"],
        "length": {"AccountNumber": 20},
        "keys": [("primary_key", ["CustomerID"])],
        "foreign": [],
    },
    "header": {
        "not_null": ["SalesOrderID", "OrderDate", "CustomerID", "SubTotal", "TaxAmt",
                     "Freight", "TotalDue"],
        "length": {"SalesOrderNumber": 25, "PurchaseOrderNumber": 25, "AccountNumber": 20,
                   "CreditCardApprovalCode": 50},
        "keys": [("primary_key", ["SalesOrderID"])],
        "foreign": [(["CustomerID"], "customer", ["CustomerID"])],
    },
    "detail": {
        "not_null": ["SalesOrderID", "SalesOrderDetailID", "OrderQty", "ProductID",
                     "UnitPrice", "UnitPriceDiscount", "LineTotal"],
        "length": {"CarrierTrackingNumber": 25},
        "keys": [("primary_key", ["SalesOrderID", "SalesOrderDetailID"])],
        "foreign": [(["SalesOrderID"], "header", ["SalesOrderID"]),
                    (["ProductID"], "product", ["ProductID"])],
    },
}

STAR_CONSTRAINTS = {
    "dim_date": {"not_null": ["date_key", "full_date", "day_of_month", "day_of_week", "day_name", "week_of_year",
                              "month_number", "month_name", "quarter", "year", "year_month", "year_quarter",
                              "is_weekend", "is_weekday"],
                 "length": {"day_name": 10, "month_name": 10, "year_month": 7, "year_quarter": 7},
                 "keys": [("primary_key", ["date_key"]), ("unique", ["full_date"])],
                 "foreign": []},
    "dim_product": {"not_null": ["product_key", "product_id", "name"],
                    "length": {"name": 200, "product_number": 50, "color": 50, "size": 10,
                               "product_line": 2, "class": 2, "style": 2},
                    "keys": [("primary_key", ["product_key"]), ("unique", ["product_id"])],
                    "foreign": []},
    "dim_customer": {"not_null": ["customer_key", "customer_id"],
                     "length": {"account_number": 20},
                     "keys": [("primary_key", ["customer_key"]), ("unique", ["customer_id"])],
                     "foreign": []},
    "fact_sales": {"not_null": ["fact_id", "product_key", "customer_key", "date_key",
                                "sales_order_id", "sales_order_detail_id", "order_qty",
                                "unit_price", "unit_price_discount", "line_total"],
                   "length": {},
                   "keys": [("primary_key", ["fact_id"]),
                            ("unique", ["sales_order_id", "sales_order_detail_id"])],
                   "foreign": [(["product_key"], "dim_product", ["product_key"]),
                               (["customer_key"], "dim_customer", ["customer_key"]),
                               (["date_key"], "dim_date", ["date_key"])]},
}


def _table_checks(model: str, name: str, df: DataFrame, rules: dict, tables: dict) -> list[DataFrame]:
    out = []
    simple = []
    for c in rules["not_null"]:
        if c in df.columns:
            simple.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, n in rules["length"].items():
        if c in df.columns:
            simple.append((f"max_length_{n}", c, F.count_if(F.length(F.col(c)) > n)))
    if simple:
        agg = df.agg(*[e.alias(f"v{i}") for i, (_, _, e) in enumerate(simple)])
        out.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(kind).alias("constraint_type"), F.lit(col).alias("columns"),
                     F.col(f"v{i}").cast("bigint").alias("violations"))
            for i, (kind, col, _) in enumerate(simple)])).alias("r")).select("r.*"))
    for kind, cols in rules["keys"]:
        if not all(c in df.columns for c in cols):
            continue
        # Rows beyond the first for each repeated non-NULL key value.
        extra = (df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
                 .groupBy(*cols).count().where(F.col("count") > 1)
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("violations")))
        out.append(extra.select(F.lit(kind).alias("constraint_type"),
                                F.lit(", ".join(cols)).alias("columns"), "violations"))
    for cols, parent, pcols in rules["foreign"]:
        if parent not in tables or not all(c in df.columns for c in cols):
            continue
        keys = tables[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, cols)])
        present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        missing = present.join(keys, cols, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        out.append(missing.select(F.lit(f"foreign_key:{parent}").alias("constraint_type"),
                                  F.lit(", ".join(cols)).alias("columns"), "violations"))
    return [o.select(F.lit(model).alias("model"), F.lit(name).alias("table_name"), "*") for o in out]


def check_constraints(normalised: dict[str, DataFrame], star_tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per model, table and declared constraint."""
    parts = []
    for name, rules in NORMALISED_CONSTRAINTS.items():
        if name in normalised:
            parts += _table_checks("normalised", name, normalised[name], rules, normalised)
    for name, rules in STAR_CONSTRAINTS.items():
        if name in star_tables:
            parts += _table_checks("star", name, star_tables[name], rules, star_tables)
    return reduce(DataFrame.unionByName, parts).select(
        "model", "table_name", "constraint_type", "columns", "violations")
