"""Dashboard and staging aggregates over cleaned products and sales lines.

Every aggregate groups first and looks names up afterwards, so the join sees
one row per group instead of one per line.  Sums are taken in decimal and cast
to double at the end; an empty sum is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.cleaning import sales_totals


def _with_rank(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``); the
    window that numbers the ``n`` survivors is bounded by ``n``.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def sales_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """sales, qty and orders per product with Name, Color and ListPrice."""
    agg = lines.groupBy("ProductID").agg(*sales_totals(lines))
    names = products.select("ProductID", "Name", "Color", "ListPrice")
    return (agg.join(names, "ProductID", "left")
            .select("ProductID", F.col("sales").cast("double").alias("TotalSales"),
                    F.col("qty").alias("TotalQty"), F.col("orders").alias("OrderCount"),
                    "Name", "Color", "ListPrice", F.col("sales").alias("_sales"))
            .orderBy(F.desc("_sales"), "ProductID").drop("_sales"))


def top_products(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers by sales, ties by ProductID."""
    agg = lines.groupBy("ProductID").agg(*sales_totals(lines))
    top = _with_rank(agg, [F.desc("sales"), F.asc("ProductID")], n)
    names = products.select("ProductID", "Name", "Color", "ListPrice")
    return (top.join(names, "ProductID", "left")
            .select("rank", "ProductID", F.col("sales").cast("double").alias("TotalSales"),
                    F.col("qty").alias("TotalQty"), "Name", "Color", "ListPrice")
            .orderBy("rank"))


def sales_by_customer(lines: DataFrame) -> DataFrame:
    """sales, qty and orders per customer, biggest first."""
    agg = lines.groupBy("CustomerID").agg(*sales_totals(lines))
    return (agg.orderBy(F.desc("sales"), "CustomerID")
            .select("CustomerID", F.col("sales").cast("double").alias("TotalSales"),
                    F.col("qty").alias("TotalQty"), F.col("orders").alias("OrderCount")))


def top_customers(lines: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` customers with the highest sales."""
    agg = lines.groupBy("CustomerID").agg(*sales_totals(lines))
    top = _with_rank(agg, [F.desc("sales"), F.asc("CustomerID")], n)
    return top.select("rank", "CustomerID", F.col("sales").cast("double").alias("TotalSales"),
                      F.col("orders").alias("OrderCount")).orderBy("rank")


def product_margin(products: DataFrame) -> DataFrame:
    """ListPrice - StandardCost per product, most expensive first."""
    return (products.select("ProductID", "Name", "StandardCost", "ListPrice",
                            (F.col("ListPrice") - F.col("StandardCost")).alias("Margin"))
            .orderBy(F.desc_nulls_last("ListPrice"), "ProductID"))


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("OrderDate").isNotNull())


def sales_by_date(lines: DataFrame) -> DataFrame:
    """sales per calendar date of OrderDate."""
    d = _dated(lines).withColumn("OrderDate", F.to_date("OrderDate"))
    return (d.groupBy("OrderDate")
            .agg(F.coalesce(F.sum("LineTotal"), F.lit(0)).cast("double").alias("TotalSales"))
            .orderBy("OrderDate"))


def sales_by_month(lines: DataFrame) -> DataFrame:
    """sales and qty per calendar month: Year, Month, YearMonth."""
    d = _dated(lines).select(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"),
                             "LineTotal", "OrderQty", "SalesOrderID")
    agg = d.groupBy("Year", "Month").agg(*sales_totals(d))
    return (agg.select("Year", "Month",
                       F.format_string("%04d-%02d", "Year", "Month").alias("YearMonth"),
                       F.col("sales").cast("double").alias("TotalSales"),
                       F.col("qty").alias("TotalQty"))
            .orderBy("YearMonth"))


def sales_by_year(lines: DataFrame) -> DataFrame:
    """sales, qty and orders per calendar year."""
    d = _dated(lines).withColumn("Year", F.year("OrderDate"))
    agg = d.groupBy("Year").agg(*sales_totals(d))
    return agg.select("Year", F.col("sales").cast("double").alias("TotalSales"),
                      F.col("qty").alias("TotalQty"),
                      F.col("orders").alias("OrderCount")).orderBy("Year")


def product_by_color(products: DataFrame) -> DataFrame:
    """Products per standardised colour, most common first."""
    return (products.groupBy("Color").agg(F.count(F.lit(1)).alias("ProductCount"))
            .orderBy(F.desc("ProductCount"), "Color"))


def list_price_dist(products: DataFrame) -> DataFrame:
    """Priced products (ListPrice > 0) for the price distribution."""
    return (products.where(F.col("ListPrice") > 0)
            .select("ProductID", "Name", "ListPrice", "Color"))


def cost_vs_price(products: DataFrame) -> DataFrame:
    """Priced products with complete cost, price, name and colour, and margin."""
    cols = ["Name", "StandardCost", "ListPrice", "Color"]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (products.where((F.col("ListPrice") > 0) & complete)
            .select("ProductID", *cols, (F.col("ListPrice") - F.col("StandardCost")).alias("Margin")))


def kpi_summary(products: DataFrame, customers: DataFrame, lines: DataFrame,
                validation: DataFrame, status: str = "SUCCESS") -> DataFrame:
    """One row of headline figures.

    Each input is reduced to one row before the rows are put side by side, so
    the cross join joins single rows only.
    """
    p = products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.round(F.avg(F.when(F.col("ListPrice") > 0, F.col("ListPrice"))), 2)
        .cast("double").alias("avg_list_price"))
    c = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    # One pass over the lines: per-order sums, then every line figure from them
    # (orders are the per-order rows, so no separate distinct count is needed).
    per_order = lines.groupBy("SalesOrderID").agg(
        F.expr("coalesce(sum(LineTotal), 0) AS order_sales"),
        F.expr("coalesce(CAST(sum(OrderQty) AS BIGINT), 0L) AS order_qty"))
    s = per_order.agg(
        F.expr("count(1) AS total_orders"),
        F.expr("CAST(round(coalesce(sum(order_sales), 0), 2) AS DOUBLE) AS total_sales"),
        F.expr("coalesce(CAST(sum(order_qty) AS BIGINT), 0L) AS total_qty_sold"),
        F.expr("CAST(round(avg(order_sales), 2) AS DOUBLE) AS avg_order_value"))
    v = validation.agg(
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("invalid_records"),
        F.coalesce(F.sum("duplicates"), F.lit(0)).cast("bigint").alias("duplicate_records"),
        F.coalesce(F.sum("outliers"), F.lit(0)).cast("bigint").alias("outlier_records"))
    row = p.crossJoin(c).crossJoin(s).crossJoin(v)
    return row.select("total_products", "total_customers", "total_orders", "total_sales",
                      "total_qty_sold", "avg_list_price", "avg_order_value", "invalid_records",
                      "duplicate_records", "outlier_records",
                      F.lit(status).alias("pipeline_status"))


def data_quality_summary(products: DataFrame, customers: DataFrame, lines: DataFrame,
                         validation: DataFrame) -> DataFrame:
    """Five dashboard categories of the current run's data quality."""
    valid = (products.agg(F.count(F.lit(1)).alias("n"))
             .crossJoin(customers.agg(F.count(F.lit(1)).alias("m")))
             .crossJoin(lines.agg(F.count(F.lit(1)).alias("k")))
             .select((F.col("n") + F.col("m") + F.col("k")).alias("valid")))
    v = validation.agg(
        F.sum("invalid").alias("invalid"), F.sum("duplicates").alias("duplicates"),
        F.sum(F.when(F.col("table_name") == "product", F.col("outliers"))).alias("p_out"),
        F.sum(F.when(F.col("table_name") == "order_line", F.col("outliers"))).alias("d_out"))
    both = valid.crossJoin(v)
    return both.select(F.explode(F.array(
        F.struct(F.lit("Valid Records").alias("Category"), F.col("valid").alias("Count")),
        F.struct(F.lit("Invalid (Null Key)").alias("Category"), F.col("invalid").alias("Count")),
        F.struct(F.lit("Duplicates").alias("Category"), F.col("duplicates").alias("Count")),
        F.struct(F.lit("Outliers (Product)").alias("Category"), F.col("p_out").alias("Count")),
        F.struct(F.lit("Outliers (Detail)").alias("Category"), F.col("d_out").alias("Count")),
    )).alias("r")).select("r.Category", F.coalesce(F.col("r.Count"), F.lit(0)).cast("bigint").alias("Count"))
