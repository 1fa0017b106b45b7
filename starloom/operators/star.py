"""The star schema: calendar, product and customer dimensions, sales fact.

Surrogate keys are dense (1..N without gaps) in table order.  A global
``row_number`` would run in one task, and a window over blocks of the table
would shuffle every wide row.  Instead each block of consecutive table
positions is summed up as a bitmap of the positions that are taken, one bit for
each.  The bitmaps go to the rows, which are counted off where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import ident
from starloom.specs import ROW_ORDER

DEFAULT_CALENDAR = ("2019-01-01", "2026-12-31")
BLOCK_ROWS = 1 << 15  # the most that one of Spark's bitmaps holds


def dense_number(df: DataFrame, out_col: str, order_col: str = ROW_ORDER,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Number rows 1..N without gaps in ascending ``order_col`` (unique, >= 1)."""
    block, place = f"({order_col} - 1) DIV {block_rows}", f"({order_col} - 1) % {block_rows}"
    taken = (df.selectExpr(f"{block} AS _block", f"{place} AS _place")
             .groupBy("_block").agg(F.expr("bitmap_construct_agg(_place) AS _taken")))
    offsets = taken.selectExpr(
        "_block", "_taken", "coalesce(sum(bitmap_count(_taken)) OVER (ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING "
        "AND 1 PRECEDING), 0) AS _block_offset")
    # Whole bytes before the row's own, then the bits of that byte up to the row.
    own_byte = f"CAST(conv(hex(substring(_taken, CAST({place} DIV 8 + 1 AS INT), 1)), 16, 10) AS INT)"
    up_to_row = f"shiftleft(2, CAST({place} % 8 AS INT)) - 1"
    return df.withColumn("_block", F.expr(block)).join(F.broadcast(offsets), "_block").selectExpr(
        *[ident(c) for c in df.columns],
        f"CAST(_block_offset + bitmap_count(substring(_taken, 1, CAST({place} DIV 8 AS INT))) "
        f"+ bit_count({own_byte} & ({up_to_row})) AS BIGINT) AS {out_col}")


def dim_date(spark: SparkSession, start: str = DEFAULT_CALENDAR[0],
             end: str = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Monday is day 1; the week is the ISO week; names are full English names.
    """
    days = spark.range(1).selectExpr(
        f"explode(sequence(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS full_date")
    return days.selectExpr(
        "full_date",
        "CAST(date_format(full_date, 'yyyyMMdd') AS INT) AS date_key",
        "dayofmonth(full_date) AS day_of_month",
        "weekday(full_date) + 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekofyear(full_date) AS week_of_year",
        "month(full_date) AS month_number",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter",
        "year(full_date) AS year",
        "date_format(full_date, 'yyyy-MM') AS year_month",
        "concat(CAST(year(full_date) AS STRING), '-Q', CAST(quarter(full_date) AS STRING)) AS year_quarter",
        "weekday(full_date) >= 5 AS is_weekend",
        "weekday(full_date) < 5 AS is_weekday",
    )


def dim_product(products: DataFrame, numbered: bool = True) -> DataFrame:
    """Product dimension from cleaned products (one row per ProductID).

    ``products`` carries ``_row_order`` of each kept row and, when validation
    ran, ``_is_outlier``.  Without ``numbered``, ``product_key`` is the ProductID.
    """
    outlier = "coalesce(_is_outlier, false)" if "_is_outlier" in products.columns else "false"
    keyed = dense_number(products, "product_key") if numbered else products.withColumn("product_key", F.col("ProductID"))
    return keyed.selectExpr(
        "product_key", "ProductID AS product_id", "Name AS name", "ProductNumber AS product_number",
        "Color AS color", "ProductLine AS product_line", "Class AS class", "Style AS style",
        "Size AS size", "StandardCost AS standard_cost", "ListPrice AS list_price",
        "SellStartDate AS sell_start_date", "SellEndDate AS sell_end_date",
        "SellEndDate IS NULL AS is_currently_sold", f"{outlier} AS is_outlier")


def dim_customer(customers: DataFrame, numbered: bool = True) -> DataFrame:
    """Customer dimension from cleaned customers (one row per CustomerID).

    Without ``numbered``, ``customer_key`` is the CustomerID.
    """
    keyed = dense_number(customers, "customer_key") if numbered else customers.withColumn("customer_key", F.col("CustomerID"))
    return keyed.selectExpr(
        "customer_key", "CustomerID AS customer_id", "AccountNumber AS account_number",
        "TerritoryID AS territory_id", "StoreID AS store_id")


def fact_sales(lines: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame, complete: bool = False) -> DataFrame:
    """Sales fact at order-line grain with surrogate and date keys.

    When the lines are ``complete``, each with a known product, a known customer and an order
    date, the joins drop none.  They are then numbered first, so that they are joined once.
    """
    if complete:
        keyed = keyed_lines(dense_number(lines, "fact_id"), dim_prod, dim_cust, "fact_id")
        return keyed.select("fact_id", *[c for c in keyed.columns if c not in ("fact_id", ROW_ORDER)])
    return number_facts(keyed_lines(lines, dim_prod, dim_cust))


def keyed_lines(lines: DataFrame, dim_prod: DataFrame, dim_cust: DataFrame, *more: str) -> DataFrame:
    """The fact's rows before they are numbered, with their table order.

    Lines without a known product, a known customer or an order date are
    left out; ``date_key`` is kept even outside the calendar.  The dimension
    lookups are plain equi-joins: adaptive execution broadcasts a dimension
    that is small at runtime and splits a skewed key (one product on a large
    share of lines) when it is not.
    """
    prod = dim_prod.selectExpr("product_id AS ProductID", "product_key")
    cust = dim_cust.selectExpr("customer_id AS CustomerID", "customer_key")
    joined = (lines.where("OrderDate IS NOT NULL")
              .join(prod, "ProductID").join(cust, "CustomerID"))
    return joined.selectExpr(
        *more, ROW_ORDER, "product_key", "customer_key",
        "CAST(date_format(OrderDate, 'yyyyMMdd') AS INT) AS date_key",
        "SalesOrderID AS sales_order_id", "SalesOrderDetailID AS sales_order_detail_id",
        "OrderQty AS order_qty", "UnitPrice AS unit_price",
        "UnitPriceDiscount AS unit_price_discount", "LineTotal AS line_total",
        "SubTotal AS sub_total", "TaxAmt AS tax_amt", "Freight AS freight",
        "TotalDue AS total_due", "OnlineOrderFlag AS online_order_flag",
        "TerritoryID AS territory_id")


def number_facts(keyed: DataFrame) -> DataFrame:
    """Number the rows of :func:`keyed_lines`, which are read twice: write them first where they are costly."""
    facts = dense_number(keyed, "fact_id")
    return facts.select("fact_id", *[c for c in keyed.columns if c != ROW_ORDER])
