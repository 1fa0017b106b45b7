"""OLAP operators over the star schema: roll-up, drill-down, slice and dice.

Roll-up and drill-down compute every grain with grouping sets, so the fact is
scanned and joined once; the grand total is excluded.
Facts whose date_key is not a calendar day drop out through the inner join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import standard_color


def _calendar_facts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return fact.join(dim_date, "date_key")


def olap_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily, monthly and yearly sales, qty and orders; yearly adds customers.

    An order has one date and one customer, so orders are counted by customer and day
    and then only added up.  A customer counts for a year on the first day with an order.
    """
    f = _calendar_facts(fact, dim_date)
    visits = f.groupBy("full_date", "year_month", "year", "customer_key").agg(
        F.sum("line_total").alias("sales"), F.sum("order_qty").alias("qty"),
        F.count_distinct("sales_order_id").alias("orders"))
    first = F.min("full_date").over(Window.partitionBy("year", "customer_key"))
    days = visits.withColumn("new", (F.col("full_date") == first).cast("int")).select(
        F.date_format("full_date", "yyyy-MM-dd").alias("day"), "year_month",
        F.col("year").cast("string").alias("year_text"), "sales", "qty", "orders", "new")
    agg = days.groupingSets(
        [["day"], ["year_month"], ["year_text"]], "day", "year_month", "year_text",
    ).agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("double").alias("TotalSales"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("TotalQty"),
        F.sum("orders").alias("OrderCount"), F.sum("new").alias("_customers"))
    grain = (F.when(F.col("day").isNotNull(), F.lit("daily"))
             .when(F.col("year_month").isNotNull(), F.lit("monthly")).otherwise(F.lit("yearly")))
    return agg.select(
        grain.alias("grain"), F.coalesce("day", "year_month", "year_text").alias("period"),
        "TotalSales", "TotalQty", "OrderCount",
        F.when(grain == "yearly", F.col("_customers")).alias("UniqueCustomers"),
    ).orderBy("grain", "period")


def olap_drilldown(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Sales at year, quarter, month and day grains with their parent keys."""
    f = _calendar_facts(fact, dim_date).select(
        "year", "quarter", F.col("month_number").alias("month"), "full_date", "line_total")
    agg = f.rollup("year", "quarter", "month", "full_date").agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("double").alias("TotalSales"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits (year, quarter, month, day): 0 = day ... 15 = grand total.
    grain = (F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month")
             .when(F.col("_gid") == 3, "quarter").when(F.col("_gid") == 7, "year"))
    return (agg.where(F.col("_gid") != 15)
            .select(grain.alias("grain"), "year", "quarter", "month", "full_date", "TotalSales")
            .orderBy("year", "quarter", "month", "full_date"))


def olap_slice(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
               color: str = "Black") -> DataFrame:
    """Monthly sales and qty of the products of one colour, case-insensitively."""
    wanted = dim_product.where(standard_color(F.col("color")) == standard_color(F.lit(color)))
    f = (fact.join(wanted.select("product_key"), "product_key", "left_semi")
         .join(dim_date, "date_key"))
    return (f.groupBy("year_month").agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("double").alias("TotalSales"),
        F.coalesce(F.sum("order_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("TotalQty"))
        .orderBy("year_month"))


def olap_dice(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
              colors=("Black", "Silver"), years=(2022, 2024), online_only: bool = False) -> DataFrame:
    """Sales and qty by product name, colour and month over chosen colours, years and channel.

    The dimensions are filtered before the join, so only matching keys meet
    the fact.
    """
    prod = dim_product.where(F.col("color").isin(*colors)).select("product_key", "name", "color")
    days = dim_date.where(F.col("year").between(*years)).select("date_key", "year_month")
    f = fact if not online_only else fact.where(F.col("online_order_flag") == 1)
    joined = f.join(prod, "product_key").join(days, "date_key")
    agg = joined.groupBy("name", "color", "year_month").agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).alias("_sales"),
        F.coalesce(F.sum("order_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("TotalQty"))
    return (agg.orderBy(F.desc("_sales"), "name", "color", "year_month")
            .select("name", "color", "year_month", F.col("_sales").cast("double").alias("TotalSales"),
                    "TotalQty"))
