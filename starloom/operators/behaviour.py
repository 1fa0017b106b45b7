"""What customers buy together, whether they come back, and which accounts belong to one buyer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.components import components
from starloom.session import new_run_folder, settings
from starloom.sources.staging import stage

PAIR_BLOCK = 200  # products of an order that one task pairs with each other
PAIR_INPUT = "4m"  # shuffled bytes for one task; products pack small and grow to many pairs in memory


def bought_together(lines: DataFrame, most: int = 5, block: int = PAIR_BLOCK) -> DataFrame:
    """For each product, the ``most`` products found in most of its orders.

    Every product counts once in an order.  The products of a large order are dealt into
    blocks, and each two blocks are paired on their own, so that an order of any size spreads
    over many tasks; pairs are added up before they are shuffled, so popular products don't
    gather either.  What each order holds is read several times and is therefore written first:
    otherwise one task would join the lines to their orders for each of these uses at once.
    """
    spark, folder = lines.sparkSession, new_run_folder(lines.sparkSession, "baskets")
    items = stage(spark, lines.select("SalesOrderID", "ProductID").distinct(), os.path.join(folder, "items"))
    sizes = items.groupBy("SalesOrderID").agg(F.expr(f"CAST(ceil(count(1) / {block}) AS INT)").alias("blocks"))
    dealt = (items.join(sizes, "SalesOrderID").withColumn("own", F.expr("CAST(pmod(hash(ProductID), blocks) AS INT)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .selectExpr("SalesOrderID", "ProductID", "own", "least(own, other) AS low", "greatest(own, other) AS high"))
    pairs = (dealt.alias("x").join(dealt.alias("y"), ["SalesOrderID", "low", "high"])
             .where("x.ProductID < y.ProductID AND (x.own <> y.own OR low = high)")
             .groupBy(F.col("x.ProductID").alias("a"), F.col("y.ProductID").alias("b"))
             .agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.select(F.explode(F.expr("array(struct(a AS ProductID, b AS companion_id), struct(b AS ProductID, a AS companion_id))")).alias("p"),
                        "orders_together").select("p.*", "orders_together")
    best = Window.partitionBy("ProductID").orderBy(F.desc("orders_together"), "companion_id")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": PAIR_INPUT}):
        top = stage(spark, both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most), os.path.join(folder, "best"))
    orders = items.groupBy("ProductID").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(orders, "ProductID").selectExpr("ProductID", "CAST(rank AS INT) AS rank", "companion_id", "orders_together",
                                                    "CAST(orders_together AS DOUBLE) / orders AS share")


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them order in each later month.

    Lines are first added up by customer and month; what follows has a row for each of those.
    """
    monthly = (lines.where("OrderDate IS NOT NULL").groupBy("CustomerID", F.expr("trunc(OrderDate, 'MM')").alias("month"))
               .agg(F.sum("LineTotal").alias("sales")))
    first = monthly.groupBy("CustomerID").agg(F.min("month").alias("first"))
    cohorts = (monthly.join(first, "CustomerID").groupBy("first", "month")
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").alias("sales")))
    size = F.first("customers").over(Window.partitionBy("first").orderBy("month"))
    return (cohorts.withColumn("cohort_size", size)
            .selectExpr("date_format(first, 'yyyy-MM') AS cohort_month", "CAST(months_between(month, first) AS INT) AS months_since",
                        "customers", "cohort_size", "CAST(customers AS DOUBLE) / cohort_size AS retention",
                        "CAST(coalesce(sales, 0) AS DOUBLE) AS TotalSales"))


def linked_customers(headers: DataFrame) -> DataFrame:
    """Groups of customers who share a credit card or an address, directly or through others.

    Every customer of a card or address is linked to the lowest one, so a card that a third of
    all customers use gives one link for each of them and no pairs.  A customer who shares
    nothing is a group of one.
    """
    used = (headers.where("CustomerID IS NOT NULL")
            .select("CustomerID", F.explode(F.expr("""array(struct('card' AS kind, CreditCardID AS id),
                struct('address' AS kind, BillToAddressID AS id), struct('address' AS kind, ShipToAddressID AS id))""")).alias("used"))
            .select("CustomerID", "used.*").distinct())
    shared = used.where("id IS NOT NULL")
    lowest = shared.groupBy("kind", "id").agg(F.min("CustomerID").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(shared.join(lowest, ["kind", "id"]).selectExpr("CustomerID AS a", "b"))
    members = (used.select("CustomerID").distinct().join(groups, F.col("CustomerID") == F.col("node"), "left")
               .selectExpr("CustomerID", "coalesce(label, CustomerID) AS group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("CustomerID", "group_id", "group_size")
