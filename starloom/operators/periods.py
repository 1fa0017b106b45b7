"""Figures that follow the calendar: price fences drawn from earlier months, and the order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 2_000  # quartiles then stand within about 0.2 % of their exact rank


def month_summaries(values: DataFrame) -> DataFrame:
    """Number and quantile sketch of each column's values by month.

    ``values`` has ``column_name``, ``year_month`` and ``v``.  Summaries of months can be merged,
    so the history of a later month is drawn from them and no old line is read again.
    """
    return (values.groupBy("column_name", "year_month")
            .agg(F.count(F.lit(1)).alias("n"), F.expr(f"kll_sketch_agg_double(v, {SKETCH_SIZE})").alias("sketch")))


def screened_values(lines: DataFrame) -> DataFrame:
    """Unit prices and line totals of dated lines, one a row."""
    pairs = "stack(2, 'UnitPrice', CAST(UnitPrice AS DOUBLE), 'LineTotal', CAST(LineTotal AS DOUBLE)) AS (column_name, v)"
    return lines.where("OrderDate IS NOT NULL").selectExpr("date_format(OrderDate, 'yyyy-MM') AS year_month", pairs).where("v IS NOT NULL")


def monthly_fences(values: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each month's values against fences of 1.5 interquartile ranges around those of all earlier months.

    A month without earlier values has no row.
    """
    now, past = summaries.alias("m"), summaries.alias("h")
    history = (now.join(past, F.expr("m.column_name = h.column_name AND h.year_month < m.year_month"))
               .groupBy("m.column_name", "m.year_month")
               .agg(F.sum("h.n").alias("history_values"), F.expr("kll_merge_agg_double(h.sketch)").alias("sketch"))
               .withColumns({q: F.expr(f"kll_sketch_get_quantile_double(sketch, {at}D)") for q, at in (("q1", 0.25), ("q3", 0.75))})
               .withColumns({"lower": F.expr("q1 - 1.5D * (q3 - q1)"), "upper": F.expr("q3 + 1.5D * (q3 - q1)")}).drop("sketch"))
    outside = F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper")))
    fences = ["column_name", "year_month", "history_values", "q1", "q3", "lower", "upper"]
    return (values.join(history, ["column_name", "year_month"]).groupBy(*fences)
            .agg(F.count(F.lit(1)).alias("month_values"), outside.alias("outliers")))


def order_backlog(headers: DataFrame) -> DataFrame:
    """Orders placed, shipped, open and overdue at the end of every day.

    Takes cleaned headers.  Orders become changes of the day's figures, which are added up
    before they are shuffled; what is summed along the calendar has one row a day.
    """
    dated = headers.where("OrderDate IS NOT NULL").selectExpr(
        "to_date(OrderDate) AS placed", "greatest(to_date(ShipDate), if(ShipDate IS NULL, NULL, to_date(OrderDate))) AS shipped",
        "greatest(to_date(OrderDate), if(DueDate IS NULL, NULL, date_add(to_date(DueDate), 1))) AS late", "DueDate IS NOT NULL AS due",
        "coalesce(TotalDue, 0) AS amount")
    counted = "struct({} AS day, {} AS placed, {} AS shipped, {} AS overdue, CAST({} AS DECIMAL(18,4)) AS amount)"
    changes = dated.select(F.explode(F.expr("array(" + ", ".join([
        counted.format("placed", 1, 0, 0, "amount"), counted.format("shipped", 0, 1, 0, "-amount"),
        counted.format("if(due AND (shipped IS NULL OR late < shipped), late, NULL)", 0, 0, 1, 0),
        counted.format("if(due AND late < shipped, shipped, NULL)", 0, 0, -1, 0)]) + ")")).alias("c")).select("c.*").where("day IS NOT NULL")
    daily = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("placed", "shipped", "overdue", "amount")))
    ends = daily.where("placed > 0 OR shipped > 0").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = ends.select(F.explode(F.expr("sequence(first, last)")).alias("day")).join(daily, "day", "left")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("overdue", "amount")}
    return days.select("day", F.coalesce("placed", F.lit(0).cast("bigint")).alias("placed"), F.coalesce("shipped", F.lit(0).cast("bigint")).alias("shipped"),
                       F.sum(F.coalesce(F.col("placed") - F.col("shipped"), F.lit(0))).over(so_far).alias("open_orders"),
                       total["overdue"].alias("overdue"), total["amount"].cast("decimal(28,4)").alias("open_amount"))
