"""How many orders each product will be in next month, from the orders of earlier months.

A forecast is the product's mean monthly demand over some months before.  How many months
suits the whole catalogue is learned from the past: for each month, the span whose forecasts
were best over the twelve months before it is taken, and twelve months unless another span
was clearly better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USUAL = 12
SPANS = (USUAL, 3, 6, 24, 36)
CLEARLY = 0.98  # largest share of the usual span's squared error that lets another span replace it


def forecast(lines: DataFrame, months: int = 12) -> DataFrame:
    """Forecasts for the last ``months`` months and the month after, for every product ordered before.

    Takes sales lines.  Demand is the number of distinct orders in a calendar month.  Lines are
    first added up by product and month; each such row then counts towards the forecasts of the
    months that follow it, as far as they are wanted.  Undated lines don't count; without any
    dated line there are no forecasts.
    """
    month = "year(OrderDate) * 12 + month(OrderDate) - 1"
    demand = (lines.where("OrderDate IS NOT NULL").groupBy("ProductID", F.expr(month).alias("month"))
              .agg(F.count_distinct("SalesOrderID").alias("orders")))
    last = demand.agg(F.max("month")).first()[0]
    if last is None:
        last = 0
    first = last - 2 * months + 1  # the earlier half only shows which span did best
    # a product is known from its first month on, also where no order is recent enough to count
    known = demand.groupBy("ProductID").agg(F.min("month").alias("month")).selectExpr(
        "ProductID", "month", "0L AS orders", f"{last + 1} AS until")
    counted = demand.selectExpr("ProductID", "month", "orders", f"least(month + {max(SPANS)}, {last + 1}) AS until").union(known)
    wanted = (counted.withColumn("from", F.expr(f"greatest(month + 1, {first})")).where("from <= until")
              .withColumn("target", F.explode(F.expr("sequence(from, until)"))))
    means = [F.expr(f"sum(if(target - month <= {n}, orders, 0L)) / {n}D").alias(f"mean_{n}") for n in SPANS]
    actual = demand.selectExpr("ProductID", "month AS target", "orders AS actual")
    tried = (wanted.groupBy("ProductID", "target").agg(*means).join(actual, ["ProductID", "target"], "left")
             .withColumn("actual", F.expr(f"if(target <= {last}, coalesce(actual, 0L), NULL)")))
    errors = tried.where(f"target <= {last}").groupBy("target").agg(
        *(F.sum(F.expr(f"pow(mean_{n} - actual, 2)")).alias(f"error_{n}") for n in SPANS)).collect()  # a row a month
    spans = [_best_span([e for e in errors if t - months <= e["target"] < t]) for t in range(last - months + 1, last + 2)]
    chosen = f"element_at(array({', '.join(map(str, spans))}), target - {last - months})"
    mean = f"CASE {chosen} {' '.join(f'WHEN {n} THEN mean_{n}' for n in SPANS)} END"
    return (tried.where(f"target > {last - months}")
            .selectExpr("ProductID", "format_string('%04d-%02d', target DIV 12, target % 12 + 1) AS year_month",
                        f"{mean} AS forecast", "actual"))


def _best_span(errors: list) -> int:
    total = {n: sum(e[f"error_{n}"] for e in errors) for n in SPANS}
    best = min(SPANS, key=total.get)
    return best if total[best] < CLEARLY * total[USUAL] else USUAL
