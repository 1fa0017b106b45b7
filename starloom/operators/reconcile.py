"""Orders whose header amounts and lines disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_amounts(headers: DataFrame, lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """One row per order found on either side, with the first thing that is wrong with it.

    Takes cleaned headers and lines, one row per key.  Differences are taken in exact decimals.
    """
    totals = lines.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("line_count"), F.expr("CAST(coalesce(sum(LineTotal), 0) AS DECIMAL(34,6))").alias("lines_total"),
        F.expr("bool_or(LineTotal IS NULL)").alias("unread"))
    known = headers.selectExpr("SalesOrderID", "SubTotal", "TaxAmt", "Freight", "TotalDue", "true AS has_header")
    status = f"""CASE WHEN has_header IS NULL THEN 'NO_HEADER'
        WHEN line_count IS NULL THEN 'NO_LINES'
        WHEN unread OR SubTotal IS NULL OR TaxAmt IS NULL OR Freight IS NULL OR TotalDue IS NULL THEN 'UNREADABLE'
        WHEN abs(SubTotal - lines_total) > {tolerance}BD THEN 'LINES_DIFFER'
        WHEN abs(TotalDue - (SubTotal + TaxAmt + Freight)) > {tolerance}BD THEN 'DUE_DIFFERS'
        ELSE 'OK' END AS status"""
    return known.join(totals, "SalesOrderID", "full_outer").selectExpr(
        "SalesOrderID", "coalesce(line_count, 0L) AS line_count", "CAST(coalesce(lines_total, 0) AS DECIMAL(34,6)) AS lines_total",
        "SubTotal", "TotalDue", status)
