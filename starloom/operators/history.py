"""Versions of catalogue rows over time, and sales read against the version of their day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.parse import parse_number_sql
from starloom.functions.text import strip_ws_sql
from starloom.operators.edits import CHUNK_REQUESTS, DELETE, INSERT
from starloom.specs import MONEY

TRACKED = ("Name", "Color", "StandardCost", "ListPrice")


def _tracked(image: str) -> Column:
    """The values that make a version, of a row or a row image."""
    values = [f"nullif({strip_ws_sql(f'{image}{c}')}, '') AS {c}" for c in TRACKED[:2]]
    values += [f"{parse_number_sql(f'{image}{c}', MONEY)} AS {c}" for c in TRACKED[2:]]
    return F.expr(f"struct({', '.join(values)})")


def product_history(catalogue: DataFrame, replayed: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each product's name, colour, cost and price with its period of validity.

    ``replayed`` is the change set applied to the catalogue, ``edits`` holds its request times.
    Rows of the starting catalogue are valid from the beginning (NULL).  An accepted insert, or
    an update that changes a tracked value, starts a version and ends the one before it; a
    delete ends it.  Versions go on counting after a delete and a new insert.

    Events of one product are numbered within chunks of request ids, and chunks are joined by
    one row each, so a product with very many edits spreads over many tasks.
    """
    before = F.when(F.col("action") != INSERT, _tracked("before."))
    changed = (replayed.where("accepted").select("change_id", "ProductID", "action", before.alias("old"), _tracked("after.").alias("new"))
               .withColumn("starts", F.col("action") != DELETE)
               .where((F.col("action").isin(INSERT, DELETE)) | ~F.col("old").eqNullSafe(F.col("new")))
               .join(edits.select("change_id", "requested_at"), "change_id")
               .selectExpr("ProductID", "change_id", "CAST(requested_at AS TIMESTAMP_NTZ) AS at", "starts", "new AS v"))
    first = catalogue.select("ProductID", F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("timestamp_ntz").alias("at"),
                             F.lit(True).alias("starts"), _tracked("").alias("v"))
    events = first.union(changed).withColumn("chunk", F.expr(f"coalesce(change_id DIV {CHUNK_REQUESTS}, -1L << 62)"))

    chunks = events.groupBy("ProductID", "chunk").agg(F.count_if("starts").alias("n"),
                                                      F.min_by(F.struct("at"), F.coalesce("change_id", F.lit(-1 << 62))).alias("head"))
    along = Window.partitionBy("ProductID").orderBy("chunk")
    earlier = F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chunks = chunks.select("ProductID", "chunk", earlier.alias("earlier"), F.lead("head").over(along).alias("next_head"))
    inside = Window.partitionBy("ProductID", "chunk").orderBy("change_id")
    numbered = events.withColumns({"number": F.count_if("starts").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
                                   "next": F.lead(F.struct("at")).over(inside)}).where("starts")
    end = F.coalesce("next", "next_head")
    return (numbered.join(chunks, ["ProductID", "chunk"])
            .select("ProductID", (F.col("number") + F.col("earlier")).cast("int").alias("version"), "v.*",
                    F.col("at").alias("valid_from"), end["at"].alias("valid_to"), end.isNull().alias("is_current")))


def sales_by_version(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """What each product sold and earned under every version of its cost and price.

    Sales of times that no version covers count under version 0.  Lines are added up by
    product and order time first, so the versions meet few rows however often a product sells.
    """
    whole = "LineTotal IS NOT NULL AND OrderQty IS NOT NULL"
    daily = lines.where("OrderDate IS NOT NULL").groupBy("ProductID", "OrderDate").agg(
        F.count(F.lit(1)).alias("lines"), F.expr("sum(CAST(OrderQty AS BIGINT))").alias("qty"), F.sum("LineTotal").alias("sales"),
        F.expr(f"sum(LineTotal) FILTER (WHERE {whole})").alias("earned"),
        F.expr(f"sum(CAST(OrderQty AS BIGINT)) FILTER (WHERE {whole})").alias("pieces"))
    at = "(v.valid_from IS NULL OR v.valid_from <= OrderDate) AND (v.valid_to IS NULL OR OrderDate < v.valid_to)"
    dated = daily.alias("d").join(versions.alias("v"), F.expr(f"d.ProductID = v.ProductID AND {at}"), "left")
    margin = "earned - CAST(pieces AS DECIMAL(15,0)) * StandardCost"
    return dated.groupBy("d.ProductID", F.expr("coalesce(version, 0)").alias("version")).agg(
        F.first("Name").alias("Name"), F.first("StandardCost").alias("StandardCost"), F.first("ListPrice").alias("ListPrice"),
        F.sum("lines").alias("line_count"), F.expr("coalesce(sum(qty), 0L)").alias("TotalQty"),
        F.expr("CAST(coalesce(sum(sales), 0) AS DECIMAL(34,6))").alias("TotalSales"),
        F.expr(f"CAST(coalesce(sum({margin}), 0) AS DECIMAL(34,6))").alias("Margin"))
