"""Browsing the catalogue: literal search and fixed-size pages in stored order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.star import dense_number
from starloom.specs import ROW_ORDER

PAGE_SIZE = 25


def search(products: DataFrame, q: str | None,
           columns=("Name", "ProductID", "Color")) -> DataFrame:
    """Rows where the trimmed term occurs, ignoring case, in any of ``columns``.

    The term is a literal: '%', '_' and '*' match themselves.  An empty term
    keeps every row.
    """
    term = (q or "").strip().lower()
    if not term:
        return products
    hit = F.lit(False)
    for c in columns:
        if c in products.columns:
            hit = hit | F.coalesce(F.lower(F.col(c).cast("string")).contains(F.lit(term)), F.lit(False))
    return products.where(hit)


def paginate(products: DataFrame, page: int = 1, q: str = "", size: int = PAGE_SIZE) -> DataFrame:
    """One page of matching rows in stored order, with total, page count and page.

    Positions are dense over the matching rows (numbered in blocks, never in
    one task); the requested page is clamped to ``1..pages``.
    """
    rows = dense_number(search(products, q), "position", ROW_ORDER)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    pages = F.greatest(F.lit(1), F.ceil(F.col("total") / F.lit(size))).cast("bigint")
    bounds = total.select("total", pages.alias("pages")).withColumn(
        "page", F.least(F.greatest(F.lit(page), F.lit(1)), F.col("pages")).cast("int"))
    first = (F.col("page") - 1) * size + 1
    return (rows.crossJoin(bounds)
            .where((F.col("position") >= first) & (F.col("position") < first + size))
            .select("position", "ProductID", "Name", "Color", "ListPrice", "total", "pages", "page")
            .orderBy("position"))


def latest(df: DataFrame, order, n: int) -> DataFrame:
    """The last ``n`` rows of an ordered table, newest first, with a 1-based rank.

    ``order`` lists the ordering columns from newest to oldest (for example
    ``[F.desc("timestamp"), "id"]``); the sort is a top-k of ``n`` rows.
    """
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
