"""Connected components of a table of links, by rounds of joins and grouped minima."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import new_run_folder
from starloom.sources.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and ``label`` and
    no row for nodes that are their own label.  Each round joins all neighbours of a node
    to the smallest of them, first the larger ones, then the smaller ones, so the number
    of rounds follows the logarithm of the longest chain.  A round is written to shared
    storage, which cuts the lineage and survives the loss of executors.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    edges = stage(spark, links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(),
                  os.path.join(folder, "0"))
    state, turn = None, 0
    while True:
        new = _mark(edges)
        if new == state or new[0] == 0:
            return edges.selectExpr("a AS node", "b AS label")
        state, turn = new, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").selectExpr("b AS a", "m AS b").where("a <> b")
                 .union(least.select("a", "m")).distinct())
        edges = stage(spark, small, os.path.join(folder, str(turn)))


def _mark(edges: DataFrame) -> tuple:
    """A count and a checksum that change whenever the set of links does."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
