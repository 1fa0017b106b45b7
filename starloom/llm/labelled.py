"""Labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The part, of ``folds``, that a document belongs to by its id alone."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones each time, small enough to broadcast."""
    return F.broadcast(rows.orderBy(F.xxhash64(id_col), id_col).limit(most))


def sample_evenly(rows: DataFrame, id_col: str, group_col: str, most: int) -> DataFrame:
    """Ids of at most ``most`` rows as ``sample`` gives them, as many of each group as far as it has them."""
    sizes = F.broadcast(rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("group_rows")))
    rank = (F.xxhash64(id_col) / F.lit(2.0 ** 64) + 0.5) * F.col("group_rows")  # about the row's place in its group
    return F.broadcast(rows.join(sizes, group_col).orderBy(rank, id_col).limit(most).select(id_col))
