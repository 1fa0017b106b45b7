"""Exact and approximate quantiles that never gather a column into one task.

Exact quantiles use linear interpolation between the order statistics at
position ``(n - 1) * p`` (the usual linear definition, as in ``percentile``).  Spark's
built-in exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a high-cardinality column over a
very large table.  Here the values are first reduced to distinct
``(value, multiplicity)`` pairs (a map-side combined aggregate, so a hot value
is a single row), and the order statistics are then found by selection:

1. count rows and distinct values per group (one small aggregate);
2. while a group's candidate range still holds more than
   ``max_group_values`` distinct values, split the range at approximate
   quantiles of its values and keep only the sub-range holding the wanted
   rank (each round shrinks the range by about ``fanout``);
3. rank the few remaining candidates with a window partitioned by group and
   target, whose size is bounded by ``max_group_values``.

Only per-group summaries (counts and ``fanout`` split points) reach the
driver.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

_TARGET = "_target_rank"


def _distinct_counts(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    return (values.where(F.col(value).isNotNull())
            .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_mult")))


def _rank_targets(n: int, probs: list[float]) -> list[int]:
    ranks = set()
    for p in probs:
        pos = (n - 1) * p
        k = int(math.floor(pos))
        ranks.add(k)
        ranks.add(min(k + 1, n - 1))
    return sorted(ranks)


def _bracket(stats: dict, key: tuple, n: int, p: float):
    """The order statistics around position ``(n - 1) * p`` and the fraction between them.

    For decimal values the fraction is exact, so the interpolated quantile is
    the exact decimal (ties round as written, not as binary floats do).
    """
    k = int(math.floor((n - 1) * p))
    lo_v = stats[(key, k)]
    hi_v = stats[(key, min(k + 1, n - 1))]
    if isinstance(lo_v, Decimal):
        t = Decimal(n - 1) * Decimal(repr(p)) - k
    else:
        t = (n - 1) * p - k
    return lo_v, hi_v, t


def _lerp(a, b, t):
    """Linear interpolation, evaluated from the nearer end for stability."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


def exact_quantiles(values: DataFrame, groups: list[str], value: str,
                    probs: list[float], max_group_values: int = 1_000_000,
                    fanout: int = 64) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``groups``.

    Returns one row per group that has at least one non-NULL value, with
    ``groups``, ``n`` (non-NULL count) and ``q0 .. q{k-1}`` (doubles) for the
    requested probabilities.  Groups with no value give no row.
    """
    spark = values.sparkSession
    counts = distinct_counts(values, groups, value)
    try:
        return quantiles_of_counts(counts, groups, value, probs, max_group_values, fanout)
    finally:
        counts.unpersist()


def distinct_counts(values: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Distinct non-NULL values per group with their multiplicity ``_mult``, persisted.

    Every selection pass reads the distinct values again; they are kept
    (spilling to disk when large) rather than recomputed.  The caller
    unpersists them.
    """
    counts = _distinct_counts(values.select(*groups, value), groups, value)
    return counts.persist(StorageLevel.MEMORY_AND_DISK)


def quantiles_of_counts(counts: DataFrame, groups: list[str], value: str, probs: list[float],
                        max_group_values: int = 1_000_000, fanout: int = 64) -> DataFrame:
    """:func:`exact_quantiles` over a table of distinct values with multiplicities."""
    rows = quantile_rows(counts, groups, value, probs, max_group_values, fanout)
    rows = [r[:len(groups) + 1] + tuple(float(q) for q in r[len(groups) + 1:]) for r in rows]
    schema = T.StructType([counts.schema[g] for g in groups] + [T.StructField("n", T.LongType())]
                          + [T.StructField(f"q{i}", T.DoubleType()) for i in range(len(probs))])
    return counts.sparkSession.createDataFrame(rows, schema)


def quantile_rows(counts: DataFrame, groups: list[str], value: str, probs: list[float],
                  max_group_values: int = 1_000_000, fanout: int = 64) -> list[tuple]:
    """The exact quantiles as driver-side tuples ``(*group, n, q0, q1, ...)``.

    A bounded summary (one tuple per group); used where the numbers become
    literals of a later plan.
    """
    spark = counts.sparkSession
    values = counts
    sizes = counts.groupBy(*groups).agg(F.sum("_mult").alias("n"),
                                        F.count(F.lit(1)).alias("_distinct")).collect()
    if not sizes:
        return []

    # One selection target per (group, wanted rank): an interval (lo, hi] of
    # values and the number of rows at or below lo.
    targets = []
    for row in sizes:
        key = tuple(row[g] for g in groups)
        for rank in _rank_targets(row["n"], probs):
            targets.append({"key": key, "rank": rank, "lo": None, "hi": None, "base": 0,
                            "distinct": row["_distinct"]})

    key_fields = [values.schema[g] for g in groups]
    target_schema = T.StructType(key_fields + [
        T.StructField(_TARGET, T.LongType()), T.StructField("_lo", T.DoubleType()),
        T.StructField("_hi", T.DoubleType()), T.StructField("_base", T.LongType())])

    def target_frame(items):
        rows = [tuple(t["key"]) + (t["rank"], t["lo"], t["hi"], t["base"]) for t in items]
        return spark.createDataFrame(rows, target_schema)

    def in_range(df):
        lo_ok = F.col("_lo").isNull() | (F.col(value) > F.col("_lo"))
        hi_ok = F.col("_hi").isNull() | (F.col(value) <= F.col("_hi"))
        return df.where(lo_ok & hi_ok)

    while True:
        wide = [t for t in targets if t["distinct"] > max_group_values]
        if not wide:
            break
        frame = target_frame(wide)
        cand = in_range(counts.join(F.broadcast(frame), groups))
        probs_split = [i / fanout for i in range(1, fanout)]
        splits = (cand.groupBy(*groups, _TARGET)
                  .agg(F.percentile_approx(value, probs_split, 10000).alias("_splits"))
                  .collect())
        split_rows = []
        for row in splits:
            for idx, s in enumerate(sorted(set(row["_splits"]))):
                split_rows.append(tuple(row[g] for g in groups) + (row[_TARGET], idx, float(s)))
        split_schema = T.StructType(key_fields + [
            T.StructField(_TARGET, T.LongType()), T.StructField("_idx", T.IntegerType()),
            T.StructField("_split", T.DoubleType())])
        split_frame = spark.createDataFrame(split_rows, split_schema)
        below = (cand.join(F.broadcast(split_frame), [*groups, _TARGET])
                 .where(F.col(value) <= F.col("_split"))
                 .groupBy(*groups, _TARGET, "_idx", "_split")
                 .agg(F.sum("_mult").alias("_rows"), F.count(F.lit(1)).alias("_vals"))
                 .collect())
        by_target: dict = {}
        for row in below:
            k = (tuple(row[g] for g in groups), row[_TARGET])
            by_target.setdefault(k, []).append((row["_idx"], row["_split"], row["_rows"], row["_vals"]))
        for t in wide:
            before = t["distinct"]
            steps = sorted(by_target.get((t["key"], t["rank"]), []))
            lo, base, seen_vals = t["lo"], t["base"], 0
            chosen = None
            for _, split, rows_below, vals_below in steps:
                if t["base"] + rows_below > t["rank"]:
                    chosen = (split, vals_below)
                    break
                lo, base, seen_vals = split, t["base"] + rows_below, vals_below
            if chosen is None:
                t["lo"], t["base"] = lo, base
                t["distinct"] = t["distinct"] - seen_vals
            else:
                t["lo"], t["hi"], t["base"] = lo, chosen[0], base
                t["distinct"] = chosen[1] - seen_vals
            if t["distinct"] >= before:
                # No narrowing possible (split points collapsed): rank what is left.
                t["distinct"] = 0

    frame = target_frame(targets)
    cand = in_range(counts.join(F.broadcast(frame), groups))
    w = Window.partitionBy(*groups, _TARGET).orderBy(value)
    ranked = cand.withColumn("_through", F.col("_base") + F.sum("_mult").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    picked = (ranked.where((F.col("_through") - F.col("_mult") <= F.col(_TARGET))
                           & (F.col(_TARGET) < F.col("_through")))
              .select(*groups, _TARGET, F.col(value).alias("_v")))

    # The picked order statistics are a bounded summary: groups x ranks rows.
    stats: dict = {}
    for row in picked.collect():
        stats[(tuple(row[g] for g in groups), row[_TARGET])] = row["_v"]
    out_rows = []
    for row in sizes:
        key = tuple(row[g] for g in groups)
        n = row["n"]
        qs = []
        for p in probs:
            lo_v, hi_v, t = _bracket(stats, key, n, p)
            qs.append(_lerp(lo_v, hi_v, t))
        out_rows.append(key + (n,) + tuple(qs))
    return out_rows


def approx_quantiles(values: DataFrame, groups: list[str], value: str,
                     probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Quantiles from a bounded-memory sketch, rank error at most ``n / accuracy``.

    Each returned quantile is a value of the column.  Same output shape as
    :func:`exact_quantiles`.
    """
    agg = (values.where(F.col(value).isNotNull())
           .groupBy(*groups)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("_q")))
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
