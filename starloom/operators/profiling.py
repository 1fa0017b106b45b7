"""Profiles of the stored source tables: shapes, NULLs, numeric summaries, samples.

Each table is profiled with one aggregate whose single row is then turned
into one row per column, so a profile costs one scan per table.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quantiles import distinct_counts, quantile_rows
from starloom.operators.validation import parsed_value
from starloom.specs import ROW_ORDER


def stored_columns(df: DataFrame) -> list:
    """The stored fields of a read table (package columns left out)."""
    return [f for f in df.schema.fields if not f.name.startswith("_")]


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored column: position, type, non-NULL and NULL counts, NULL percent."""
    parts = []
    for name, df in tables.items():
        fields = stored_columns(df)
        stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
        rows = F.col("_rows")
        entries = [F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"), (rows - F.col(f"c{i}")).alias("nulls"))
            for i, f in enumerate(fields)]
        long = stats.select("_rows", F.inline(F.array(*entries)))
        # Decimal division, so a half-way percentage rounds up as written.
        pct = F.expr("CASE WHEN _rows > 0 THEN CAST(round(CAST(nulls AS DECIMAL(38,0)) * 100 / "
                     "_rows, 1) AS DOUBLE) ELSE 0.0D END")
        parts.append(long.select(F.lit(name).alias("table_name"), "position", "column_name",
                                 "data_type", "non_null", "nulls", pct.alias("null_pct")))
    return reduce(DataFrame.unionByName, parts)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and stored-column counts per table, plus a TOTAL row."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(len(stored_columns(df))).alias("column_count"))
        for name, df in tables.items()]
    each = reduce(DataFrame.unionByName, parts)
    total = each.agg(F.lit("TOTAL").alias("table_name"), F.sum("row_count").alias("row_count"),
                     F.sum("column_count").cast("int").alias("column_count"))
    return each.unionByName(total)


def profile_numeric(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """count, mean, std, min, quartiles and max of parsed numeric columns.

    Values are parsed as the cleaned tables parse them (decimals of each
    column's type); statistics are over non-NULL values and rounded half-up to
    2 decimals.  Mean, extremes and the exact quartiles are computed in
    decimal, so a value that lies exactly half-way rounds up.
    """
    parts = []
    for name, cols in columns.items():
        df = tables[name]
        present = [c for c in cols if c in df.columns]
        if not present:
            continue
        parts.append(df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     parsed_value(c).alias("value")) for c in present]))))
    values = reduce(DataFrame.unionByName, parts)
    groups = ["table_name", "column_name"]
    # Every statistic comes from the distinct values with their multiplicities,
    # read once and kept for the passes below; each result is one row per column.
    counts = distinct_counts(values, groups, "value")
    try:
        found = {(t, c): qs for t, c, _, *qs in
                 quantile_rows(counts, groups, "value", [0.25, 0.5, 0.75])}
        first = counts.groupBy(*groups).agg(
            F.expr("sum(_mult) AS n"), F.expr("sum(value * _mult) AS total"),
            F.expr("min(value) AS lo"), F.expr("max(value) AS hi"))
        spread = (counts.join(first, groups)
                  .groupBy(*groups, "n", "total", "lo", "hi")
                  .agg(F.expr("sum(_mult * pow(CAST(value AS DOUBLE) - "
                              "CAST(total / n AS DOUBLE), 2)) AS ss"))
                  .collect())
    finally:
        counts.unpersist()

    def half_up(x):
        if x is None:
            return None
        return float(Decimal(str(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    rows = {}
    for r in spread:
        n = int(r["n"])
        mean = Decimal(str(r["total"])) / Decimal(n)
        std = math.sqrt(r["ss"] / (n - 1)) if n >= 2 else None
        qs = found[(r["table_name"], r["column_name"])]
        rows[(r["table_name"], r["column_name"])] = (
            n, half_up(mean), half_up(std) if std is not None else None, half_up(r["lo"]),
            *[half_up(q) for q in qs], half_up(r["hi"]))
    out = []
    for name, cols in columns.items():
        for c in cols:
            if name in tables and c in tables[name].columns:
                stats = rows.get((name, c), (0, None, None, None, None, None, None, None))
                out.append((name, c, *stats))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
         T.StructField("count", T.LongType())]
        + [T.StructField(f, T.DoubleType()) for f in ("mean", "std", "min", "p25", "p50", "p75", "max")])
    return values.sparkSession.createDataFrame(out, schema)


def profile_sample(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in table order with their 1-based row_number."""
    fields = [f.name for f in stored_columns(df)]
    first = df.orderBy(ROW_ORDER).limit(n)
    return (first.withColumn("row_number", F.row_number().over(Window.orderBy(ROW_ORDER)).cast("int"))
            .select("row_number", *fields).orderBy("row_number"))
