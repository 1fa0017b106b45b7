"""Schema, NULL-key, duplicate and outlier validation of the source extracts.

Rows are tagged once per table and every report, zone and cleaned table is a
projection of the tagged rows:

* ``_null_key``        any key column is NULL;
* ``_first_row_order`` table order of the first row with the same key;
* ``_is_duplicate``    a later row of a repeated key;
* ``_is_outlier``      a kept row with an outlier column outside its fences.

The first row per key comes from a ``min`` aggregate over the keys, of which only
those that several rows have are joined back, rather than from a window over the key: the
aggregate combines map-side, so a key holding a large share of the rows never lands in one
task.  Where the repeated keys are stored first (see ``repeated_keys``), the join is planned by
their size, and whole rows are only shuffled when a large part of the table is repeated.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.parse import parse_number_sql
from starloom.functions.text import ident, literal
from starloom.operators.quantiles import approx_quantiles, distinct_counts, quantile_rows
from starloom.specs import COMMON_DECIMAL, LINEAGE_COLUMNS, PARSED_TYPES, ROW_ORDER, SOURCES, TableSpec

NULL_KEY_REASON = "NULL in key column(s): "
DUPLICATE_REASON = "Duplicate key: "
OUTLIER_REASON = "IQR outlier detected"
IQR_MULTIPLIER = 1.5

# Columns this package adds to a read table; they are not stored columns.
INTERNAL_COLUMNS = frozenset((*LINEAGE_COLUMNS, ROW_ORDER, "_null_key", "_first_row_order",
                              "_is_duplicate", "_is_outlier", "_validation_reason"))


def null_key_sql(keys) -> str:
    return "(" + " OR ".join(f"{ident(k)} IS NULL" for k in keys) + ")"


def null_key(keys) -> Column:
    """True when any key column is NULL."""
    return F.expr(null_key_sql(keys))


def repeated_keys(df: DataFrame, keys, order_col: str = ROW_ORDER) -> DataFrame:
    """Each complete key that several rows have, with the table order of its first row."""
    return (df.where(f"NOT {null_key_sql(keys)}").groupBy(*keys)
            .agg(F.min(order_col).alias("_first_row_order"), F.count(F.lit(1)).alias("_rows"))
            .where("_rows > 1").drop("_rows"))


def without_later_rows(df: DataFrame, keys, repeated: DataFrame, order_col: str = ROW_ORDER) -> DataFrame:
    """The first row of each complete key, given the table's :func:`repeated_keys`."""
    held = repeated.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
                           F.col("_first_row_order").alias("_first"))
    later = " AND ".join(f"{ident(k)} = _key_{i}" for i, k in enumerate(keys)) + f" AND {ident(order_col)} <> _first"
    return df.where(f"NOT {null_key_sql(keys)}").join(held, F.expr(later), "left_anti")


def tag_rows(df: DataFrame, keys, order_col: str = ROW_ORDER, repeated: DataFrame | None = None) -> DataFrame:
    """Add ``_null_key``, ``_first_row_order`` and ``_is_duplicate``.

    Without a stored key column, every row has a missing key.  ``repeated`` may hold the table's
    :func:`repeated_keys`, already stored.
    """
    keys = list(keys)
    if not set(keys) <= set(df.columns):
        return df.selectExpr("*", "true AS _null_key", "CAST(NULL AS BIGINT) AS _first_row_order",
                             "false AS _is_duplicate")
    firsts = (repeated if repeated is not None else repeated_keys(df, keys, order_col)).withColumnRenamed(
        "_first_row_order", "_first")
    first = f"CASE WHEN NOT {null_key_sql(keys)} THEN coalesce(_first, {ident(order_col)}) END AS _first_row_order"
    return df.join(firsts, keys, "left").selectExpr("*", first).drop("_first").selectExpr(
        "*", f"{null_key_sql(keys)} AS _null_key",
        f"(NOT {null_key_sql(keys)} AND {ident(order_col)} <> _first_row_order) AS _is_duplicate")


def kept_rows(tagged: DataFrame) -> DataFrame:
    """Rows left after removing NULL keys and later duplicates."""
    return tagged.where("NOT _null_key AND NOT _is_duplicate")


# --------------------------------------------------------------------------
# Schema
# --------------------------------------------------------------------------

def schema_check(columns, spec: TableSpec) -> tuple[list[str], list[str]]:
    """Missing required columns and extra stored columns, both sorted."""
    stored = [c for c in columns if c not in INTERNAL_COLUMNS]
    missing = sorted(c for c in spec.required if c not in stored)
    extra = sorted(c for c in stored if c not in spec.required)
    return missing, extra


def validate_schema(spark: SparkSession, tables: dict[str, DataFrame],
                    specs=SOURCES) -> DataFrame:
    """One row per table: missing and extra columns, passed when none missing.

    Works on the tables' schemas only; no data is read.
    """
    rows = []
    for spec in specs:
        cols = tables[spec.name].columns if spec.name in tables else []
        missing, extra = schema_check(cols, spec)
        rows.append((spec.name, missing, extra, not missing))
    schema = "table_name string, missing array<string>, extra array<string>, passed boolean"
    return spark.createDataFrame(rows, schema)


# --------------------------------------------------------------------------
# NULL keys and duplicates
# --------------------------------------------------------------------------

def null_key_rows(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantined NULL-key rows: table_name, row_order, reason."""
    reason = NULL_KEY_REASON + ", ".join(spec.keys)
    return (tagged.where(F.col("_null_key"))
            .select(F.lit(spec.name).alias("table_name"),
                    F.col(ROW_ORDER).cast("bigint").alias("row_order"),
                    F.lit(reason).alias("reason")))


def duplicate_rows(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Later rows of a repeated key: table_name, row_order, first_row_order, reason."""
    reason = DUPLICATE_REASON + ", ".join(spec.keys)
    return (tagged.where(F.col("_is_duplicate"))
            .select(F.lit(spec.name).alias("table_name"),
                    F.col(ROW_ORDER).cast("bigint").alias("row_order"),
                    F.col("_first_row_order").cast("bigint").alias("first_row_order"),
                    F.lit(reason).alias("reason")))


def null_key_report(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Per table: total rows, NULL-key rows and the rest."""
    return tagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_null_key")).alias("null_key_rows"),
    ).select(F.lit(spec.name).alias("table_name"), "total", "null_key_rows",
             (F.col("total") - F.col("null_key_rows")).alias("rest"))


def duplicate_report(tagged: DataFrame, spec: TableSpec) -> DataFrame:
    """Per table: rows with complete keys, unique keys and duplicates."""
    return tagged.where(~F.col("_null_key")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_is_duplicate")).alias("duplicates"),
    ).select(F.lit(spec.name).alias("table_name"), "total",
             (F.col("total") - F.col("duplicates")).alias("unique"), "duplicates")


# --------------------------------------------------------------------------
# Outliers
# --------------------------------------------------------------------------

def outlier_values(kept: DataFrame, spec: TableSpec) -> DataFrame:
    """Parsed outlier-column values in long form: table_name, column_name, value."""
    cols = [c for c in spec.outlier_columns if c in kept.columns]
    if not cols:
        return None
    stacked = kept.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), parsed_value(c).alias("value"))
        for c in cols])).alias("_v"))
    return stacked.select(F.lit(spec.name).alias("table_name"), "_v.column_name", "_v.value")


def parsed_value(column: str) -> Column:
    """A numeric text column parsed as when cleaned, widened to a common decimal."""
    typ = PARSED_TYPES.get(column, COMMON_DECIMAL)
    return F.expr(f"CAST({parse_number_sql(ident(column), typ)} AS {COMMON_DECIMAL})")


def fences(kept_by_table: dict[str, DataFrame], specs=SOURCES, exact: bool = True,
           multiplier: float = IQR_MULTIPLIER, accuracy: int = 10000,
           with_outliers: bool = False) -> dict:
    """Quartiles and fences per (table, column) with at least one value.

    Returns ``{(table, column): (q1, q3, iqr, lower, upper)}``, a bounded
    summary (one entry per screened column); with ``with_outliers`` each entry
    also ends with the number of values strictly outside its fences.
    """
    parts = [outlier_values(kept_by_table[s.name], s) for s in specs
             if s.outlier_columns and s.name in kept_by_table]
    parts = [p for p in parts if p is not None]
    if not parts:
        return {}
    values = reduce(DataFrame.unionByName, parts)
    groups = ["table_name", "column_name"]
    counts = distinct_counts(values, groups, "value")
    try:
        if exact:
            found = quantile_rows(counts, groups, "value", [0.25, 0.75])
        else:
            found = [tuple(r) for r in approx_quantiles(
                values, groups, "value", [0.25, 0.75], accuracy).collect()]
        out = {}
        k = Decimal(repr(multiplier))
        for table, column, _, q1, q3 in found:
            # Exact decimal arithmetic: a value on a fence is compared exactly.
            q1, q3 = Decimal(str(q1)), Decimal(str(q3))
            iqr = q3 - q1
            out[(table, column)] = (q1, q3, iqr, q1 - k * iqr, q3 + k * iqr)
        if with_outliers and out:
            outside = " ".join(
                f"WHEN table_name = {literal(t)} AND column_name = {literal(c)} "
                f"THEN value < {_decimal(b[3])} OR value > {_decimal(b[4])}" for (t, c), b in out.items())
            found = (counts.where(f"CASE {outside} ELSE false END")
                     .groupBy(*groups).agg(F.sum("_mult").alias("n")).collect())
            n = {(r["table_name"], r["column_name"]): int(r["n"]) for r in found}
            out = {k: v + (n.get(k, 0),) for k, v in out.items()}
        return out
    finally:
        counts.unpersist()


def _decimal(x) -> str:
    return f"CAST('{x}' AS DECIMAL(38,12))"


def outlier_flag(table: str, columns, bounds: dict) -> Column:
    """True when any parsed column lies strictly outside its fences."""
    tests = []
    for c in columns:
        if (table, c) not in bounds:
            continue
        lower, upper = bounds[(table, c)][3:5]
        v = parse_number_sql(ident(c), PARSED_TYPES.get(c, COMMON_DECIMAL))
        tests.append(f"coalesce({v} < {_decimal(lower)} OR {v} > {_decimal(upper)}, false)")
    return F.expr(" OR ".join(tests) if tests else "false")


def iqr_bounds(spark: SparkSession, kept_by_table: dict[str, DataFrame], specs=SOURCES,
               exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Quartiles, IQR, fences and outlier count per screened column."""
    bounds = fences(kept_by_table, specs, exact=exact, accuracy=accuracy, with_outliers=True)
    rows = [(t, c, *[float(x) for x in b[:5]], b[5]) for (t, c), b in bounds.items()]
    schema = ("table_name string, column_name string, q1 double, q3 double, iqr double, "
              "lower double, upper double, outliers bigint")
    return spark.createDataFrame(rows, schema)


def flag_outliers(tagged: DataFrame, spec: TableSpec, bounds: dict) -> DataFrame:
    """Add ``_is_outlier``: a kept row with any outlier column outside its fences."""
    flag = outlier_flag(spec.name, spec.outlier_columns, bounds)
    kept = ~F.col("_null_key") & ~F.col("_is_duplicate")
    return tagged.withColumn("_is_outlier", kept & flag)


# --------------------------------------------------------------------------
# Whole-table validation
# --------------------------------------------------------------------------

def tag_sources(sources: dict[str, DataFrame], specs=SOURCES, exact: bool = True):
    """Tag every source table; returns (tagged tables with ``_is_outlier``, fences)."""
    tagged = {s.name: tag_rows(sources[s.name], s.keys) for s in specs if s.name in sources}
    bounds = fences({n: kept_rows(t) for n, t in tagged.items()}, specs, exact=exact)
    flagged = {s.name: flag_outliers(tagged[s.name], s, bounds) for s in specs if s.name in tagged}
    return flagged, bounds


def with_validation_reason(flagged: DataFrame, spec: TableSpec) -> DataFrame:
    """The row's quarantine reason, NULL for valid rows that are not outliers."""
    return flagged.withColumn(
        "_validation_reason",
        F.when(F.col("_null_key"), F.lit(NULL_KEY_REASON + ", ".join(spec.keys)))
        .when(F.col("_is_duplicate"), F.lit(DUPLICATE_REASON + ", ".join(spec.keys)))
        .when(F.col("_is_outlier"), F.lit(OUTLIER_REASON)))


def validate_all(flagged: dict[str, DataFrame], specs=SOURCES) -> DataFrame:
    """Per table: raw, invalid, duplicate, valid and outlier counts with the schema check."""
    parts = []
    for spec in specs:
        if spec.name not in flagged:
            continue
        df = flagged[spec.name]
        missing, _ = schema_check(df.columns, spec)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("_null_key")).alias("invalid"),
            F.count_if(F.col("_is_duplicate")).alias("duplicates"),
            F.count_if(F.col("_is_outlier")).alias("outliers"),
        ).select(
            F.lit(spec.name).alias("table_name"), "raw_rows",
            F.lit(len(missing)).cast("int").alias("missing_columns"), "invalid",
            (F.col("raw_rows") - F.col("invalid")).alias("after_nulls"), "duplicates",
            (F.col("raw_rows") - F.col("invalid") - F.col("duplicates")).alias("valid"),
            "outliers", F.lit(not missing).alias("schema_passed")))
    return reduce(DataFrame.unionByName, parts)


def zone_counts(flagged: dict[str, DataFrame], specs=SOURCES) -> DataFrame:
    """Rows per table and zone: valid, invalid, duplicates, outliers."""
    report = validate_all(flagged, specs)
    return report.select("table_name", F.explode(F.array(
        F.struct(F.lit("valid").alias("zone"), F.col("valid").alias("row_count")),
        F.struct(F.lit("invalid").alias("zone"), F.col("invalid").alias("row_count")),
        F.struct(F.lit("duplicates").alias("zone"), F.col("duplicates").alias("row_count")),
        F.struct(F.lit("outliers").alias("zone"), F.col("outliers").alias("row_count")),
    )).alias("z")).select("table_name", "z.zone", F.col("z.row_count").cast("bigint"))


def zone_rows(flagged: DataFrame, spec: TableSpec, zone: str) -> DataFrame:
    """The rows of one zone with all source columns, lineage and reason."""
    df = with_validation_reason(flagged, spec)
    cond = {
        "invalid": F.col("_null_key"),
        "duplicates": F.col("_is_duplicate"),
        "valid": ~F.col("_null_key") & ~F.col("_is_duplicate"),
        "outliers": F.col("_is_outlier"),
    }[zone]
    keep = [c for c in df.columns if c not in ("_null_key", "_is_duplicate", "_first_row_order")]
    return df.where(cond).select(*keep)

