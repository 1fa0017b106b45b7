"""Reading stored extracts with their table order and lineage.

"Table order" is the storage order of a table: its files sorted by path, then
the row position inside each file.  Parquet exposes the position through the
hidden ``_metadata.row_index`` column, so the 1-based position of every row is
its file's offset plus its row index.  The offsets come from one count per
file, a table with one row per file, which is broadcast: no row of the table
itself is shuffled to learn its position.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.specs import ROW_ORDER, SOURCES, TableSpec


def table_path(source_dir: str, name: str) -> str:
    """Location of one stored table inside a folder of extracts."""
    return os.path.join(source_dir, f"{name}.parquet")


def with_table_order(df: DataFrame, order_col: str = ROW_ORDER,
                     file_col: str = "_source_file") -> DataFrame:
    """Add the 1-based table order of each row of a freshly read Parquet table.

    ``df`` must come straight from ``spark.read.parquet``: the hidden
    ``_metadata`` column is what locates each row.
    """
    files = df.inputFiles()
    if len(files) <= 1:
        return df.selectExpr("*", f"_metadata.file_path AS {file_col}",
                             f"_metadata.row_index + 1 AS {order_col}")
    located = df.selectExpr("*", f"_metadata.file_path AS {file_col}",
                            "_metadata.row_index AS _row_index")
    per_file = located.groupBy(file_col).agg(F.count(F.lit(1)).alias("_file_rows"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        file_col, F.coalesce(F.sum("_file_rows").over(before), F.lit(0)).alias("_file_offset"))
    return (located.join(F.broadcast(offsets), file_col)
            .selectExpr(*[c for c in df.columns], file_col,
                        f"_file_offset + _row_index + 1 AS {order_col}"))


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None,
               run_time=None, with_order: bool = True) -> DataFrame:
    """Read one stored extract.

    Returns the stored columns (of the spec when one is given; columns that are
    not stored stay absent, so checks can find them missing), ``_source_file``, ``_ingested_at``
    (the run time, when given) and ``_row_order`` (table order, 1-based).
    """
    df = spark.read.parquet(path)
    if spec is not None:
        stored = set(df.columns)
        df = spark.read.schema(StructType([f for f in spec.schema if f.name in stored])).parquet(path)
    if with_order:
        df = with_table_order(df)
    else:
        df = df.selectExpr("*", "_metadata.file_path AS _source_file")
    if run_time is not None:
        stamp = run_time.strftime("%Y-%m-%d %H:%M:%S") if hasattr(run_time, "strftime") else str(run_time)
        df = df.selectExpr("*", f"CAST(TIMESTAMP_NTZ '{stamp}' AS TIMESTAMP) AS _ingested_at")
    return df


def read_sources(spark: SparkSession, source_dir: str, run_time=None,
                 specs: tuple[TableSpec, ...] = SOURCES) -> dict[str, DataFrame]:
    """The four source extracts as a name -> DataFrame mapping."""
    return {spec.name: read_table(spark, table_path(source_dir, spec.name), spec, run_time)
            for spec in specs}


def with_absent_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the spec's columns that a table lacks, as nulls."""
    absent = [f for f in spec.schema if f.name not in df.columns]
    return df.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in absent)) if absent else df


def read_plain(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stored table as it is, without order or lineage columns."""
    return spark.read.parquet(table_path(source_dir, name))
