"""Jobs that store what a query computes and return the stored rows.

The queries in ``reports``, ``quality`` and ``catalogue`` are lazy.  The jobs here take the
same ``(spark, source_dir)``, write the result into a run of its own under the folder's
warehouse root, and read it back.  Dashboard datasets are written as Parquet and as CSV.
Changed catalogues are published as a whole, by a record written last.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import strip_ws_sql
from starloom.operators import changes, cleaning, conform, constraints, edits, history, periods, quality, rollups, star
from starloom.operators.cleaning import SALES_LINE_COLUMNS
from starloom.plans import catalogue, reports
from starloom.plans.quality import dq_suite as evaluate_rules
from starloom.plans.refresh import candidate_catalogue, new_run_id, utc_now, warehouse_root
from starloom.plans.warehouse import Warehouse, normalised_tables
from starloom.sources import staging
from starloom.sources.tables import read_plain
from starloom.specs import ORDER_HEADER, ORDER_LINE, SOURCE_BY_NAME


class _Run:
    """A run folder for one job."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark, self.source_dir = spark, source_dir
        self.root, self.run_id, self.time = warehouse_root(spark, root, source_dir), new_run_id(), utc_now()

    def write(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        return staging.stage(self.spark, df, staging.layer_path(self.root, self.run_id, layer, table))

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.source_dir, run_time=self.time)

    def edit(self, changed: Callable[[], dict[str, DataFrame]]) -> None:
        """Write changed tables of the catalogue and publish them together, unless others changed them meanwhile."""
        started = staging.catalogue_version(self.spark, self.root)
        tables = changed()
        for name, df in tables.items():
            self.write(df, "catalogue", name)
        staging.publish(self.spark, self.root, self.run_id, [f"catalogue/{name}" for name in tables], started)


# -- raw catalogue lines -----------------------------------------------------------------

def scan_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the catalogue feed, keep the rows with the time they were read, and return them."""
    run = _Run(spark, source_dir)
    rows = catalogue.scan_tsv(spark, source_dir)
    return run.write(rows.withColumn("_ingested_at", F.lit(run.time).cast("timestamp")), "raw", "product_feed").select(*rows.columns)


# -- cleaned tables, with their transformation time ------------------------------------

def clean_product(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _Run(spark, source_dir)
    return run.write(run.warehouse().products, "transformed", "product").select(*reports.PRODUCT_COLUMNS)


def clean_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _Run(spark, source_dir)
    return run.write(run.warehouse().customers, "transformed", "customer").select(*reports.CUSTOMER_COLUMNS)


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    run = _Run(spark, source_dir)
    return run.write(run.warehouse().lines, "transformed", "sales_lines").select(*SALES_LINE_COLUMNS)


# -- models ------------------------------------------------------------------------------

def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Run(spark, source_dir).write(reports.dim_product(spark, source_dir), "star", "dim_product")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Run(spark, source_dir).write(reports.dim_customer(spark, source_dir), "star", "dim_customer")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joined lines are written before they are numbered, so the joins run once."""
    run = _Run(spark, source_dir)
    wh = run.warehouse()
    keyed = run.write(star.keyed_lines(wh.lines, wh.dim_product_keys, wh.dim_customer), "star", "keyed_lines")
    return run.write(star.number_facts(keyed), "star", "fact_sales")


def fk_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the normalised tables, parents first; return the keys of the lines with their customer."""
    run = _Run(spark, source_dir)
    loaded = {name: run.write(conform.conform(df, name), "normalised", name)
              for name, df in normalised_tables(run.warehouse()).items()}
    lines = loaded["detail"].join(loaded["header"].select("sales_order_id", "customer_id"), "sales_order_id")
    return lines.selectExpr("sales_order_id AS SalesOrderID", "sales_order_detail_id AS SalesOrderDetailID",
                            "product_id AS ProductID", "customer_id AS CustomerID")


def load_oltp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the normalised model with typed columns and text as stored; return the order headers.

    Only headers of known customers and lines of known orders and products are loaded.  The rows
    of each table are counted in ``loads/row_counts`` of the run.
    """
    run = _Run(spark, source_dir)
    wh = run.warehouse()
    headers, lines = constraints.fk_filter(wh, include_all_columns=True)
    tables = {"product": wh.products, "customer": wh.customers, "header": cleaning.typed(headers, ORDER_HEADER),
              "detail": cleaning.typed(lines, ORDER_LINE)}
    loaded = staging.stage_all(spark, {name: (conform.conform(df, name), staging.layer_path(run.root, run.run_id, "normalised", name))
                                       for name, df in tables.items()})
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in loaded.items()]
    run.write(reduce(DataFrame.union, counts), "loads", "row_counts")
    return loaded["header"]


# -- dashboard datasets --------------------------------------------------------------------

def _dataset(spark: SparkSession, source_dir: str, name: str, df: DataFrame, *order) -> DataFrame:
    run = _Run(spark, source_dir)
    path = staging.layer_path(run.root, run.run_id, "dashboard", name)
    staging.export_dataset(df, path)
    stored = spark.read.schema(df.schema).parquet(os.path.join(path, "parquet"))
    return stored.orderBy(*order) if order else stored


def sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "sales_by_product", reports.sales_by_product(spark, source_dir),
                    F.desc("TotalSales"), "ProductID")


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "top_products", reports.top_products(spark, source_dir), "rank")


def sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "sales_by_customer", reports.sales_by_customer(spark, source_dir),
                    F.desc("TotalSales"), "CustomerID")


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "top_customers", reports.top_customers(spark, source_dir), "rank")


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored in two shapes: sales by year and month for staging, sales and quantity for the dashboard."""
    run = _Run(spark, source_dir)
    months = run.write(reports.sales_by_month(spark, source_dir), "reports", "sales_by_month")
    run.write(months.select("Year", "Month", "YearMonth", "TotalSales"), "transformed", "agg_sales_by_month")
    staging.export_dataset(months.select("YearMonth", "TotalSales", "TotalQty"),
                           staging.layer_path(run.root, run.run_id, "dashboard", "sales_by_month"))
    return months.orderBy("YearMonth")


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "sales_by_year", reports.sales_by_year(spark, source_dir), "Year")


def product_by_color(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "product_by_color", reports.product_by_color(spark, source_dir),
                    F.desc("ProductCount"), "Color")


def list_price_dist(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "list_price_dist", reports.list_price_dist(spark, source_dir))


def cost_vs_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "cost_vs_price", reports.cost_vs_price(spark, source_dir))


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "kpi_summary", reports.kpi_summary(spark, source_dir))


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dataset(spark, source_dir, "data_quality_summary", reports.data_quality_summary(spark, source_dir))


# -- rule results ------------------------------------------------------------------------------

def dq_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate the default rules; keep the results under the run's id, with check time and message."""
    run = _Run(spark, source_dir)
    results = quality.with_messages(evaluate_rules(spark, source_dir), run.run_id, run.time)
    stored = staging.stage(spark, results, os.path.join(run.root, "dq_results", f"run_id={run.run_id}"))
    return quality.in_rule_order(stored, quality.DEFAULT_RULES).select(*quality.RESULT_COLUMNS)


# -- changed catalogues --------------------------------------------------------------------------

def _applied(spark: SparkSession, source_dir: str, action: str) -> DataFrame:
    """Replay the edits of one kind, publish the catalogue they lead to, and return the replay."""
    run = _Run(spark, source_dir)
    replayed = None

    def changed():
        nonlocal replayed
        replayed = run.write(catalogue.replayed(spark, source_dir, action, with_refs=action == edits.DELETE), "edits", "replayed")
        return {"product": candidate_catalogue(run.warehouse().kept("product"), replayed)}

    run.edit(changed)
    return replayed


def apply_inserts(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.decisions(_applied(spark, source_dir, edits.INSERT))


def apply_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.update_decisions(_applied(spark, source_dir, edits.UPDATE))


def apply_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue.decisions(_applied(spark, source_dir, edits.DELETE))


def cdc_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the catalogue that the feed leads to, and return its compared columns."""
    run = _Run(spark, source_dir)
    run.edit(lambda: {"product": catalogue.cdc_snapshot(spark, source_dir)})
    return changes.compared(staging.read_current(spark, run.root, "catalogue/product"))


def edit_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply all requests on products to the published catalogue (to the extract if there is none); returns the replay."""
    return _edited(_Run(spark, source_dir, root), "product", "product_edit", "order_line", edits.PRODUCT_EDITS)


def edit_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply all requests on customers to the published customer table (to the extract if there is none); returns the replay."""
    return _edited(_Run(spark, source_dir, root), "customer_account", "customer_edit", "order_header", edits.CUSTOMER_EDITS)


def _edited(run: _Run, table: str, requests: str, referring: str, entity: edits.EditEntity, current: bool = True) -> DataFrame:
    """Replay a change set, keep its audit entries and publish the table it leads to."""
    replayed = None

    def changed():
        nonlocal replayed
        base = staging.read_current(run.spark, run.root, f"catalogue/{table}") if current else None
        base = run.warehouse().kept(table) if base is None else base
        asked = read_plain(run.spark, run.source_dir, requests).where(edits.normalised_action().isin(edits.INSERT, edits.UPDATE, edits.DELETE))
        referred = read_plain(run.spark, run.source_dir, referring).select(entity.key)
        replayed = run.write(edits.replay(base, asked, referred, run.time, entity), "edits", f"replayed_{table}")
        final = edits.final_catalogue(base, replayed, entity)
        return {table: final.select(*(F.col(c).try_cast(t).alias(c) for c, t in SOURCE_BY_NAME[table].columns))}

    run.edit(changed)
    staging.append_audit(edits.audit_entries(replayed, run.time, run.run_id, entity), run.root, run.run_id)
    return replayed


def customer_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply a change set to the customers of the extract; each request's outcome and its customer afterwards."""
    replayed = _edited(_Run(spark, source_dir), "customer_account", "customer_edit", "order_header", edits.CUSTOMER_EDITS, current=False)
    after = F.when(~(F.col("accepted") & (F.col("action") == edits.DELETE)), F.coalesce("after", "before"))
    ids = ("PersonID", "StoreID", "TerritoryID")
    return replayed.select("change_id", "action", "CustomerID", "accepted", edits.reasons_text().alias("reason"),
                           *(after[c].try_cast("bigint").alias(c) for c in ids), after["AccountNumber"].alias("AccountNumber"))


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """Every product and customer as published last, with a name to know it by."""
    def records(table, entity, key, label):
        rows = staging.read_current(spark, root, f"catalogue/{table}")
        return rows.selectExpr(f"'{entity}' AS entity", f"{key} AS record_id", f"nullif({label}, '') AS label")

    return records("product", "Product", "ProductID", strip_ws_sql("Name")).union(
        records("customer_account", "Customer", "CustomerID", f"upper({strip_ws_sql('AccountNumber')})"))


def audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append an entry for each edit to the audit table and return the new entries."""
    run = _Run(spark, source_dir)
    entries = run.write(catalogue.audit_trail(spark, source_dir, written_at=run.time), "edits", "audit_entries")
    staging.append_audit(entries, run.root, run.run_id)
    return entries


# -- the catalogue over time -------------------------------------------------------------------------

def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each product's name, colour, cost and price, with its period of validity."""
    run = _Run(spark, source_dir)
    replayed = run.write(catalogue.replayed(spark, source_dir, None, run_time=run.time, with_refs=True), "edits", "replayed")
    versions = history.product_history(run.warehouse().kept("product"), replayed, read_plain(spark, source_dir, "product_edit"))
    return run.write(versions, "history", "product_versions")


def sales_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each product sold and earned under every version of its cost and price."""
    return history.sales_by_version(_Run(spark, source_dir).warehouse().lines, product_history(spark, source_dir))


# -- figures by month ------------------------------------------------------------------------------------

def monthly_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's prices and line totals against fences drawn from the stored summaries of earlier months."""
    run = _Run(spark, source_dir)
    values = run.write(periods.screened_values(run.warehouse().lines), "transformed", "screened_values")
    return periods.monthly_fences(values, run.write(periods.month_summaries(values), "summaries", "screened_values"))


def backfill_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Let later rows of an order correct earlier ones, and bring stored sales figures up to date where they change.

    Returns the days, months and years that changed, with their figures before and after.
    """
    run = _Run(spark, source_dir)
    wh = run.warehouse()
    path = staging.layer_path(run.root, run.run_id, "rollups", "day_and_customer")
    first = rollups.by_day_and_customer(wh.lines)
    first.write.partitionBy("month").parquet(path)
    return _correct_sales(spark, path, wh.sources["order_header"], wh.sources["order_line"], run)


def _correct_sales(spark: SparkSession, path: str, header: DataFrame, line: DataFrame, run: _Run) -> DataFrame:
    """Add corrections to the stored rows of ``path``, once; months without any are not written again."""
    changes = run.write(rollups.corrections(header, line), "rollups", "corrections")
    schema = "day date, CustomerID bigint, lines bigint, sales decimal(34,6), qty bigint, orders bigint, month string"
    stored = spark.read.schema(schema).parquet(path)
    months = sorted({r[0] for r in changes.select(F.date_format("day", "yyyy-MM")).distinct().collect()})
    # distinct customers of a year need all of its months
    years = stored.where(F.substring("month", 1, 4).isin(sorted({m[:4] for m in months})))
    result = run.write(rollups.differences(rollups.figures(years), rollups.figures(rollups.corrected(years, changes))), "reports", "backfill")
    new = run.write(rollups.corrected(stored.where(F.col("month").isin(months)), changes), "rollups", "changed_months")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    entry = spark.range(1).selectExpr(
        "CAST(NULL AS BIGINT) AS change_id", f"TIMESTAMP '{run.time}' AS timestamp", "'REPLAY_BACKFILL' AS action", "'Sales' AS entity",
        f"'{run.run_id}' AS record_id", "CAST(NULL AS MAP<STRING, STRING>) AS old_value", "CAST(NULL AS MAP<STRING, STRING>) AS new_value",
        f"'{run.run_id}' AS pipeline_run_id", "'SUCCESS' AS status")
    staging.append_audit(entry, run.root, run.run_id)
    return result
