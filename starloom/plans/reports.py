"""Named queries over a folder of source extracts.

Every function here takes ``(spark, source_dir)`` and returns a lazy
DataFrame: the folder holds one Parquet table per source extract
(``product``, ``customer_account``, ``order_header``, ``order_line`` ...).
They are thin projections of a :class:`~starloom.plans.warehouse.Warehouse`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.parse import money
from starloom.operators import behaviour, cleaning, constraints, demand, marts, olap, periods, reconcile, validation
from starloom.plans.analytics_sql import run_statement
from starloom.plans.warehouse import Warehouse
from starloom.specs import ORDER_LINE, PRODUCT, ROW_ORDER, SOURCES


def _wh(spark, source_dir, **kw) -> Warehouse:
    return Warehouse(spark, source_dir, **kw)


# -- cleaned layer -------------------------------------------------------------

PRODUCT_COLUMNS = ("ProductID", "Name", "ProductNumber", "Color", "StandardCost", "ListPrice",
                   "Weight", "ProductLine", "SellStartDate", "SellEndDate", "ModifiedDate", "invalid_price")
CUSTOMER_COLUMNS = ("CustomerID", "PersonID", "StoreID", "TerritoryID", "AccountNumber", "ModifiedDate")


def clean_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned catalogue, one row per product."""
    return _wh(spark, source_dir).products.select(*PRODUCT_COLUMNS)


def clean_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned customer table, one row per customer."""
    return _wh(spark, source_dir).customers.select(*CUSTOMER_COLUMNS)


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to their headers."""
    from starloom.operators.cleaning import SALES_LINE_COLUMNS

    return _wh(spark, source_dir).lines.select(*SALES_LINE_COLUMNS)


# -- dashboard and staging aggregates ------------------------------------------

def sales_by_product(spark, source_dir):
    wh = _wh(spark, source_dir)
    return marts.sales_by_product(wh.lines, wh.products)


def top_products(spark, source_dir, n: int = 10):
    wh = _wh(spark, source_dir)
    return marts.top_products(wh.lines, wh.products, n)


def sales_by_customer(spark, source_dir):
    return marts.sales_by_customer(_wh(spark, source_dir).lines)


def top_customers(spark, source_dir, n: int = 50):
    return marts.top_customers(_wh(spark, source_dir).lines, n)


def product_margin(spark, source_dir):
    return marts.product_margin(_wh(spark, source_dir).products)


def sales_by_date(spark, source_dir):
    return marts.sales_by_date(_wh(spark, source_dir).lines)


def sales_by_month(spark, source_dir):
    return marts.sales_by_month(_wh(spark, source_dir).lines)


def sales_by_year(spark, source_dir):
    return marts.sales_by_year(_wh(spark, source_dir).lines)


def product_by_color(spark, source_dir):
    return marts.product_by_color(_wh(spark, source_dir).products)


def list_price_dist(spark, source_dir):
    return marts.list_price_dist(_wh(spark, source_dir).products)


def cost_vs_price(spark, source_dir):
    return marts.cost_vs_price(_wh(spark, source_dir).products)


def kpi_summary(spark, source_dir):
    wh = _wh(spark, source_dir)
    return marts.kpi_summary(wh.products, wh.customers, wh.lines, wh.validation_report)


def data_quality_summary(spark, source_dir):
    wh = _wh(spark, source_dir)
    return marts.data_quality_summary(wh.products, wh.customers, wh.lines, wh.validation_report)


# -- validation ------------------------------------------------------------------

def validate_schema(spark, source_dir):
    from starloom.sources.tables import read_plain

    stored = {s.name: read_plain(spark, source_dir, s.name) for s in SOURCES}
    return validation.validate_schema(spark, stored)


def validate_nulls(spark, source_dir):
    wh = _wh(spark, source_dir)
    parts = [validation.null_key_rows(wh.tagged[s.name], s) for s in SOURCES]
    return reduce(DataFrame.unionByName, parts)


def validate_nulls_report(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reduce(DataFrame.unionByName,
                  [validation.null_key_report(wh.tagged[s.name], s) for s in SOURCES])


def validate_duplicates(spark, source_dir):
    wh = _wh(spark, source_dir)
    parts = [validation.duplicate_rows(wh.tagged[s.name], s) for s in SOURCES]
    return reduce(DataFrame.unionByName, parts)


def validate_duplicates_report(spark, source_dir):
    wh = _wh(spark, source_dir)
    return reduce(DataFrame.unionByName,
                  [validation.duplicate_report(wh.tagged[s.name], s) for s in SOURCES])


def iqr_bounds(spark, source_dir):
    wh = _wh(spark, source_dir)
    kept = {n: wh.kept(n) for n in (PRODUCT.name, ORDER_LINE.name)}
    return validation.iqr_bounds(spark, kept, (PRODUCT, ORDER_LINE), exact=True)


def iqr_bounds_approx(spark, source_dir, accuracy: int = 10000):
    wh = _wh(spark, source_dir)
    kept = {n: wh.kept(n) for n in (PRODUCT.name, ORDER_LINE.name)}
    return validation.iqr_bounds(spark, kept, (PRODUCT, ORDER_LINE), exact=False,
                                 accuracy=accuracy)


def flag_outliers(spark, source_dir):
    wh = _wh(spark, source_dir)
    parts = []
    for spec in (PRODUCT, ORDER_LINE):
        flagged = validation.kept_rows(wh.flagged[spec.name])
        parts.append(flagged.select(F.lit(spec.name).alias("table_name"),
                                    F.col(ROW_ORDER).cast("bigint").alias("row_order"),
                                    F.col("_is_outlier").alias("is_outlier")))
    return reduce(DataFrame.unionByName, parts)


def validate_all(spark, source_dir):
    return _wh(spark, source_dir).validation_report


def stage_zone_counts(spark, source_dir):
    return validation.zone_counts(_wh(spark, source_dir).flagged)


def fk_orphans(spark, source_dir):
    wh = _wh(spark, source_dir)
    return constraints.fk_orphans(wh.lines, wh.products, wh.customers)


def fk_orphan_counts(spark, source_dir):
    return constraints.orphan_counts(fk_orphans(spark, source_dir))


def fk_filter(spark, source_dir):
    wh = _wh(spark, source_dir)
    _, lines = constraints.fk_filter(wh)
    return lines.select("SalesOrderID", "SalesOrderDetailID", "ProductID", "CustomerID")


def check_constraints(spark, source_dir):
    from starloom.plans.warehouse import normalised_tables

    wh = _wh(spark, source_dir)
    star_tables = {"dim_date": wh.dim_date, "dim_product": wh.dim_product_keys,
                   "dim_customer": wh.dim_customer, "fact_sales": wh.fact}
    return constraints.check_constraints(normalised_tables(wh), star_tables)


# -- star schema ------------------------------------------------------------------

def dim_product(spark, source_dir):
    return _wh(spark, source_dir).dim_product


def dim_customer(spark, source_dir):
    return _wh(spark, source_dir).dim_customer


def dim_date(spark, source_dir):
    return _wh(spark, source_dir).dim_date


def fact_sales(spark, source_dir):
    return _wh(spark, source_dir).fact


# -- OLAP operators -----------------------------------------------------------------

def olap_rollup(spark, source_dir):
    t = _star(spark, source_dir)
    return olap.olap_rollup(t["fact_sales"], t["dim_date"])


def olap_drilldown(spark, source_dir):
    t = _star(spark, source_dir)
    return olap.olap_drilldown(t["fact_sales"], t["dim_date"])


def olap_slice(spark, source_dir, color: str = "Black"):
    t = _star(spark, source_dir)
    return olap.olap_slice(t["fact_sales"], t["dim_product"], t["dim_date"], color)


def olap_dice(spark, source_dir, colors=("Black", "Silver"), years=(2022, 2024),
              online_only: bool = False):
    t = _star(spark, source_dir)
    return olap.olap_dice(t["fact_sales"], t["dim_product"], t["dim_date"], colors, years, online_only)


# -- analytical SQL over the star ----------------------------------------------------

def _star(spark, source_dir) -> dict[str, DataFrame]:
    return _wh(spark, source_dir).star_by_id


def sql_rollup_daily(spark, source_dir):
    return run_statement(spark, "rollup_daily", _star(spark, source_dir))


def sql_rollup_monthly(spark, source_dir):
    return run_statement(spark, "rollup_monthly", _star(spark, source_dir))


def sql_rollup_yearly(spark, source_dir):
    return run_statement(spark, "rollup_yearly", _star(spark, source_dir))


def sql_drill_quarter(spark, source_dir):
    return run_statement(spark, "drill_quarter", _star(spark, source_dir))


def sql_drill_month(spark, source_dir):
    return run_statement(spark, "drill_month", _star(spark, source_dir))


def sql_drill_day(spark, source_dir, days: int = 30):
    return run_statement(spark, "drill_day", _star(spark, source_dir), days=days)


def sql_slice_color(spark, source_dir, color: str = "Black"):
    return run_statement(spark, "slice_color", _star(spark, source_dir), color=color)


def sql_slice_product(spark, source_dir, name: str | None = None, product_id: int = 1007):
    """Monthly sales of one product name; by default the name of ``product_id``."""
    tables = _star(spark, source_dir)
    if name is None:
        row = tables["dim_product"].where(F.col("product_id") == product_id).select("name").first()
        name = row["name"] if row else ""
    return run_statement(spark, "slice_product", tables, name=name)


def sql_dice(spark, source_dir, colors=("Black", "Silver"), date_from="2022-01-01",
             date_to="2023-12-31", top: int = 20):
    return run_statement(spark, "dice", _star(spark, source_dir), colors=F.array(*[F.lit(c) for c in colors]),
                         date_from=date_from, date_to=date_to, top=top)


def sql_top_products(spark, source_dir, top: int = 10):
    return run_statement(spark, "top_products", _star(spark, source_dir), top=top)


def sql_kpis(spark, source_dir):
    wh = _wh(spark, source_dir)
    headers, _ = constraints.fk_filter(wh)
    loaded = headers.select(money("TotalDue").alias("total_due"))
    return run_statement(spark, "kpis", {**wh.star_by_id, "loaded_header": loaded})


# -- customers and orders --------------------------------------------------------

def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the five products most often bought in the same order, for cross-selling."""
    return behaviour.bought_together(_wh(spark, source_dir).lines)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month order again later, and what they spend."""
    return behaviour.customer_cohorts(_wh(spark, source_dir).lines)


def reconcile_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's header amounts against its lines, with what is wrong, before sales are published."""
    wh = _wh(spark, source_dir)
    return reconcile.reconcile_amounts(cleaning.clean_header(wh.kept("order_header"), deduplicated=True),
                                       cleaning.clean_line(wh.kept("order_line"), deduplicated=True))


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, shipped, open and overdue at the end of every day."""
    return periods.order_backlog(cleaning.clean_header(_wh(spark, source_dir).kept("order_header"), deduplicated=True))


def linked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer accounts that share a card or an address, so that one buyer isn't counted several times."""
    return behaviour.linked_customers(_wh(spark, source_dir).kept("order_header"))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of each product forecast for next month, beside how such forecasts did in the last twelve."""
    return demand.forecast(_wh(spark, source_dir).lines)
