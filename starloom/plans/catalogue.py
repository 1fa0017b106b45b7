"""Named queries over the catalogue feed, change sets, run records and profiles.

Each function takes ``(spark, source_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import changes, edits, profiling, runs
from starloom.sources import tsv
from starloom.sources.tables import read_plain, read_table, table_path
from starloom.specs import ORDER_HEADER, ORDER_LINE, PRODUCT
from starloom.plans.warehouse import Warehouse


def _feed(spark, source_dir) -> DataFrame:
    return read_plain(spark, source_dir, "product_feed")


def _product(spark, source_dir) -> DataFrame:
    return read_table(spark, table_path(source_dir, "product"), PRODUCT)


# -- raw catalogue lines -------------------------------------------------------

def scan_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines parsed the way the loader reads its source files."""
    return tsv.scan_tsv(_feed(spark, source_dir))


def scan_tsv_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines the loader skips, with file, line number and reason."""
    return tsv.scan_tsv(_feed(spark, source_dir), with_rejects=True)[1]


def scan_tsv_ragged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines read losslessly as text."""
    return tsv.scan_tsv_ragged(_feed(spark, source_dir))


def sink_tsv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored catalogue as a tab-separated file set and read it back."""
    from starloom.session import new_run_folder

    target = out_dir or new_run_folder(spark, "catalogue-tsv")
    tsv.write_tsv(_product(spark, source_dir), target)
    back = tsv.read_tsv_ragged(spark, target)
    cols = PRODUCT.column_names
    return back.select("line_no", F.col("ProductID"), F.lit(len(cols)).alias("n_fields"),
                       F.concat_ws("\t", *[F.col(c) for c in cols]).alias("line"))


# -- incremental loads -----------------------------------------------------------

def incremental_products(spark, source_dir, watermark=changes.DEFAULT_WATERMARK):
    return changes.incremental_products(_product(spark, source_dir), watermark)


def incremental_products_report(spark, source_dir, watermark=changes.DEFAULT_WATERMARK):
    return changes.incremental_report(_product(spark, source_dir), watermark)


def incremental_sales(spark, source_dir, watermark=changes.DEFAULT_WATERMARK):
    header = read_table(spark, table_path(source_dir, "order_header"), ORDER_HEADER)
    line = read_table(spark, table_path(source_dir, "order_line"), ORDER_LINE)
    return changes.incremental_sales(header, line, watermark)


# -- change capture ----------------------------------------------------------------

def cdc_classify(spark, source_dir):
    return changes.cdc_classify(scan_tsv(spark, source_dir), _product(spark, source_dir))


def cdc_summary(spark, source_dir):
    return changes.cdc_summary(cdc_classify(spark, source_dir))


def cdc_apply(spark, source_dir):
    return changes.cdc_apply(scan_tsv(spark, source_dir), _product(spark, source_dir))


def cdc_snapshot(spark, source_dir):
    """The catalogue that the feed leads to, as whole stored rows."""
    return changes.cdc_snapshot(scan_tsv(spark, source_dir), _product(spark, source_dir)).drop("cdc_status")


# -- change sets -------------------------------------------------------------------

def _edits(spark, source_dir) -> DataFrame:
    return read_plain(spark, source_dir, "product_edit")


def _catalogue(spark, source_dir) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return wh.kept("product")


def validate_product_rows(spark, source_dir):
    return edits.validate_product_rows(_edits(spark, source_dir), _product(spark, source_dir))


def replayed(spark, source_dir, action: str | None, run_time=None, with_refs=False):
    changes_in = _edits(spark, source_dir)
    if action:
        changes_in = edits.only(changes_in, action)
    refs = read_plain(spark, source_dir, "order_line").select("ProductID") if with_refs else None
    return edits.replay(_catalogue(spark, source_dir), changes_in, refs, run_time)


def decisions(replay: DataFrame) -> DataFrame:
    return replay.select("change_id", "ProductID", "accepted",
                           edits.reasons_text().alias("reason"))


def apply_inserts(spark, source_dir):
    return decisions(replayed(spark, source_dir, edits.INSERT))


def apply_updates(spark, source_dir):
    return update_decisions(replayed(spark, source_dir, edits.UPDATE))


def update_decisions(r: DataFrame) -> DataFrame:
    """Decisions with the product's values after each request."""
    img = F.coalesce(F.col("after"), F.col("before"))
    return r.select("change_id", "ProductID", "accepted", edits.reasons_text().alias("reason"),
                    *[img[c].alias(c)
                      for c in ("Name", "Color", "ListPrice", "StandardCost")])


def apply_deletes(spark, source_dir):
    return decisions(replayed(spark, source_dir, edits.DELETE, with_refs=True))


def audit_trail(spark, source_dir, written_at=None, run_id=None):
    import datetime as _dt

    when = written_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    r = replayed(spark, source_dir, None, run_time=when, with_refs=True)
    return edits.audit_entries(r, when, run_id)


# -- run records ---------------------------------------------------------------------

def latest_n(spark, source_dir, n: int = 20):
    return runs.latest_n(read_plain(spark, source_dir, "run_history"), n)


def dq_results_log(spark, source_dir, run_id: str | None = None):
    return runs.rule_results(read_plain(spark, source_dir, "dq_result"),
                             read_plain(spark, source_dir, "run_history"), run_id)


def dq_rule_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each data-quality rule has fared over all past runs."""
    return runs.rule_history(read_plain(spark, source_dir, "dq_result"))


def run_stats(spark, source_dir):
    return runs.run_stats(read_plain(spark, source_dir, "run_history"))


def log_runs(spark, source_dir):
    return runs.log_runs(read_plain(spark, source_dir, "run_log"))


# -- profiles ---------------------------------------------------------------------------

NUMERIC_PROFILE = {
    "product": ("StandardCost", "ListPrice", "Weight"),
    "order_header": ("SubTotal", "TaxAmt", "Freight", "TotalDue"),
    "order_line": ("OrderQty", "UnitPrice", "UnitPriceDiscount", "LineTotal"),
}


def _stored(spark, source_dir) -> dict[str, DataFrame]:
    return {name: read_plain(spark, source_dir, name)
            for name in ("product", "customer_account", "order_header", "order_line")}


def profile_columns(spark, source_dir):
    return profiling.profile_columns(_stored(spark, source_dir))


def profile_tables(spark, source_dir):
    return profiling.profile_tables(_stored(spark, source_dir))


def profile_numeric(spark, source_dir):
    return profiling.profile_numeric(_stored(spark, source_dir), NUMERIC_PROFILE)


def profile_sample(spark, source_dir, n: int = 5):
    line = read_table(spark, table_path(source_dir, "order_line"), ORDER_LINE)
    return profiling.profile_sample(line, n)


def search_rows(spark, source_dir, q: str = "frame"):
    from starloom.operators.browse import search

    return search(Warehouse(spark, source_dir).products, q).select("ProductID", "Name", "Color")


def paginate(spark, source_dir, page: int = 1, q: str = ""):
    from starloom.operators.browse import paginate as page_of

    return page_of(Warehouse(spark, source_dir).products, page=page, q=q)

