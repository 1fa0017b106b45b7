"""Jobs that store their results, and extracts that lack columns."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from starloom.plans import catalogue, quality, refresh, reports, stored
from starloom.plans.refresh import warehouse_root
from starloom.sources import staging
from starloom.specs import PRODUCT

import brute


def _files(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(root.removeprefix("file:")) for f in names}


def test_dataset_is_written_as_parquet_and_csv_with_header(spark, odd):
    root = warehouse_root(spark, None, odd)
    before = _files(root)
    got = stored.product_by_color(spark, odd).collect()
    assert got == reports.product_by_color(spark, odd).collect()
    new = [f for f in _files(root) - before if "/dashboard/product_by_color/" in f]
    assert any(f.endswith(".parquet") for f in new)
    tables = [f for f in new if f.endswith(".csv")]
    assert tables and all(open(f).readline().strip() == "Color,ProductCount" for f in tables)


def test_inserts_publish_a_catalogue_with_the_accepted_rows(spark, odd):
    accepted = {r.ProductID for r in stored.apply_inserts(spark, odd).collect() if r.accepted}
    root = warehouse_root(spark, None, odd)
    new = {r.ProductID for r in staging.read_current(spark, root, "catalogue/product").collect()}
    assert accepted and new == accepted | {r.ProductID for r in reports.clean_product(spark, odd).collect()}


@pytest.fixture
def without_names(spark, odd, tmp_path):
    """The extracts with a catalogue that has neither Name nor Weight."""
    for name in ("customer_account", "order_header", "order_line"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{odd}/product.parquet").drop("Name", "Weight").write.parquet(str(tmp_path / "product.parquet"))
    return str(tmp_path)


def test_absent_columns_are_reported_and_cleaned_as_null(spark, without_names):
    row = reports.validate_all(spark, without_names).where("table_name = 'product'").first()
    assert (row.missing_columns, row.schema_passed) == (1, False)
    failed = quality.dq_suite(spark, without_names).where("rule_type = 'COLUMN_EXISTS' AND NOT passed").collect()
    assert [(r.table_name, r.actual_value) for r in failed] == [("product", 0.0)]
    products = reports.clean_product(spark, without_names)
    assert products.count() > 0 and products.where(F.coalesce("Name", F.col("Weight").cast("string")).isNotNull()).isEmpty()


def test_zones_written_alone_are_published_beside_earlier_tables(spark, odd, tmp_path):
    root = str(tmp_path)
    spark.range(3).write.parquet(staging.layer_path(root, "first", "star", "dim_date"))
    staging.commit(spark, root, "first", ["star/dim_date"])
    sizes = {(r.table_name, r.zone): r.row_count for r in refresh.stage_zones(spark, odd, root).collect()}
    assert len(sizes) == 16
    assert all(staging.read_published(spark, root, "zones", f"{t}/{z}").count() == n for (t, z), n in sizes.items())
    assert staging.read_published(spark, root, "star", "dim_date").count() == 3


@pytest.mark.parametrize("job", [stored.cdc_apply, refresh.catalogue_sync])
def test_a_feed_publishes_whole_rows(spark, odd, job):
    """Columns that are not compared keep the current row's values, or the feed's for new products."""
    got = {r.ProductID: r for r in job(spark, odd).collect()}
    published = staging.read_current(spark, warehouse_root(spark, None, odd), "catalogue/product")
    assert published.columns == PRODUCT.column_names
    rows = {r.ProductID: r for r in published.collect()}
    current = {r["ProductID"]: r for r in brute.keep_first(brute.load(odd, "product"), ["ProductID"])}
    assert set(rows) == set(got) and set(rows) & set(current)
    status = {r.ProductID: r.cdc_status for r in catalogue.cdc_classify(spark, odd).collect()}
    for key, row in rows.items():
        if status[key] == "UNCHANGED" or (status[key] == "UPDATED" and job is stored.cdc_apply):
            assert (row.rowguid, row.ProductNumber, row.Weight) == tuple(current[key][c] for c in ("rowguid", "ProductNumber", "Weight"))


def test_two_runs_publish_side_by_side_or_start_again(spark, tmp_path):
    root = str(tmp_path)
    for run in "abc":
        spark.range(ord(run) - 96).write.parquet(staging.layer_path(root, run, "catalogue", "product"))
        spark.range(1).write.parquet(staging.layer_path(root, run, "catalogue", "customer_account"))
    assert staging.read_current(spark, root, "catalogue/product") is None
    assert staging.publish(spark, root, "a", ["catalogue/product"], 0) == 1
    assert staging.publish(spark, root, "b", ["catalogue/customer_account"], 0) == 2
    with pytest.raises(staging.PublishConflict, match="catalogue/product changed since version 0"):
        staging.publish(spark, root, "c", ["catalogue/product"], 0)
    assert staging.read_current(spark, root, "catalogue/product").count() == 1
    assert staging.publish(spark, root, "c", ["catalogue/product"], 2) == 3
    assert staging.read_current(spark, root, "catalogue/product").count() == 3


def plain_customer_edits(folder):
    """The change set applied one request after the other."""
    rows = {r["CustomerID"]: r for r in brute.keep_first(brute.load(folder, "customer_account"), ["CustomerID"])}
    referred = {r["CustomerID"] for r in brute.load(folder, "order_header")}
    ids, found = ("PersonID", "StoreID", "TerritoryID"), {}
    for e in sorted(brute.load(folder, "customer_edit"), key=lambda r: r["change_id"]):
        action, key = e["action"].strip().upper(), e["CustomerID"]
        bad = [c for c in ids if (e[c] or "").strip() and not (re.fullmatch("[0-9]{1,18}", e[c].strip()) and int(e[c]) > 0)]
        invalid = ["invalid: " + ", ".join(bad)] if bad and action != "DELETE" else []
        if action == "INSERT":
            reasons = (["CustomerID is required"] if key is None else ["CustomerID must be positive"] if key <= 0 else
                       ["CustomerID already exists"] if key in rows else []) + invalid
        elif key not in rows:
            reasons = ["CustomerID not found"]
        else:
            reasons = invalid or (["CustomerID is referenced by orders"] if action == "DELETE" and key in referred else [])
        if not reasons and action == "DELETE":
            del rows[key]
        elif not reasons:
            rows[key] = dict(rows.get(key) or dict.fromkeys((*ids, "AccountNumber")))
            for c in (*ids, "AccountNumber"):
                if e[c] is not None:
                    text = e[c].strip() or None
                    rows[key][c] = int(text) if text and c in ids else text
        now = rows.get(key) or {}
        found[e["change_id"]] = (action, key, not reasons, "; ".join(reasons) or None, *(now.get(c) for c in (*ids, "AccountNumber")))
    return found, rows


@pytest.mark.parametrize("size", ["small", "odd"])
def test_customer_edits(spark, request, size):
    folder = request.getfixturevalue(size)
    want, rows = plain_customer_edits(folder)
    assert {r.change_id: tuple(r)[1:] for r in stored.customer_edits(spark, folder).collect()} == want
    left = staging.read_current(spark, warehouse_root(spark, None, folder), "catalogue/customer_account")
    assert {r.CustomerID: (r.PersonID, r.AccountNumber) for r in left.collect()} == {k: (r["PersonID"], r["AccountNumber"]) for k, r in rows.items()}


def test_monthly_sales_are_stored_in_both_shapes(spark, odd):
    root = warehouse_root(spark, None, odd)
    before = _files(root)
    stored.sales_by_month(spark, odd)
    columns = {f.split("/sales_by_month")[0].split("/")[-1]: spark.read.parquet(f).columns
               for f in _files(root) - before if f.endswith(".parquet") and "crc" not in f}
    assert columns["dashboard"] == ["YearMonth", "TotalSales", "TotalQty"]
    assert ["Year", "Month", "YearMonth", "TotalSales"] in columns.values()


def test_a_failed_write_names_its_stage_and_alerts_never_stop(spark, odd, tmp_path, monkeypatch):
    def broken(*_):
        return spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("string").alias("x"))

    monkeypatch.setattr(refresh.quality, "threshold_alerts", broken)
    run = refresh.refresh(spark, odd, str(tmp_path / "a"), gated=True, strict=False)
    assert (run.status, run.failed_stage) == ("SUCCESS", None) and "reports/alerts" not in run.layers
    monkeypatch.setattr(refresh, "dashboard_datasets", lambda *_: {"kpi_summary": broken()})
    run = refresh.refresh(spark, odd, str(tmp_path / "b"), gated=True, strict=False)
    assert (run.status, run.failed_stage) == ("FAILED", "analytics") and "made to fail" in run.error_message
