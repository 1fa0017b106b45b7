"""The refresh jobs on the smallest extracts."""

from __future__ import annotations

import os

from starloom.plans import refresh
from starloom.sources import staging
from starloom.sources.tables import read_sources


def test_full_refresh_then_rerun(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    first = refresh.refresh(spark, small, root)
    assert first.status == "SUCCESS", first.error_message
    assert first.stages == ["extraction", "raw_staging", "validation", "transformation",
                            "oltp_load", "olap_build", "analytics", "final_validation"]
    c = first.counts
    assert c["source_rows"] == c["invalid_rows"] + c["duplicate_rows"] + (
        c["valid_rows"] - c["duplicate_rows"])
    assert staging.published_run(spark, root) == first.run_id
    second = refresh.refresh(spark, small, root)
    assert second.counts == first.counts
    for layer in ("star/fact_sales", "transformed/sales_lines", "dashboard/kpi_summary"):
        a, b = first.read(*layer.split("/")), second.read(*layer.split("/"))
        a = a.drop(*[x for x in ("_ingested_at", "_transformed_at") if x in a.columns])
        b = b.drop(*[x for x in ("_ingested_at", "_transformed_at") if x in b.columns])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    history = spark.read.parquet(os.path.join(root, "run_history"))
    assert history.count() == 2
    checks = {r["check_name"]: r for r in first.read("reports", "reconcile_counts").collect()}
    assert all(checks[f"staged_{n}"]["ok"] for n in
               ("product", "customer_account", "order_header", "order_line"))


def test_halted_gate_publishes_nothing(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    ok = refresh.refresh(spark, small, root)
    halted = refresh.refresh(spark, small, root, gated=True)
    assert halted.status == "FAILED" and halted.failed_stage == "data_quality"
    assert halted.error_message.startswith("Pipeline halted: ")
    assert halted.counts["fact_rows"] == 0
    assert staging.published_run(spark, root) == ok.run_id
    soft = refresh.refresh(spark, small, root, gated=True, strict=False)
    assert soft.status == "SUCCESS" and staging.published_run(spark, root) == soft.run_id
    statuses = [r["status"] for r in spark.read.parquet(os.path.join(root, "run_history")).collect()]
    assert sorted(statuses) == ["FAILED", "SUCCESS", "SUCCESS"]


def test_incremental_rerun_publishes_same_state(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    assert refresh.refresh(spark, small, root).status == "SUCCESS"
    first = refresh.incremental_refresh(spark, small, root).first()
    published_first = staging.published_run(spark, root)
    fact_first = spark.read.parquet(staging.layer_path(root, published_first, "star", "fact_sales"))
    second = refresh.incremental_refresh(spark, small, root).first()
    published_second = staging.published_run(spark, root)
    assert published_second != published_first
    fact_second = spark.read.parquet(staging.layer_path(root, published_second, "star", "fact_sales"))
    assert first["merged_fact_rows"] == second["merged_fact_rows"]
    assert fact_first.exceptAll(fact_second).count() == 0
    assert fact_second.exceptAll(fact_first).count() == 0
    ids = [r[0] for r in fact_second.select("fact_id").orderBy("fact_id").collect()]
    assert len(ids) == len(set(ids))
    modes = {r["mode"] for r in spark.read.parquet(os.path.join(root, "run_history")).collect()}
    assert modes == {"FULL_REFRESH", "INCREMENTAL"}


def test_incremental_adds_facts_of_new_customers_and_keeps_other_tables(spark, small, tmp_path):
    sources = read_sources(spark, small, refresh.utc_now())
    whole = refresh.refresh(spark, small, str(tmp_path / "whole"))
    root = str(tmp_path / "wh")
    half = {**sources, "customer_account": sources["customer_account"].where("CAST(CustomerID AS INT) % 2 = 0")}
    before = refresh.refresh(spark, root=root, sources=half)
    assert before.counts["fact_rows"] < whole.counts["fact_rows"]
    report = refresh.incremental_refresh(spark, small, root).first()
    assert report["merged_fact_rows"] == whole.counts["fact_rows"]
    fact = staging.read_published(spark, root, "star", "fact_sales")
    columns = ["sales_order_id", "sales_order_detail_id", "date_key", "order_qty", "line_total"]
    assert fact.select(columns).exceptAll(whole.read("star", "fact_sales").select(columns)).isEmpty()
    assert fact.agg({"fact_id": "max"}).first()[0] == report["merged_fact_rows"]
    outliers = [t.where("is_outlier").select("product_id") for t in
                (staging.read_published(spark, root, "star", "dim_product"), whole.read("star", "dim_product"))]
    assert outliers[0].exceptAll(outliers[1]).isEmpty() and outliers[1].exceptAll(outliers[0]).isEmpty()
    for layer, table in (("star", "dim_date"), ("transformed", "customer"), ("normalised", "header")):
        assert not staging.read_published(spark, root, layer, table).isEmpty()


def test_rows_of_two_runs_are_compared_as_multisets(spark):
    def rows(values):
        return spark.createDataFrame([("p", v, hash(v) % 7) for v in values], "_part string, _row string, _bucket int")

    first, second = ["a", "a", "b", "c"], ["c", "a", "b", "b", "d"]
    got = refresh.compare_rows(rows(first), rows(second)).first().asDict()
    assert got == {"rows_first": 4, "rows_second": 5, "only_first": 1, "only_second": 2}
    got = refresh.compare_rows(rows(first), rows(first[::-1])).first().asDict()
    assert got == {"rows_first": 4, "rows_second": 4, "only_first": 0, "only_second": 0}
    got = refresh.compare_rows(rows([]), rows(["a"])).first().asDict()
    assert got == {"rows_first": 0, "rows_second": 1, "only_first": 0, "only_second": 1}
