"""The refresh jobs: full, gated, incremental, replay check, edits with rollback.

A refresh rebuilds every warehouse layer from the four source extracts:

    extraction -> raw_staging -> validation [-> data_quality gate]
    -> transformation [-> alerts] -> oltp_load -> olap_build -> analytics
    -> final_validation -> publish

Each layer is written under the run's own folder and read back before the
next layer uses it, so a lost executor only ever recomputes one layer.  The
run is published by one commit record written after every output exists; a
failed or halted run publishes nothing and leaves earlier outputs current.
A run record is appended to the history in every outcome.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import (changes, cleaning, conform, constraints, edits, marts, quality, star,
                                validation)
from starloom.functions.parse import parse_timestamp
from starloom.operators.validation import kept_rows
from starloom.plans.warehouse import Warehouse
from starloom.session import new_run_folder, work_root
from starloom.sources import staging
from starloom.sources.tables import read_plain, read_sources
from starloom.specs import ORDER_LINE, PRODUCT, ROW_ORDER, SOURCES

FULL_REFRESH = "FULL_REFRESH"
INCREMENTAL = "INCREMENTAL"

RUN_HISTORY_SCHEMA = (
    "run_id string, start_time string, end_time string, duration_sec double, mode string, "
    "status string, error_message string, product_records bigint, customer_records bigint, "
    "header_records bigint, detail_records bigint, factsales_rows bigint, dq_passed int, "
    "dq_warnings int, dq_errors int, dq_status string, stages_completed array<string>")

REPORT_SCHEMA = (
    "run_id string, status string, error_message string, source_rows bigint, valid_rows bigint, "
    "invalid_rows bigint, duplicate_rows bigint, outlier_rows bigint, fact_rows bigint, "
    "stages array<string>, dq_passed int, dq_warnings int, dq_errors int, dq_status string, "
    "failed_stage string")

FULL_REPORT_COLUMNS = ("run_id", "status", "error_message", "source_rows", "valid_rows",
                       "invalid_rows", "duplicate_rows", "outlier_rows", "fact_rows", "stages")
GATED_REPORT_COLUMNS = ("run_id", "status", "error_message", "source_rows", "valid_rows",
                        "invalid_rows", "duplicate_rows", "outlier_rows", "fact_rows", "dq_passed",
                        "dq_warnings", "dq_errors", "dq_status", "failed_stage")

class HaltedByQualityGate(Exception):
    """A failed ERROR-level data-quality rule stopped the refresh."""


def new_run_id() -> str:
    return uuid.uuid4().hex[:8].upper()


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def warehouse_root(spark: SparkSession, root: str | None, source_dir: str | None = None) -> str:
    """The given root, or one per source folder under the session's shared work folder."""
    if root:
        return root
    if source_dir:
        import hashlib

        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
        name = os.path.basename(source_dir.rstrip("/")) or "source"
        return os.path.join(work_root(spark), "warehouse", f"{name}-{tag}")
    return os.path.join(work_root(spark), "warehouse")


@dataclass
class RefreshRun:
    """What one refresh did: its report, its folder and the layers it wrote."""
    spark: SparkSession
    root: str
    run_id: str
    mode: str
    run_time: dt.datetime
    status: str = "RUNNING"
    error_message: str = ""
    stages: list[str] = field(default_factory=list)
    counts: dict = field(default_factory=dict)
    dq: dict = field(default_factory=dict)
    failed_stage: str | None = None
    published: bool = False
    layers: dict[str, str] = field(default_factory=dict)

    def path(self, layer: str, table: str) -> str:
        return staging.layer_path(self.root, self.run_id, layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.layers[f"{layer}/{table}"])

    def stage(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        path = self.path(layer, table)
        self.layers[f"{layer}/{table}"] = path
        return staging.stage(self.spark, df, path)

    def stage_all(self, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent layers concurrently; keys are ``layer/table``."""
        jobs = {}
        for key, df in frames.items():
            layer, table = key.split("/", 1)
            jobs[key] = (df, self.path(layer, table))
            self.layers[key] = self.path(layer, table)
        return staging.stage_all(self.spark, jobs)

    def report_row(self) -> tuple:
        c = self.counts
        return (self.run_id, self.status, self.error_message, c.get("source_rows", 0),
                c.get("valid_rows", 0), c.get("invalid_rows", 0), c.get("duplicate_rows", 0),
                c.get("outlier_rows", 0), c.get("fact_rows", 0), list(self.stages),
                self.dq.get("passed", 0), self.dq.get("warnings", 0), self.dq.get("errors", 0),
                self.dq.get("status", "NOT_RUN"), self.failed_stage)

    def report(self, columns=FULL_REPORT_COLUMNS) -> DataFrame:
        return self.spark.createDataFrame([self.report_row()], REPORT_SCHEMA).select(*columns)


def _zone_frames(flagged: DataFrame, spec) -> dict[str, DataFrame]:
    return {z: validation.zone_rows(flagged, spec, z)
            for z in ("valid", "invalid", "duplicates", "outliers")}


def _record_history(run: RefreshRun, started: dt.datetime) -> None:
    ended = utc_now()
    c = run.counts
    record = (run.run_id, started.strftime("%Y-%m-%d %H:%M:%S UTC"),
              ended.strftime("%Y-%m-%d %H:%M:%S UTC"), float((ended - started).total_seconds()),
              run.mode, "SUCCESS" if run.status == "SUCCESS" else "FAILED", run.error_message,
              c.get("product_records", 0), c.get("customer_records", 0), c.get("header_records", 0),
              c.get("detail_records", 0), c.get("fact_rows", 0), run.dq.get("passed", 0),
              run.dq.get("warnings", 0), run.dq.get("errors", 0), run.dq.get("status", "NOT_RUN"),
              list(run.stages))
    df = run.spark.createDataFrame([record], RUN_HISTORY_SCHEMA)
    staging.append(df, os.path.join(run.root, "run_history"))


def refresh(spark: SparkSession, source_dir: str | None = None, root: str | None = None,
            sources: dict[str, DataFrame] | None = None, gated: bool = False,
            strict: bool = True, rules=None, mode: str = FULL_REFRESH,
            run_id: str | None = None, extra_layers=None) -> RefreshRun:
    """Run one refresh and return what it did; exceptions become a FAILED run.

    ``sources`` may replace the extracts in ``source_dir`` (each with
    ``_row_order``).  ``gated`` adds the data-quality gate, alerts and an
    audit entry; ``strict`` halts on a failed ERROR rule.  ``extra_layers``
    maps ``layer/table`` names to frames published with the run.
    """
    run = RefreshRun(spark, warehouse_root(spark, root, source_dir), run_id or new_run_id(), mode,
                     utc_now())
    started = run.run_time
    current = "extraction"
    try:
        raw = sources if sources is not None else read_sources(spark, source_dir, run.run_time)
        run.stages.append("extraction")

        current = "raw_staging"
        written = run.stage_all({f"raw/{name}": df for name, df in raw.items()})
        staged = {name: written[f"raw/{name}"] for name in raw}
        # The outlier fences read the same rows as the tagged copies, so they
        # are computed while those are written.
        tagged_plan = Warehouse(spark, sources=staged).tagged
        kept = {n: validation.kept_rows(tagged_plan[n]) for n in (PRODUCT.name, ORDER_LINE.name)}
        outcome: dict = {}
        staging.write_all([
            lambda: outcome.setdefault("written", run.stage_all({f"validated/{n}": df for n, df in tagged_plan.items()})),
            lambda: outcome.setdefault("fences", validation.fences(kept, (PRODUCT, ORDER_LINE))),
        ])
        fences = outcome["fences"]
        tagged = {name: outcome["written"][f"validated/{name}"] for name in tagged_plan}
        run.stages.append("raw_staging")

        current = "validation"
        flagged = {s.name: validation.flag_outliers(tagged[s.name], s, fences) for s in SOURCES}
        wh = Warehouse(spark, sources=staged, run_time=run.run_time, flagged=flagged, fences=fences)
        zone_frames = {f"zones/{spec.name}/{zone}": frame for spec in SOURCES
                       for zone, frame in _zone_frames(flagged[spec.name], spec).items()}
        cleaned_frames = {"transformed/product": wh.products,
                          "transformed/customer": wh.customers,
                          "transformed/sales_lines": wh.lines}
        # Without a gate nothing has to wait for the rule results, so the
        # cleaned tables are written alongside the zones.
        early = {} if gated else cleaned_frames
        written = run.stage_all({"reports/validation": validation.validate_all(flagged),
                                 **zone_frames, **early})
        report = written["reports/validation"]
        rows = {r["table_name"]: r for r in report.collect()}
        run.counts.update(
            source_rows=sum(r["raw_rows"] for r in rows.values()),
            valid_rows=sum(r["after_nulls"] for r in rows.values()),
            invalid_rows=sum(r["invalid"] for r in rows.values()),
            duplicate_rows=sum(r["duplicates"] for r in rows.values()),
            outlier_rows=sum(r["outliers"] for r in rows.values()),
            product_records=rows["product"]["raw_rows"],
            customer_records=rows["customer_account"]["raw_rows"],
            header_records=rows["order_header"]["raw_rows"],
            detail_records=rows["order_line"]["raw_rows"])
        run.stages.append("validation")

        if gated:
            current = "data_quality"
            results = quality.with_messages(quality.run_rules(spark, flagged, rules),
                                            run.run_id, run.run_time)
            results = run.stage(results, "reports", "dq_results")
            staging.write_parquet(results, os.path.join(run.root, "dq_results",
                                                        f"run_id={run.run_id}"))
            summary = quality.summarize(results).first()
            run.dq = {"passed": summary["passed"], "warnings": summary["warnings"],
                      "errors": summary["errors"], "status": summary["overall_status"]}
            run.stages.append("data_quality")
            if summary["halt_pipeline"] and strict:
                raise HaltedByQualityGate(
                    f"Pipeline halted: {summary['errors']} ERROR-level DQ rule(s) failed.")

        current = "transformation"
        cleaned = run.stage_all(cleaned_frames) if gated else written
        products = cleaned["transformed/product"]
        customers = cleaned["transformed/customer"]
        lines = cleaned["transformed/sales_lines"]
        run.stages.append("transformation")

        # Everything below reads only the staged layers, so it is one group of
        # independent writes: staging aggregates, normalised tables, the star
        # and the dashboard datasets.
        current = "oltp_load"
        loaded = Warehouse(spark, sources=staged, run_time=run.run_time, flagged=flagged,
                           fences=fences)
        loaded.__dict__["products"] = products
        loaded.__dict__["customers"] = customers
        loaded.__dict__["lines"] = lines
        headers, details = constraints.fk_filter(loaded, include_all_columns=True)
        complete_lines = lines.where("OrderDate IS NOT NULL")
        for column, parents in (("ProductID", products), ("CustomerID", customers)):
            complete_lines = constraints.with_parent(loaded, complete_lines, column, parents)
        frames = {
            "transformed/agg_sales_by_month": marts.sales_by_month(lines).select(
                "Year", "Month", "YearMonth", "TotalSales"),
            "transformed/agg_product_margin": marts.product_margin(products),
            "transformed/agg_sales_by_date": marts.sales_by_date(lines),
            "normalised/product": conform.conform(products, "product"),
            "normalised/customer": conform.conform(customers, "customer"),
            "normalised/header": conform.conform(cleaning.clean_header(headers, deduplicated=True), "header"),
            "normalised/detail": conform.conform(cleaning.clean_line(details, deduplicated=True), "detail"),
            "star/dim_date": loaded.dim_date,
            "star/dim_product": loaded.dim_product,
            "star/dim_customer": loaded.dim_customer,
            "star/fact_sales": star.fact_sales(complete_lines, loaded.dim_product_keys, loaded.dim_customer, complete=True),
        }
        jobs = []
        for key, df in frames.items():
            layer, table = key.split("/", 1)
            path = run.path(layer, table)
            run.layers[key] = path
            jobs.append(_in_stage(STAGE_OF_LAYER[layer], lambda df=df, path=path: staging.write_parquet(df, path)))
        if gated:
            jobs.append(lambda: _record_alerts(run, report, lines))
        for name, df in dashboard_datasets(products, customers, lines, report).items():
            path = run.path("dashboard", name)
            run.layers[f"dashboard/{name}"] = os.path.join(path, "parquet")
            jobs.append(_in_stage("analytics", lambda df=df, path=path: staging.export_dataset(df, path)))
        staging.write_all(jobs)
        if gated:
            run.stages.append("alerts")
        run.stages += ["oltp_load", "olap_build", "analytics"]

        current = "final_validation"
        fact = run.read("star", "fact_sales")
        kpi = run.read("dashboard", "kpi_summary")
        checks = reconcile_counts(spark, raw, staged, fact, kpi)
        extra = {"reports/reconcile_counts": checks, **(extra_layers or {})}
        written = run.stage_all(extra)
        fact_check = [r for r in written["reports/reconcile_counts"].collect()
                      if r["check_name"] == "fact_vs_detail"]
        run.counts["fact_rows"] = fact_check[0]["actual"] if fact_check else 0
        run.stages.append("final_validation")

        current = "publish"
        staging.commit(spark, run.root, run.run_id, sorted(run.layers))
        run.published = True
        run.status = "SUCCESS"
    except Exception as exc:  # a failed run is reported, never raised
        if isinstance(exc, StageFailed):
            current, exc = exc.stage, exc.__cause__
        run.status = "FAILED"
        run.error_message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        run.failed_stage = current
        if not isinstance(exc, HaltedByQualityGate):
            run.counts["fact_rows"] = run.counts.get("fact_rows", 0)
        else:
            run.counts["fact_rows"] = 0
    finally:
        _record_history(run, started)
    return run


STAGE_OF_LAYER = {"transformed": "transformation", "normalised": "oltp_load", "star": "olap_build"}


class StageFailed(Exception):
    """A write of a group failed; the cause is its own error."""

    def __init__(self, stage: str):
        super().__init__(stage)
        self.stage = stage


def _in_stage(stage: str, job):
    """The job, naming its stage if it fails among writes of several stages."""
    def run_job():
        try:
            job()
        except Exception as exc:
            raise StageFailed(stage) from exc
    return run_job


def _record_alerts(run: RefreshRun, report: DataFrame, lines: DataFrame) -> None:
    """Write the alerts of a run; if that fails, the run goes on without them."""
    path = run.path("reports", "alerts")
    try:
        staging.write_parquet(quality.threshold_alerts(report, lines), path)
        run.layers["reports/alerts"] = path
    except Exception as exc:
        logging.getLogger(__name__).warning("alerts of run %s were not recorded: %s", run.run_id, exc)


def dashboard_datasets(products, customers, lines, report) -> dict[str, DataFrame]:
    """The dashboard's datasets, each computed from the run's own layers."""
    return {
        "sales_by_product": marts.sales_by_product(lines, products).drop("OrderCount"),
        "top_products": marts.top_products(lines, products, 20),
        "sales_by_customer": marts.sales_by_customer(lines),
        "top_customers": marts.top_customers(lines, 50),
        "sales_by_month": marts.sales_by_month(lines).select("YearMonth", "TotalSales", "TotalQty"),
        "sales_by_year": marts.sales_by_year(lines),
        "product_by_color": marts.product_by_color(products),
        "list_price_dist": marts.list_price_dist(products),
        "cost_vs_price": marts.cost_vs_price(products),
        "data_quality_summary": marts.data_quality_summary(products, customers, lines, report),
        "kpi_summary": marts.kpi_summary(products, customers, lines, report),
    }


def reconcile_counts(spark: SparkSession, raw: dict[str, DataFrame], staged: dict[str, DataFrame],
                     fact: DataFrame, kpi: DataFrame) -> DataFrame:
    """Expected against actual row counts across the refresh's layers."""
    counts = {f"raw_{n}": df.agg(F.count(F.lit(1)).alias("n")) for n, df in raw.items()}
    counts.update({f"staged_{n}": df.agg(F.count(F.lit(1)).alias("n")) for n, df in staged.items()})
    checks = [("fact_vs_detail", counts["raw_order_line"],
               fact.agg(F.count(F.lit(1)).alias("n"))),
              ("kpi_products", counts["raw_product"], kpi.select(F.col("total_products").alias("n")))]
    for name in ("product", "customer_account", "order_header", "order_line"):
        checks.append((f"staged_{name}", counts[f"raw_{name}"], counts[f"staged_{name}"]))
    parts = [exp.select(F.col("n").alias("expected")).crossJoin(act.select(F.col("n").alias("actual")))
             .select(F.lit(name).alias("check_name"), F.col("expected").cast("bigint"),
                     F.col("actual").cast("bigint"), (F.col("expected") == F.col("actual")).alias("ok"))
             for name, exp, act in checks]
    return reduce(DataFrame.unionByName, parts)


# -- named jobs over a folder of extracts ------------------------------------------------

def full_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every layer and return the run report."""
    return refresh(spark, source_dir, root).report(FULL_REPORT_COLUMNS)


def gated_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                  strict: bool = True, rules=None) -> DataFrame:
    """The refresh behind the data-quality gate; see :func:`refresh`."""
    run = refresh(spark, source_dir, root, gated=True, strict=strict, rules=rules)
    _audit_run(run)
    return run.report(GATED_REPORT_COLUMNS)


def _audit_run(run: RefreshRun) -> None:
    entry = run.spark.createDataFrame(
        [(None, run.run_time, "REFRESH", "Pipeline", run.run_id, None, None, run.run_id,
          "SUCCESS" if run.status == "SUCCESS" else "FAILED")],
        "change_id bigint, timestamp timestamp, action string, entity string, record_id string, "
        "old_value map<string,string>, new_value map<string,string>, pipeline_run_id string, "
        "status string")
    staging.append_audit(entry, run.root, run.run_id)


def reconcile_counts_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run a refresh and return its count reconciliation."""
    run = refresh(spark, source_dir, root)
    if run.status != "SUCCESS":
        raise RuntimeError(f"nothing to reconcile, the refresh failed in {run.failed_stage}: {run.error_message}")
    return run.read("reports", "reconcile_counts")


def layer_counts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Row counts per layer of a refresh, from the layers it wrote."""
    run = refresh(spark, source_dir, root)
    if run.status != "SUCCESS":
        raise RuntimeError(run.error_message)
    spec = [("source", n, f"raw/{n}") for n in ("product", "customer_account", "order_header", "order_line")]
    spec += [("valid", n, f"zones/{n}/valid") for n in ("product", "customer_account", "order_header", "order_line")]
    spec += [("normalised", "product", "normalised/product"),
             ("normalised", "customer", "normalised/customer"),
             ("normalised", "header", "normalised/header"),
             ("normalised", "detail", "normalised/detail"),
             ("dimension", "dim_product", "star/dim_product"),
             ("dimension", "dim_customer", "star/dim_customer"),
             ("fact", "fact_sales", "star/fact_sales")]
    parts = [spark.read.parquet(run.layers[key]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
             for layer, table, key in spec]
    return reduce(DataFrame.unionByName, parts)


REPLAY_LAYERS = {
    "raw": [f"raw/{n}" for n in ("product", "customer_account", "order_header", "order_line")],
    "valid": [f"zones/{n}/valid" for n in ("product", "customer_account", "order_header", "order_line")],
    "invalid": [f"zones/{n}/invalid" for n in ("product", "customer_account", "order_header", "order_line")],
    "duplicates": [f"zones/{n}/duplicates" for n in ("product", "customer_account", "order_header", "order_line")],
    "outliers": [f"zones/{n}/outliers" for n in ("product", "customer_account", "order_header", "order_line")],
    "product": ["transformed/product"],
    "customer": ["transformed/customer"],
    "sales_lines": ["transformed/sales_lines"],
    "dim_product": ["star/dim_product"],
    "dim_customer": ["star/dim_customer"],
    "fact_sales": ["star/fact_sales"],
    "kpi_summary": ["dashboard/kpi_summary"],
}
CLOCK_COLUMNS = ("_ingested_at", "_transformed_at", "run_id", "checked_at")


REPLAY_BUCKETS = 4096


def _layer_rows(run: RefreshRun, keys) -> DataFrame:
    """The rows of some layers as text without clock values, each in a bucket by its content."""
    frames = []
    for key in keys:
        df = run.spark.read.parquet(run.layers[key])
        df = df.drop(*[c for c in CLOCK_COLUMNS if c in df.columns])
        frames.append(df.select(F.lit(key).alias("_part"), F.to_json(F.struct(*df.columns)).alias("_row")))
    return reduce(DataFrame.unionByName, frames).withColumn(
        "_bucket", F.expr(f"CAST(pmod(hash(_row), {REPLAY_BUCKETS}) AS INT)"))


def _digests(rows: DataFrame, name: str) -> DataFrame:
    """Per part and bucket, the number of rows and sums of two 64-bit hashes, which no order of rows changes."""
    hashed = rows.selectExpr("_part", "_bucket", "xxhash64(_row) AS _h1", "xxhash64(reverse(_row), 1) AS _h2")
    halves = ", ".join(f"sum({h} & 4294967295), sum(shiftrightunsigned({h}, 32))" for h in ("_h1", "_h2"))
    return hashed.groupBy("_part", "_bucket").agg(
        F.count(F.lit(1)).alias(f"rows_{name}"), F.expr(f"array({halves})").alias(f"digest_{name}"))


def compare_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Two sets of :func:`_layer_rows` as multisets: their sizes and how many rows of each have no match.

    Buckets with equal digests hold equal rows.  Only the rows of the others are shuffled and
    matched one by one.
    """
    spark = first.sparkSession
    buckets = staging.stage(spark, _digests(first, "first").join(_digests(second, "second"), ["_part", "_bucket"], "full"),
                            new_run_folder(spark, "compared"))
    differing = F.broadcast(buckets.where("NOT digest_first <=> digest_second").select("_part", "_bucket"))
    sides = [rows.join(differing, ["_part", "_bucket"], "left_semi").selectExpr("_part", "_row", f"{n} AS _n")
             for rows, n in ((first, 1), (second, -1))]
    unmatched = (sides[0].unionByName(sides[1]).groupBy("_part", "_row").agg(F.sum("_n").alias("_n"))
                 .selectExpr("coalesce(sum(greatest(_n, 0)), 0) AS only_first", "coalesce(sum(greatest(-_n, 0)), 0) AS only_second"))
    sizes = buckets.selectExpr("coalesce(sum(rows_first), 0) AS rows_first", "coalesce(sum(rows_second), 0) AS rows_second")
    return sizes.crossJoin(unmatched)


def replay_check(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Run the refresh twice on the same input and compare every layer as multisets."""
    first = refresh(spark, source_dir, root)
    second = refresh(spark, source_dir, root)
    for run in (first, second):
        if run.status != "SUCCESS":
            raise RuntimeError(f"refresh {run.run_id} failed: {run.error_message}")
    parts = []
    for layer, keys in REPLAY_LAYERS.items():
        stats = compare_rows(_layer_rows(first, keys), _layer_rows(second, keys))
        parts.append(stats.select(F.lit(layer).alias("layer"), "rows_first", "rows_second",
                                  "only_first", "only_second",
                                  ((F.col("only_first") == 0) & (F.col("only_second") == 0))
                                  .alias("identical")))
    return reduce(DataFrame.unionByName, parts)


# -- change sets through the gated refresh -------------------------------------------------

PRODUCT_STORED_TYPES = dict(PRODUCT.columns)


def candidate_catalogue(catalogue: DataFrame, replayed: DataFrame) -> DataFrame:
    """The catalogue after a change set, typed as the stored extract, with table order.

    Existing keys keep their position; inserted keys follow the catalogue in
    request order.
    """
    text = edits.final_catalogue(catalogue.drop(ROW_ORDER), replayed)
    typed = text.select(*[
        (F.col(c).try_cast(t) if t != "string" else F.col(c)).alias(c)
        for c, t in PRODUCT.columns])
    positions = catalogue.select("ProductID", F.col(ROW_ORDER).alias("_pos"))
    top = catalogue.agg(F.coalesce(F.max(ROW_ORDER), F.lit(0)).alias("_top"))
    inserted = (replayed.where(F.col("accepted") & (F.col("action") == edits.INSERT))
                .groupBy("ProductID").agg(F.min("change_id").alias("_req")))
    return (typed.join(positions, "ProductID", "left").join(inserted, "ProductID", "left")
            .crossJoin(top)
            .withColumn(ROW_ORDER, F.coalesce(F.col("_pos"), F.col("_top") + F.col("_req")))
            .drop("_pos", "_req", "_top"))


def commit_or_rollback(spark: SparkSession, source_dir: str, root: str | None = None,
                       strict: bool = True, rules=None) -> DataFrame:
    """Apply the change set, refresh through the gate, publish only on success."""
    root = warehouse_root(spark, root, source_dir)
    started = staging.catalogue_version(spark, root)
    run_time = utc_now()
    raw = read_sources(spark, source_dir, run_time)
    catalogue = kept_rows(validation.tag_rows(raw["product"], PRODUCT.keys))
    catalogue = catalogue.drop("_null_key", "_is_duplicate", "_first_row_order")
    changes_in = read_plain(spark, source_dir, "product_edit")
    refs = raw["order_line"].select("ProductID")
    run_id = new_run_id()
    replayed = staging.stage(spark, edits.replay(catalogue, changes_in, refs, run_time),
                             staging.layer_path(root, run_id, "edits", "replayed"))
    candidate = candidate_catalogue(catalogue, replayed)
    sources = dict(raw)
    sources["product"] = candidate.withColumn("_source_file", F.lit("candidate"))\
        .withColumn("_ingested_at", F.lit(run_time).cast("timestamp"))
    run = refresh(spark, root=root, sources=sources, gated=True, strict=strict, rules=rules,
                  run_id=run_id, extra_layers={"catalogue/product": candidate})
    ok = run.status == "SUCCESS"
    _audit_run(run)
    audit = edits.audit_entries(replayed, run_time, run.run_id)
    staging.append_audit(audit, root, run_id)
    if ok:
        staging.publish(spark, root, run_id, ["catalogue/product"], started)
    outcome = (F.when(~F.col("accepted"), F.lit("REJECTED"))
               .otherwise(F.lit("APPLIED" if ok else "ROLLED_BACK")))
    reason = (F.when(~F.col("accepted"), edits.reasons_text())
              .otherwise(F.lit(None if ok else "refresh failed").cast("string")))
    return replayed.select("change_id", "action", "ProductID", outcome.alias("outcome"),
                           reason.alias("reason")).orderBy("change_id")


# -- catalogue feed ---------------------------------------------------------------------------

def catalogue_sync(spark: SparkSession, source_dir: str, root: str | None = None,
                   write: bool = True) -> DataFrame:
    """Classify the feed against the current catalogue and build the upserted catalogue."""
    from starloom.sources import tsv

    feed_lines = read_plain(spark, source_dir, "product_feed")
    rows, rejects = tsv.scan_tsv(feed_lines, with_rejects=True)
    product = read_sources(spark, source_dir, specs=(PRODUCT,))["product"]
    whole = changes.cdc_snapshot(rows, product, replace_rows=True)
    if write:
        root = warehouse_root(spark, root, source_dir)
        started, run_id = staging.catalogue_version(spark, root), new_run_id()
        staging.write_parquet(rejects, staging.layer_path(root, run_id, "catalogue", "rejected_lines"))
        whole = staging.stage(spark, whole, staging.layer_path(root, run_id, "catalogue", "classified"))
        staging.write_parquet(changes.cdc_summary(changes.cdc_classify(rows, product)),
                              staging.layer_path(root, run_id, "catalogue", "change_counts"))
        staging.write_parquet(whole.drop("cdc_status"), staging.layer_path(root, run_id, "catalogue", "product"))
        staging.publish(spark, root, run_id, ["catalogue/product"], started)
    return cleaning.clean_product(whole, deduplicated=True).select("ProductID", "Name", "ListPrice", "StandardCost", "Color", "cdc_status")


# -- zones ----------------------------------------------------------------------------------

ZONES = ("valid", "invalid", "duplicates", "outliers")


def stage_zones(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Route raw rows to the four zones of every table, write all sixteen, report sizes.

    Every zone is overwritten even when empty, so no stale rows survive; the
    sizes are counted from what was written.
    """
    root = warehouse_root(spark, root, source_dir)
    run_id = new_run_id()
    wh = Warehouse(spark, source_dir, run_time=utc_now())
    parts = []
    for spec in SOURCES:
        flagged = staging.stage(spark, wh.flagged[spec.name],
                                staging.layer_path(root, run_id, "validated", spec.name))
        for zone, frame in _zone_frames(flagged, spec).items():
            path = staging.layer_path(root, run_id, "zones", f"{spec.name}/{zone}")
            staging.write_parquet(frame, path)
            parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(spec.name).alias("table_name"), F.lit(zone).alias("zone"),
                                 "row_count"))
    zones = [f"zones/{spec.name}/{zone}" for spec in SOURCES for zone in ZONES]
    staging.commit(spark, root, run_id, zones, carried=staging.published_tables(spark, root))
    return reduce(DataFrame.unionByName, parts)


# -- incremental refresh -----------------------------------------------------------------------

def last_success_watermark(history: DataFrame):
    """The latest start time of a successful run, as a zone-less timestamp (or None)."""
    from starloom.operators.runs import distinct_runs, run_start_time

    row = (distinct_runs(history).where(F.col("status") == "SUCCESS")
           .agg(F.max(run_start_time()).alias("w")).first())
    return row["w"] if row else None


def _merged(old: DataFrame | None, new: DataFrame, key: list[str]) -> DataFrame:
    """The old rows with those of the same key replaced and new keys added."""
    if old is None:
        return new
    return old.join(new.select(*key), key, "left_anti").unionByName(new, allowMissingColumns=True)


def _stored(df: DataFrame, label: str) -> DataFrame:
    """A working table, written so that joins with it are planned by its size."""
    return staging.stage(df.sparkSession, df, new_run_folder(df.sparkSession, label))


def _kept_numbers(old: DataFrame, new: DataFrame, key: list[str], number: str) -> DataFrame:
    """The new rows with the numbers that their keys had; others go on from the largest one."""
    new = _stored(new, "new-rows")
    held = _stored(old.select(*key, F.col(number).alias("_had")).join(new.select(*key), key, "left_semi"), "held-numbers")
    had = new.join(held, key, "left")
    top = old.agg(F.coalesce(F.max(number), F.lit(0)).alias("_top"))
    fresh = star.dense_number(had.where("_had IS NULL"), "_next", number).crossJoin(top)
    return (had.where("_had IS NOT NULL").withColumn(number, F.col("_had")).select(*new.columns)
            .unionByName(fresh.withColumn(number, F.col("_top") + F.col("_next")).select(*new.columns)))


def _merged_numbered(old: DataFrame | None, new: DataFrame, key: list[str], number: str) -> DataFrame:
    """As :func:`_merged`, for a dimension whose keys keep their surrogate numbers."""
    return new if old is None else _merged(old, _kept_numbers(old, new, key, number), key)


def incremental_refresh(spark: SparkSession, source_dir: str, root: str | None = None,
                        history: DataFrame | None = None) -> DataFrame:
    """Merge rows newer than the last successful run into the published warehouse.

    New catalogue rows (modified after the watermark), the customers and the
    lines of new orders go through the same validation and cleaning as a full
    refresh and are merged by key into the published tables: an existing key
    takes the new row, a new key is added, nothing is deleted.  Earlier lines
    enter the fact once their product or customer is known.  Tables that the
    job does not touch stay published as they are.
    The merged state is written as a new run and published by its commit
    record only at the end, so a stopped run leaves the previous state
    current and a rerun produces the same published state.
    """
    root = warehouse_root(spark, root, source_dir)
    run = RefreshRun(spark, root, new_run_id(), INCREMENTAL, utc_now())
    history = history if history is not None else read_plain(spark, source_dir, "run_history")
    watermark = last_success_watermark(history)
    raw = read_sources(spark, source_dir, run.run_time)
    after = F.lit(watermark).cast("timestamp_ntz") if watermark is not None else None
    try:
        new_products = raw["product"]
        new_headers = raw["order_header"]
        if after is not None:
            new_products = new_products.where(parse_timestamp("ModifiedDate") > after)
            keys = _stored(changes.new_order_keys(raw["order_header"], watermark), "new-orders")
            new_headers = raw["order_header"].join(keys, "SalesOrderID", "left_semi")
        new_lines = raw["order_line"]
        if after is not None:
            new_lines = new_lines.join(keys.select("SalesOrderID"), "SalesOrderID", "left_semi")
        new_products = run.stage(new_products, "raw", "product")
        new_headers = run.stage(new_headers, "raw", "order_header")
        new_lines = run.stage(new_lines, "raw", "order_line")
        run.counts["product_records"] = new_products.count()
        run.counts["detail_records"] = new_lines.count()
        run.stages += ["extraction", "raw_staging"]

        fences = Warehouse(spark, sources=raw, run_time=run.run_time).product_fences
        flag = validation.outlier_flag(PRODUCT.name, PRODUCT.outlier_columns, fences)
        products = cleaning.clean_product(new_products.withColumn("_is_outlier", flag), run.run_time)
        customers = cleaning.clean_customer(raw["customer_account"], run.run_time)
        lines = _stored(cleaning.sales_lines(new_headers, new_lines, run.run_time), "new-lines")
        run.stages.append("transformation")

        published = staging.published_tables(spark, root)

        def current(layer, table):
            held = published.get(f"{layer}/{table}")
            return spark.read.parquet(staging.layer_path(root, held, layer, table)) if held else None

        line_key = ["SalesOrderID", "SalesOrderDetailID"]
        merged = run.stage_all({
            "transformed/product": _merged(current("transformed", "product"), products, ["ProductID"]),
            "transformed/customer": _merged(current("transformed", "customer"), customers, ["CustomerID"]),
            "transformed/sales_lines": _merged(current("transformed", "sales_lines"), lines, line_key),
            "star/dim_product": _merged_numbered(current("star", "dim_product"), star.dim_product(products),
                                                 ["product_id"], "product_key"),
            "star/dim_customer": _merged_numbered(current("star", "dim_customer"), star.dim_customer(customers),
                                                  ["customer_id"], "customer_key")})

        fact_key = ["sales_order_id", "sales_order_detail_id"]
        old_fact, waiting = current("star", "fact_sales"), merged["transformed/sales_lines"]
        if old_fact is not None:
            replaced = lines.selectExpr("SalesOrderID AS sales_order_id", "SalesOrderDetailID AS sales_order_detail_id")
            kept = old_fact.join(replaced, fact_key, "left_anti")
            absent = waiting.select(*line_key).join(kept.selectExpr(
                "sales_order_id AS SalesOrderID", "sales_order_detail_id AS SalesOrderDetailID"), line_key, "left_anti")
            waiting = waiting.join(_stored(absent, "lines-without-fact"), line_key, "left_semi")
        new_fact = star.fact_sales(waiting, merged["star/dim_product"], merged["star/dim_customer"])
        merged_fact = new_fact if old_fact is None else kept.unionByName(
            _kept_numbers(old_fact, new_fact, fact_key, "fact_id"))
        merged_fact = run.stage(merged_fact, "star", "fact_sales")
        run.counts["fact_rows"] = merged_fact.count()
        run.stages += ["olap_build"]
        staging.commit(spark, root, run.run_id, sorted(run.layers), carried=published)
        run.status = "SUCCESS"
    except Exception as exc:  # reported in the run record, then raised
        if isinstance(exc, StageFailed):
            current, exc = exc.stage, exc.__cause__
        run.status = "FAILED"
        run.error_message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        _record_history(run, run.run_time)
        raise
    _record_history(run, run.run_time)
    return spark.createDataFrame(
        [(watermark, run.counts["product_records"], run.counts["detail_records"],
          run.counts["fact_rows"])],
        "watermark timestamp_ntz, new_product_rows bigint, new_line_rows bigint, "
        "merged_fact_rows bigint")
