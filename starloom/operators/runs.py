"""Run analytics over the refresh history and the raw refresh logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_start_time(col: str = "start_time"):
    """The history's 'YYYY-MM-DD HH:MM:SS UTC' text as a zone-less timestamp."""
    text = F.regexp_replace(F.col(col), r"\s*UTC\s*$", "")
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def distinct_runs(history: DataFrame) -> DataFrame:
    """Run records with identical repeated records counted once."""
    return history.dropDuplicates()


def latest_n(history: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent runs, newest first, ties by run_id."""
    runs = distinct_runs(history).withColumn("_start", run_start_time())
    order = [F.desc_nulls_last("_start"), F.asc("run_id")]
    top = runs.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "run_id", "start_time", "status", "duration_sec", "dq_status")
            .orderBy("rank"))


def rule_results(results: DataFrame, history: DataFrame, run_id: str | None = None) -> DataFrame:
    """Stored rule results of one run, the newest of the history by default.

    A run without results gives way to the run checked last, ties to the lowest run id.
    Identical repeated rows count once.
    """
    if run_id is None:
        newest = latest_n(history, 1).first()
        run_id = newest["run_id"] if newest else None
    if run_id is None or results.where(F.col("run_id") == run_id).isEmpty():
        last = (results.select("run_id", F.try_to_timestamp("checked_at").alias("at"))
                .orderBy(F.desc_nulls_last("at"), "run_id").first())
        run_id = last["run_id"] if last else None
    return results.where(F.col("run_id") == F.lit(run_id)).dropDuplicates()


def rule_history(results: DataFrame) -> DataFrame:
    """How each rule fared over all runs: failures and the current run of them.

    Results are ordered by check time, newest first, unreadable times last, ties by run id;
    identical repeated rows count once.  The current run of failures is what is newer than the
    newest passed result, so it is counted by two mergeable aggregates and no rule's history is sorted.
    """
    age = F.struct(F.expr("coalesce(-unix_micros(try_to_timestamp(checked_at)), (1L << 62))").alias("age"), "run_id")
    rows = results.dropDuplicates().select("rule_id", "run_id", "passed", age.alias("age"))
    newest = rows.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("passed")).alias("failures"), F.min_by("passed", "age").alias("last_passed"),
        F.min(F.when(F.col("passed"), F.col("age"))).alias("pass_age"),
        F.min(F.when(~F.col("passed"), F.col("age")))["run_id"].alias("last_failed_run"))
    since = (rows.join(newest.select("rule_id", "pass_age"), "rule_id").groupBy("rule_id")
             .agg(F.count_if(F.expr("NOT passed AND (pass_age IS NULL OR age < pass_age)")).alias("failing_streak")))
    return newest.join(since, "rule_id").selectExpr("rule_id", "runs", "failures", "CAST(failures AS DOUBLE) / runs AS failure_ratio",
                                                    "last_passed", "failing_streak", "last_failed_run")


def run_stats(history: DataFrame) -> DataFrame:
    """Totals of successful and failed runs and the duration spread of successes."""
    ok = F.col("status") == "SUCCESS"
    d = F.when(ok, F.col("duration_sec"))
    return distinct_runs(history).agg(
        F.count(F.lit(1)).alias("total_runs"), F.count_if(ok).alias("successful"),
        F.count_if(~ok | F.col("status").isNull()).alias("failed"),
        F.avg(d).alias("mean_duration"), F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"))


def log_runs(log: DataFrame) -> DataFrame:
    """Runs rebuilt from raw log lines, pairing start and end lines by run id."""
    run_id = F.regexp_extract("line", r"Run ID: ([A-Z0-9]*)", 1)
    lines = log.withColumn("_run_id", run_id)
    starts = (lines.where(F.col("line").contains("PIPELINE START") & (F.col("_run_id") != ""))
              .groupBy("_run_id").agg(F.min_by(F.struct("line", "file_name"), "line_id").alias("s")))
    ends = (lines.where(F.col("line").contains("Status:") & F.col("line").contains("Duration:")
                        & (F.col("_run_id") != ""))
            .groupBy("_run_id").agg(F.min_by("line", "line_id").alias("e")))
    start_text = F.when(F.col("s.line").startswith("["), F.substring("s.line", 2, 19))
    status = F.when(F.col("e").isNull(), F.lit(None).cast("string")) \
        .when(F.col("e").contains("SUCCESS"), F.lit("SUCCESS")).otherwise(F.lit("FAILED"))
    duration = F.regexp_extract("e", r"Duration: ([0-9]+(?:\.[0-9]+)?)s", 1)
    return (starts.join(ends, "_run_id", "left")
            .select(F.col("_run_id").alias("run_id"),
                    start_text.try_cast("timestamp_ntz").alias("start_time"), status.alias("status"),
                    F.when(duration != "", duration.try_cast("double")).alias("duration_sec"),
                    F.col("s.file_name").alias("file_name")))
