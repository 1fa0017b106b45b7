"""Stored rule results of one refresh run, on rows made up for the test."""

from __future__ import annotations

from starloom.operators import runs

RESULTS = "run_id string, rule_id string, checked_at string"
HISTORY = "run_id string, start_time string, status string, duration_sec double, dq_status string"


def test_rule_results_of_a_run(spark):
    results = spark.createDataFrame([
        ("A", "r1", "2024-01-01T00:00:00+00:00"), ("A", "r1", "2024-01-01T00:00:00+00:00"),
        ("A", "r2", "2024-01-01T00:00:00+00:00"), ("C", "r1", "2024-03-01T00:00:00+00:00"),
        ("B", "r1", "2024-03-01T00:00:00+00:00"), ("D", "r1", "unknown")], RESULTS)

    def history(run):
        return spark.createDataFrame([(run, "2024-05-01 00:00:00 UTC", "SUCCESS", 1.0, "PASS")], HISTORY)

    def found(*args):
        return sorted((r.run_id, r.rule_id) for r in runs.rule_results(results, *args).collect())

    assert found(history("A")) == [("A", "r1"), ("A", "r2")]
    assert found(history("Z")) == [("B", "r1")]
    assert found(history("A"), "D") == [("D", "r1")]
    assert runs.rule_results(results.limit(0), history("A")).count() == 0
