"""Tab-separated parsing and writing, change capture and incremental extraction."""

from __future__ import annotations

import datetime as dt
from starloom.plans import catalogue

LINES_SCHEMA = "line_id long, file_name string, line_no long, line string"


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f.tsv", i + 1, ln) for i, ln in enumerate(lines)], LINES_SCHEMA)


def test_search_is_literal(spark):
    df = spark.createDataFrame([(1, "Road 100%", "Red"), (2, "Road_1", None), (3, "Frame", "Blue")],
                               "ProductID long, Name string, Color string")
    from starloom.operators.browse import search
    assert [r[0] for r in search(df, " 100% ").collect()] == [1]
    assert [r[0] for r in search(df, "_").collect()] == [2]
    assert [r[0] for r in search(df, "BLU").collect()] == [3]
    assert search(df, "  ").count() == 3


def test_pages_are_clamped(spark, small):
    page = catalogue.paginate(spark, small, page=999).collect()
    assert page and page[0]["page"] == page[0]["pages"]
    first = catalogue.paginate(spark, small, page=0).collect()
    assert [r["position"] for r in first] == list(range(1, len(first) + 1))
    assert first[0]["page"] == 1


def test_runs_from_logs(spark):
    # Made-up log lines: one finished run, one interleaved run without an end.
    lines = [
        (1, "a.log", "[2024-01-02 03:04:05] [INFO    ] [p] PIPELINE START  |  Run ID: AB12  |  Mode: FULL"),
        (2, "a.log", "[2024-01-02 03:04:06] [INFO    ] [p] RESILIENT PIPELINE START  |  Run ID: CD34"),
        (3, "a.log", "[2024-01-02 03:04:09] [INFO    ] [p] Run ID: AB12  |  Status: SUCCESS  |  Duration: 4.5s"),
        (4, "a.log", "[2024-01-02 03:04:09] [INFO    ] [p] Run ID: AB12  |  Status: FAILED  |  Duration: 9s"),
        (5, "a.log", "Traceback (most recent call last):"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line string")
    from starloom.operators.runs import log_runs
    got = {r["run_id"]: r for r in log_runs(df).collect()}
    assert got["AB12"]["status"] == "SUCCESS" and got["AB12"]["duration_sec"] == 4.5
    assert got["AB12"]["start_time"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got["CD34"]["status"] is None and got["CD34"]["duration_sec"] is None
