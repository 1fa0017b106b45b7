from __future__ import annotations

import pytest


def test_numeric_profile_edges(spark):
    from starloom.operators.profiling import profile_numeric

    # Made-up price texts: half-way values, junk and a column with nothing parseable.
    df = spark.createDataFrame(
        [("1.005", "x"), ("1.015", None), ("abc", "NaN"), ("2.025", "1,0")],
        "ListPrice string, Weight string")
    rows = {r["column_name"]: r for r in profile_numeric({"product": df},
                                                          {"product": ("ListPrice", "Weight")}).collect()}
    lp = rows["ListPrice"]
    assert lp["count"] == 3 and lp["min"] == 1.01 and lp["max"] == 2.03
    assert lp["p50"] == 1.02 and lp["mean"] == 1.35
    w = rows["Weight"]
    assert w["count"] == 0 and w["mean"] is None and w["p50"] is None and w["std"] is None
