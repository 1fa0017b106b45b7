"""Laws that must hold for any input: quantiles, file splits, raw = invalid + duplicates + valid."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators import validation
from starloom.operators.quantiles import exact_quantiles
from starloom.sources.tables import read_table
from starloom.specs import ORDER_LINE


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
       st.integers(min_value=2, max_value=20))
def test_exact_quantiles_match_numpy(spark, values, bound):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], max_group_values=bound, fanout=3).first()
    want = np.percentile(np.array(values, dtype=float), [25, 50, 75])
    assert np.allclose([got["q0"], got["q1"], got["q2"]], want)
    assert got["n"] == len(values)


def test_dedup_ignores_file_split(spark, odd, tmp_path):
    whole = read_table(spark, f"{odd}/order_line.parquet", ORDER_LINE)
    stored = spark.read.parquet(f"{odd}/order_line.parquet").collect()
    # The same rows in the same order, cut into three files whose names keep the order.
    cut = [stored[: len(stored) // 3], stored[len(stored) // 3: 2 * len(stored) // 3],
           stored[2 * len(stored) // 3:]]
    split_dir = tmp_path / "split"
    schema = spark.read.parquet(f"{odd}/order_line.parquet").schema
    for i, part in enumerate(cut):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(split_dir / f"part_{i}"))
    files = sorted(str(p) for p in split_dir.glob("part_*/*.parquet"))
    split = read_table(spark, str(split_dir / "part_*"), ORDER_LINE)
    assert len(files) == 3
    a = validation.duplicate_rows(validation.tag_rows(whole, ORDER_LINE.keys), ORDER_LINE)
    b = validation.duplicate_rows(validation.tag_rows(split, ORDER_LINE.keys), ORDER_LINE)
    assert sorted(a.collect()) == sorted(b.collect())
    orders = [r["_row_order"] for r in split.select("_row_order").collect()]
    assert sorted(orders) == list(range(1, len(stored) + 1))


def test_zone_sizes_add_up(spark, odd):
    from starloom.plans.warehouse import Warehouse

    report = Warehouse(spark, odd).validation_report.collect()
    for r in report:
        assert r["raw_rows"] == r["invalid"] + r["duplicates"] + r["valid"]
        assert r["outliers"] <= r["valid"]
