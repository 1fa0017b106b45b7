from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.operators import olap, star
from starloom.operators.quantiles import exact_quantiles
from starloom.operators import validation
from starloom.specs import PRODUCT
from starloom.plans import reports


def test_default_calendar(spark):
    d = star.dim_date(spark)
    assert d.count() == 2922
    row = d.where(F.col("full_date") == dt.date(2021, 1, 3)).first()
    assert row["day_of_week"] == 7 and row["week_of_year"] == 53 and row["is_weekend"]
    assert row["day_name"] == "Sunday" and row["month_name"] == "January"
    assert row["date_key"] == 20210103 and row["year_quarter"] == "2021-Q1"


def test_dense_numbering_spans_blocks(spark):
    df = spark.createDataFrame([(i * 7 + 1,) for i in range(50)], "_row_order long")
    got = [r["n"] for r in star.dense_number(df, "n", block_rows=8).orderBy("_row_order").collect()]
    assert got == list(range(1, 51))


def test_quartiles_interpolate_like_the_dashboard(spark):
    df = spark.createDataFrame([("c", float(v)) for v in (1, 2, 4, 8, 16, 100)], "g string, v double")
    row = exact_quantiles(df, ["g"], "v", [0.25, 0.75]).first()
    assert (row["q0"], row["q1"]) == (2.5, 14.0)
    narrowed = exact_quantiles(df, ["g"], "v", [0.25, 0.75], max_group_values=2, fanout=3).first()
    assert (narrowed["q0"], narrowed["q1"]) == (2.5, 14.0)


def test_exact_quantiles_with_selection_rounds(spark):
    values = [float((i * 37) % 1001) for i in range(3000)] + [5.0] * 1000
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], max_group_values=50, fanout=4).first()
    s = sorted(values)

    def q(p):
        pos = (len(s) - 1) * p
        k = int(pos)
        return s[k] + (pos - k) * (s[min(k + 1, len(s) - 1)] - s[k])
    assert (got["q0"], got["q1"], got["q2"]) == (q(0.25), q(0.5), q(0.75))


def test_fence_value_is_not_outlier(spark):
    rows = [(i + 1, i + 1, str(v), str(v), None) for i, v in enumerate([1, 2, 4, 8, 16, 100, 35])]
    df = spark.createDataFrame(rows, "_row_order long, ProductID long, ListPrice string, "
                                     "StandardCost string, Weight string")
    tagged = validation.tag_rows(df, ["ProductID"])
    bounds = validation.fences({"product": validation.kept_rows(tagged)}, (PRODUCT,))
    assert ("product", "Weight") not in bounds  # all-NULL column gives no fences
    q1, q3, iqr, lo, hi = bounds[("product", "ListPrice")]
    flagged = validation.flag_outliers(tagged, PRODUCT, bounds)
    out = {r["ListPrice"]: r["_is_outlier"] for r in flagged.collect()}
    assert out["100"] and not out["8"]
    exact = spark.createDataFrame([(1, 1, str(hi), "1", None)], df.schema)
    assert not validation.flag_outliers(validation.tag_rows(exact, ["ProductID"]), PRODUCT,
                                        bounds).first()["_is_outlier"]


def test_star_keys_and_grains(spark, small):
    fact = reports.fact_sales(spark, small)
    ids = [r["fact_id"] for r in fact.select("fact_id").orderBy("fact_id").collect()]
    assert ids == list(range(1, len(ids) + 1))
    dims = reports.dim_product(spark, small).select("product_key").orderBy("product_key").collect()
    assert [r[0] for r in dims] == list(range(1, len(dims) + 1))
    roll = reports.olap_rollup(spark, small).groupBy("grain").agg(F.sum("TotalSales").alias("s")).collect()
    sums = [r["s"] for r in roll]
    assert max(sums) - min(sums) < 1e-6 * max(1.0, max(sums))
    drill = reports.olap_drilldown(spark, small)
    years = drill.where("grain = 'year'").agg(F.sum("TotalSales")).first()[0]
    days = drill.where("grain = 'day'").agg(F.sum("TotalSales")).first()[0]
    assert abs(years - days) < 1e-6 * max(1.0, years)


def test_results_do_not_depend_on_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(reports.fact_sales(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(reports.fact_sales(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_dice_filters_dimensions(spark, small):
    wh_fact = reports.fact_sales(spark, small)
    dim_p = reports.dim_product(spark, small)
    dim_d = star.dim_date(spark)
    rows = olap.olap_dice(wh_fact, dim_p, dim_d, colors=("Black",), years=(2019, 2026)).collect()
    assert all(r["color"] == "Black" for r in rows)
    assert [r["TotalSales"] for r in rows] == sorted((r["TotalSales"] for r in rows), reverse=True)
