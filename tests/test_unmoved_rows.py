"""Order rows are read, checked and filtered where they lie: only keys are shuffled for that."""

from __future__ import annotations

import contextlib
import io

from starloom.operators import cleaning, constraints, star, validation
from starloom.plans import warehouse
from starloom.plans.warehouse import Warehouse
from starloom.session import settings
from starloom.sources.tables import read_table
from starloom.specs import ORDER_LINE, SOURCES


def shuffles(df) -> int:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().count("Exchange hashpartitioning")


def test_checked_lines_are_not_shuffled(spark, odd):
    wh = Warehouse(spark, odd)
    assert shuffles(wh.kept("order_line")) == 0
    assert all(shuffles(wh.tagged[s.name]) == 0 for s in SOURCES)


def test_rows_stay_where_keys_exceed_the_broadcast_threshold(spark, monkeypatch):
    sources = {"order_header": spark.range(5).selectExpr("id AS SalesOrderID", "id + 1 AS _row_order"),
               "order_line": spark.range(40).selectExpr("id % 30 AS SalesOrderID", "1L AS SalesOrderDetailID", "id + 1 AS _row_order")}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        kept = Warehouse(spark, sources=sources).kept("order_line")
        assert shuffles(kept) == 0 and kept.count() == 30
        monkeypatch.setattr(warehouse, "LOOKUP_ROWS", 0)
        kept = Warehouse(spark, sources=sources).kept("order_line")
        assert shuffles(kept) > 0 and kept.count() == 30


def test_first_rows_are_those_of_a_window(spark, odd):
    wh = Warehouse(spark, odd)
    for name in ("order_header", "order_line"):
        spec = next(s for s in SOURCES if s.name == name)
        want = cleaning.keep_first(wh.sources[name], spec.keys)
        for got in (wh.kept(name), validation.kept_rows(wh.tagged[name])):
            got = got.select(*want.columns)
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_rows_without_a_parent_are_left_out_in_place(spark, odd):
    wh = Warehouse(spark, odd)
    headers, lines = constraints.fk_filter(wh, include_all_columns=True)
    assert shuffles(lines) == 0
    keys = ["SalesOrderID", "SalesOrderDetailID", "ProductID"]
    want = constraints.fk_filter(wh)[1].select(*keys)
    assert lines.select(*keys).exceptAll(want).isEmpty() and want.exceptAll(lines.select(*keys)).isEmpty()
    assert headers.join(wh.customers, "CustomerID", "left_anti").isEmpty()


def test_table_order_of_several_files_needs_no_shuffle_of_rows(spark, tmp_path):
    path = str(tmp_path / "lines.parquet")
    spark.range(40).selectExpr("id AS SalesOrderID", "id AS SalesOrderDetailID").repartition(4).write.parquet(path)
    rows = read_table(spark, path, ORDER_LINE)
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(r[0] for r in rows.select("_row_order").collect()) == list(range(1, 41))


def test_rows_are_numbered_where_they_are_read(spark):
    rows = spark.range(1, 70_001, numPartitions=5).where("id % 7 <> 3").selectExpr("id AS _row_order", "repeat('x', 20) AS wide")
    numbered = star.dense_number(rows, "n")
    assert "Window [row_number" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert shuffles(numbered) == 1  # the positions taken in each block
    assert [r["n"] for r in numbered.orderBy("_row_order").collect()] == list(range(1, 60_001))
