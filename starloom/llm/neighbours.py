"""The next row of a table in a global order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, id_col: str, columns: dict[str, str], tie_col: str, block_rows: int = 5_000) -> DataFrame:
    """Add columns of the row that follows in descending order of ``id_col``; the first follows the last.

    ``columns`` maps new names to columns.  The order is cut at approximate quantiles of the
    ids, and the first row of each block is also sent to the block before it.  Rows of one id
    follow each other in the order of ``tie_col``; rows without an id come last.
    """
    rows = rows.withColumn("_order", F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 62))))
    top = rows.agg(F.max("_order").alias("top"), F.count(F.lit(1)).alias("n")).first()
    blocks = -(-top["n"] // block_rows)
    cuts = rows.agg(F.percentile_approx("_order", [i / (blocks + 1) for i in range(blocks + 1)],
                                        max(10_000, 20 * blocks)).alias("cuts")).first()["cuts"] or []
    cuts = sorted({*cuts, top["top"] or 0})  # the first, and largest, id of each block
    listed = f"array({', '.join(f'{c}L' for c in cuts)})"
    steps = ", ".join(str(1 << b) for b in range(len(cuts).bit_length(), -1, -1))
    # the number of cuts below an id, found by halving steps
    block = (f"aggregate(array({steps}), 0, (n, d) -> if(n + d <= {len(cuts)} AND get({listed}, n + d - 1) < _order, n + d, n))")
    dealt = (rows.withColumn("_block", F.expr(block))
             .withColumn("_copy", F.explode(F.expr(f"if(get({listed}, _block) = _order, array(0, 1), array(0))")))
             .withColumn("_block", (F.col("_block") + F.col("_copy")) % len(cuts)))
    order = Window.partitionBy("_block").orderBy("_copy", F.col("_order").desc(), tie_col)
    return (dealt.withColumns({new: F.lead(old).over(order) for new, old in columns.items()})
            .where("_copy = 0").drop("_order", "_block", "_copy"))
