"""A training mix in which every source has its target share of words.

Method: weighted sampling without replacement by exponential keys (Efraimidis and
Spirakis).  A source whose target is at least its size goes in whole, once an epoch.  For
the rest of the target, its documents are sorted by ``-ln(u) / weight``, where ``u`` comes
from a hash of the id and the weight from the document's quality, and taken until the words
add up; the document that crosses the line is taken in part.

Sums run in two steps, over blocks of keys and then inside each block, so a source with a
third of all documents is spread over as many tasks as its size asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_run_folder
from starloom.sources.staging import stage

BLOCK_ROWS = 5_000


def clean_share(text: Column) -> Column:
    """A quality weight from 0.1 to 1: how little of a text is symbols.  The mix uses it in tenths."""
    symbols = F.length(text) - F.length(F.translate(text, "#$%&*|<>{}[]\\^_~!", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def targets(sizes: DataFrame, weights: tuple[int, ...], total: float, most: float) -> DataFrame:
    """Share ``total`` times all words among sources by weight, none above ``most`` times its own.

    ``sizes`` has a row for each source (``source``, ``source_size``).  What capped sources
    cannot take goes to the others by weight: each gets ``min(most * size, level * weight)``
    with one level for all, found from the running sums of the sources that cap out first.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("share"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("share").over(everything) - F.coalesce(F.sum("share").over(before), F.lit(0))))
    # a source that does not cap out sees the true level only if it is the first such one
    leveled = (ranked.withColumn("share", weight).withColumn("cap", cap).withColumn("level", level)
               .withColumn("free", F.expr("level * share < cap")))
    found = F.min(F.when(F.col("free"), F.struct(F.col("cap") / F.col("share"), F.col("rank"), F.col("level")))).over(everything)
    return (leveled.withColumn("found", found["level"])
            .select("source", "source_size", F.expr("CASE WHEN found IS NULL THEN cap ELSE least(cap, found * share) END").alias("target")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
        text_col: str = "text", id_col: str = "doc_id", source_col: str = "source", seed: int = 1) -> DataFrame:
    """Decide how many words of each document a mix takes.

    Returns for each row the id, ``source``, ``size`` (words between blanks), ``source_size``,
    ``target`` (its source's) and ``taken`` (words, with repeats).  Sources take the weights in
    turn, by code point with null last.  Null and empty texts have size 0 and are never taken.
    Repeated rows count each; the same rows give the same mix every time.
    """
    text = F.col(text_col)
    u = (F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND((1 << 52) - 1) + F.lit(0.5)) / F.lit(float(1 << 52))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
                       F.round(10 * clean_share(text)).cast("int").alias("tenths"), u.alias("u"))
    rows = rows.select("id", "source", "size", "tenths", (-10 * F.log("u") / F.col("tenths")).alias("key"))
    # sizes and keys are read several times; the texts only once
    rows = stage(docs.sparkSession, rows, new_run_folder(docs.sparkSession, "mix"))
    counts = [F.count_if(F.col("tenths") == t).alias(f"n{t}") for t in range(1, 11)]
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), *counts)
    goals = targets(sizes, weights, total, most).join(sizes.drop("source_size").withColumnRenamed("source", "s"),
                                                      F.col("source").eqNullSafe(F.col("s"))).drop("s")
    goals = goals.withColumnRenamed("source", "s")
    # how many documents of the source have smaller keys, by their weights: equal steps make blocks of similar size
    smaller = " + ".join(f"n{t} * (1 - exp(-key * {t} / 10))" for t in range(1, 11))
    placed = (rows.join(goals, F.col("source").eqNullSafe(F.col("s")))
              .withColumn("block", F.expr(f"floor(({smaller}) / {BLOCK_ROWS})"))
              .select("id", "source", "size", "source_size", "target", "key", "block"))
    blocks = placed.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("source").alias("s"), F.col("block").alias("b"),
                           F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "block").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = (placed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))))
    epochs = "floor(target / greatest(source_size, 1))"
    rest = f"(round(target) - {epochs} * source_size)"
    return summed.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        F.expr(f"CAST({epochs} * size + greatest(0, least(size, {rest} - offset - before)) AS BIGINT)").alias("taken"))
