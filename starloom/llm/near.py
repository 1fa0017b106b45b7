"""Near-duplicate documents by sketches of their word shingles.

Method: fast similarity sketching.  A sketch has ``BANDS * ROWS`` coordinates.  Each round
hashes every shingle into one coordinate, and the smallest hash of the earliest round that
reaches a coordinate fills it; after as many rounds as coordinates, each further round
offers all shingles to one coordinate, so none stays empty.  The share of equal
coordinates estimates the Jaccard similarity as sharply as independent minima do, at the
cost of about one pass over the shingles.  Documents that agree on a whole band are
candidates, and candidates are compared on their full shingle sets.

Documents with the same set count as one from the start.  In a band, all others are first
compared with one document only, its centre, the one that shares most bands with others.
Where that leaves members of a band in different groups, prefix filtering finds the pairs
still to compare: each set is ordered with the shingles that few others have first, and
two sets can only be alike enough if they share a shingle near the start of both.  So
copies of one text cost about one comparison each, and no link that could join two groups
is skipped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import components
from starloom.llm.tokens import chunks, lean, mix, shingle_sets, shingles
from starloom.session import new_run_folder
from starloom.sources.staging import stage

BANDS, ROWS = 32, 5
SIZE = BANDS * ROWS
YARDSTICKS = 64  # members of a group that tell which of its shingles are common


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs are at least ``percent`` % alike.

    Returns one row for each row of ``docs``: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own).  Words are
    lower-cased in A-Z.  A text with fewer words than a shingle counts as one shingle; a
    null or empty text has none and links with nothing.  Rows that repeat an id are one
    document; a row without an id is its own component, null, and is kept.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stage(spark, texts.mapInArrow(_sketch(shingle), _SKETCH), os.path.join(folder, "sketches"))

    known = sketches.where("id IS NOT NULL AND n_shingles > 0")
    classes = known.groupBy("set_a", "set_b").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    bands = classes.select("node", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stage(spark, bands.join(sizes, "band"), os.path.join(folder, "bands"))

    # the document that shares most with others stands nearest to all copies of its text
    reach = shared.groupBy("node").agg(F.sum("n").alias("reach"))
    ranked = shared.select("band", "node").join(reach, "node")
    centre = ranked.groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("centre"))
    tried = shared.join(centre, "band").where("node <> centre").selectExpr("node AS a", "centre AS b").distinct()
    links = stage(spark, _confirmed(texts, tried, shingle, percent), os.path.join(folder, "links"))
    # rows of one id with different texts are one document, so they are linked as well
    same = known.join(classes.select("set_a", "set_b", "node"), ["set_a", "set_b"])
    same = same.where("id <> node").selectExpr("id AS a", "node AS b").distinct()
    labels = components(links.union(same))

    # what the comparison with a band's centre left outside its group may still be like another member
    grouped = shared.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    main = grouped.join(centre, "band").where("node = centre").select("band", "centre", F.col("label").alias("main"))
    split = main.join(grouped, "band").where("label <> main").select("band", "centre", "main").distinct()
    apart = (grouped.join(split, "band").where("node <> centre")
             .selectExpr("centre", "node", "label", "label <> main AS outside").distinct())
    several = apart.groupBy("centre").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    apart = stage(spark, apart.join(several.select("centre"), "centre"), os.path.join(folder, "apart"))
    # which shingles count as common only decides how few pairs are left, not which links are found
    some = apart.groupBy("centre", F.expr(f"pmod(hash(node), {YARDSTICKS})")).agg(F.min("node").alias("id"))
    spread = (some.join(texts, "id").select("centre", "text").mapInArrow(_spread(shingle), "centre long, shingle long")
              .groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    common = stage(spark, spread.groupBy("centre").agg(F.collect_list("shingle").alias("common")),
                   os.path.join(folder, "common"))
    ordered = (apart.join(texts.withColumnRenamed("id", "node"), "node").join(common, "centre", "left")
               .select("node", "centre", "label", "outside", "text", "common"))
    starts = stage(spark, ordered.mapInArrow(_starts(shingle, percent), _START), os.path.join(folder, "starts"))
    one, other = starts.where("outside").alias("x"), starts.alias("y")
    # a set has to hold this many shingles from a shared one on
    enough = f"{100 + percent} * ({{0}}.n - {{0}}.place) >= {percent} * (x.n + y.n)"
    across = (one.join(other, F.expr("x.centre = y.centre AND x.shingle = y.shingle AND x.label <> y.label AND "
                                     + enough.format("x") + " AND " + enough.format("y")))
              .selectExpr("greatest(x.node, y.node) AS a", "least(x.node, y.node) AS b").distinct())
    more = stage(spark, _confirmed(texts, across, shingle, percent), os.path.join(folder, "more"))
    if not more.isEmpty():
        labels = components(labels.selectExpr("node AS a", "label AS b").union(more))

    return (sketches.join(labels, sketches["id"] == labels["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("label", "id").alias("component_id"),
                    F.expr("label IS NULL").alias("kept")))


_SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>"
_PAIR = "a long, b long"
_START = "node long, centre long, label long, outside boolean, n long, place long, shingle long"


def _sketch(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            for part in chunks(batch.column(1)):
                hashes, doc, bounds = shingles(part.words("space", lower=True), shingle)
                n = part.high - part.low
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes, seed))]) for seed in (1, 2)]
                sets = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                sketch = _fill(hashes, doc, n).reshape(n, BANDS, ROWS)
                keys = np.zeros((n, BANDS), np.uint64)
                for row in range(ROWS):
                    keys = mix(keys ^ sketch[:, :, row], row + 1)
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64), 3)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS),
                                                 pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.low, n), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array(sets[0]), pa.array(sets[1]), bands],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"])
    return run


def _fill(hashes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """The sketches of ``n`` texts, row by row."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    sketch = np.full(n * SIZE, empty)
    for turn in range(2 * SIZE):
        if not len(hashes):
            break
        value = mix(hashes, 10 + turn)
        if turn < SIZE:
            slot = doc * SIZE + (value % np.uint64(SIZE)).astype(np.int64)
        else:
            slot = doc * SIZE + turn - SIZE
        free = sketch[slot] == empty
        np.minimum.at(sketch, slot[free], value[free] >> np.uint64(1))
        if turn < 8 or turn % 8 == 0:
            lacking = (sketch.reshape(n, SIZE) == empty).any(axis=1)[doc]
            hashes, doc = hashes[lacking], doc[lacking]
    return sketch


def _confirmed(texts: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    left = texts.selectExpr("id AS a", "text AS text_a")
    right = texts.selectExpr("id AS b", "text AS text_b")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_compare(shingle, percent), _PAIR)


def _spread(shingle: int):
    """One row for each distinct shingle of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            for key, own in zip(batch.column(0), shingle_sets(batch.column(1), shingle)):
                yield pa.RecordBatch.from_arrays([pa.repeat(key, len(own)), pa.array(own.view(np.int64))],
                                                 names=["centre", "shingle"])
    return run


def _starts(shingle: int, percent: int):
    """The first shingles of each set: as many as a set alike enough could lack, and one more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            first, sizes = [], []
            for own, common in zip(shingle_sets(batch.column(4), shingle), batch.column(5)):
                often = np.isin(own, common.values.to_numpy().view(np.uint64) if common.is_valid else own[:0])
                first.append(np.concatenate([own[~often], own[often]])[:len(own) * (100 - percent) // 100 + 1])
                sizes.append(len(own))
            counts = [len(f) for f in first]
            row = np.repeat(np.arange(len(first)), counts)
            place = np.concatenate([np.arange(c) for c in counts]) if counts else np.empty(0, np.int64)
            shingles = np.concatenate(first).view(np.int64) if first else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(row)) for i in range(4)),
                 pa.array(np.array(sizes, np.int64)[row]), pa.array(place), pa.array(shingles)],
                names=["node", "centre", "label", "outside", "n", "place", "shingle"])
    return run


def _compare(shingle: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            alike = []
            for x, y in zip(shingle_sets(batch.column(2), shingle), shingle_sets(batch.column(3), shingle)):
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                alike.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))
    return run
