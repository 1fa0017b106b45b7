"""Documents that share most of their word shingles, by an exact join that uses how sets relate.

Two sets that are alike enough share one of their first shingles, whatever the order, so an
index of those first shingles finds every pair.  Rare shingles come first, which keeps passages
that many documents share out of the index.

Two relations between sets save most of the work:

* Entries of an index list that stand at one place of sets of one size form a block.  Whether
  enough shingles are left behind that place is decided once for a block, and whole blocks are
  skipped.
* Sets much like each other have much the same answers.  Each is first compared with one set,
  the one of its index list that shares most with others, and the few shingles by which they
  differ are kept.  How much that set shares with a third one is then counted once, and follows
  for all sets like it from those few shingles.

Documents with the same set count as one, and pairs that are connected already are not compared.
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

_SLOTS, _PART = 1 << 20, 1 << 15  # counters that tell common shingles, and how many travel in a row
_BLOCK = 16  # a block is split by id into so many, so that it stays small in a large group of copies


def similar_sets(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``shingle``-word runs overlap by ``percent`` % of their union.

    Returns one row for each row of ``docs``: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (the smallest id reachable over links, its own included).  Words are
    lower-cased in A-Z.  A text with fewer words than a shingle counts as one shingle; a null
    or empty text has none, links with nothing and keeps its own id.  Rows that repeat an id are
    one document.  A row without an id links nothing, and belongs to the component of a document with its set.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similar-sets")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stage(spark, texts.mapInArrow(_sum_up(shingle), "id long, n_shingles long, set_a long, set_b long"),
                 os.path.join(folder, "sets"))
    known = sets.where("id IS NOT NULL AND n_shingles > 0")
    classes = stage(spark, known.groupBy("set_a", "set_b").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("size")),
                    os.path.join(folder, "classes"))
    whole = F.struct("set_a", "set_b")
    twice = stage(spark, known.groupBy("id").agg(F.min(whole).alias("low"), F.max(whole).alias("high")).where("low <> high").select("id"),
                  os.path.join(folder, "twice"))
    same = known.join(twice, "id").join(classes, ["set_a", "set_b"]).selectExpr("id AS a", "node AS b").distinct()

    # index lists of shingles that several sets have among their first ones
    single = texts.join(classes.selectExpr("node AS id").distinct(), "id", "left_semi")
    first = single.mapInArrow(_first_shingles(shingle, percent, _common(texts, shingle)), _ENTRY)
    lists = stage(spark, first.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(_met_again, _ENTRY),
                  os.path.join(folder, "lists"))

    # each set against the one of its list that stands nearest to all
    reach = lists.groupBy("node").agg(F.count(F.lit(1)).alias("reach"))
    centre = lists.join(reach, "node").groupBy("shingle").agg(F.max(F.struct("reach", "node", "n", "place")).alias("c"))
    near = lists.join(centre, "shingle").where(f"node <> c.node AND {_enough('n', 'place', 'c.n', 'c.place', percent)}")
    links = stage(spark, _with_texts(near.selectExpr("node AS a", "c.node AS b").distinct(), texts)
                  .mapInArrow(_relate(shingle, percent), _RELATION), os.path.join(folder, "links"))
    labels = components(links.select("a", "b").union(same))

    # sets of one list that are not connected yet, block against block
    marked = lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = marked.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("shingle")
    blocks = stage(spark, marked.join(mixed, "shingle").groupBy("shingle", "label", "n", "place", F.expr(f"pmod(hash(node), {_BLOCK})"))
                   .agg(F.collect_list("node").alias("nodes")).select("shingle", "label", "n", "place", "nodes"), os.path.join(folder, "blocks"))
    apart = blocks.alias("x").join(blocks.alias("y"), F.expr(
        f"x.shingle = y.shingle AND x.label < y.label AND {_enough('x.n', 'x.place', 'y.n', 'y.place', percent)}"))
    pairs = (apart.select(F.explode("x.nodes").alias("a"), F.col("y.nodes").alias("others"))
             .select("a", F.explode("others").alias("z")).distinct())
    like = (links.join(twice, F.col("id").isin(F.col("a"), F.col("b")), "left_anti").groupBy("a")
            .agg(F.min_by(F.struct("b", "plus", "minus"), F.expr("length(plus) + length(minus)")).alias("r")))
    pairs = stage(spark, pairs.join(like, "a", "left").selectExpr("coalesce(r.b, a) AS b", "z", "a", "r.plus AS plus", "r.minus AS minus"),
                  os.path.join(folder, "pairs"))
    if not pairs.isEmpty():
        counted = _with_texts(pairs.selectExpr("b AS a", "z AS b").distinct(), texts)
        rows = (counted.selectExpr("a AS b", "b AS z", "CAST(NULL AS BIGINT) AS a", "CAST(NULL AS BINARY) AS plus",
                                   "CAST(NULL AS BINARY) AS minus", "text_a", "text_b")
                .union(pairs.selectExpr("*", "CAST(NULL AS STRING)", "CAST(NULL AS STRING)")))
        more = rows.repartition("b", "z").sortWithinPartitions("b", "z", "a").mapInArrow(_derive(shingle, percent), "a long, b long")
        labels = components(labels.selectExpr("node AS a", "label AS b").union(stage(spark, more, os.path.join(folder, "more"))))

    found = (classes.join(labels, "node", "left").where("size > 1 OR label IS NOT NULL")
             .selectExpr("set_a", "set_b", "coalesce(label, node) AS component_id"))
    return (sets.join(found, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


_ENTRY = "shingle long, node long, n int, place int"
_RELATION = "a long, b long, plus binary, minus binary"


def _enough(n: str, place: str, other_n: str, other_place: str, percent: int) -> str:
    """Whether two sets can be alike enough if the shingles at these places are the first they share."""
    return (f"{100 + percent}L * least({n} - {place}, {other_n} - {other_place}) >= {percent}L * ({n} + {other_n})")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    return (pairs.join(texts.selectExpr("id AS a", "text AS text_a"), "a").join(texts.selectExpr("id AS b", "text AS text_b"), "b")
            .select("a", "b", "text_a", "text_b"))


def _sum_up(shingle: int):
    """Size of each set and two sums over it that tell it from all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            for part in chunks(batch.column(1)) if len(batch) else ():
                hashes, _, bounds = shingles(part.words("space", lower=True), shingle)
                sums = [np.append(np.uint64(0), np.cumsum(mix(hashes, seed))) for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.low, part.high - part.low), pa.array(np.diff(bounds).astype(np.int64)),
                     *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums)],
                    names=["id", "n_shingles", "set_a", "set_b"])
    return run


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes, 9) % np.uint64(_SLOTS)).astype(np.int64)


def _common(texts: DataFrame, shingle: int) -> np.ndarray:
    """How often shingles occur over all texts, in a table of fixed size; it only decides their order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for part in chunks(batch.column(0)) if len(batch) else ():
                np.add.at(total, _slot(shingles(part.words("space", lower=True), shingle)[0]), 1)
        yield from rows(enumerate(total.reshape(-1, _PART)))

    def rows(parts) -> Iterator[pa.RecordBatch]:
        for part, counts in parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield from rows(totals.items())

    schema = "part int, counts binary"
    found = texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema)
    common = np.zeros((_SLOTS // _PART, _PART), np.int64)
    for row in found.toLocalIterator():
        common[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return common.ravel()


def _first_shingles(shingle: int, percent: int, common: np.ndarray):
    """Of each set, rare ones first, as many shingles as a set alike enough could lack, and one more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            ids = batch.column(0).to_numpy()
            for part in chunks(batch.column(1)) if len(batch) else ():
                hashes, doc, bounds = shingles(part.words("space", lower=True), shingle)
                order = np.lexsort((hashes, common[_slot(hashes)], doc))
                n = np.diff(bounds)
                place = np.arange(len(doc)) - bounds[doc]
                first = np.flatnonzero(place < n[doc] * (100 - percent) // 100 + 1)
                doc = doc[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order[first]].view(np.int64)), pa.array(ids[part.low + doc]), pa.array(n[doc].astype(np.int32)),
                     pa.array(place[first].astype(np.int32))], names=["shingle", "node", "n", "place"])
    return run


def _met_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted entries, those whose shingle another one has too."""
    held, seen = None, None  # the last entry while it stands alone, or its shingle if it was passed on
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.concat_batches([held, batch]) if held else batch
        found = rows.column(0).to_numpy()
        equal, met = found[1:] == found[:-1], np.zeros(len(found), bool)
        met[1:] |= equal
        met[:-1] |= equal
        met[0] |= seen is not None and found[0] == seen
        held, seen = (None, found[-1]) if met[-1] else (rows.slice(len(rows) - 1), None)
        yield rows.filter(pa.array(met))


def _alike(shared: int, n: int, other_n: int, percent: int) -> bool:
    return shared > 0 and 100 * shared >= percent * (n + other_n - shared)


def _relate(shingle: int, percent: int):
    """Of pairs of texts those alike enough, with the shingles that only one of them has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            found, plus, minus = [], [], []
            for i, (x, y) in enumerate(zip(shingle_sets(batch.column(2), shingle), shingle_sets(batch.column(3), shingle))):
                own = x[~_inside(x, y)]
                if _alike(len(x) - len(own), len(x), len(y), percent):
                    found.append(i), plus.append(own.tobytes()), minus.append(y[~_inside(y, x)].tobytes())
            at = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(plus, pa.binary()),
                                              pa.array(minus, pa.binary())], names=["a", "b", "plus", "minus"])
    return run


def _inside(some: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(some), bool)
    return ordered[np.minimum(np.searchsorted(ordered, some), len(ordered) - 1)] == some


def _derive(shingle: int, percent: int):
    """Count what ``b`` and ``z`` share once; for each ``a`` like ``b`` it follows from where those two differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, answers = None, []
        for batch in lean(batches):
            sets = zip(shingle_sets(batch.column(5), shingle), shingle_sets(batch.column(6), shingle))
            found = []
            for b, z, a, plus, minus, (x, y) in zip(*(batch.column(i).to_pylist() for i in range(5)), sets):
                if a is None:
                    if current != (b, z):
                        current, answers = (b, z), []
                    answers.append((int(_inside(x, y).sum()), len(x), y))
                    continue
                plus, minus = (np.frombuffer(side or b"", np.uint64) for side in (plus, minus))
                if any(_alike(shared + int(_inside(plus, y).sum()) - int(_inside(minus, y).sum()), n + len(plus) - len(minus), len(y), percent)
                       for shared, n, y in answers):
                    found.append((a, z))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])
    return run
