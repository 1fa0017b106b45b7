"""Words that keep company: phrases of two and three words far more common than chance.

Method: direct-address tiling.  Words are ranked by frequency, and the table of all pairs of
ranks is split into square tiles.  A tile that many pairs fall into is counted by address in
a dense array; pairs of all other tiles, and of words without a rank, are counted in sorted
coordinate lists.  Frequent pairs are then ranked like words and paired with the word behind
them, which gives phrases of three words.  Tasks count their own text, and Spark adds up.

A phrase can only be frequent if its parts are, so each pass leaves out what holds a rare
part.  A filter of fixed size tells which parts those may be; it can only err towards more
work, and what it lets through is dropped once the counts are complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tokens import Chunk, chunks, mix
from starloom.session import new_run_folder
from starloom.sources.staging import stage

RANKED = 1 << 16  # words or pairs that get a rank
TILE = 1 << 10  # ranks along each side of a tile
FLUSH_PAIRS = 1 << 20
_FILTER_BITS = 24
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))


def collocations(docs: DataFrame, least: int = 10, cover_percent: int = 50, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Words are lower-cased in A-Z and stand between blanks; phrases do not reach over a line
    break or ``.,;:!?``.  A phrase that occurs ``a >= least`` times is cut in two parts that
    occur ``l`` and ``r`` times; its ``score`` is ``1,000,000 a * a / (l * r)``, rounded down, for
    the cut with the lowest score (of equal ones, after the first word).  A phrase is left
    out if a longer one holds it and occurs at least ``cover_percent`` % as often.

    Columns: ``lang`` (null counts as ``und``), ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language), ``score``.  Ties in score go to the more frequent phrase, then
    by the bytes of the phrase.  Null and empty texts hold no words.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "phrases")
    texts = (docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
             .select("lang", F.xxhash64("lang").alias("seed"), "text"))

    counted = texts.mapInArrow(_vocabulary, "lang string, key long, word string, n long")
    words = stage(spark, counted.groupBy("lang", "key", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least),
                  os.path.join(folder, "words"))
    totals = words.where("word IS NULL").selectExpr("lang", "n AS total")
    words = words.where("word IS NOT NULL")
    ranked = Ranked(words)
    pairs = _frequent(texts, [ranked], least).join(words.selectExpr("key AS left", "lang", "word AS first", "n AS n_left"), "left")
    pairs = stage(spark, pairs.join(words.selectExpr("key AS right", "word AS second", "n AS n_right"), "right")
                  .withColumn("key", F.expr("left ^ (shiftleft(right, 1) | shiftrightunsigned(right, 63))")),
                  os.path.join(folder, "pairs"))
    triples = _frequent(texts, [ranked, Ranked(pairs)], least)
    head = pairs.selectExpr("key AS left", "right AS middle", "lang", "concat(first, ' ', second) AS start", "n AS n_head", "n_left")
    tail = pairs.selectExpr("left AS middle", "right", "key AS tail", "second AS last", "n AS n_tail", "n_right")
    triples = stage(spark, triples.join(head, "left").join(tail, ["middle", "right"]), os.path.join(folder, "triples"))

    longer = triples.selectExpr("explode(array(left, tail)) AS key", "n AS longer").groupBy("key").agg(F.max("longer").alias("longer"))
    alone = pairs.join(longer, "key", "left").where(f"longer IS NULL OR 100 * longer < {cover_percent} * n")
    score = "CAST({0} AS DECIMAL(13,0)) * CAST({0} AS DECIMAL(13,0)) * 1000000BD DIV (CAST({1} AS DECIMAL(18,0)) * CAST({2} AS DECIMAL(18,0)))"
    two = alone.selectExpr("lang", "concat(first, ' ', second) AS phrase", "n AS a", "n_left AS l", "n_right AS r",
                           score.format("n", "n_left", "n_right") + " AS score")
    three = (triples.withColumns({"early": F.expr(score.format("n", "n_left", "n_tail")), "late": F.expr(score.format("n", "n_head", "n_right"))})
             .selectExpr("lang", "concat(start, ' ', last) AS phrase", "n AS a", "if(early <= late, n_left, n_head) AS l",
                         "if(early <= late, n_tail, n_right) AS r", "least(early, late) AS score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (two.union(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .selectExpr("lang", "CAST(rank AS BIGINT) AS rank", "phrase", "a", "l", "r", "total AS n", "score"))


class Ranked:
    """Phrases of one length: ranks of the most frequent ones, and a filter that all of them pass."""

    def __init__(self, phrases: DataFrame):
        slot = f"shiftrightunsigned(key, {64 - _FILTER_BITS})"
        bits = phrases.groupBy(F.expr(f"shiftright({slot}, 6)").alias("at")).agg(
            F.expr(f"bit_or(shiftleft(1L, CAST({slot} & 63 AS INT)))").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
        self.bits[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
        total = phrases.count()
        often = phrases.agg(F.percentile_approx("n", max(0.0, 1 - RANKED / (total or 1)), 1_000_000)).first()[0] if total > RANKED else 0
        found = phrases.where(F.col("n") > often).select("key", "n").toArrow()
        self.keys = found["key"].to_numpy().view(np.uint64)[np.argsort(-found["n"].to_numpy(), kind="stable")][:RANKED]
        self.order = np.argsort(self.keys)

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - _FILTER_BITS)
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Ranks from 0, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = self.order[np.minimum(np.searchsorted(self.keys, keys, sorter=self.order), len(self.keys) - 1)]
        return np.where(self.keys[at] == keys, at, -1)


def _words(part: Chunk, seeds: np.ndarray):
    """The words of some texts, their keys by language, and which words the next one follows directly."""
    words = part.words("clauses", lower=True)
    text = np.repeat(np.arange(part.high - part.low), words.counts)
    breaks = np.append(0, np.cumsum(_BREAKS[part.data], dtype=np.int32))
    follows = np.zeros(len(text), bool)
    follows[:-1] = (text[1:] == text[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
    return words, text, mix(words.hashes ^ seeds[part.low:part.high][text], 4), follows


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with counts, and for each text the number of all its words, without a word."""
    for batch in batches:
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        for part in chunks(batch.column("text"), 1 << 20) if len(batch) else ():
            words, text, keys, _ = _words(part, seeds)
            keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
            low, size = words.starts[first], words.ends[first] - words.starts[first]
            offsets = np.append(0, np.cumsum(size))
            letters = part.data[np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], size)]
            letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
            spelled = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
            langs = batch.column("lang").slice(part.low, part.high - part.low)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(text[first])), pa.array(keys.view(np.int64)), spelled, pa.array(counts)],
                                             names=["lang", "key", "word", "n"])
            yield pa.RecordBatch.from_arrays([langs, pa.array(np.zeros(len(langs), np.int64)), pa.nulls(len(langs), pa.string()),
                                              pa.array(words.counts)], names=["lang", "key", "word", "n"])


def _frequent(texts: DataFrame, ranked: list[Ranked], least: int) -> DataFrame:
    """Phrases one word longer than the last ranked ones, as the keys of their start and last word, with counts."""
    return (texts.select("seed", "text").mapInArrow(_pairs(ranked), "left long, right long, n long")
            .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _pairs(ranked: list[Ranked]):
    starts, lasts = ranked[-1], ranked[0]

    def found(part: Chunk, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, _, keys, follows = _words(part, seeds)
        known = lasts.frequent(keys)
        at = np.flatnonzero(follows[:-1] & known[:-1] & known[1:])
        if len(ranked) == 1:
            return keys[at], keys[at + 1]
        pairs = keys[at] ^ ((keys[at + 1] << np.uint64(1)) | (keys[at + 1] >> np.uint64(63)))
        often = starts.frequent(pairs)
        at, pairs = at[often], pairs[often]
        on = np.flatnonzero(at[1:] == at[:-1] + 1)  # the pair that starts one word later is frequent too
        return pairs[on], keys[at[on] + 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for part in chunks(batch.column("text")) if len(batch) else ():
                waiting.append(found(part, seeds))
                size += len(waiting[-1][0])
                if size >= FLUSH_PAIRS:
                    yield from _tally(waiting, starts, lasts)
                    waiting, size = [], 0
        if waiting:
            yield from _tally(waiting, starts, lasts)
    return run


def _tally(waiting: list, starts: Ranked, lasts: Ranked) -> Iterator[pa.RecordBatch]:
    """Count pairs: by address in well-filled tiles, in sorted lists elsewhere."""
    left, right = (np.concatenate(side) for side in zip(*waiting))
    i, j = starts.ranks(left), lasts.ranks(right)
    both = (i >= 0) & (j >= 0)
    rest_left, rest_right = left[~both], right[~both]
    i, j = i[both], j[both]
    tile, place = i // TILE * (RANKED // TILE) + j // TILE, i % TILE * TILE + j % TILE
    filled = np.bincount(tile, minlength=1) >= TILE * TILE // 16
    codes, counts = [], []
    for t in np.flatnonzero(filled).tolist():
        dense = np.bincount(place[tile == t])
        used = np.flatnonzero(dense)
        codes.append(t * TILE * TILE + used), counts.append(dense[used])
    sparse = ~filled[tile]
    for own, n in [np.unique(tile[sparse] * TILE * TILE + place[sparse], return_counts=True)]:
        codes.append(own), counts.append(n)
    codes = np.concatenate(codes)
    tile, place = codes // (TILE * TILE), codes % (TILE * TILE)
    i, j = tile // (RANKED // TILE) * TILE + place // TILE, tile % (RANKED // TILE) * TILE + place % TILE
    _, first, n = np.unique(mix(rest_left, 1) ^ rest_right, return_index=True, return_counts=True)
    for a, b, total in ((starts.keys[i], lasts.keys[j], np.concatenate(counts)), (rest_left[first], rest_right[first], n)):
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(total)],
                                         names=["left", "right", "n"])
