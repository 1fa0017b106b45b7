"""Benchmark passages found in training documents and cut out of them.

Method: a full-text index for each shard of documents.  Benchmark items are cut into
windows of words, and all windows search a shard's index at once, backwards from their
last word.  Occurrences are located by sampled suffix positions and merged into spans.

Words count as symbols, numbered over the benchmark's own vocabulary.  A stretch of a
document whose words the benchmark uses is indexed if it is as long as the shortest
window; no window can occur elsewhere, so nothing is lost and most text needs no sorting.

The windows travel to every task in blocks of items of at most ``block_words`` words; a
benchmark of any size takes as many passes in a row as it has blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starloom.llm.fmindex import FMIndex
from starloom.llm.tokens import Chunk, Words, chunks, lean, without

SHARD_BYTES = 1 << 20


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  block_words: int = 2_000_000) -> DataFrame:
    """Find ``window`` consecutive words of a benchmark item in documents and cut them.

    Words are runs of digits, letters and non-ASCII characters, compared without A-Z case.
    Returns the rows of ``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence),
    ``item_ids`` (items with occurring windows, as sorted strings) and ``clean_text`` (the
    text without the hit words and what follows them up to the next word); columns of these
    names are replaced.  An item of fewer words is one window; items and documents without
    words match nothing.  Items of one id count once; an item without id is named ``""``.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids", "clean_text")
    schema = StructType([*docs.schema.fields, StructField("_hit", ArrayType(LongType())),
                         StructField("_items", ArrayType(StringType()))])
    found = docs.withColumns({"_hit": F.lit(None).cast("array<bigint>"), "_items": F.lit(None).cast("array<string>")})
    for block in _blocks(benchmark, window, item_id_col, item_text_col, block_words):
        found = found.mapInArrow(_search(block, text_col), schema)
    result = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_hit", LongType()),
                         StructField("item_ids", ArrayType(StringType())), StructField("clean_text", StringType())])
    return found.mapInArrow(_cut(text_col, to_arrow_schema(result)), result)


def _blocks(benchmark: DataFrame, window: int, id_col: str, text_col: str, block_words: int) -> Iterator["_Phrases"]:
    items, size = [], 0
    for row in benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col).toLocalIterator():
        items.append(row)
        size += len(row[1] or "") // 4
        if size >= block_words:
            yield _Phrases(items, window)
            items, size = [], 0
    if items:
        yield _Phrases(items, window)


class _Phrases:
    """The distinct windows of some items, by length, over a vocabulary of word hashes."""

    def __init__(self, items: list, window: int):
        hashes, owners = [], []
        self.names = np.array([name for name, _ in items], object)
        for part in chunks(pa.array([text for _, text in items], pa.string())):
            words = part.words("letters", lower=True)
            for i in range(part.high - part.low):
                own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
                length = min(window, len(own))
                for j in range(len(own) - length + 1 if length else 0):
                    hashes.append(own[j:j + length]), owners.append(part.low + i)
        self.vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary & np.uint64(0xFFFF)] = True
        by_length: dict[int, dict[tuple, set]] = {}
        for phrase, owner in zip(hashes, owners):
            key = tuple((np.searchsorted(self.vocabulary, phrase) + 1).tolist())
            by_length.setdefault(len(key), {}).setdefault(key, set()).add(owner)
        self.groups = [(np.array(list(group), np.int64), [np.array(sorted(x)) for x in group.values()])
                       for _, group in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    def symbols(self, words: Words) -> np.ndarray:
        """Each word's number in the vocabulary from 1, or 0."""
        symbols = np.zeros(len(words.hashes), np.int64)
        at = np.flatnonzero(self.maybe[words.hashes & np.uint64(0xFFFF)])
        slots = np.searchsorted(self.vocabulary, words.hashes[at])
        slots[slots == len(self.vocabulary)] = 0
        known = self.vocabulary[slots] == words.hashes[at]
        symbols[at[known]] = slots[known] + 1
        return symbols


def _search(phrases: _Phrases, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            hit, items = [], []
            for part in chunks(batch.column(text_col), SHARD_BYTES, 1 << 16) if len(batch) else ():
                places, owners = _occurrences(phrases, part)
                for i in range(part.high - part.low):
                    hit.append(places.get(i)), items.append(owners.get(i))
            for name, new in (("_hit", hit), ("_items", items)):
                k = batch.schema.get_field_index(name)
                old = batch.column(k)
                if old.null_count < len(old):
                    new = [(a or []) + (b or []) or None for a, b in zip(old.to_pylist(), new)]
                batch = batch.set_column(k, batch.schema.field(k), pa.array(new, old.type))
            yield batch
    return run


def _occurrences(phrases: _Phrases, part: Chunk) -> tuple[dict, dict]:
    """Per text with a hit: first and last word (beyond) of each occurrence in turn, and the items found."""
    places: dict[int, list] = {}
    owners: dict[int, list] = {}
    if not phrases.shortest:
        return places, owners
    words = _words(part)
    symbols = phrases.symbols(words)
    known = np.zeros(len(symbols) + 2, bool)
    known[1:-1] = symbols > 0
    begins = known[1:-1] & ~known[:-2]
    ends = known[1:-1] & ~known[2:]
    edges = words.bounds[:-1][words.counts > 0]
    begins[edges] = known[1:-1][edges]
    ends[edges[1:] - 1] = known[1:-1][edges[1:] - 1]
    low, high = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = high - low >= phrases.shortest
    low, high = low[long], high[long]
    if not len(low):
        return places, owners
    lengths = high - low + 1  # with a separator behind each stretch
    starts = np.cumsum(lengths) - lengths
    source = np.arange(lengths.sum()) + np.repeat(low - starts, lengths)
    sequence = np.append(symbols, 0)[source]
    sequence[starts + lengths - 1] = 0
    index = FMIndex(sequence)
    for group, items in phrases.groups:
        first, last = index.search(group)
        counts = last - first
        which = np.repeat(np.arange(len(group)), counts)
        rows = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = source[index.locate(rows)]
        text = np.searchsorted(words.bounds, at, side="right") - 1
        inside = at - words.bounds[text]
        for t, i, w in zip(text.tolist(), inside.tolist(), which.tolist()):
            places.setdefault(t, []).extend((i, i + group.shape[1]))
            owners.setdefault(t, set()).update(phrases.names[items[w]])
    return places, {t: list(x) for t, x in owners.items()}


def _words(part: Chunk) -> Words:
    return part.words("letters", lower=True)


def _cut(text_col: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            text, hits = batch.column(text_col), batch.column("_hit")
            n_words, n_hit, clean = [], [], []
            for part in chunks(text):
                words = _words(part)
                n_words.append(words.counts)
                for i in range(part.high - part.low):
                    spans = hits[part.low + i].as_py()
                    value = text[part.low + i]
                    if not spans:
                        n_hit.append(0), clean.append(value.as_py())
                        continue
                    a, b = words.bounds[i], words.bounds[i + 1]
                    gone = np.zeros(b - a, bool)
                    for low, high in zip(spans[::2], spans[1::2]):
                        gone[low:high] = True
                    n_hit.append(int(gone.sum()))
                    whole = part.data[part.bounds[i]:part.bounds[i + 1]].tobytes()
                    clean.append(without(whole, gone, words.starts[a:b] - part.bounds[i]).decode("utf-8"))
            items = [sorted(set(x)) if x else [] for x in batch.column("_items").to_pylist()]
            columns = [batch.column(n).cast(f.type) for n, f in zip(schema.names[:-4], schema)]
            columns += [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(n_hit, pa.int64()),
                        pa.array(items, schema.field("item_ids").type), pa.array(clean, schema.field("clean_text").type)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
    return run
