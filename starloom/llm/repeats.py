"""Removal of long passages that occur more than once in a corpus.

Method: fixed-block anchors.  Every text is cut into non-overlapping blocks of
``(window + 1) // 2`` words, which form the reference index; any repeat of ``window``
words holds one of them whole.  Every rolling run of that length probes the index.  A hit
is extended: all windows around it are compared over the whole corpus, and the windows
that do occur again join into the maximal exact repeats, whose words are removed.

The index is never broadcast.  Index blocks, probes and windows meet by hash bucket, and
a task keeps distinct hashes only, so a passage shared by a third of all documents costs
no more memory than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starloom.llm.keyed import PACKED, FirstSeen, pack, unpack
from starloom.llm.tokens import CHUNK_BYTES, chunks, lean, without

BUCKET_BYTES = 32 << 20  # of texts, for each bucket of hashes
PACK_BYTES = 8 << 20
PENDING = 1 << 19
HITS = "row_key long, places binary"
HITS_ARROW = pa.schema([("row_key", pa.int64()), ("places", pa.binary())])


def remove_repeats(docs: DataFrame, window: int = 35, text_col: str = "text",
                   key_cols: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every passage of ``window`` or more words that also starts anywhere else.

    Returns the rows of ``docs`` with ``n_words``, ``n_removed``, ``kept_text`` (the text
    without the removed words and the blanks after them) and ``kept_sha256`` (of the kept
    words joined by one space); columns of these names are replaced.  All occurrences of a
    repeat go, the first included, also inside one document.  A null or empty text has no
    words and stays as it is.  Repeated rows, with equal or null keys too, count as
    documents of their own, so all their long passages go.
    """
    added = ("n_words", "n_removed", "kept_text", "kept_sha256")
    docs = docs.drop(*added)
    keyed = docs.withColumn("_row_key", F.xxhash64(*key_cols, text_col))
    # a task holds the distinct hashes of a bucket, so their number follows the size of the texts
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    block = (window + 1) // 2

    anchors = (keyed.select("_row_key", text_col)
               .mapInArrow(_anchors(window, block, buckets), PACKED))
    hits = _meet(anchors, buckets, _probe_blocks(buckets))
    around = (_with_places(keyed, hits).mapInArrow(_windows(window, block, buckets, text_col), PACKED))
    repeats = _meet(around, buckets, _same_windows(buckets))

    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_text", StringType()), StructField("kept_sha256", StringType())])
    return _with_places(keyed, repeats).mapInArrow(_cut(window, text_col, to_arrow_schema(schema)), schema)


def _meet(packed: DataFrame, buckets: int, probe) -> DataFrame:
    """Bring the positions of each bucket together, index rows first, and probe them.

    What is found goes, packed again, to the tasks that make one row of each document.
    """
    found = (packed.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "kind")
             .mapInArrow(probe, PACKED))
    return found.repartitionById(buckets, F.col("bucket")).mapInArrow(_by_document, HITS)


def _with_places(keyed: DataFrame, hits: DataFrame) -> DataFrame:
    return (keyed.join(hits.hint("shuffle_hash"), keyed["_row_key"] == hits["row_key"], "left")
            .drop("row_key").withColumnRenamed("places", "_places"))


def _anchors(window: int, block: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, chunk in _gathered(batches):
            hashes, owners, places = [], [], []
            for key, part in zip(keys, chunk):
                words = part.words("space")
                h, first = words.runs(block)
                doc = np.searchsorted(words.bounds, first, side="right") - 1
                long = words.counts[doc] >= window
                h, first, doc = h[long], first[long], doc[long]
                hashes.append(h), owners.append(key[doc]), places.append(first - words.bounds[doc])
            hashes, owners, places = (np.concatenate(x) for x in (hashes, owners, places))
            packed = _pack(hashes, owners, places, buckets, np.uint32, places % block != 0)
            del hashes, owners, places  # while a batch waits to be taken, only that batch is held
            yield from packed
    return run


def _pack(hashes, keys, places, buckets: int, width: type, kinds=0) -> Iterator[pa.RecordBatch]:
    """Deal positions out by hash; ``width`` is what is kept of a hash besides its bucket."""
    n = np.uint64(buckets)
    return pack(hashes % n, (hashes // n).astype(width), keys, places, kinds)


def _gathered(batches: Iterator[pa.RecordBatch]):
    """Chunks of texts with their keys, in groups of about ``PACK_BYTES``."""
    keys, parts, size = [], [], 0
    for batch in lean(batches):
        key = np.asarray(batch.column(0))
        for part in chunks(batch.column(1)):
            keys.append(key[part.low:part.high]), parts.append(part)
            size += len(part.data) + CHUNK_BYTES // 64
            if size >= PACK_BYTES:
                yield keys, parts
                keys, parts, size = [], [], 0
    if parts:
        yield keys, parts


def _probe_blocks(buckets: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bucket, index, pending = None, FirstSeen(np.uint32), _Pending(np.uint32)
        for row in _rows(batches):
            if row["bucket"] != bucket:
                yield pending.flush(index)
                bucket, index = row["bucket"], FirstSeen(np.uint32)
            if row["kind"] == 0:
                if pending.put(row) >= PENDING:
                    yield pending.flush(index)
            else:
                yield pending.flush(index)
                hashes, keys, places = unpack(row, np.uint32)
                known = index.holds(hashes)
                yield keys[known], places[known]
        yield pending.flush(index)
    return lambda batches: _by_owner(found(batches), buckets)


def _same_windows(buckets: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bucket, index, pending = None, FirstSeen(np.uint64), _Pending(np.uint64)
        for row in _rows(batches):
            if row["bucket"] != bucket:
                yield pending.flush(index)
                bucket, index = row["bucket"], FirstSeen(np.uint64)
            if pending.put(row) >= PENDING:
                yield pending.flush(index)
        yield pending.flush(index)
    return lambda batches: _by_owner(found(batches), buckets)


class _Pending:
    """Positions waiting to be taken in together."""

    def __init__(self, width: type):
        self.width, self.rows, self.n = width, [], 0

    def put(self, row: dict) -> int:
        self.rows.append(unpack(row, self.width))
        self.n += len(self.rows[-1][0])
        return self.n

    def flush(self, index: FirstSeen) -> tuple[np.ndarray, np.ndarray]:
        if not self.rows:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rows, self.rows, self.n = self.rows, [], 0
        return index.add(*(np.concatenate(x) for x in zip(*rows)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in lean(batches):
        for i in range(len(batch)):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def _by_owner(found: Iterator[tuple[np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal found positions out by document, many at a time."""
    waiting, n = [], 0
    for keys, places in found:
        waiting.append((keys, places))
        n += len(keys)
        if n >= PENDING:
            yield from _hits(waiting, buckets)
            waiting, n = [], 0
    if n:
        yield from _hits(waiting, buckets)


def _hits(found: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    keys, places = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return pack(keys.view(np.uint64) % np.uint64(buckets), np.empty(len(keys), "V0"), keys, places[order])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of the partition, with all places found in it."""
    found = [unpack(row, None)[1:] for row in _rows(batches)]
    if not found:
        return
    keys, places = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys, kind="stable")
    keys, data = keys[order], places[order].astype(np.uint32).tobytes()
    start = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1))
    offsets = np.append(start, len(keys)).astype(np.int32) * 4
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys[start]),
         pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)])],
        schema=HITS_ARROW)


def _marks(words, places: pa.Array, low: int, high: int, before: int, after: int) -> np.ndarray:
    """Which words lie from ``before`` words before a place up to ``after`` words after it, in their text."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    for i in np.flatnonzero(np.asarray(places.slice(low, high - low).is_valid())):
        found = places[low + i].as_py()
        if found:
            at = np.frombuffer(found, np.uint32).astype(np.int64) + words.bounds[i]
            np.add.at(change, np.maximum(at - before, words.bounds[i]), 1)
            np.add.at(change, np.minimum(at + after, words.bounds[i + 1]), -1)
    return np.cumsum(change[:-1]) > 0


def _windows(window: int, block: int, buckets: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            keys, places = np.asarray(batch.column("_row_key")), batch.column("_places")
            found = []
            for part in chunks(batch.column(text_col)):
                if places.slice(part.low, part.high - part.low).null_count == part.high - part.low:
                    continue
                words = part.words("space")
                near = _marks(words, places, part.low, part.high, window - block, 1)
                hashes, first = words.runs(window)
                hashes, first = hashes[near[first]], first[near[first]]
                doc = np.searchsorted(words.bounds, first, side="right") - 1
                found.append((hashes, keys[part.low + doc], first - words.bounds[doc]))
            if found:
                hashes, owners, at = (np.concatenate(x) for x in zip(*found))
                yield from _pack(hashes, owners, at, buckets, np.uint64)
    return run


def _cut(window: int, text_col: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in lean(batches):
            places, text = batch.column("_places"), batch.column(text_col)
            n_words, n_removed, kept, digests = [], [], [], []
            for part in chunks(text):
                words = part.words("space")
                gone = _marks(words, places, part.low, part.high, 0, window)
                data = part.data.tobytes()
                removed = np.concatenate([[0], np.cumsum(gone)])
                for i in range(part.high - part.low):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    whole = data[part.bounds[i]:part.bounds[i + 1]]
                    n_words.append(b - a)
                    n_removed.append(removed[b] - removed[a])
                    if n_removed[-1]:
                        whole = without(whole, gone[a:b], words.starts[a:b] - part.bounds[i])
                    kept.append(whole.decode("utf-8") if text[part.low + i].is_valid else None)
                    digests.append(hashlib.sha256(b" ".join(whole.split())).hexdigest())
            columns = [batch.column(n) for n in schema.names[:-4]] + [n_words, n_removed, kept, digests]
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)],
                schema=schema)
    return run
