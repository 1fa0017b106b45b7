"""Words and word sequences of Arrow text columns, hashed with numpy.

Texts stay in their Arrow buffers: a lookup table tells which bytes belong to words,
and prefix sums of a polynomial give every word, and every run of n words, a 64-bit
hash without a Python object per word.  The hashes depend on nothing but the words, so
any two tasks agree on them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1024
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}
_DOC_BITS = np.uint64(10)  # a chunk has at most 1,024 texts
_HASH_BITS = np.uint64(54)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _word_bytes(kind: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    if kind == "space":  # everything between blanks
        table[:] = True
        table[[0x20, *range(0x09, 0x0E)]] = False
    elif kind == "clauses":  # everything between blanks and the marks that end a clause
        table[:] = True
        table[[0x20, *range(0x09, 0x0E), *b".,;:!?"]] = False
    else:  # "letters": digits, letters and everything beyond ASCII
        table[0x80:] = True
        table[0x30:0x3A] = True
        table[0x41:0x5B] = True
        table[0x61:0x7B] = True
    return table


_IS_WORD = {kind: _word_bytes(kind) for kind in ("space", "letters", "clauses")}
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n - 1``; a worker keeps no table longer than usual chunks need."""
    size = CHUNK_BYTES + 1
    if base not in _POWERS:
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    if n <= size:
        return _POWERS[base][:n]
    scale = np.array([pow(base, size * k, 1 << 64) for k in range(-(-n // size))], np.uint64)
    return (scale[:, None] * _POWERS[base]).ravel()[:n]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another hash function."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """The words of some texts: hashes, byte ranges and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i] to bounds[i + 1]
    beginnings: list[tuple[np.ndarray, np.ndarray]]  # for each asked size: hashes, and the indexes of their words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``n`` words inside one text, and the index of its first word."""
        total = len(self.hashes)
        if total < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        sums = np.zeros(total + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, total), out=sums[1:])
        hashes = mix((sums[n:] - sums[:-n]) * _powers(_INVERSE, total - n + 1), n)
        inside = np.repeat(self.bounds[1:], self.counts)[: total - n + 1] >= np.arange(n, total + 1)
        first = np.flatnonzero(inside)
        return hashes[first], first


@dataclass
class Chunk:
    """Rows ``low`` to ``high`` of a text column, as bytes."""

    low: int
    high: int
    data: np.ndarray
    bounds: np.ndarray

    def words(self, kind: str, lower: bool = False, beginnings: tuple[int, ...] = ()) -> Words:
        """Words of a kind (``space``: between blanks; ``clauses``: between blanks
        and ``.,;:!?``; ``letters``: digits, letters, non-ASCII).

        ``beginnings`` asks for the first so many characters of every word that has them.
        """
        inside = _IS_WORD[kind][self.data]
        n = len(inside)
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]
        before[edges] = False
        after[edges[1:] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(n + 1, np.uint64)
        data = _LOWER[self.data] if lower else self.data
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, n), out=sums[1:])
        scale = _powers(_INVERSE, n + 1)[starts]
        hashes = mix((sums[ends] - sums[starts]) * scale)
        found = []
        if beginnings:
            heads = np.append(np.flatnonzero((self.data & 0xC0) != 0x80), np.full(max(beginnings) + 1, n))
            first = np.searchsorted(heads, starts)
            for size in beginnings:
                to = heads[first + size]
                own = np.flatnonzero(to <= ends)
                found.append((mix((sums[to[own]] - sums[starts[own]]) * scale[own], size), own))
        return Words(hashes, starts, ends, np.searchsorted(starts, self.bounds), found)


def chunks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES,
           max_rows: int = CHUNK_ROWS) -> Iterator[Chunk]:
    """Cut a text column into runs of whole texts of bounded size; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    low = 0
    while low < len(texts):
        fits = int(np.searchsorted(offsets, offsets[low] + max_bytes, side="right")) - 1
        high = min(max(fits, low + 1), low + max_rows, len(texts))
        yield Chunk(low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in order of text: hashes, texts, and first index of each text."""
    hashes, first = words.runs(n)
    doc = np.searchsorted(words.bounds, first, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        hashes, doc = np.concatenate([hashes, _whole(words, short)]), np.concatenate([doc, short])
    packed = np.sort((doc.astype(np.uint64) << _HASH_BITS) | (hashes >> _DOC_BITS))
    if len(packed):
        packed = packed[np.append(True, packed[1:] != packed[:-1])]
    doc = (packed >> _HASH_BITS).astype(np.int64)
    return packed & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), doc, np.searchsorted(doc, np.arange(len(words.bounds)))


def _whole(words: Words, texts: np.ndarray) -> np.ndarray:
    """One hash for all words of each text, in their order."""
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
    values = words.hashes * (mix(place.astype(np.uint64), 8) | np.uint64(1))
    total = np.concatenate([[np.uint64(0)], np.cumsum(values)])
    return mix(total[words.bounds[texts + 1]] - total[words.bounds[texts]])


def shingle_sets(column: pa.Array, shingle: int) -> list[np.ndarray]:
    """The distinct shingles of each text, in ascending order."""
    own = []
    for part in chunks(column):
        hashes, _, bounds = shingles(part.words("space", lower=True), shingle)
        own += np.split(hashes, bounds[1:-1])
    return own


def lean(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that what is made of long texts stays small.

    At the end freed memory goes back to the system: Python workers wait for further tasks,
    and what each of them holds counts against the memory of its executor.
    """
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)
    batch = None
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def without(text: bytes, gone: np.ndarray, starts: np.ndarray) -> bytes:
    """The text without some words; each takes the blanks up to the next word along."""
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    at = np.append(starts, len(text))[edges].tolist()
    kept, last = [], 0
    for low, high in zip(at[::2], at[1::2]):
        kept.append(text[last:low])
        last = high
    return b"".join([*kept, text[last:]])
