"""Sending many hashed text positions through a shuffle in few, compact rows.

A position is (hash, document key, word index).  One Spark row a position would move
several times the size of the texts, so each task packs the positions of one hash
bucket into one binary row of about seven to twelve bytes a position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PACKED = "bucket int, kind int, hashes binary, places binary, keys binary, counts binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("hashes", pa.binary()),
                          ("places", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])


def pack(buckets: np.ndarray, hashes: np.ndarray, keys: np.ndarray, places: np.ndarray,
         kinds: np.ndarray | int = 0) -> Iterator[pa.RecordBatch]:
    """Rows of ``PACKED``, one for each bucket and kind (0 or 1).

    Positions of one document must be adjacent; their order is kept.
    """
    if not len(keys):
        return
    group = buckets.astype(np.int64) * 2 + kinds
    order = np.argsort(group.astype(np.uint16) if group.max() < 65536 else group, kind="stable")
    group, hashes, keys, places = group[order], hashes[order], keys[order], places[order]
    del buckets, kinds, order  # as large as what follows
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    ends = np.append(cuts[1:], len(group))
    fresh = np.diff(keys, prepend=keys[:1] ^ 1) != 0
    fresh[cuts] = True
    runs = np.flatnonzero(fresh)
    lengths = np.diff(runs, append=len(keys))
    run_keys, run_cuts = keys[runs], np.searchsorted(runs, np.append(cuts, len(keys)))
    rows = []
    for i, (low, high) in enumerate(zip(cuts.tolist(), ends.tolist())):
        a, b = run_cuts[i], run_cuts[i + 1]
        rows.append((int(group[low]) // 2, int(group[low]) % 2, hashes[low:high].tobytes(),
                     _steps(places[low:high]), run_keys[a:b].tobytes(), _steps(lengths[a:b])))
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED_ARROW)],
                                     schema=PACKED_ARROW)


def _steps(values: np.ndarray) -> bytes:
    """Differences of the values in 2 or 4 bytes each, after a byte that says which; they compress well."""
    width = np.uint16 if values.max(initial=0) < 65536 else np.uint32
    return bytes([np.dtype(width).itemsize]) + np.diff(values, prepend=0).astype(width).tobytes()


def _from_steps(data: bytes) -> np.ndarray:
    width = np.uint16 if data[0] == 2 else np.uint32
    return np.cumsum(np.frombuffer(data, width, offset=1), dtype=width).astype(np.int64)


def unpack(row: dict, width: type | None) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
    """Hashes (of a width, or none), document keys and word indexes of a packed row."""
    keys = np.repeat(np.frombuffer(row["keys"], np.int64), _from_steps(row["counts"]))
    return None if width is None else np.frombuffer(row["hashes"], width), keys, _from_steps(row["places"])


class FirstSeen:
    """Distinct hashes with the position that showed each first.

    Memory follows the number of distinct hashes, not how often one occurs.
    """

    def __init__(self, width: type):
        self.hashes = np.empty(0, width)
        self.keys = np.empty(0, np.int64)
        self.places = np.empty(0, np.int64)
        self.again = np.empty(0, bool)

    def add(self, hashes, keys, places) -> tuple[np.ndarray, np.ndarray]:
        """Take in positions; return those now known to share their hash with another."""
        order = np.argsort(hashes, kind="stable")
        hashes, keys, places = hashes[order], keys[order], places[order]
        first = np.ones(len(hashes), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        start = np.flatnonzero(first)
        repeated = np.diff(start, append=len(hashes)) > 1
        at, known = self._find(hashes[start])
        hit = np.repeat(repeated | known, np.diff(start, append=len(hashes)))
        owners = at[known]
        owners = owners[~self.again[owners]]
        self.again[owners] = True
        out = np.concatenate([keys[hit], self.keys[owners]]), np.concatenate([places[hit], self.places[owners]])
        new = start[~known]
        if len(new):
            slots = np.searchsorted(self.hashes, hashes[new])
            self.hashes = np.insert(self.hashes, slots, hashes[new])
            self.keys = np.insert(self.keys, slots, keys[new])
            self.places = np.insert(self.places, slots, places[new])
            self.again = np.insert(self.again, slots, repeated[~known])
        return out

    def _find(self, hashes) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        return at, known

    def holds(self, hashes) -> np.ndarray:
        return self._find(hashes)[1]
