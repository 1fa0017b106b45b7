"""A full-text index over a sequence of small integers: search, count and locate."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class FMIndex:
    """Suffix order, its last column in a wavelet tree, and sampled suffix positions.

    ``symbols`` holds integers from 0; 0 separates texts and never matches.
    """

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols + 1, 0)  # a last symbol of its own keeps the steps of locate() exact
        n = len(symbols)
        self.order = _suffix_order(symbols)
        last = symbols[self.order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        self.bits = max(1, int(symbols.max()).bit_length())
        for bit in range(self.bits - 1, -1, -1):
            ones = (last >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, before, n - before[-1]))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = np.where(self.order % SAMPLE == 0, self.order, -1).astype(np.int32)
        self.order = None

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column before its row."""
        low = np.zeros(len(rows), np.int64)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
        return rows - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase (one phrase a row), by backward search."""
        phrases = phrases + 1
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled))
        alive = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for column in phrases.T[::-1]:
            symbol = column[alive]
            low[alive] = self.first[symbol] + self.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in these rows: step back to a sampled one."""
        rows, found = rows.copy(), np.full(len(rows), -1)
        steps, open_ = 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows[open_]]
            done = known >= 0
            found[open_[done]] = known[done] + steps
            open_ = open_[~done]
            symbol = self._last(rows[open_])
            rows[open_] = self.first[symbol] + self.rank(symbol, rows[open_])
            steps += 1
        return found

    def _last(self, rows: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(rows), np.int64)
        for _, ones, zeros in self.levels:
            one = ones[rows + 1] - ones[rows]
            symbol = 2 * symbol + one
            rows = np.where(one == 1, zeros + ones[rows], rows - ones[rows])
        return symbol


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by doubling the compared length."""
    n, length = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:n - length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        length *= 2
        if rank[order[-1]] == n - 1 or length >= n:
            return order
