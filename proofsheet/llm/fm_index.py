"""An FM-index over a sequence of small integers, searched with numpy.

The index holds the Burrows-Wheeler transform of the sequence as a wavelet
matrix, which counts any symbol before any row in a few lookups, and the
positions of every eighth suffix. Phrases are searched backwards, all at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        second = np.zeros(n, np.int64)
        second[:-width or None] = rank[width:] + 1 if width < n else 0
        key = rank * (n + 1) + second
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


class FMIndex:
    """``symbols`` are positive integers; phrases may hold any of them."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)  # the only 0 ends the sequence
        order = suffix_array(text)
        last = text[order - 1]
        counts = np.bincount(text)
        self.smaller = np.concatenate([[0], np.cumsum(counts)])
        self.n = len(text)
        # Wavelet matrix: per bit, from the highest, the zeros before each row.
        self.zeros = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (last >> bit) & 1
            self.zeros.append((bit, np.concatenate([[0], np.cumsum(1 - ones)])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.samples = order[self.sampled]
        self.sample_of = np.cumsum(self.sampled) - 1

    def _step(self, symbol: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """Rows of the suffixes that start with ``symbol`` followed by those before ``rows``."""
        base = np.zeros_like(symbol)
        places = [base, *rows]
        for bit, zeros in self.zeros:
            one = (symbol >> bit) & 1 == 1
            places = [np.where(one, zeros[-1] + p - zeros[p], zeros[p]) for p in places]
        return [self.smaller[symbol] + p - places[0] for p in places[1:]]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence; phrases are rows of equal length."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            known = symbol < len(self.smaller) - 1
            which, low, high, symbol = which[known], low[known], high[known], symbol[known]
            low, high = self._step(symbol, low, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
            if not len(which):
                break
        size = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
        return np.repeat(which, size), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of rows: walk to earlier suffixes until a sampled one."""
        out = np.zeros(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            hit = self.sampled[rows]
            out[left[hit]] = self.samples[self.sample_of[rows[hit]]] + steps
            left, rows = left[~hit], rows[~hit]
            rows = self._step(self._symbol(rows), rows)[0]
            steps += 1
        return out

    def _symbol(self, rows: np.ndarray) -> np.ndarray:
        """The symbol before each row's suffix."""
        symbol = np.zeros(len(rows), np.int64)
        for bit, zeros in self.zeros:
            one = zeros[rows + 1] == zeros[rows]
            symbol |= one.astype(np.int64) << bit
            rows = np.where(one, zeros[-1] + rows - zeros[rows], zeros[rows])
        return symbol
