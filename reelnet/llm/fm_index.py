"""A full-text index over whole numbers: Burrows-Wheeler transform, wavelet matrix, sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling; a suffix sorts before its extensions."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order, width = np.argsort(rank, kind="stable"), 1
    while n and width < 2 * n:
        key = rank * (n + 1)
        key[:n - width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            break
        width *= 2
    return order


class WaveletMatrix:
    """Rank queries on a sequence of numbers below 2 ** bits, one bit at a time."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for bit in range(bits - 1, -1, -1):
            one = (values >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one)]).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate([values[one == 0], values[one == 1]])

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each value stands before its ``end``."""
        low, high = np.zeros_like(end), end
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            one = (value >> (self.bits - 1 - level)) & 1 == 1
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low


class FMIndex:
    """Finds phrases by backward search and places them by walking to the next sampled suffix."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        """``text``: numbers from 1 up."""
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        self.transform = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.tree = WaveletMatrix(self.transform, max(1, int(text.max()).bit_length()))
        self.sampled = order % sample == 0
        self.place = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def search(self, words: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) whose suffixes begin with the phrase words[start:start + length]."""
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.transform))
        for step in range(1, int(length.max(initial=0)) + 1):
            live = np.flatnonzero((length >= step) & (high > low))
            if not len(live):
                break
            word = words[start[live] + length[live] - step]
            known = word < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, word = live[known], word[known]
            low[live] = self.before[word] + self.tree.rank(word, low[live])
            high[live] = self.before[word] + self.tree.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(far := np.flatnonzero(~self.sampled[rows])):
            word = self.transform[rows[far]]
            rows[far] = self.before[word] + self.tree.rank(word, rows[far])
            steps[far] += 1
        return self.positions[self.place[rows]] + steps
