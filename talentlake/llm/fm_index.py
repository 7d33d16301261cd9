"""A full-text index over one shard of words: suffix order, wavelet tree and sampled positions."""

from __future__ import annotations

import numpy as np

#: Every so many words of a run, the index remembers the position of the suffix that starts there.
SAMPLE_EVERY = 8


class WaveletTree:
    """Counts how often a symbol occurs before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []
        self.bits = bits
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((before, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before each position ``at``."""
        low, high = np.zeros_like(at), at
        for level, (before, zeros) in enumerate(self.levels):
            one = (symbol >> (self.bits - 1 - level)) & 1 == 1
            low = np.where(one, zeros + before[low], low - before[low])
            high = np.where(one, zeros + before[high], high - before[high])
        return high - low


class FMIndex:
    """Finds phrases in a sequence of symbols from 1 on, in which 0 separates runs.

    No phrase contains a separator. The sequence starts and ends with one.
    """

    def __init__(self, sequence: np.ndarray, alphabet: int) -> None:
        gaps = sequence == 0
        n_gaps = int(gaps.sum())
        # Every separator is a symbol of its own, so no two suffixes are equal.
        order_key = np.where(gaps, np.cumsum(gaps) - 1, sequence.astype(np.int64) + n_gaps)
        self.suffixes = self._suffix_order(order_key)
        last = sequence[self.suffixes - 1]
        self.tree = WaveletTree(last.astype(np.int64), max(1, int(alphabet).bit_length()))
        self.last = last
        counts = np.bincount(sequence, minlength=alphabet + 2)
        self.begins = np.concatenate([[0], np.cumsum(counts)])
        ends = np.flatnonzero(gaps)
        in_run = np.arange(len(sequence)) - ends[np.searchsorted(ends, np.arange(len(sequence)), side="right") - 1]
        sampled = (in_run[self.suffixes] - 1) % SAMPLE_EVERY == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = self.suffixes[sampled]
        del self.suffixes

    @staticmethod
    def _suffix_order(key: np.ndarray) -> np.ndarray:
        """Sort all suffixes by doubling the length that is compared, until all ranks differ."""
        n, length = len(key), 1
        _, rank = np.unique(key, return_inverse=True)
        while rank.max(initial=-1) < n - 1:
            following = np.zeros(n, dtype=np.int64)
            following[: n - length] = rank[length:] + 1
            _, rank = np.unique(rank * np.int64(n + 1) + following, return_inverse=True)
            length *= 2
        order = np.empty(n, dtype=np.int64)
        order[rank] = np.arange(n)
        return order

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search phrases of one length from their last word back; returns (phrase, position) of each occurrence."""
        which = np.arange(len(phrases))
        low = self.begins[phrases[:, -1]]
        high = self.begins[phrases[:, -1] + 1]
        for column in range(phrases.shape[1] - 2, -1, -1):
            alive = low < high
            which, low, high = which[alive], low[alive], high[alive]
            symbol = phrases[which, column].astype(np.int64)
            low = self.begins[symbol] + self.tree.rank(symbol, low)
            high = self.begins[symbol] + self.tree.rank(symbol, high)
        counts = np.maximum(high - low, 0)
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(low) else low, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Walk each suffix back to the nearest one whose position is known."""
        positions = np.zeros(len(rows), dtype=np.int64)
        open_rows, at, steps = np.arange(len(rows)), rows, 0
        while len(open_rows):
            known = self.sampled[at]
            positions[open_rows[known]] = self.samples[self.sample_rank[at[known]]] + steps
            open_rows, at = open_rows[~known], at[~known]
            symbol = self.last[at].astype(np.int64)
            at = self.begins[symbol] + self.tree.rank(symbol, at)
            steps += 1
        return positions
