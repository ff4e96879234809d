"""Compressed full-text index over word sequences, for searching very many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts occurrences of a symbol before a place, one packed bit array per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.size = len(symbols)
        self.levels = []
        codes = np.arange(n_symbols)
        start = np.zeros(n_symbols, np.int64)
        for shift in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> shift & 1).astype(bool)
            padded = np.zeros((self.size // 64 + 1) * 64, np.uint8)
            padded[: self.size] = ones
            bits = np.packbits(padded, bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            self.levels.append((shift, bits, before.astype(np.int32), self.size - int(ones.sum())))
            start = self._down(self.levels[-1], codes, start)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.start = start

    @staticmethod
    def _down(level: tuple, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        shift, bits, before, zeros = level
        word = places >> 6
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word] + np.bitwise_count(bits[word] & mask)
        return np.where(symbols >> shift & 1, zeros + ones, places - ones)

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the place given with it."""
        at = places
        for level in self.levels:
            at = self._down(level, symbols, at)
        return at - self.start[symbols]


class FMIndex:
    """Index of several word sequences; a match never runs from one into the next.

    words: all sequences one after the other, as hashes; lengths: words of each.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray):
        self.alphabet, codes = np.unique(words, return_inverse=True)
        ends = np.cumsum(lengths)
        text = np.insert(codes + 1, ends, 0)  # each sequence ends in a 0
        #: Where each word stands in the indexed text.
        self.places = np.flatnonzero(text)
        order = self._suffixes(text)
        n_symbols = len(self.alphabet) + 1
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=n_symbols))]
        self.last = WaveletMatrix(text[order - 1], n_symbols)
        self.order = order.astype(np.int32)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix order by doubling. Ends of sequences all differ, which bounds the rounds by the longest one."""
        n = len(text)
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + int(ends.sum()))
        step = 1
        while True:
            key = rank * np.int64(n + len(text) + 2)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            new = np.r_[False, np.diff(key[order]) != 0].cumsum()
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1:
                return order
            step *= 2

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One backward step: from the suffixes that start with a pattern to those with a word before it."""
        first = self.before[symbols]
        return first + self.last.rank(symbols, low), first + self.last.rank(symbols, high)

    def matching_statistics(
        self, words: np.ndarray, most: int, ends: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each end in a streamed sequence, how many words up to there occur in the index, `most` at the most.

        Also returns the range of suffixes that the longest match starts. `ends` limits the
        search to some places; the others get 0.
        """
        code = np.searchsorted(self.alphabet, words)
        known = self.alphabet[np.minimum(code, len(self.alphabet) - 1)] == words
        symbols = np.where(known, code + 1, 0)
        n = len(words)
        length = np.zeros(n, np.int64)
        low, high = np.zeros(n, np.int64), np.full(n, len(self.order), np.int64)
        open_ = np.arange(n) if ends is None else ends
        for k in range(most):
            open_ = open_[open_ >= k]
            open_ = open_[symbols[open_ - k] > 0]
            if not len(open_):
                break
            lower, higher = self.extend(symbols[open_ - k], low[open_], high[open_])
            found = lower < higher
            open_ = open_[found]
            low[open_], high[open_], length[open_] = lower[found], higher[found], k + 1
        return length, low, high
