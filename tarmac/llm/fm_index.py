"""A compressed full-text index over words, searched backwards.

The words before all suffixes in sorted order (the Burrows-Wheeler transform) are
stored in a wavelet matrix: one bit per word and level, with a count for every 64
bits.  A pattern is looked up from its last word to its first.  Each step narrows
the range of suffixes that start with the part read so far, by two rank queries.
All patterns take a step together, so a step costs a few array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 16  # patterns searched together


class BitRanks:
    """Bits that answer how many of the first ``i`` are set."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.counts = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def __call__(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        below = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers that counts any of them in any prefix."""

    def __init__(self, sequence: np.ndarray, largest: int):
        self.levels = []
        for level in reversed(range(int(largest).bit_length())):
            ones = (sequence >> level) & 1 == 1
            self.levels.append((level, BitRanks(ones), int(len(ones) - np.count_nonzero(ones))))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        self.base = self._descend(np.arange(largest + 1), np.zeros(largest + 1, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, ranks, zeros in self.levels:
            ones = ranks(at)
            at = np.where((symbols >> level) & 1 == 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol comes in the first ``before`` places."""
        return self._descend(symbols, before) - self.base[symbols]


def suffix_order(words: np.ndarray, depth: int) -> np.ndarray:
    """The start of every suffix, sorted by at least the first ``depth`` words."""
    rank, covered = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while covered < depth:
        after = np.zeros_like(rank)
        after[:-covered] = rank[covered:] + 1
        both = rank * (int(after.max()) + 1) + after
        order = np.argsort(both, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(both[order]) != 0)])
        covered *= 2
    return order


class FMIndex:
    """Finds patterns of up to ``depth`` words in a sequence of numbers from 0.

    Suffixes that agree in ``depth`` words may stand in any order, which changes
    no range of a pattern of that length.
    """

    def __init__(self, words: np.ndarray, depth: int):
        largest = int(words.max())
        self.order = suffix_order(words, depth)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        self.bwt = WaveletMatrix(words[self.order - 1], largest)

    def match(self, words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of ``words`` at ``ends``: how many words up to there
        occur together in more than one place, up to ``length``, and the range of
        suffixes that start with them.
        """
        found = np.zeros(len(ends), dtype=np.int64)
        low, high = np.zeros((2, len(ends)), dtype=np.int64)
        for block in range(0, len(ends), BLOCK):
            active = np.arange(block, min(block + BLOCK, len(ends)))
            a, b = np.zeros(len(active), dtype=np.int64), np.full(len(active), len(self.order))
            for step in range(length):
                symbol = words[ends[active] - 1 - step]
                a = self.before[symbol] + self.bwt.count(symbol, a)
                b = self.before[symbol] + self.bwt.count(symbol, b)
                several = b - a > 1
                active, a, b = active[several], a[several], b[several]
                found[active], low[active], high[active] = step + 1, a, b
        return found, low, high
