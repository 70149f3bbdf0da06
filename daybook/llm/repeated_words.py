"""Substring duplicates by words: an FM-index for each shard.

The segments of a shard are indexed by their Burrows-Wheeler transform, held in
a wavelet matrix of packed bits with counts per 64, about 1.5 bits for each
word and level. Backward search then runs all windows of the shard's texts
through the index at once, from the last word to the first, and drops a window
as soon as only one place is left. Windows that come through stand in several
places, and the suffixes found say in which texts.

A window is judged on the input: its words go from a document if the same words
also start in a document with a smaller id. Defined results: a null text has no
words; documents with the same id don't remove each other's words; a null id is
larger than all others. An empty table gives an empty result, and other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from daybook.llm.repeats import AnchorRows, Matcher, Words, spans_of, without_repeats


class FmIndex:
    """Backward search over symbols 0 .. n for patterns of up to ``depth`` symbols."""

    def __init__(self, symbols: np.ndarray, depth: int):
        n, size = len(symbols), 1
        rank = symbols.astype(np.int64)
        while size < depth:  # each pass sorts by twice as many symbols
            self.rank, self.ranked = rank, size
            after = np.zeros(n, np.int64)
            after[: n - size] = rank[size:] + 1
            rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1]
            size *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.size = n
        counts = np.bincount(symbols)
        self.first = np.cumsum(counts) - counts
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        column = symbols[self.suffixes - 1]
        for shift in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bits = (column >> shift) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 + -n % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((shift, packed, before.astype(np.uint32), n - int(bits.sum())))
            column = np.concatenate([column[~bits], column[bits]])
        self.base = self._down(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def equal(self, at: np.ndarray, length: int) -> np.ndarray:
        """A number for each pattern in the text, the same for equal ones; ``length`` is the index's depth."""
        return self.rank[at] * (self.size + 1) + self.rank[at + length - self.ranked]

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self.levels:
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
            at = np.where((symbols >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def extended(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of each pattern with one more symbol in front."""
        start = self.first[symbols] - self.base[symbols]
        return start + self._down(symbols, low), start + self._down(symbols, high)


def fm_matcher(window: int) -> Matcher:
    """Finds the windows that stand in several places of a shard."""

    def match(segments: list[bytes], counts: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        hashes = [Words.hashes(s.split()) for s in segments]
        sizes = np.array([len(x) for x in hashes])
        starts = np.cumsum(sizes + 1) - sizes - 1
        number = np.repeat(np.arange(len(sizes)), sizes + 1)  # the segment that each symbol belongs to
        ends = starts + sizes
        words = np.ones(len(number), bool)
        words[ends] = False
        _, found, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        symbols = np.zeros(len(number), np.int64)
        # A word that the shard has once can't be in a repeated window; it separates, like the end of a segment.
        symbols[words] = np.where(times > 1, np.cumsum(times > 1), 0)[found]
        breaks = np.cumsum(np.append(0, symbols == 0))

        windows = np.flatnonzero(np.arange(len(number)) + window <= ends[number])
        total, least = counts[number[windows]], owners[number[windows]]
        possible = np.flatnonzero(breaks[windows + window] == breaks[windows])
        if len(possible):
            index = FmIndex(symbols, window)
            _, searched, same = np.unique(index.equal(windows[possible], window), return_index=True, return_inverse=True)
            at = windows[possible[searched]]
            low, high = np.zeros(len(at), np.int64), np.full(len(at), index.size)
            left = np.arange(len(at))
            for k in range(window - 1, -1, -1):
                low[left], high[left] = index.extended(symbols[at[left] + k], low[left], high[left])
                left = left[high[left] - low[left] > 1]
            # Ranges of equally long patterns don't overlap, so one pass sums up each.
            order = left[np.argsort(low[left])]
            edges = np.stack([low[order], high[order]], axis=1).ravel()
            places = number[index.suffixes]
            sums, firsts = counts[number[at]], owners[number[at]]
            if len(order):
                sums[order] = np.add.reduceat(np.append(counts[places], 0), edges)[::2]
                firsts[order] = np.minimum.reduceat(np.append(owners[places], owners.max()), edges)[::2]
            total[possible], least[possible] = sums[same], firsts[same]
        yield from spans_of(total > 1, number[windows], windows - starts[number[windows]], least)

    return match


def without_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages of ``window`` words or more that an earlier document has.

    Returns doc_id, n (words), n_removed, n_spans and kept (the other words, joined by spaces).
    """
    return without_repeats(docs, Words, window, AnchorRows, fm_matcher(window), earlier_only=True)
