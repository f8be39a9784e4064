"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique", 2016).

Each round replaces every run of equal symbols with one symbol, partitions the alphabet into left and
right symbols, and replaces every left-right pair with one symbol. A new symbol's name is a hash of
its parts, and one bit of that hash determines its side. All tasks of a job therefore derive the same
global grammar without exchanging a dictionary.

Identical passages produce identical symbols except near their boundaries, where the result depends on
the surrounding text. To track that dependency, each symbol stores its *context*: the range of words
read to build it. Every occurrence of those words produces the same symbol with the same context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from plantspark.llm.arrays import combine, find_runs

# On average, each round shrinks the sequence to 3/4 of its length.
_GROWTH_PER_ROUND = 4 / 3

# Cell budget for the rank table of each chunk of a long sequence.
_TABLE_CELLS = 1 << 19


class Symbols(NamedTuple):
    """A sequence of symbols. Each covers the words `start:end` and has the context `low:high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def looking(self, back: np.ndarray, ahead: np.ndarray) -> Symbols:
        """Extend the contexts of symbols that depend on the previous (`back`) or next (`ahead`) symbol."""
        low, high = self.low.copy(), self.high.copy()
        np.copyto(low[1:], self.low[:-1], where=back[1:])
        np.copyto(high[:-1], self.high[1:], where=ahead[:-1])
        return self._replace(low=low, high=high)

    def merged(self, first: np.ndarray, last: np.ndarray, names: np.ndarray) -> Symbols:
        return Symbols(
            names, self.start[first], self.end[last], self.low[first], self.high[last]
        )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    # Checking one adjacent word is usually enough to show that the neighbouring symbol differs.
    extended = symbols.looking(
        back=words[symbols.start - 1] == words[symbols.end - 1],
        ahead=words.take(symbols.end, mode="clip") == words[symbols.start],
    )
    extended = extended._replace(
        low=np.minimum(extended.low, extended.start - 1),
        high=np.maximum(extended.high, extended.end + 1),
    )
    run_starts, run_lengths = find_runs(symbols.name)
    names = symbols.name[run_starts]
    repeated = np.flatnonzero(run_lengths > 1)
    names[repeated] = combine(names[repeated], run_lengths[repeated])
    return extended.merged(run_starts, run_starts + run_lengths - 1, names)


def _compress_pairs(symbols: Symbols, level: int) -> Symbols:
    is_right = (symbols.name >> level & 1).astype(bool)
    is_pair_start = np.append(~is_right[:-1] & is_right[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    last = first + is_pair_start[first]
    names = symbols.name[first]
    paired = np.flatnonzero(last > first)
    names[paired] = combine(names[paired], symbols.name[last[paired]])
    return symbols.looking(back=is_right, ahead=~is_right).merged(first, last, names)


def levels(words: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the hashed `words` as symbols, then the sequence after each of `n_rounds` recompression rounds."""
    positions = np.arange(len(words))
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for level in range(n_rounds):
        symbols = _compress_pairs(_compress_runs(symbols, words), level)
        yield symbols


def _compute_top_symbols(words: np.ndarray, window: int) -> np.ndarray:
    # rank_table[w, p] is the highest rank among the pairs whose context is the w words starting at position p.
    rank_table = np.zeros((window + 1, len(words)), np.uint64)
    length_cap = min(window // 2 + 1, 255)
    for symbols in levels(words, math.ceil(math.log(window / 3, _GROWTH_PER_ROUND))):
        low, high = symbols.low[:-1], symbols.high[1:]
        pairs = np.flatnonzero(
            (high - low <= window) & (low >= 0) & (high <= len(words))
        )
        lengths = np.minimum(symbols.end[pairs + 1] - symbols.start[pairs], length_cap)
        ranks = (
            lengths.astype(np.uint64) << 56
            | combine(symbols.name[pairs], symbols.name[pairs + 1]) >> 8
        )
        np.maximum.at(
            rank_table.ravel(),
            (high[pairs] - low[pairs]) * len(words) + low[pairs],
            ranks,
        )
    top_ranks = rank_table[1]
    for width in range(2, window + 1):
        top_ranks = np.maximum(
            np.maximum(top_ranks[:-1], top_ranks[1:]),
            rank_table[width, : len(top_ranks) - 1],
        )
    return top_ranks


def top_symbols(words: np.ndarray, window: int) -> np.ndarray:
    """Return the hash of the top symbol in each sliding window of `window` words.

    The top symbol is the longest pair of adjacent symbols, at any level, whose context lies inside
    the window. It depends only on the window's words, so identical windows always have the same top
    symbol, and overlapping windows often do.
    """
    chunk_size = max(_TABLE_CELLS // window, window)
    starts = range(0, len(words) - window + 1, chunk_size)
    chunks = [
        _compute_top_symbols(words[start : start + chunk_size + window - 1], window)
        for start in starts
    ]
    return np.concatenate([np.empty(0, np.uint64), *chunks])
