"""Full-text index of a sequence of numbers: counts and locates phrases by
backward search, without reading the sequence again."""

from __future__ import annotations

import numpy as np

_SAMPLE = 16


class Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[:len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self._words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._before[word] + np.bitwise_count(below)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Counts any symbol before any position with one bit vector for each bit
    of the symbols; each level holds the sequence stably split by the bits above."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(symbols.max(initial=1)).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            self._levels.append((bit, Bits(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(at)
        for bit, bits, zeros in self._levels:
            one = (symbol >> bit & 1).astype(bool)
            a, b = bits.ones(start), bits.ones(at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how often it occurs before."""
        symbol, start = np.zeros_like(at), np.zeros_like(at)
        for bit, bits, zeros in self._levels:
            one, a, b = bits[at], bits.ones(start), bits.ones(at)
            symbol |= one.astype(at.dtype) << bit
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return symbol, at - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in sorted order, by prefix doubling."""
    n, step = len(symbols), 1
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.diff(symbols[order], prepend=symbols[order[0]]) != 0)
    while rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        step *= 2
    return order


class FmIndex:
    """An index over symbols that are 1 or more."""

    def __init__(self, symbols: np.ndarray):
        ended = np.concatenate([symbols.astype(np.int64), [0]])  # 0 ends the sequence
        order = suffix_order(ended)
        self._tree = WaveletTree(ended[order - 1])
        self._first = np.concatenate([[0], np.cumsum(np.bincount(ended))])
        sampled = order % _SAMPLE == 0
        self._sampled, self._positions = Bits(sampled), order[sampled]
        self._rows = len(order)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of the rows of ``phrases``, all of one length: the
        numbers of those that occur, and their ranges of suffixes."""
        found = np.flatnonzero((phrases < len(self._first) - 1).all(1))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), self._rows)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[found, column]
            low = self._first[symbol] + self._tree.rank(symbol, low)
            high = self._first[symbol] + self._tree.rank(symbol, high)
            some = low < high
            found, low, high = found[some], low[some], high[some]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions of suffixes: each steps back through the sequence to
        the nearest sampled position."""
        positions, steps, open_ = np.zeros_like(rows), np.zeros_like(rows), np.arange(len(rows))
        rows = rows.copy()
        while len(open_):
            there = self._sampled[rows[open_]]
            done = open_[there]
            positions[done] = self._positions[self._sampled.ones(rows[done])] + steps[done]
            open_ = open_[~there]
            symbol, rank = self._tree.symbol_and_rank(rows[open_])
            rows[open_] = self._first[symbol] + rank
            steps[open_] += 1
        return positions
