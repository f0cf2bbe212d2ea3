"""Suffix arrays in numpy: prefix doubling, common prefixes and previous factors.

Many texts are handled at once. They are laid end to end in one array of
non-negative symbols, each closed by a symbol that occurs nowhere else, so no
common prefix runs over the end of a text.
"""

from __future__ import annotations

import numpy as np


class Suffixes:
    """Suffix order of an integer array, up to `depth` leading symbols."""

    def __init__(self, symbols: np.ndarray, depth: int | None = None, width: int = 1):
        """`width`: symbols that one entry stands for, where entries overlap (packed bytes)."""
        n = self.n = len(symbols)
        order = _order(symbols)
        rank = np.empty(n, np.int64)
        rank[order] = _starts(symbols[order])
        self.width = width
        self.levels = [rank.astype(np.int32)]
        active, span = self._tied(order, rank), width
        while len(active) and (depth is None or span < depth):
            ahead = active + span
            second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1) + 1
            key = rank[active] * (n + 1) + second
            order = _order(key)
            active, key = active[order], key[order]
            held = rank[active]
            rank[active] = held + _starts(key) - _starts(held)
            self.levels.append(rank.astype(np.int32))
            active, span = self._tied(active, rank), span * 2
        self.rank = rank

    @staticmethod
    def _tied(ordered: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The suffixes of `ordered` that share their rank with a neighbour."""
        same = np.diff(rank[ordered]) == 0
        return ordered[np.r_[False, same] | np.r_[same, False]]

    def tied(self, starts: np.ndarray) -> np.ndarray:
        """Which of `starts` agree with another one in all the leading symbols looked at."""
        order = _order(self.rank[starts])
        held = np.zeros(len(starts), bool)
        held[self._tied(order, self.rank[starts])] = True
        return held

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes of suffixes a[i] and b[i], which differ."""
        a, b = a.copy(), b.copy()
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            ranks, span = self.levels[level], self.width << level
            inside = (a < self.n) & (b < self.n)
            same = inside & (ranks[np.where(inside, a, 0)] == ranks[np.where(inside, b, 0)])
            step = np.where(same, span, 0)
            total += step
            a += step
            b += step
        return total

    def longest_repeats(self) -> np.ndarray:
        """For each suffix, the longest prefix that also starts elsewhere.

        In suffix order the best partner is a neighbour, so this is the larger of
        the two adjacent entries of the longest-common-prefix array.
        """
        order = _order(self.rank)
        between = self.common(order[:-1], order[1:])
        best = np.zeros(self.n, np.int64)
        best[order[1:]] = between
        best[order[:-1]] = np.maximum(best[order[:-1]], between)
        return best

    def previous_factors(self, starts: np.ndarray, age: np.ndarray) -> np.ndarray:
        """For each of `starts`, the longest prefix that also starts at an older one.

        `age` orders the starts, smallest first, without ties. In suffix order the
        best older partner is the nearest one before or after with a smaller age.
        """
        order = _order(self.rank[starts])
        ages, best = age[order], np.zeros(len(starts), np.int64)
        for step in (1, -1):
            near = _nearest_smaller(ages[::step])
            near = near if step == 1 else np.where(near < 0, -1, len(ages) - 1 - near)[::-1]
            found = near >= 0
            lengths = self.common(starts[order[found]], starts[order[near[found]]])
            best[order[found]] = np.maximum(best[order[found]], lengths)
        return best


def _order(values: np.ndarray) -> np.ndarray:
    """Stable sorting order of non-negative integers.

    Values that leave room for their index are sorted together with it, which is
    several times faster than sorting indices.
    """
    n = len(values)
    bits = max(n - 1, 1).bit_length()
    if n and int(values.max()) >> (63 - bits) == 0:
        packed = (values.astype(np.int64) << bits) | np.arange(n)
        packed.sort()
        return packed & ((1 << bits) - 1)
    return np.argsort(values, kind="stable")


def _starts(ordered: np.ndarray) -> np.ndarray:
    """For each entry of a sorted array, the index of the first equal entry."""
    index = np.arange(len(ordered))
    return np.maximum.accumulate(np.where(np.r_[True, ordered[1:] != ordered[:-1]], index, 0))


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier entry with a smaller value, or -1, by pointer jumping."""
    near = np.arange(len(values)) - 1
    while True:
        wrong = np.flatnonzero((near >= 0) & (values[near] > values))
        if not len(wrong):
            return near
        near[wrong] = near[near[wrong]]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the spans [starts[i], ends[i])."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
