"""Maximal repeats with a period in many word sequences at once, by queries on suffix arrays.

A run of period q and length 4q or more holds an aligned block of b words, b
the greatest power of two up to 2q, that also stands q words later or earlier
in the run, and nowhere between: closer occurrences of a block of q words or
more would mean a smaller period.  So the nearest neighbours of all blocks give
all periods.  A block's occurrences are one stretch of the suffix array, and a
wavelet matrix over that array finds the nearest ones in a stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_WORDS, LEAST_REPEATS = 6, 4


@dataclass
class Suffixes:
    """Suffix order of several sequences that lie end to end; suffixes of one sequence stay together."""

    order: np.ndarray  # start positions in suffix order
    names: list[np.ndarray]  # names[k][i]: first place in that order of what starts with i's first 2**k words
    stop: np.ndarray  # end of each position's sequence


def sort_suffixes(values: np.ndarray, row_start: np.ndarray) -> Suffixes:
    """Sort by prefix doubling: each pass orders by twice as many words, and only what is still tied."""
    n = len(values)
    row = np.repeat(np.arange(len(row_start) - 1), np.diff(row_start))
    stop = row_start[1:][row]
    order = np.lexsort((values, row))
    ties = np.ones(n, bool)
    ties[1:] = (values[order[1:]] != values[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    name = np.empty(n, np.int64)
    name[order] = np.maximum.accumulate(np.where(ties, np.arange(n), 0))
    names, width = [name], 1
    while True:
        first = names[-1][order]
        tied = np.zeros(n, bool)
        tied[1:] = first[1:] == first[:-1]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return Suffixes(order, names, stop)
        at = order[places]
        follows = at + width
        inside = follows < stop[at]
        key = first[places] * (n + 1)
        key[inside] += names[-1][follows[inside]] + 1
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        order[places] = at
        name = names[-1].copy()
        name[at] = np.maximum.accumulate(np.where(new, places, 0))
        names.append(name)
        width *= 2


class WaveletMatrix:
    """Order statistics of any stretch of an integer array, for many stretches at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros_before[1:])
            self.levels.append((bit, zeros_before, int(zeros_before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of ``[lo, hi)`` are less than ``bound``, which must itself occur in the array."""
        found = np.zeros(len(lo), np.int64)
        for bit, zeros_before, zeros in self.levels:
            lo0, hi0 = zeros_before[lo], zeros_before[hi]
            up = (bound >> bit & 1).astype(bool)
            found += np.where(up, hi0 - lo0, 0)
            lo, hi = np.where(up, zeros + lo - lo0, lo0), np.where(up, zeros + hi - hi0, hi0)
        return found

    def ranked(self, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in ``[lo, hi)``."""
        value = np.zeros(len(lo), np.int64)
        for bit, zeros_before, zeros in self.levels:
            lo0, hi0 = zeros_before[lo], zeros_before[hi]
            up = rank >= hi0 - lo0
            rank = np.where(up, rank - (hi0 - lo0), rank)
            value |= up.astype(np.int64) << bit
            lo, hi = np.where(up, zeros + lo - lo0, lo0), np.where(up, zeros + hi - hi0, hi0)
        return value


def _common(suffixes: Suffixes, row_first: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places i < j of one sequence: how many words before them agree, and how many from them on."""
    before, after = np.zeros(len(i), np.int64), np.zeros(len(i), np.int64)
    for k in range(len(suffixes.names) - 1, -1, -1):
        name, width = suffixes.names[k], 1 << k
        a, b = i + after, j + after
        inside = b < suffixes.stop[i]
        same = inside & (name[a] == name[np.where(inside, b, 0)])
        after += same * width
        a, b = i - before - width, j - before - width
        inside = a >= row_first
        before += (inside & (name[np.where(inside, a, 0)] == name[np.where(inside, b, 0)])) * width
    return before, after


def find_runs(values: np.ndarray, row_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of every run in each of the sequences, by start and then period.

    ``row_start`` has each sequence's first position in ``values``, and the
    total length at its end.  A run is a stretch with smallest period q and
    length ``max(6, 4q)`` or more that neither neighbouring value extends.
    """
    none = np.zeros(0, np.int64)
    if not len(values):
        return none, none, none
    suffixes = sort_suffixes(values, row_start)
    row_first = np.repeat(row_start[:-1], np.diff(row_start))
    tree = WaveletMatrix(suffixes.order - row_first[suffixes.order])
    aligned = np.arange(len(values)) - row_first
    found = []
    for k in range(1, len(suffixes.names)):
        width, name = 1 << k, suffixes.names[k]
        first_of = name[suffixes.order]
        size = np.bincount(first_of, minlength=len(values))
        block = np.flatnonzero((aligned & (width - 1)) == 0)
        block = block[(block + width <= suffixes.stop[block]) & (size[name[block]] > 1)]
        lo = name[block]
        hi = lo + size[lo]
        rank = tree.smaller(lo, hi, aligned[block])
        for step in (-1, 1):
            has = (rank + step >= 0) & (rank + step < hi - lo)
            p = block[has]
            near = tree.ranked(lo[has], hi[has], rank[has] + step) + row_first[p]
            distance = np.abs(near - p)
            close = (distance < width) & (2 * distance >= width)
            found.append(np.stack([np.minimum(p, near)[close], distance[close]]))
    if not found:
        return none, none, none
    at, period = np.concatenate(found, axis=1)
    before, after = _common(suffixes, row_first[at], at, at + period)
    start, length = at - before, before + period + after
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    runs = np.unique(np.stack([start, period, length])[:, long_enough], axis=1)
    return runs[0], runs[2], runs[1]
