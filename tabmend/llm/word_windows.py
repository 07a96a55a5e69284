"""Words of a text as numbers, and windows of words that it repeats."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np


def numbered(words: list[bytes]) -> np.ndarray:
    """Each word as a number, counted from 0 in order of first appearance."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def repeated_windows(numbers: np.ndarray, size: int, times: int = 2) -> np.ndarray:
    """For every window of ``size`` consecutive words, whether it occurs at least ``times`` times."""
    n = len(numbers) - size + 1
    if n < times:
        return np.zeros(max(0, n), bool)
    kinds = int(numbers.max()) + 1
    keys, bound = numbers[:n], kinds
    for i in range(1, size):
        if bound * kinds >= 1 << 63:  # number the windows so far anew, so that their keys fit
            found, keys = np.unique(keys, return_inverse=True)
            bound = len(found)
        keys, bound = keys * kinds + numbers[i : i + n], bound * kinds
    _, keys, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[keys] >= times


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that ``starts`` marks."""
    words = np.zeros(len(starts) + size - 1, bool)
    for i in range(size):
        words[i : i + len(starts)] |= starts
    return words
