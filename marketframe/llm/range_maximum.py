"""Constant-time range maxima for many ranges at once."""

from __future__ import annotations

import numpy as np


class RangeMaximum:
    """A sparse table: for every power of two, where the greatest value of each stretch of that length lies.

    Two overlapping stretches cover any range, so a query takes two look-ups, whatever its length. ``longest`` is the
    longest range that will be asked for; shorter ones need fewer levels.
    """

    def __init__(self, values: np.ndarray, longest: int | None = None):
        self.values = values
        self.levels = [np.arange(len(values), dtype=np.int32)]
        step = 1
        while 2 * step <= min(len(values), longest or len(values)):
            below = self.levels[-1]
            first, second = below[: len(below) - step], below[step:]
            self.levels.append(np.where(values[first] >= values[second], first, second))
            step *= 2
        # One flat array, so that queries of different lengths can be answered together.
        self.starts = np.cumsum([0, *map(len, self.levels)])
        self.table = np.concatenate(self.levels)
        del self.levels

    def places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the greatest value of each range ``low <= i < high`` lies; no range may be empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        start = self.starts[level]
        first = self.table[start + low]
        second = self.table[start + high - (1 << level)]
        return np.where(self.values[first] >= self.values[second], first, second)
