"""Divides the history of every series into its successive trends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.labels import percent_change, trend_direction
from marketframe.operators.prices import daily_bars
from marketframe.operators.series import SERIES


def best_cuts(prices: np.ndarray, min_length: int, min_gain: float) -> list[int]:
    """Where each segment starts in the cheapest division of ``prices`` into straight lines.

    A division costs the squared errors of its lines and, for each segment, ``min_gain`` of the squared differences of
    all prices from their mean. The cheapest division up to each price follows from those of the prices before it; the
    errors of all segments that end there come from running sums.
    """
    n = len(prices)
    if n < 2 * min_length or prices.min() == prices.max():
        return [0]
    # Centred and scaled, so that sums of squares keep their digits.
    y = prices - prices.mean()
    y /= np.abs(y).max()
    x = np.arange(n) - (n - 1) / 2
    sum_x, sum_y, sum_xx, sum_xy, sum_yy = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y))
    variation = float(y @ y)
    # Costs below this differ by rounding alone; then fewer segments win.
    alike = 1e-11 * variation
    cost, segments, start_of = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(min_length, n + 1):
        before = slice(0, end - min_length + 1)
        size = end - np.arange(before.stop)
        dx, dy = sum_x[end] - sum_x[before], sum_y[end] - sum_y[before]
        xx, xy = sum_xx[end] - sum_xx[before] - dx * dx / size, sum_xy[end] - sum_xy[before] - dx * dy / size
        errors = sum_yy[end] - sum_yy[before] - dy * dy / size - np.divide(xy * xy, xx, out=np.zeros(len(size)), where=size > 1)
        dear = cost[before] + np.maximum(errors, 0.0)
        cheapest = np.flatnonzero(dear <= dear.min() + alike)
        start = cheapest[segments[cheapest].argmin()]
        cost[end], segments[end], start_of[end] = dear[start] + min_gain * variation, segments[start] + 1, start
    cuts = [int(start_of[n])]
    while cuts[0]:
        cuts.insert(0, int(start_of[cuts[0]]))
    return cuts


def trend_breaks(stored: DataFrame, indicator: str = "close", min_length: int = 20, min_gain: float = 0.02) -> DataFrame:
    """One row per trend: its days, number of prices, the line's values on its first and last day, and their direction.

    A day's price is its latest numeric value. Every trend has at least ``min_length`` prices, and each break has to
    explain ``min_gain`` of the series' variation. A series has one price a day, however many observations, so that its
    prices fit one task.
    """
    days = daily_bars(stored, indicator).select(*SERIES, "day", "close")

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        prices = rows["close"].to_numpy(float)
        cuts = best_cuts(prices, min_length, min_gain)
        found = []
        for start, end in zip(cuts, [*cuts[1:], len(prices)]):
            y, x = prices[start:end], np.arange(end - start) - (end - start - 1) / 2
            slope = float(x @ (y - y.mean())) / float(x @ x) if len(x) > 1 else 0.0
            found.append((rows["day"].iloc[start], rows["day"].iloc[end - 1], end - start, y.mean() + slope * x[0], y.mean() + slope * x[-1]))
        segments = pd.DataFrame(found, columns=["start_day", "end_day", "prices", "start_value", "end_value"])
        return segments.assign(**{key: rows[key].iloc[0] for key in SERIES})

    segments = days.groupBy(*SERIES).applyInPandas(
        divide, "asset_id string, source_id string, start_day date, end_day date, prices long, start_value double, end_value double"
    )
    direction = trend_direction(percent_change(F.col("start_value"), F.col("end_value")))
    return segments.withColumn("direction", F.when(F.col("prices") > 1, direction).otherwise(F.lit("unknown")))
