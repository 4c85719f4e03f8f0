"""Outliers, return quantiles and trends against plain Python versions on made-up series."""

from __future__ import annotations

import json
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest

import builders
from marketframe.operators import outliers, return_quantiles, store, trends
from marketframe.plans.warehouse import Warehouse


def walk(n: int, seed: int, step: float = 0.02) -> list[float]:
    random.seed(seed)
    values = [100.0]
    for _ in range(n - 1):
        values.append(values[-1] * (1 + random.gauss(0, step)))
    return values


@pytest.mark.parametrize("block_values", [10_000, 25, 3])
def test_outliers_equal_brute_force(spark, block_values):
    series = {"long": walk(300, 1), "short": walk(11, 2), "few": walk(10, 3), "flat": [5.0] * 30}
    for name, at, factor in [("long", 0, 10), ("long", 150, 3), ("long", 299, 0.1), ("short", 5, 4), ("few", 5, 4), ("flat", 9, 2)]:
        series[name][at] *= factor
    rows = [(name, "s", builders.DAY0 + timedelta(hours=i), {"close": v}) for name, values in series.items() for i, v in enumerate(values)]
    rows.insert(40, ("long", "s", builders.DAY0 + timedelta(minutes=90), {"close": None}))
    # Later submissions: a wild one and a right one for the same value, and a wild one for another.
    again = [("long", 150, 9e9), ("long", 150, series["long"][149]), ("short", 5, 1e9), ("long", 20, 1.0)]
    rows += [(name, "s", builders.DAY0 + timedelta(hours=at), {"close": v}) for name, at, v in again]
    submitted = builders.observations(spark, rows)
    got = {
        (r.asset_id, (r.timestamp.timestamp() - builders.DAY0.timestamp()) / 3600): (r.value, r.median, r.spread, r.correction)
        for r in outliers.rolling_outliers(store.store_observations(submitted), submitted, block_values=block_values).collect()
    }
    expected = {}
    for name, values in series.items():
        for i, value in enumerate(values):
            near = values[max(0, i - 10) : i + 11]
            median = statistics.median(near)
            spread = statistics.median(abs(v - median) for v in near)
            if len(near) > 10 and abs(value - median) > 8 * spread:
                expected[name, i] = (value, median, spread, series["long"][149] if (name, i) == ("long", 150) else None)
    assert got == expected and ("flat", 9) in got and ("few", 5) not in got


def test_outliers_are_found_once(spark):
    rows = [("a", "s", builders.DAY0 + timedelta(hours=i), {"close": v}) for i, v in enumerate(walk(30, 5))]
    submitted = builders.observations(spark, rows)
    found = outliers.rolling_outliers(store.store_observations(submitted), submitted)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "FlatMapGroups" not in plan  # only their corrections are still to be joined


def test_surroundings_taken_in_parts(monkeypatch):
    values = np.array(walk(100, 6))
    whole = outliers.surroundings(values, 4)
    monkeypatch.setattr(outliers, "HELD_NUMBERS", 70)
    for a, b in zip(whole, outliers.surroundings(values, 4)):
        assert np.array_equal(a, b)
    near = values[46:55]
    assert [x[50] for x in whole] == [9, np.median(near), np.median(np.abs(near - np.median(near)))]


def test_return_quantiles_have_the_right_ranks(spark, warehouse_root):
    times = [builders.DAY0 + timedelta(minutes=37 * i) for i in range(12_000)]
    values = walk(len(times), 4)
    values[500] = 0.0
    rows = [("a", "s", time, {"close": value}) for time, value in zip(times, values)] + [("b", "s", times[0], {"close": 1})]
    stored = store.store_observations(builders.observations(spark, rows))
    wh = Warehouse(spark, warehouse_root)
    wh.replace_parts("states", return_quantiles.monthly_return_states(stored.where("timestamp < '2026-07-20'")), "month")
    # New days of July rebuild July and the months after it alone.
    states = wh.replace_parts("states", return_quantiles.monthly_return_states(stored.where("timestamp >= '2026-07-01'")), "month")
    returns = [(t.date(), (b - a) / a) for t, a, b in zip(times[1:], values, values[1:]) if a]
    got = return_quantiles.return_quantiles_by_period(states).collect()
    starts = {"month": lambda d: d.replace(day=1), "quarter": lambda d: date(d.year, 3 * ((d.month - 1) // 3) + 1, 1), "year": lambda d: date(d.year, 1, 1)}
    assert {(r.period, r.period_start) for r in got} == {(p, start(d)) for d, _ in returns for p, start in starts.items()}
    for row in got:
        inside = sorted(change for day, change in returns if starts[row.period](day) == row.period_start)
        assert (row.asset_id, row.returns) == ("a", len(inside))
        for p in return_quantiles.QUANTILES:
            rank = inside.index(row[f"q{round(100 * p):02d}"]) + 1
            assert abs(rank - p * len(inside)) <= 0.01 * len(inside) + 1, (row.period, p)


def cheapest(prices: np.ndarray, least: int, gain: float) -> tuple[float, list[int]]:
    """Tries every division, with NumPy's own line fits."""
    fee = gain * ((prices - prices.mean()) ** 2).sum()
    best = {0: (0.0, [])}
    for end in range(least, len(prices) + 1):
        options = []
        for start in range(end - least + 1):
            if start in best:
                x, y = np.arange(start, end), prices[start:end]
                error = ((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum() if end - start > 2 else 0.0
                options.append((best[start][0] + error + fee, [*best[start][1], start]))
        if options:
            best[end] = min(options)
    return best[len(prices)]


@pytest.mark.parametrize("seed", range(5))
def test_cuts_equal_brute_force(seed):
    prices = np.array(walk(45 + seed, seed, 0.05))
    assert trends.best_cuts(prices, 6, 0.02) == cheapest(prices, 6, 0.02)[1]


def test_planted_breaks_are_found(spark):
    up, down = [10.0 + i for i in range(40)], [60.0 - 2 * i for i in range(25)]
    rows = [("a", "s", builders.DAY0 + timedelta(hours=12 * i), {"close": v}) for i, v in enumerate(v for v in up + down for _ in (0, 1))]
    rows += [("b", "s", builders.DAY0, {"close": 3}), ("c", "s", builders.DAY0, {"close": None})]
    rows += [("d", "s", builders.DAY0 + timedelta(days=i), {"close": 0.1}) for i in range(60)]
    found = trends.trend_breaks(store.store_observations(builders.observations(spark, rows))).orderBy("asset_id", "start_day").collect()
    day = builders.DAY0.date()
    assert [(r.asset_id, (r.start_day - day).days, (r.end_day - day).days, r.prices, r.direction) for r in found] == [
        ("a", 0, 39, 40, "up"), ("a", 40, 64, 25, "down"), ("b", 0, 0, 1, "unknown"), ("d", 0, 59, 60, "flat"),
    ]
    assert [found[1].start_value, found[1].end_value] == pytest.approx([60.0, 12.0])
    assert json.dumps(found[2].start_value) == "3.0"
