"""Bars, agreed prices, market beta, drawdowns, restated risk and the choice of a forecast."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import DAY0, observations, series_of
from marketframe.operators import analytics, prices, store
from marketframe.plans import jobs


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def close_to(a, b):
    return a == b if a is None or b is None else a == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_drawdown_of_a_series_that_recovers(spark):
    r = one(prices.series_drawdown(store.store_observations(series_of(spark, [100, 120, 90, None, 130, 117]))))
    assert (r.max_drawdown, r.peak_value, r.trough_value, r.observations) == (0.25, 120, 90, 5)
    assert (r.recovered_at - r.trough_timestamp, r.trough_timestamp - r.peak_timestamp) == (timedelta(2), timedelta(1))


@pytest.mark.parametrize("values, fall", [([1, 2, 2], 0.0), ([0, -5], None), ([None], None), ([0, 4, 0, 0], 1.0)])
def test_drawdown_edges(spark, values, fall):
    r = one(prices.series_drawdown(store.store_observations(series_of(spark, values))))
    assert r.max_drawdown == fall
    assert (r.trough_timestamp is not None) == bool(fall)
    assert r.recovered_at is None


def test_drawdown_does_not_depend_on_slices(spark):
    rng = np.random.default_rng(3)
    values = [round(float(v), 1) for v in 50 + np.cumsum(rng.normal(size=200))]
    stored = store.store_observations(series_of(spark, values))
    peak = np.maximum.accumulate(values)
    for width in (86_400, 7 * 86_400, 1000 * 86_400):
        r = one(prices.series_drawdown(stored, slice_seconds=width))
        assert r.max_drawdown == pytest.approx(float(((peak - values) / peak).max()))
        trough = int(((peak - values) / peak).argmax())
        later = [i for i in range(trough + 1, 200) if values[i] >= peak[trough]]
        assert (r.recovered_at is None) == (not later)
        if later:
            assert r.recovered_at - r.trough_timestamp == timedelta(later[0] - trough)


def test_bars_of_ticks(spark):
    rows = [("a", "s", DAY0 + timedelta(hours=h), {"close": v, "open": 999}) for h, v in
            ((1, 10), (5, 14), (9, 8), (20, 12), (24 * 3, 18), (24 * 40, 9))]
    stored = store.store_observations(observations(spark, rows))
    days = {r.period_start: r for r in prices.price_bars(stored).collect()}
    first = days[date(2026, 5, 1)]
    assert (first.open, first.high, first.low, first.close, first.average, first.ticks) == (10, 14, 8, 12, 11, 4)
    assert first.change is None and days[date(2026, 5, 4)].change == 0.5
    months = {r.period_start: r for r in prices.price_bars(stored, period="month").collect()}
    assert (months[date(2026, 5, 1)].close, months[date(2026, 5, 1)].ticks) == (18, 5)
    assert months[date(2026, 6, 1)].change == -0.5
    weeks = {r.period_start for r in prices.price_bars(stored, period="week").collect()}
    assert weeks == {date(2026, 4, 27), date(2026, 5, 4), date(2026, 6, 8)}
    with pytest.raises(ValueError):
        prices.price_bars(stored, period="hour")


def test_bars_cover_every_numeric_value(spark, sf001):
    stored = jobs.analytic_observations(spark, sf001)
    values = analytics.series_summary(stored).agg(F.sum("count")).first()[0]
    for period in prices.PERIODS:
        assert prices.price_bars(stored, period=period).agg(F.sum("ticks")).first()[0] == values


def test_agreed_price_and_outliers(spark):
    rows = [("a", s, DAY0, {"close": v}) for s, v in (("p", 100), ("P", 101), ("q", 150))]
    rows += [("b", s, DAY0, {"close": v}) for s, v in (("p", 1), ("q", -1))]
    got = {r.asset_id: r for r in prices.consolidated_prices(store.store_observations(observations(spark, rows))).collect()}
    assert (got["a"].price, got["a"].providers, got["a"].outliers) == (101, 3, ["q"])
    assert (got["b"].price, got["b"].spread, got["b"].outliers) == (0, None, ["p", "q"])


def test_beta_against_numpy(spark, sf001):
    stored = jobs.analytic_observations(spark, sf001)
    closes = defaultdict(dict)
    for r in prices.price_bars(stored).select("asset_id", "source_id", "period_start", "close").collect():
        closes[r.asset_id, r.source_id][r.period_start] = r.close
    returns = {}
    for key, days in closes.items():
        order = sorted(days)
        returns[key] = {d: days[d] / days[p] - 1 for p, d in zip(order, order[1:]) if days[p] != 0}
    by_day = defaultdict(list)
    for days in returns.values():
        for d, v in days.items():
            by_day[d].append(v)
    market = {d: median(v) for d, v in by_day.items()}
    got = {(r.asset_id, r.source_id): r for r in prices.market_beta(stored).collect()}
    assert set(got) == {k for k, v in returns.items() if v}
    for key, r in got.items():
        own = np.array(list(returns[key].values()))
        other = np.array([market[d] for d in returns[key]])
        assert r.returns == len(own)
        if len(own) < 3 or np.ptp(other) == 0:
            assert r.beta is None and r.correlation is None
            continue
        assert close_to(r.beta, float(np.cov(own, other, ddof=0)[0, 1] / other.var()))
        if np.ptp(own) > 1e-12:
            assert close_to(r.correlation, float(np.corrcoef(own, other)[0, 1]))


def test_late_rows_restate_risk(spark):
    rows = series_of(spark, [100, 100, 100, 150, 100]).withColumn(
        "received_at", F.when(F.col("obs_seq") == 4, F.lit("2027-01-01")).otherwise(F.lit("2026-05-09")).cast("timestamp")
    )
    r = one(prices.risk_restatements(store.store_observations(rows), "2026-06-01T00:00:00Z"))
    assert (r.late_rows, r.reported_risk, r.restated_risk, r.changed) == (1, "low", "high", True)


def test_restated_risk_equals_risk_as_of(spark, sf001):
    got = jobs.risk_restatements(spark, sf001)
    risk = jobs.series_risk_as_of(spark, sf001).select("asset_id", "source_id", "risk", "volatility")
    both = got.join(risk, ["asset_id", "source_id"], "full")
    assert both.where("not (restated_risk <=> risk) or abs(restated_volatility - volatility) > 1e-9").count() == 0
    assert got.where("late_rows = 0 and changed").count() == 0


def test_best_forecast_of_plain_shapes(spark):
    def best(values):
        r = one(prices.best_forecast(store.store_observations(series_of(spark, values))))
        return r.predictions, r.best_model, r.forecast_next_value

    assert best([5, 5, 5, 5]) == (2, "last", 5)
    assert best([1, 2, 3, 4, 5]) == (3, "drift", 6)
    assert best([1, 2]) == (0, None, None)
    assert best([None]) == (0, None, None)


def test_best_forecast_against_the_backtest(spark, sf001):
    stored = jobs.analytic_observations(spark, sf001)
    both = (
        prices.best_forecast(stored).alias("b")
        .join(analytics.forecast_backtest(stored).select("asset_id", "source_id", "mae"), ["asset_id", "source_id"], "left")
        .join(analytics.series_forecast(stored).select("asset_id", "source_id", F.col("forecast_next_value").alias("line")),
              ["asset_id", "source_id"])
    )
    rows = both.collect()
    assert rows
    for r in rows:
        assert close_to(r.mae_line, r.mae)
        if r.best_model == "line":
            assert close_to(r.forecast_next_value, r.line)
