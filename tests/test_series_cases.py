"""Series statistics on small made-up series, including the published worked examples."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from builders import DAY0, observations, series_of
from marketframe.operators import analytics, series, store


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0].asDict()


def stored(df):
    return store.store_observations(df)


def test_four_closes_summary_trend_forecast_risk(spark):
    obs = stored(series_of(spark, [100, 105, 103, 110]))
    s = one(analytics.series_summary(obs))
    assert (s["count"], s["min"], s["max"], s["average"], s["first"], s["last"]) == (4, 100, 110, 104.5, 100, 110)
    t = one(analytics.series_trend(obs))
    assert t["percent_change"] == pytest.approx(10.0) and t["direction"] == "up"
    f = one(analytics.series_forecast(obs))
    assert f["model_coefficients"][0] == pytest.approx(2.8)
    assert f["model_intercept"] == pytest.approx(100.3)
    assert f["forecast_next_value"] == pytest.approx(111.5)
    assert f["training_rmse"] == pytest.approx(1.857418, abs=1e-6)
    r = one(analytics.series_risk(obs))
    assert r["volatility"] == pytest.approx(0.037507, abs=1e-6)
    assert r["last_return"] == pytest.approx(0.067961, abs=1e-6)
    assert r["risk"] == "medium"


def test_positions_keep_gaps_of_missing_values(spark):
    obs = stored(series_of(spark, [10, None, 14, 16]))
    ns = series.numeric_series(obs).orderBy("idx").collect()
    assert [r.idx for r in ns] == [0, 2, 3]
    f = one(analytics.series_forecast(obs))
    assert f["model_coefficients"][0] == pytest.approx(2.0)
    assert f["forecast_next_value"] == pytest.approx(18.0)
    assert f["training_rmse"] == pytest.approx(0.0, abs=1e-9)


def test_numeric_values_follow_json_types(spark):
    # Values are made up: a boolean, a numeric string, an integer, null, a list, NaN and Infinity.
    texts = ['{"close": true}', '{"close": "12.5"}', '{"close": 3}', '{"close": null}', '{"close": [1]}',
             '{"close": NaN}', '{"close": Infinity}', '{"Close": 7}']
    rows = [("a", "s", DAY0 + timedelta(days=i), t) for i, t in enumerate(texts)]
    obs = stored(observations(spark, rows))
    ns = series.numeric_series(obs).orderBy("idx").collect()
    assert [(r.idx, r.value) for r in ns] == [(0, 1.0), (2, 3.0)]
    assert one(analytics.series_forecast(obs))["forecast_next_value"] == pytest.approx(4.0)


@pytest.mark.parametrize(
    "closes, pct, direction",
    [([100, 100, 101], 1.0, "flat"), ([-10, -8, -5], -50.0, "down"), ([0, 0, 5], 0.0, "flat")],
)
def test_trend_rules(spark, closes, pct, direction):
    t = one(analytics.series_trend(stored(series_of(spark, closes))))
    assert t["percent_change"] == pytest.approx(pct) and t["direction"] == direction


@pytest.mark.parametrize(
    "closes, risk, last",
    [([0, 0, 5], "low", 0.0), ([10, 0, 5], "high", -1.0), ([100, 97, 94.09], "medium", -0.03)],
)
def test_risk_rules(spark, closes, risk, last):
    r = one(analytics.series_risk(stored(series_of(spark, closes))))
    assert r["risk"] == risk and r["last_return"] == pytest.approx(last)


def test_constant_series_forecast(spark):
    f = one(analytics.series_forecast(stored(series_of(spark, [5, 5, 5]))))
    assert f["model_coefficients"][0] == pytest.approx(0.0)
    assert f["forecast_next_value"] == pytest.approx(5.0)
    assert f["training_rmse"] == pytest.approx(0.0, abs=1e-12)


def test_short_and_empty_series_still_get_rows(spark):
    obs = stored(
        observations(
            spark,
            [("metal", "s", DAY0, {"quoted_price": 1.0}), ("one", "s", DAY0, {"close": 1.0}),
             ("two", "s", DAY0, {"close": 1.0}), ("two", "s", DAY0 + timedelta(days=1), {"close": 2.0})],
        )
    )
    summary = {r.asset_id: r for r in analytics.series_summary(obs).collect()}
    assert summary["metal"]["count"] == 0 and summary["metal"]["message"].startswith("No numeric")
    trend = {r.asset_id: r for r in analytics.series_trend(obs).collect()}
    assert trend["one"]["direction"] == "unknown" and trend["two"]["direction"] == "up"
    fc = {r.asset_id: r for r in analytics.series_forecast(obs).collect()}
    assert fc["one"]["forecast_next_value"] is None and fc["two"]["forecast_next_value"] == pytest.approx(3.0)
    risk = {r.asset_id: r for r in analytics.series_risk(obs).collect()}
    assert {k: v["risk"] for k, v in risk.items()} == {"metal": "unknown", "one": "unknown", "two": "unknown"}


def _brute_force(closes):
    """Plain Python statement of positions, returns, risk and forecast for one series."""
    pts = [(i, float(v)) for i, v in enumerate(closes) if v is not None]
    rets = [(b[1] - a[1]) / a[1] if a[1] != 0 else None for a, b in zip(pts, pts[1:])]
    defined = [r for r in rets if r is not None]
    mean = sum(defined) / len(defined) if defined else 0.0
    vol = (sum((r - mean) ** 2 for r in defined) / len(defined)) ** 0.5 if defined else 0.0
    n = len(pts)
    mx = sum(p[0] for p in pts) / n
    my = sum(p[1] for p in pts) / n
    sxx = sum((p[0] - mx) ** 2 for p in pts)
    slope = sum((p[0] - mx) * (p[1] - my) for p in pts) / sxx
    return vol, (defined[-1] if defined else 0.0), my - slope * mx + slope * (pts[-1][0] + 1)


@pytest.mark.parametrize("slice_seconds", [60, 3600, 86_400 * 30])
def test_hot_series_split_over_slices_matches_brute_force(spark, slice_seconds):
    """A long intraday series crosses many slices; the slice carry must equal one ordered pass."""
    import random

    rnd = random.Random(7)
    price, closes = 100.0, []
    for i in range(600):
        price *= 1 + rnd.uniform(-0.03, 0.03)
        closes.append(None if i % 13 == 0 else (0.0 if i == 50 else round(price, 4)))
    obs = stored(series_of(spark, closes, step=timedelta(minutes=7)))
    vol, last, forecast = _brute_force(closes)
    r = one(analytics.series_risk(obs, slice_seconds=slice_seconds))
    assert r["volatility"] == pytest.approx(vol, rel=1e-9) and r["last_return"] == pytest.approx(last, rel=1e-9)
    f = one(analytics.series_forecast(obs, slice_seconds=slice_seconds))
    assert f["forecast_next_value"] == pytest.approx(forecast, rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from marketframe.plans import jobs

    obs = jobs.stored_observations(spark, sf001)
    a = analytics.series_risk(obs).orderBy("asset_id", "source_id").collect()
    b = analytics.series_risk(obs.repartition(3)).orderBy("asset_id", "source_id").collect()
    assert a == b


def test_scorecard_equals_single_statistics(spark, sf001):
    from marketframe.plans import jobs

    obs = jobs.stored_observations(spark, sf001)
    card = {(r.asset_id, r.source_id): r for r in analytics.series_scorecard(obs).collect()}
    for r in analytics.series_risk(obs).collect():
        c = card[(r.asset_id, r.source_id)]
        assert c.risk == r.risk and (c.volatility == r.volatility or abs(c.volatility - r.volatility) < 1e-12)
    for r in analytics.series_forecast(obs).collect():
        c = card[(r.asset_id, r.source_id)]
        assert (c.forecast_next_value is None) == (r.forecast_next_value is None)
        if c.forecast_next_value is not None:
            assert c.forecast_next_value == pytest.approx(r.forecast_next_value, rel=1e-9)
    for r in analytics.series_trend(obs).collect():
        assert card[(r.asset_id, r.source_id)].direction == r.direction


def test_range_summary_and_head(spark):
    obs = stored(series_of(spark, [1, 2, 3, 4, 5]))
    s = one(analytics.series_summary(obs, start=DAY0 + timedelta(days=1), end=DAY0 + timedelta(days=3)))
    assert (s["count"], s["first"], s["last"]) == (3, 2.0, 4.0)
    head = series.series_range(obs, start=DAY0 + timedelta(days=1), limit=2).orderBy("rank").collect()
    assert [r["rank"] for r in head] == [0, 1] and head[0].timestamp.day == 2
    empty = one(analytics.series_summary(obs, start=DAY0 + timedelta(days=30)))
    assert empty["count"] == 0


def test_monthly_risk_restarts_each_month(spark):
    closes = [100, 101, 102, 103, 90, 91, 92]
    rows = [("a", "s", DAY0 + timedelta(days=26 + i), {"close": v}) for i, v in enumerate(closes)]
    m = analytics.monthly_risk(stored(observations(spark, rows))).orderBy("month").collect()
    assert [(r.month.month, r.observations) for r in m] == [(5, 5), (6, 2)]
    assert m[1].risk == "unknown" and m[1].volatility is None
    assert m[0].risk in {"high", "medium", "low"}


def test_forecast_backtest_matches_refits(spark, sf001):
    import numpy as np

    from marketframe.plans import jobs

    obs = jobs.stored_observations(spark, sf001)
    got = {(r.asset_id, r.source_id): r for r in analytics.forecast_backtest(obs).collect()}
    ns = series.numeric_series(obs).toPandas()
    checked = 0
    for (a, s), g in ns.groupby(["asset_id", "source_id"]):
        g = g.sort_values("idx")
        x, y = g["idx"].to_numpy(float), g["value"].to_numpy(float)
        if len(x) < 3:
            assert (a, s) not in got
            continue
        errs = []
        for j in range(2, len(x)):
            slope, intercept = np.polyfit(x[:j], y[:j], 1)
            errs.append(y[j] - (intercept + slope * (x[j - 1] + 1)))
        errs = np.array(errs)
        r = got[(a, s)]
        assert r.predictions == len(errs)
        assert r.mae == pytest.approx(np.abs(errs).mean(), rel=1e-6)
        assert r.rmse == pytest.approx(np.sqrt((errs**2).mean()), rel=1e-6)
        assert r.last_error == pytest.approx(errs[-1], rel=1e-6, abs=1e-6)
        checked += 1
    assert checked > 10


def test_indicator_summary_all_covers_every_numeric_key(spark):
    rows = [("metal", "s", DAY0 + timedelta(days=i), {"quoted_price": 10 + i, "bid": 9 + i, "note": "x"}) for i in range(3)]
    out = analytics.indicator_summary_all(stored(observations(spark, rows)))
    assert sorted(r.indicator for r in out.collect()) == ["bid", "quoted_price"]


def test_top_risky_series_order(spark, sf001):
    from marketframe.plans import jobs

    obs = jobs.stored_observations(spark, sf001)
    top = analytics.top_risky_series(obs, k=5).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    vols = [r.volatility for r in top]
    assert vols == sorted(vols, reverse=True)
    best = analytics.series_risk(obs).where(F.col("risk") != "unknown").agg(F.max("volatility")).first()[0]
    assert vols[0] == best
