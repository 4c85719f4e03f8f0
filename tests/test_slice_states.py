"""Per-slice stream states recombine to the batch statistics, whatever the slice width."""

from __future__ import annotations

from datetime import timedelta

import pytest

from builders import DAY0, observations
from helpers import assert_same_rows
from marketframe.operators import analytics, series, store
from marketframe.streaming import slice_states

SERIES_VALUES = {
    "four": [100, 105, 103, 110],
    "gaps": [10, None, 14, 16],
    "flat": [5, 5, 5],
    "two": [1.5, 2.5],
    "one": [7],
    "none": [None, None],
    "zeros": [0, 0, 5, None, 10, 0, 3],
}


@pytest.fixture(scope="module")
def stored(spark):
    rows = []
    for name, values in SERIES_VALUES.items():
        for i, v in enumerate(values):
            rows.append((name, "s", DAY0 + timedelta(minutes=37 * i), {} if v is None else {"close": v}))
    return store.store_observations(observations(spark, rows))


@pytest.mark.parametrize("width", [60, 3600, 86_400])
def test_forecast_from_slices_equals_batch(spark, stored, width):
    keys = series.series_keys(stored)
    got = slice_states.combine_forecast(slice_states.forecast_states(stored, "close", width), keys)
    expected = analytics.series_forecast(stored)
    assert_same_rows(expected.toPandas(), got.toPandas(), rel=1e-9)
    rmse = {r.asset_id: r.training_rmse for r in got.collect()}
    assert rmse["gaps"] == pytest.approx(0.0, abs=1e-9) and rmse["two"] == pytest.approx(0.0, abs=1e-9)


@pytest.mark.parametrize("width", [60, 3600, 86_400])
def test_risk_details_latest_from_slices_equal_batch(spark, stored, width):
    keys = series.series_keys(stored)
    risk = slice_states.combine_states(slice_states.slice_states(stored, "close", width), keys, "close")
    assert_same_rows(analytics.series_risk(stored).toPandas(), risk.toPandas(), rel=1e-9)
    details = slice_states.combine_details(slice_states.details_states(stored, width))
    assert_same_rows(series.series_details(stored).toPandas(), details.toPandas())
    latest = slice_states.combine_latest(slice_states.latest_states(stored, width))
    assert_same_rows(series.latest_values(stored).toPandas(), latest.toPandas())
