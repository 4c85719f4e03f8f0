"""Property tests: random series against a plain Python statement of the same results."""

from __future__ import annotations

import json
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import DAY0, observations
from marketframe.operators import analytics, series, store

# A made-up indicator value: a number, zero, missing, a numeric string or a boolean.
value = st.one_of(
    st.floats(min_value=-1e4, max_value=1e4, allow_nan=False).map(lambda v: round(v, 3)),
    st.just(0),
    st.none(),
    st.just("12.5"),
    st.booleans(),
)
rows_strategy = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 5000), value), min_size=1, max_size=60)


def _model(rows):
    """Positions, numeric values and returns per series, computed in plain Python."""
    by_series = {}
    for s, minute, v in rows:
        by_series.setdefault(s, {}).setdefault(minute, v)  # the first submission wins
    out = {}
    for s, points in by_series.items():
        ordered = sorted(points.items())
        nums = []
        for idx, (_, v) in enumerate(ordered):
            if isinstance(v, bool):
                nums.append((idx, 1.0 if v else 0.0))
            elif isinstance(v, (int, float)) and v is not None:
                nums.append((idx, float(v)))
        rets = [(b[1] - a[1]) / a[1] if a[1] != 0 else None for a, b in zip(nums, nums[1:])]
        out[f"a{s}"] = (len(ordered), nums, rets)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, slice_minutes=st.sampled_from([1, 7, 60, 1440]))
def test_positions_returns_and_risk_match_model(spark, rows, slice_minutes):
    built = [
        (f"a{s}", "src", DAY0 + timedelta(minutes=m), {} if v is None else {"close": v}, i + 1)
        for i, (s, m, v) in enumerate(rows)
    ]
    stored = store.store_observations(observations(spark, built))
    width = slice_minutes * 60
    model = _model(rows)
    got_pos = {}
    for r in series.numeric_series(stored, slice_seconds=width).collect():
        got_pos.setdefault(r.asset_id, []).append((r.idx, r.value))
    got_ret = {}
    for r in series.simple_returns(stored, slice_seconds=width).collect():
        got_ret.setdefault(r.asset_id, []).append((r.idx, r.simple_return))
    risk = {r.asset_id: r for r in analytics.series_risk(stored, slice_seconds=width).collect()}
    for asset, (n_rows, nums, rets) in model.items():
        assert sorted(got_pos.get(asset, [])) == nums
        got = [v for _, v in sorted(got_ret.get(asset, []))]
        assert len(got) == len(rets)
        assert all((a is None and b is None) or abs(a - b) <= 1e-9 * max(1, abs(b)) for a, b in zip(got, rets))
        r = risk[asset]
        assert r.observations == len(nums)
        if len(nums) < 3:
            assert r.risk == "unknown" and r.volatility is None
        else:
            defined = [x for x in rets if x is not None]
            last = defined[-1] if defined else 0.0
            assert abs(r.last_return - last) <= 1e-9 * max(1, abs(last))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_replaying_and_reordering_submissions_changes_nothing(spark, rows):
    built = [
        (f"a{s}", "src", DAY0 + timedelta(minutes=m), {} if v is None else {"close": v}, i + 1)
        for i, (s, m, v) in enumerate(rows)
    ]
    once = store.store_observations(observations(spark, built))
    replay = [(a, src, t, ind, seq + len(built)) for a, src, t, ind, seq in built]
    twice = store.store_observations(observations(spark, list(reversed(built)) + replay))
    def key(r):
        return (r.asset_id, r.timestamp)

    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    assert all(isinstance(json.loads(r.indicators), dict) for r in once.collect())
