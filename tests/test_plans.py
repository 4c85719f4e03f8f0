"""Physical plan checks: no Python in the hot path, filters and columns reach the scan,
and per-series work is never funnelled into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketframe.operators import analytics
from marketframe.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["series_risk", "series_forecast", "series_scorecard", "forecast_backtest", "monthly_risk", "lookup_values_as_of",
     "observations_with_asset_version", "lookup_assets", "bars_to_observations", "read_payload_records",
     "conform_payload_records", "indicator_catalog", "approx_return_quantiles"],
)
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.series_risk(spark, sf001))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("quality" not in s and "provenance" not in s for s in schemas)


def test_time_cut_reaches_the_scan(spark, sf001):
    stored = jobs.analytic_observations(spark, sf001)
    plan = plan_of(analytics.series_risk_as_of(stored, "2025-01-01T00:00:00Z"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("LessThanOrEqual(timestamp" in line for line in pushed)


@pytest.mark.parametrize("name", ["series_risk", "series_forecast", "series_scorecard", "simple_returns"])
def test_series_windows_are_split_by_slice(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert windows and all("slice" in line for line in windows)
