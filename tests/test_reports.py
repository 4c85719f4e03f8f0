"""Approximate reports stay inside their stated error bounds; exact reports on made-up logs."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from builders import DAY0, assets, observations, sources
from marketframe.operators import reports, store
from marketframe.operators.series import simple_returns
from marketframe.plans import jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_distinct_assets_estimate_within_five_percent(spark, data_dir, dataset):
    stored = jobs.stored_observations(spark, f"{data_dir}/{dataset}")
    exact = {r.source_id: r.n for r in stored.groupBy("source_id").agg(F.count_distinct("asset_id").alias("n")).collect()}
    for r in reports.approx_series_per_source(stored).collect():
        assert abs(r.assets_estimate - exact[r.source_id]) <= 0.05 * exact[r.source_id]


def test_return_quantiles_are_returns_of_the_right_rank(spark, sf001):
    stored = jobs.analytic_observations(spark, sf001)
    rets = {}
    for r in simple_returns(stored).where(F.col("simple_return").isNotNull()).collect():
        rets.setdefault(r.source_id, []).append(r.simple_return)
    for row in reports.approx_return_quantiles(stored).collect():
        values = sorted(rets[row.source_id])
        n = len(values)
        assert row.returns == n
        for p, got in zip((0.01, 0.05, 0.5, 0.95, 0.99), (row.q01, row.q05, row.q50, row.q95, row.q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_lag_orphans_and_coverage(spark):
    rows = [
        ("a", "p", DAY0, {"close": 1}, 1, 1),
        ("a", "p", DAY0 + timedelta(days=1), {"close": 2}, 2, 1),
        ("b", "q", DAY0, {"close": 3}, 3, 2),
    ]
    stored = store.store_observations(observations(spark, rows))
    lag = {r.source_id: r for r in reports.arrival_lag_report(stored, late_after_seconds=86_400 * 30).collect()}
    assert lag["p"].observations == 2 and lag["p"].early == 0 and lag["p"].late == 2
    assert lag["p"].max_lag_seconds == 400 * 86_400 and lag["p"].late_batches == 1
    provs = store.store_sources(sources(spark, [dict(source_id="p", name="P", valid_from=DAY0)]))
    cat = store.store_assets(assets(spark, [dict(asset_id="a", valid_from=DAY0)]))
    orphans = {(r.asset_id, r.source_id): (r.missing_asset, r.missing_source) for r in reports.orphan_series(stored, cat, provs).collect()}
    assert orphans == {("b", "q"): (True, True)}
    cov = {r.source_id: r for r in reports.provider_coverage(stored, provs).collect()}
    assert cov["p"].provider_name == "P" and cov["q"].provider_name is None and cov["q"].observations == 1
