"""Each query with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import duckdb
import pytest

from helpers import assert_same_rows
from marketframe.operators import reference_sql as R
from marketframe.plans import jobs

TABLES = ("observations", "asset_records", "provider_records", "lookups", "bar_files", "payload_batches")

QUERIES = [
    "load_observations",
    "observation_rejects",
    "observation_record_ids",
    "identity_conflicts",
    "load_batch_report",
    "series_positions",
    "numeric_series",
    "simple_returns",
    "series_details",
    "latest_values",
    "series_summary",
    "series_trend",
    "series_forecast",
    "series_risk",
    "load_asset_log",
    "load_provider_log",
    "catalog_rejects",
    "deactivate_assets",
    "asset_state_as_of",
    "assets_as_of",
    "assets_page",
    "sources_as_of",
    "lookup_assets",
    "lookup_sources",
    "asset_history",
    "source_history",
    "asset_activity_intervals",
    "observations_with_asset_version",
    "lookup_values_as_of",
    "provider_coverage",
    "arrival_lag_report",
    "orphan_series",
    "normalize_symbols",
    "catalog_from_bars",
    "series_risk_as_of",
    "monthly_risk",
    "top_risky_series",
    "active_asset_risk",
    "risk_by_asset_class",
    "catalog_changes_between",
    "series_range",
    "sources_page",
    "indicator_catalog",
    "indicator_summary_all",
    "series_scorecard",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_dir, dataset, name):
    folder = f"{data_dir}/{dataset}"
    expected = duck(folder).sql(getattr(R, f"{name.upper()}_SQL")).df()
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(expected, got)
