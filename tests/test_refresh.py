"""The scheduled refresh loads every landed input once and rebuilds the analytics table."""

from __future__ import annotations

from marketframe.plans import refresh
from marketframe.plans.warehouse import Warehouse


def test_refresh_twice_adds_nothing(spark, odd, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    first = {r.table: r.rows for r in refresh.refresh(spark, odd, wh).collect()}
    assert first["observations"] > 0 and first["assets"] > 0 and first["sources"] > 0
    stored_series = wh.read("observations").select("asset_id", "source_id").distinct().count()
    assert first["series_scorecard"] == stored_series
    again = {r.table: r.rows for r in refresh.refresh(spark, odd, wh).collect()}
    assert again == first
