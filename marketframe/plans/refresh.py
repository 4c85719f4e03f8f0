"""The scheduled warehouse refresh.

Loads every landed input into the warehouse's three logs, in a fixed order
(provider versions, asset versions and markers, submitted observations, JSON
payloads, provider bar files; the first applied identity wins), then
rewrites the per-series analytics table from the whole stored observation
log. Every load appends only identities the logs lack, so a refresh that
stopped half-way can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import analytics
from marketframe.plans import ingest
from marketframe.plans.warehouse import Warehouse
from marketframe.sources.landing import read_landed


def refresh(spark: SparkSession, folder: str, wh: Warehouse, indicator: str = "close") -> DataFrame:
    """Load all landed inputs, then rewrite ``series_scorecard``; returns a per-table summary."""
    ingest.load_provider_log(wh, read_landed(spark, folder, "provider_records"))
    ingest.load_asset_log(wh, read_landed(spark, folder, "asset_records"))
    ingest.load_observation_log(wh, read_landed(spark, folder, "observations"))
    ingest.ingest_payloads(wh, read_landed(spark, folder, "payload_batches"))
    ingest.ingest_daily_bars(wh, read_landed(spark, folder, "bar_files"))
    stored = wh.read("observations").select("asset_id", "source_id", "timestamp", "obs_seq", "indicators")
    wh.replace("series_scorecard", analytics.series_scorecard(stored, indicator))
    tables = ("sources", "assets", "observations", "quarantine_observations", "quarantine_assets",
              "rejected_batches", "series_scorecard")
    summary = None
    for name in tables:
        table = wh.read(name)
        if table is None:
            continue
        rows = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        summary = rows if summary is None else summary.unionByName(rows)
    return summary


def warehouse_refresh(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Run the refresh into ``warehouse`` (a fresh folder under the checkpoint folder when None)."""
    return refresh(spark, folder, Warehouse(spark, warehouse))
