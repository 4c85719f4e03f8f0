"""Operational reports over the stored logs: provider coverage, arrival lag, orphans,
indicator names, approximate counts and return quantiles, catalog-aware risk views.

All are grouped aggregates (partial on the map side, so a provider or asset
holding a large share of rows is reduced before the shuffle) or joins of
per-series results with small per-asset catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.symbols import strip
from marketframe.functions.json_values import indicator_map, variant_number
from marketframe.operators import analytics, temporal
from marketframe.operators.series import SERIES, returns_frame, series_columns

SECONDS = 1_000_000


def provider_coverage(stored: DataFrame, sources: DataFrame) -> DataFrame:
    """Per provider (in either log): its newest name, assets, series, rows and time span."""
    obs = stored.groupBy("source_id").agg(
        F.count_distinct("asset_id").alias("assets"),
        F.count(F.lit(1)).alias("observations"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    names = sources.groupBy("source_id").agg(F.max_by("name", "valid_from").alias("provider_name"))
    both = names.join(obs, "source_id", "full")
    return both.select(
        "source_id",
        "provider_name",
        F.coalesce("assets", F.lit(0)).cast("long").alias("assets"),
        F.coalesce("assets", F.lit(0)).cast("long").alias("series"),
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
        "first_timestamp",
        "last_timestamp",
    )


def arrival_lag_report(stored: DataFrame, late_after_seconds: int = 7 * 86_400) -> DataFrame:
    """Per provider: stored rows, late and early arrivals, the largest lag and late batches."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("timestamp")
    rows = stored.select("source_id", "batch_id", lag.alias("_lag"))
    late = F.col("_lag") > F.lit(late_after_seconds * SECONDS)
    return rows.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(late).alias("late"),
        F.count_if(F.col("_lag") < 0).alias("early"),
        F.expr(f"max(_lag) div {SECONDS}").alias("max_lag_seconds"),
        F.count_distinct(F.when(late, F.col("batch_id"))).alias("late_batches"),
    )


def orphan_series(stored: DataFrame, assets: DataFrame, sources: DataFrame) -> DataFrame:
    """Series whose asset has no stored version or whose provider has no stored version."""
    per_series = stored.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("observations"))
    known_assets = assets.where(F.col("record_kind") == "version").select("asset_id").distinct().withColumn(
        "_asset_known", F.lit(True)
    )
    known_sources = sources.select("source_id").distinct().withColumn("_source_known", F.lit(True))
    marked = per_series.join(known_assets, "asset_id", "left").join(known_sources, "source_id", "left")
    return (
        marked.select(
            *SERIES,
            F.col("_asset_known").isNull().alias("missing_asset"),
            F.col("_source_known").isNull().alias("missing_source"),
            "observations",
        )
        .where(F.col("missing_asset") | F.col("missing_source"))
    )


def indicator_catalog(stored: DataFrame) -> DataFrame:
    """Per provider and indicator name: rows, numeric rows, series and time span."""
    entries = stored.select(
        "asset_id", "source_id", "timestamp", F.explode(indicator_map("indicators")).alias("indicator", "_v")
    )
    return entries.groupBy("source_id", "indicator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(variant_number(F.col("_v"))).alias("numeric_rows"),
        F.count_distinct("asset_id").alias("series"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def approx_series_per_source(stored: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per provider: exact stored rows and a HyperLogLog estimate of distinct assets."""
    return stored.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct("asset_id", rsd=relative_sd).cast("double").alias("assets_estimate"),
    )


QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def approx_return_quantiles(stored: DataFrame, indicator: str = "close", accuracy: int = 10_000) -> DataFrame:
    """Per provider: the count of simple returns and approximate quantiles (rank error about n/accuracy)."""
    rets = returns_frame(series_columns(stored, "timestamp", "indicators"), indicator).where(
        F.col("simple_return").isNotNull()
    )
    q = F.percentile_approx("simple_return", list(QUANTILES), accuracy)
    agg = rets.groupBy("source_id").agg(F.count(F.lit(1)).alias("returns"), q.alias("_q"))
    names = ("q01", "q05", "q50", "q95", "q99")
    return agg.select("source_id", "returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def active_asset_risk(stored: DataFrame, assets: DataFrame, as_of=None, indicator: str = "close") -> DataFrame:
    """series_risk for series whose asset is visible in the catalog at ``as_of``."""
    visible = temporal.assets_as_of_plain(assets, as_of).select("asset_id", "name")
    risk = analytics.series_risk(stored, indicator)
    return risk.join(visible, "asset_id").select(
        *SERIES, "name", "observations", "volatility", "last_return", "risk"
    )


def risk_by_asset_class(stored: DataFrame, assets: DataFrame, as_of=None, indicator: str = "close") -> DataFrame:
    """Series per (asset class, risk label), the class taken from the newest version at ``as_of``."""
    versions = assets.where(F.col("record_kind") == "version")
    newest = temporal.newest_per_key(versions, "asset_id", ("asset_class",), as_of, ranked=False).select(
        "asset_id", F.lower(strip(F.col("asset_class"))).alias("_class")
    )
    risk = analytics.series_risk(stored, indicator).select(*SERIES, "risk")
    classed = risk.join(newest, "asset_id", "left").withColumn(
        "asset_class", F.coalesce("_class", F.lit("unknown"))
    )
    return classed.groupBy("asset_class", "risk").agg(
        F.count(F.lit(1)).alias("series"), F.count_distinct("asset_id").alias("assets")
    )
