"""One job per published query: read a landing folder, return a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the landed input
tables (see :mod:`marketframe.sources.landing`). Jobs that answer questions
about stored data first derive the stored logs from the submitted rows with
the same first-write-wins rules the loaders apply, so their answers equal
those over a warehouse that loaded the same inputs. Parameters keep the
defaults documented on each operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import (
    analytics, bars, outliers, prediction, prices, reports, requests, return_quantiles, series, store, temporal, trends,
)
from marketframe.plans import clustered, ingest
from marketframe.plans.warehouse import Warehouse
from marketframe.sources import payloads
from marketframe.sources.bar_files import bar_lines as _bar_lines
from marketframe.sources.landing import read_landed

# Parameters of the jobs that need a time. Chosen inside the span of the data;
# callers of the operators pass their own.
RISK_AS_OF = "2025-01-01T00:00:00Z"
CHANGES_FROM = "2024-01-01T00:00:00Z"
CHANGES_TO = "2025-01-01T00:00:00Z"
PREDICT_FROM = "2025-07-01"


# Stored columns the analytics need besides the identity.
ANALYTIC_PAYLOAD = ("obs_seq", "indicators")


def stored_observations(spark: SparkSession, folder: str, payload: tuple[str, ...] = store.STORED_PAYLOAD) -> DataFrame:
    """The stored observation log derived from the landed submissions (first write wins)."""
    return store.store_observations(read_landed(spark, folder, "observations"), payload)


def analytic_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log as the series analytics read it: clustered by series and time slice,
    so first-write-wins and the ordered series steps share one shuffle."""
    return store.store_observations(
        read_landed(spark, folder, "observations"), ANALYTIC_PAYLOAD, series.DEFAULT_SLICE_SECONDS
    )


def stored_assets(spark: SparkSession, folder: str) -> DataFrame:
    """The stored asset log derived from the landed asset submissions."""
    return store.store_assets(read_landed(spark, folder, "asset_records"))


def stored_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The stored provider log derived from the landed provider submissions."""
    return store.store_sources(read_landed(spark, folder, "provider_records"))


# ------------------------------------------------------------ observation log


def load_observations(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine invalid observations and append new identities to the stored log; returns the log."""
    wh = Warehouse(spark, warehouse)
    return ingest.load_observation_log(wh, read_landed(spark, folder, "observations")).select(
        *store.STORED_OBSERVATION_COLUMNS
    )


def observation_rejects(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the rejected observations to the quarantine table and return them."""
    wh = Warehouse(spark, warehouse)
    rejects = store.observation_rejects(read_landed(spark, folder, "observations"))
    wh.append("quarantine_observations", rejects, ("obs_seq",))
    return wh.read("quarantine_observations")


def observation_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid submitted observation: the stored record its identity resolves to, and whether it was inserted."""
    return store.observation_record_ids(read_landed(spark, folder, "observations"))


def identity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Observation identities submitted more than once: replays and conflicting corrections."""
    return store.identity_conflicts(read_landed(spark, folder, "observations"))


def load_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load batch: rows submitted, rejected, inserted and dropped as already stored."""
    return store.load_batch_report(read_landed(spark, folder, "observations"))


# ------------------------------------------------------------ series


def series_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation with its 0-based position in its series."""
    return series.series_positions(analytic_observations(spark, folder))


def numeric_series(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric close of every stored observation with its position (gaps kept)."""
    return series.numeric_series(analytic_observations(spark, folder))


def simple_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Simple returns between consecutive numeric closes of every series."""
    return series.simple_returns(analytic_observations(spark, folder))


def series_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observations of every series, earliest first, up to 500 per series."""
    return series.series_range(
        stored_observations(spark, folder, ("obs_seq", "indicators", "quality", "provenance"))
    )


def series_details(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, time bounds and indicator names of every stored series."""
    return series.series_details(analytic_observations(spark, folder))


def latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored observation of every series with its numeric close."""
    return series.latest_values(analytic_observations(spark, folder))


# ------------------------------------------------------------ analytics


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean, first and last close of every series."""
    return analytics.series_summary(analytic_observations(spark, folder))


def series_trend(spark: SparkSession, folder: str) -> DataFrame:
    """First-to-last change of the close of every series, labelled up, down or flat."""
    return analytics.series_trend(analytic_observations(spark, folder))


def series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares next-value forecast of the close of every series, with in-sample RMSE."""
    return analytics.series_forecast(analytic_observations(spark, folder))


def series_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility of returns and last return of every series, labelled high, medium, low or unknown."""
    return analytics.series_risk(analytic_observations(spark, folder))


def series_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summary, trend, forecast and risk of every series in one row."""
    return analytics.series_scorecard(analytic_observations(spark, folder))


def top_risky_series(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most volatile series with a known risk label."""
    return analytics.top_risky_series(analytic_observations(spark, folder))


def indicator_summary_all(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric indicator of every series."""
    return analytics.indicator_summary_all(analytic_observations(spark, folder))


def monthly_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of every series within each UTC calendar month."""
    return analytics.monthly_risk(analytic_observations(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward errors of the linear next-value forecast for every series."""
    return analytics.forecast_backtest(analytic_observations(spark, folder))


def series_scorecard_table(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the per-series scorecard as a warehouse table and return it as stored."""
    wh = Warehouse(spark, warehouse)
    return wh.replace("series_scorecard", analytics.series_scorecard(analytic_observations(spark, folder)))


def series_risk_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of every series using only observations up to the chosen business time."""
    return analytics.series_risk_as_of(analytic_observations(spark, folder), RISK_AS_OF)


def series_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Largest peak-to-trough fall of the close of every series, and its recovery."""
    return prices.series_drawdown(analytic_observations(spark, folder))


def risk_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Past risk labels as reported then and as late data restate them."""
    stored = store.store_observations(
        read_landed(spark, folder, "observations"), (*ANALYTIC_PAYLOAD, "ingested_at"), series.DEFAULT_SLICE_SECONDS
    )
    return prices.risk_restatements(stored, RISK_AS_OF)


def best_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The simple forecast with the smallest past error for every series, and its next value."""
    return prices.best_forecast(analytic_observations(spark, folder))


def predict_high_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every series is labelled high-risk in its next month, learned from the months before July 2025."""
    return prediction.predict_high_risk(analytic_observations(spark, folder), PREDICT_FROM)


def clustered_series_risk(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Risk of every series from a log that is clustered once, as a table of the catalog, so that its rows don't move."""
    stored = stored_observations(spark, folder, ANALYTIC_PAYLOAD)
    return analytics.series_risk(clustered.write_clustered_log(stored, table or f"observations_{uuid.uuid4().hex}"))


def rolling_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored closes far from their neighbours in time, with the later correction that the log discarded."""
    return outliers.rolling_outliers(analytic_observations(spark, folder), read_landed(spark, folder, "observations"))


def return_quantiles_by_period(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The worst, typical and best returns of every series in each month, quarter and year, from stored sketches."""
    wh = Warehouse(spark, warehouse)
    states = return_quantiles.monthly_return_states(analytic_observations(spark, folder))
    return return_quantiles.return_quantiles_by_period(wh.replace_parts("return_states", states, "month"))


def trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The successive trends of every series and the days on which they change."""
    return trends.trend_breaks(analytic_observations(spark, folder))


# ------------------------------------------------------------ prices


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low and close of every series, from all its observations."""
    return prices.price_bars(analytic_observations(spark, folder))


def consolidated_prices(spark: SparkSession, folder: str) -> DataFrame:
    """One agreed daily price per asset from all its providers, with those that stand out."""
    return prices.consolidated_prices(analytic_observations(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly every series moves with the median return of the market."""
    return prices.market_beta(analytic_observations(spark, folder))


# ------------------------------------------------------------ catalogs


def load_asset_log(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine invalid asset rows and append new identities to the stored asset log."""
    wh = Warehouse(spark, warehouse)
    return ingest.load_asset_log(wh, read_landed(spark, folder, "asset_records")).drop("batch_id")


def load_provider_log(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    wh = Warehouse(spark, warehouse)
    return ingest.load_provider_log(wh, read_landed(spark, folder, "provider_records")).drop("batch_id")


def catalog_rejects(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the rejected asset rows to the quarantine table and return them."""
    wh = Warehouse(spark, warehouse)
    wh.append("quarantine_assets", store.catalog_rejects(read_landed(spark, folder, "asset_records")), ("asset_seq",))
    return wh.read("quarantine_assets")


def deactivate_assets(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append the submitted markers to the stored asset log and report on each stored marker."""
    wh = Warehouse(spark, warehouse)
    submitted = read_landed(spark, folder, "asset_records")
    ingest.load_asset_log(wh, submitted.where("record_kind = 'version'"))
    stored = ingest.append_markers(wh, submitted)
    return temporal.deactivation_report(stored)


def asset_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """State of every asset with no time cutoff: the row in force, active or deactivated."""
    return temporal.asset_state_as_of(stored_assets(spark, folder))


def assets_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every visible asset with the version in force, ranked newest first."""
    return temporal.assets_as_of(stored_assets(spark, folder))


def assets_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first page (100 rows) of the visible asset list."""
    return temporal.assets_page(stored_assets(spark, folder))


def sources_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider with the version in force, ranked newest first."""
    return temporal.sources_as_of(stored_sources(spark, folder))


def sources_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first page (100 rows) of the provider list."""
    return temporal.sources_page(stored_sources(spark, folder))


def lookup_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each (asset, time) probe to the asset version in force, if visible."""
    return temporal.lookup_assets(read_landed(spark, folder, "lookups"), stored_assets(spark, folder))


def lookup_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each (provider, time) probe to the provider version in force."""
    return temporal.lookup_sources(read_landed(spark, folder, "lookups"), stored_sources(spark, folder))


def asset_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored asset version and marker, oldest first."""
    return temporal.asset_history(stored_assets(spark, folder))


def source_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored provider version, oldest first."""
    return temporal.source_history(stored_sources(spark, folder))


def asset_activity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The time intervals during which each asset is visible."""
    return temporal.asset_activity_intervals(stored_assets(spark, folder))


def catalog_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    """Assets added, removed or changed between two catalog snapshots."""
    return temporal.catalog_changes_between(stored_assets(spark, folder), CHANGES_FROM, CHANGES_TO)


def observations_with_asset_version(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation with the asset row in force at its own time."""
    return temporal.observations_with_asset_version(analytic_observations(spark, folder), stored_assets(spark, folder))


def lookup_values_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each (asset, provider, time) probe to the latest stored observation at or before it."""
    return temporal.lookup_values_as_of(read_landed(spark, folder, "lookups"), analytic_observations(spark, folder))


def answer_requests(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Names, price summary, trend and risk over the 90 days before each requested time, from the stored logs.

    Loads what has landed, which adds nothing to a warehouse that holds it already, and answers from the stored tables.
    """
    wh = Warehouse(spark, warehouse)
    return requests.answer_requests(
        read_landed(spark, folder, "lookups"),
        ingest.load_observation_log(wh, read_landed(spark, folder, "observations")),
        ingest.load_asset_log(wh, read_landed(spark, folder, "asset_records")),
        ingest.load_provider_log(wh, read_landed(spark, folder, "provider_records")),
    )


# ------------------------------------------------------------ reports


def provider_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: assets, series, observations and time span."""
    return reports.provider_coverage(analytic_observations(spark, folder), stored_sources(spark, folder))


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: how late observations arrive after their own time."""
    return reports.arrival_lag_report(stored_observations(spark, folder, ("obs_seq", "batch_id", "ingested_at")))


def orphan_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose asset or provider has no stored catalog version."""
    return reports.orphan_series(
        stored_observations(spark, folder, ("obs_seq",)), stored_assets(spark, folder), stored_sources(spark, folder)
    )


def indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: which indicator names arrive, how often, and how often as numbers."""
    return reports.indicator_catalog(analytic_observations(spark, folder))


def approx_series_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: stored rows and an estimate of distinct assets."""
    return reports.approx_series_per_source(analytic_observations(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: approximate quantiles of simple returns of the close."""
    return reports.approx_return_quantiles(analytic_observations(spark, folder))


def active_asset_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk of series whose asset is visible in the catalog."""
    return reports.active_asset_risk(analytic_observations(spark, folder), stored_assets(spark, folder))


def risk_by_asset_class(spark: SparkSession, folder: str) -> DataFrame:
    """Series per asset class and risk label."""
    return reports.risk_by_asset_class(analytic_observations(spark, folder), stored_assets(spark, folder))


# ------------------------------------------------------------ provider bars


def normalize_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Per downloaded file: normalized symbol, display symbol and asset id."""
    return bars.normalize_symbols(read_landed(spark, folder, "bar_files"))


def bar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every downloaded CSV, fields bound by header name."""
    return _bar_lines(read_landed(spark, folder, "bar_files"))


def bars_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The last complete bars of every file that a provider load keeps."""
    return bars.bars_tail(read_landed(spark, folder, "bar_files"))


def bars_to_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed OHLCV observations from the kept bars of files that parse."""
    return bars.bars_to_observations(read_landed(spark, folder, "bar_files"))


def catalog_from_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One derived asset version per downloaded symbol."""
    return bars.catalog_from_bars(read_landed(spark, folder, "bar_files"))


def ingest_daily_bars(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed daily-bar file into the warehouse; one report row per file."""
    wh = Warehouse(spark, warehouse)
    return ingest.ingest_daily_bars(wh, read_landed(spark, folder, "bar_files"))


def bar_observation_lineage(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed daily-bar file, then trace each stored observation to its file, line and provider."""
    wh = Warehouse(spark, warehouse)
    ingest.ingest_daily_bars(wh, read_landed(spark, folder, "bar_files"))
    return ingest.bar_observation_lineage(wh)


# ------------------------------------------------------------ JSON payloads


def read_payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider, asset and observation record of the landed JSON payloads."""
    return payloads.read_payload_records(read_landed(spark, folder, "payload_batches"))


def conform_payload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload record: the fields that are missing or mistyped."""
    return payloads.conform_payload_records(read_landed(spark, folder, "payload_batches"))


def ingest_payloads(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validate and load every landed JSON payload; one report row per batch."""
    wh = Warehouse(spark, warehouse)
    return ingest.ingest_payloads(wh, read_landed(spark, folder, "payload_batches"))
