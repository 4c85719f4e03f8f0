"""marketframe: a market-data warehouse on Spark DataFrames.

The package keeps provider and asset catalogs as append-only version logs,
stores market observations first-write-wins, answers as-of questions about
the catalogs and computes per-series statistics (summary, trend, linear
forecast, volatility risk) for every series of the market in one Spark job.

Layout:

- ``functions``: Column expressions (JSON number extraction, symbols, times,
  labels).
- ``sources``: readers for landed inputs (Parquet logs, daily-bar CSV text,
  JSON payloads).
- ``operators``: DataFrame -> DataFrame building blocks (store, series,
  analytics, temporal catalog lookups, reports, bars).
- ``plans``: whole jobs that read a landing folder and return or write
  tables (ingest, refresh, and one function per published query).
- ``streaming``: Structured Streaming versions of the loads and the
  per-series tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
