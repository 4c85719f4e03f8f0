"""Readers for landed inputs: Parquet landing tables, daily-bar CSV text, JSON payloads."""
