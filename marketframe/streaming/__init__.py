"""Structured Streaming loads and continuously maintained per-series tables."""
