"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "__len__") and not isinstance(v, (str, bytes, dict)):
        return [_norm(x) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tz is not None else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    return v


def _same(x, y, rel: float) -> bool:
    if x is None and y is None:
        return True
    if x is None or y is None:
        return False
    if isinstance(x, list):
        return isinstance(y, list) and len(x) == len(y) and all(_same(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, bool) or isinstance(y, bool):
        return bool(x) == bool(y)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return abs(x - y) <= rel * max(1.0, abs(x))
    return str(x) == str(y)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].astype(object).itertuples(index=False)]
    rows.sort(key=lambda r: tuple(str(x) for x in r))
    return rows


def assert_same_rows(expected: pd.DataFrame, got: pd.DataFrame, rel: float = 1e-6) -> None:
    """Same columns (any order), same multiset of rows; floats compared with a relative tolerance."""
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    e, g = rows_of(expected, columns), rows_of(got, columns)
    assert len(e) == len(g), f"row count: expected {len(e)}, got {len(g)}"
    for a, b in zip(e, g):
        assert all(_same(x, y, rel) for x, y in zip(a, b)), f"\nexpected {a}\n     got {b}"
