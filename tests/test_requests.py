"""Answers to requests against a plain Python version that reads every row of a period; all rows are made up."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import builders
from marketframe.operators import requests, store

ASKED = "probe_id bigint, asset_id string, source_id string, as_of timestamp"


def statistics_of(values: list[float]) -> dict:
    """What an answer says about the values of a period, in time order."""
    returns = [(b - a) / a for a, b in zip(values, values[1:]) if a != 0]
    told = dict.fromkeys(("min", "max", "average", "first", "last", "volatility", "last_return"))
    told |= {"count": len(values), "direction": "unknown", "risk": "unknown"}
    if values:
        told |= {"min": min(values), "max": max(values), "average": sum(values) / len(values), "first": values[0], "last": values[-1]}
    if len(values) >= 2:
        change = (values[-1] - values[0]) / values[0] * 100 if values[0] else 0
        told["direction"] = "up" if change > 1 else "down" if change < -1 else "flat"
    if len(values) >= 3:
        volatility, last = statistics.pstdev(returns) if returns else 0.0, returns[-1] if returns else 0.0
        high, medium = volatility >= 0.04 or last <= -0.05, volatility >= 0.02 or last <= -0.025
        told |= {"volatility": volatility, "last_return": last, "risk": "high" if high else "medium" if medium else "low"}
    return told


def made_up_series() -> dict[tuple[str, str], list]:
    random.seed(2)
    series = {}
    for at, (n, step) in enumerate([(400, 1), (60, 13), (1, 1), (300, 0.1), (3, 90), (50, 30)]):
        value, rows = 100.0, []
        for i in range(n):
            value *= 1 + random.gauss(0, 0.03)
            shown = random.choice([value] * 12 + [0, None, "12.5", True])
            rows.append((builders.DAY0 + timedelta(days=i * step), shown))
        series[f"a{at}", "s"] = rows
    return series


@pytest.mark.parametrize("period", [
    timedelta(days=90), timedelta(days=7), timedelta(hours=5), timedelta(days=61, microseconds=1), None,
])
def test_answers_equal_brute_force(spark, period):
    series = made_up_series()
    rows = [(*key, time, {"close": value} if value is not None else {}) for key, points in series.items() for time, value in points]
    stored = store.store_observations(builders.observations(spark, rows))
    catalog = store.store_assets(builders.assets(spark, [
        {"asset_id": "a0", "name": "First", "valid_from": builders.DAY0 + timedelta(days=30)},
        {"asset_id": "a1", "record_kind": "availability_marker", "valid_from": builders.DAY0},
    ]))
    providers = store.store_sources(builders.sources(spark, [{"source_id": "s", "name": "Feed", "valid_from": builders.DAY0}]))
    random.seed(6)
    asked = []
    for i in range(300):
        key = random.choice([*series, ("a0", "other"), ("unheard", "s")])
        times = [time for time, _ in series.get(key, [(builders.DAY0, 0)])]
        as_of = random.choice([None, random.choice(times), times[0] + timedelta(days=random.uniform(-5, 700))])
        if as_of and period and i % 3 == 0:
            as_of = random.choice(times) + period  # a value lies exactly at the start of the period
        asked.append((i, *key, as_of))
    probes = spark.createDataFrame(asked, ASKED)
    got = {row.probe_id: row for row in requests.answer_requests(probes, stored, catalog, providers, period=period).collect()}
    assert len(got) == len(asked)
    for probe_id, asset, source, as_of in asked:
        covered = [
            float(value) for time, value in series.get((asset, source), [])
            if isinstance(value, (int, float)) and (as_of is None or time <= as_of and (not period or time >= as_of - period))
        ]
        answer = got[probe_id]
        for name, value in statistics_of(covered).items():
            assert answer[name] == (pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value), (name, answer)
        named = asset == "a0" and (as_of is None or as_of >= builders.DAY0 + timedelta(days=30))
        assert (answer.asset_found, answer.asset_name) == (named, "First" if named else None)
        provided = source == "s" and (as_of is None or as_of >= builders.DAY0)
        assert (answer.source_found, answer.source_name) == (provided, "Feed" if provided else None)


def test_a_hundred_thousand_requests_on_one_series(spark):
    days = 1000
    stored = store.store_observations(builders.series_of(spark, [float(1 + i % 17) for i in range(days)]))
    start = F.lit(builders.DAY0).cast("timestamp")
    probes = spark.range(100_000).select(
        F.col("id").alias("probe_id"), F.lit("a").alias("asset_id"), F.lit("s").alias("source_id"),
        F.timestamp_seconds(F.unix_seconds(start) + F.col("id") * 700).alias("as_of"),
    )
    none = store.store_assets(builders.assets(spark, [])), store.store_sources(builders.sources(spark, []))
    answers = requests.answer_requests(probes, stored, *none)
    day = F.floor(F.col("probe_id") * 700 / 86_400)
    expected = F.least(day, F.lit(days - 1)) - F.greatest(F.ceil(F.col("probe_id") * 700 / 86_400) - 90, F.lit(0)) + 1
    assert answers.count() == 100_000
    assert answers.where(F.col("count") != expected).count() == 0
