"""Streams end where the batch queries are, and survive a stop and a replayed micro-batch."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone
from functools import partial

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from marketframe.operators import analytics, series, temporal
from marketframe.plans import jobs
from marketframe.plans.warehouse import checkpoint_root
from marketframe.streaming import jobs as streams


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """Every part file is a micro-batch of its own, so that later ones meet what earlier ones stored."""
    monkeypatch.setattr(streams, "landed_stream", partial(streams.landed_stream, max_files_per_trigger=1))


def _land_in_parts(spark, src_folder: str, table: str, order: str, parts: int, dest: str, first: int = 0,
                   upto: int | None = None) -> None:
    """Write a landed table as ``parts`` files in arrival order, with increasing modification times."""
    df = spark.read.parquet(f"{src_folder}/{table}.parquet")
    bounds = df.select(F.percentile_approx(order, [i / parts for i in range(1, parts)], 10000)).first()[0]
    edges = [None, *bounds, None]
    os.makedirs(f"{dest}/{table}", exist_ok=True)
    for i in range(first, parts if upto is None else upto):
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.where(F.col(order) > lo)
        if hi is not None:
            part = part.where(F.col(order) <= hi)
        out = f"{dest}/_staging_{table}_{i}"
        part.coalesce(1).write.parquet(out)
        name = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        target = f"{dest}/{table}/part-{i:04d}.parquet"
        os.rename(f"{out}/{name}", target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _fresh(spark) -> tuple[str, str]:
    base = checkpoint_root(spark).replace("file:", "")
    return tempfile.mkdtemp(prefix="landing-", dir=base), tempfile.mkdtemp(prefix="wh-", dir=base)


def test_observation_streams_survive_stop_and_replay(spark, sf001):
    landing, wh = _fresh(spark)
    _land_in_parts(spark, sf001, "observations", "obs_seq", 4, landing, upto=2)
    streams.stream_series_risk(spark, landing, wh)
    # Forget that the last micro-batch finished, as if the job stopped before recording it.
    commits = f"{wh}/_progress/series_risk/commits"
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    _land_in_parts(spark, sf001, "observations", "obs_seq", 4, landing, first=2)
    got = streams.stream_series_risk(spark, landing, wh)
    expected = analytics.series_risk(jobs.analytic_observations(spark, sf001))
    assert_same_rows(expected.toPandas(), got.toPandas(), rel=1e-9)
    stored = spark.read.parquet(f"{wh}/observations")
    assert stored.count() == jobs.stored_observations(spark, sf001).count()


@pytest.mark.parametrize("name", ["stream_forecast", "stream_series_details", "stream_latest_values"])
def test_series_tables_equal_batch(spark, sf001, name):
    landing, wh = _fresh(spark)
    _land_in_parts(spark, sf001, "observations", "obs_seq", 3, landing)
    got = getattr(streams, name)(spark, landing, wh)
    stored = jobs.analytic_observations(spark, sf001)
    batch = {
        "stream_forecast": analytics.series_forecast,
        "stream_series_details": series.series_details,
        "stream_latest_values": series.latest_values,
    }[name](stored)
    assert_same_rows(batch.toPandas(), got.toPandas(), rel=1e-9)


def test_asset_state_stream_equals_batch(spark, odd):
    landing, wh = _fresh(spark)
    _land_in_parts(spark, odd, "asset_records", "asset_seq", 3, landing)
    got = streams.stream_asset_state(spark, landing, wh)
    expected = temporal.asset_state_as_of(jobs.stored_assets(spark, odd))
    assert_same_rows(expected.toPandas(), got.toPandas())


def test_load_streams_equal_batch_reports(spark, sf001):
    landing, wh = _fresh(spark)
    _land_in_parts(spark, sf001, "payload_batches", "batch_id", 3, landing)
    got = streams.stream_payload_ingest(spark, landing, wh)
    expected = jobs.ingest_payloads(spark, sf001)
    assert_same_rows(expected.toPandas(), got.toPandas())
    landing2, wh2 = _fresh(spark)
    _land_in_parts(spark, sf001, "bar_files", "file_id", 2, landing2)
    got_bars = streams.stream_bar_files(spark, landing2, wh2)
    expected_bars = jobs.ingest_daily_bars(spark, sf001)
    assert_same_rows(expected_bars.toPandas(), got_bars.toPandas())


@pytest.mark.parametrize(("stream", "batch"), [
    (streams.stream_series_risk, analytics.series_risk),
    (streams.stream_forecast, analytics.series_forecast),
    (streams.stream_series_details, series.series_details),
    (streams.stream_latest_values, series.latest_values),
])
def test_incremental_tables_on_odd_rows(spark, odd, stream, batch):
    landing, wh = _fresh(spark)
    _land_in_parts(spark, odd, "observations", "obs_seq", 5, landing)
    got = stream(spark, landing, wh)
    assert_same_rows(batch(jobs.analytic_observations(spark, odd)).toPandas(), got.toPandas(), rel=1e-9)


def test_months_of_slices_cover_both_ends(spark):
    # Thirty days from 30 January 2025 on reach over all of February into March.
    width = 30 * 86_400
    at = spark.createDataFrame([(1738195200 // width,), (0,)], "slice long")
    months = sorted(str(r[0]) for r in streams.months_of_slices(at, width).collect())
    assert months[0] == "1970-01-01" and len(months) in (2, 3, 4)
    for (place,) in at.collect():
        days = [(place * width + day * 86_400) for day in range(30)]
        assert {str(datetime.fromtimestamp(day, timezone.utc).date().replace(day=1)) for day in days} <= set(months)


def test_streamed_lookups_equal_batch(spark, odd):
    landing, wh = _fresh(spark)
    _land_in_parts(spark, odd, "observations", "obs_seq", 3, landing)
    _land_in_parts(spark, odd, "lookups", "probe_id", 2, landing)
    got = streams.stream_lookup_values(spark, landing, wh)
    assert_same_rows(jobs.lookup_values_as_of(spark, odd).toPandas(), got.toPandas())
