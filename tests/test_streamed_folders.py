"""Streams over landed tables that are folders of part files, all of which landed at the same time."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from helpers import assert_same_rows
from marketframe.plans import jobs
from marketframe.plans.warehouse import checkpoint_root
from marketframe.streaming import jobs as streams

#: Each stream with the batch job that gives the same rows, and the tables it reads with the order of their rows.
STREAMS = {
    "stream_asset_state": (jobs.asset_state_as_of, {"asset_records": "asset_seq"}),
    "stream_bar_files": (jobs.ingest_daily_bars, {"bar_files": "file_id"}),
    "stream_latest_values": (jobs.latest_values, {"observations": "obs_seq"}),
    "stream_forecast": (jobs.series_forecast, {"observations": "obs_seq"}),
    "stream_lookup_values": (jobs.lookup_values_as_of, {"observations": "obs_seq", "lookups": "probe_id"}),
    "stream_payload_ingest": (jobs.ingest_payloads, {"payload_batches": "batch_id"}),
    "stream_observation_load": (jobs.load_observations, {"observations": "obs_seq"}),
    "stream_series_details": (jobs.series_details, {"observations": "obs_seq"}),
    "stream_series_risk": (jobs.series_risk, {"observations": "obs_seq"}),
}


def _land(spark, source: str, tables: dict[str, str]) -> str:
    landing = tempfile.mkdtemp(prefix="landing-", dir=checkpoint_root(spark).replace("file:", ""))
    for table, order in tables.items():
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        rows.repartitionByRange(3, order).write.parquet(f"{landing}/{table}.parquet")
        for file in glob.glob(f"{landing}/{table}.parquet/*.parquet"):
            os.utime(file, (1_700_000_000, 1_700_000_000))
    return landing


@pytest.mark.parametrize("name", STREAMS)
def test_part_files_give_the_rows_of_the_batch_job(spark, odd, name):
    batch, tables = STREAMS[name]
    got = getattr(streams, name)(spark, _land(spark, odd, tables))
    assert_same_rows(batch(spark, odd).toPandas(), got.toPandas(), rel=1e-9)
