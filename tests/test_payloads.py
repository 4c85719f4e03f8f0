"""JSON payload splitting, validation and ingest."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pandas as pd

from marketframe.plans import ingest, jobs
from marketframe.plans.warehouse import Warehouse

SCHEMA = "batch_id bigint, landed_at timestamp, body string"
LANDED = datetime(2026, 5, 2, tzinfo=timezone.utc)


def batches(spark, bodies: dict[int, object]):
    rows = [(b, LANDED, body if isinstance(body, str) else json.dumps(body)) for b, body in bodies.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_records_match_python_json(spark, sf001):
    landed = pd.read_parquet(f"{sf001}/payload_batches.parquet")
    want = {}
    for b, body in zip(landed.batch_id, landed.body):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for section in ("sources", "assets", "time_series"):
            items = doc.get(section)
            if isinstance(items, list):
                for pos, el in enumerate(items):
                    want[(int(b), section, pos)] = el
    got = {
        (r.batch_id, r.section, r.position): json.loads(r.record)
        for r in jobs.read_payload_records(spark, sf001).collect()
    }
    assert got == want


# Made-up payload records; each invalid one breaks one rule.
GOOD_ASSET = {"asset_id": "asset-x", "symbol": "X", "name": "X Corp", "class": "stock", "region": "US"}
GOOD_POINT = {"asset_id": "asset-x", "source_id": "p", "timestamp": "2026-05-01T02:00:00+02:00",
              "indicators": {"close": 1.5}}


def test_ingest_rejects_whole_batches_and_reruns_add_nothing(spark, warehouse_root):
    bodies = {
        10: {"sources": [{"source_id": "p", "name": "P1"}, {"source_id": "p", "name": "P2"}],
             "assets": [GOOD_ASSET],
             "time_series": [GOOD_POINT, GOOD_POINT, {**GOOD_POINT, "timestamp": "2026-05-01T00:00:00"}]},
        11: {"assets": [{**GOOD_ASSET, "region": None}], "time_series": [{**GOOD_POINT, "timestamp": "2026-05-03T00:00:00Z"}]},
        12: {},
        13: {"time_series": [{**GOOD_POINT, "indicators": {"close": 9}}, {**GOOD_POINT, "timestamp": "2026-05-04T00:00:00Z"}]},
    }
    landed = batches(spark, bodies)
    wh = Warehouse(spark, warehouse_root)
    report = {r.batch_id: r for r in ingest.ingest_payloads(wh, landed).collect()}
    assert report[10].accepted and report[10].observations_submitted == 3
    assert report[10].sources_inserted == 1 and report[10].observations_inserted == 1
    assert not report[11].accepted and report[11].observations_inserted == 0
    assert report[12].accepted and report[12].sources_submitted == 0
    assert report[13].observations_inserted == 1
    sources = wh.read("sources").collect()
    assert [s.name for s in sources] == ["P2"]  # undated records of one key in one batch: the last wins
    first = wh.read("observations").where("batch_id = 10").first()
    assert json.loads(first.indicators) == {"close": 1.5}
    counts = {t: wh.read(t).count() for t in ("sources", "assets", "observations")}
    ingest.ingest_payloads(wh, landed)
    assert {t: wh.read(t).count() for t in counts} == counts
    assert wh.read("rejected_batches").select("batch_id").collect()[0].batch_id == 11


def test_batches_numbered_by_epoch_milliseconds(spark, warehouse_root):
    """The earlier batch wins whatever the positions, and large batch numbers are counted as they are."""
    first, second = 1_790_000_000_000, 1_790_000_000_001
    row = {"asset_id": "a", "source_id": "s", "timestamp": "2026-05-01T00:00:00Z", "indicators": {"close": 1}}
    landed = batches(spark, {
        first: {"time_series": [{**row, "asset_id": "b"}, row]},
        second: {"time_series": [{**row, "indicators": {"close": 2}}, {**row, "asset_id": "c"}]},
    })
    wh = Warehouse(spark, warehouse_root)
    report = {r.batch_id: r.observations_inserted for r in ingest.ingest_payloads(wh, landed).collect()}
    assert report == {first: 2, second: 1}
    stored = {r.asset_id: (r.batch_id, r.obs_seq, r.indicators) for r in wh.read("observations").collect()}
    assert stored == {"b": (first, 0, '{"close":1}'), "a": (first, 1, '{"close":1}'), "c": (second, 1, '{"close":1}')}
