"""JSON ingest compared with a plain Python model that applies each batch in order."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pandas as pd
import pytest

from marketframe.plans import ingest
from marketframe.sources.landing import read_landed

TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$")
REQUIRED = {"sources": ["source_id", "name"], "assets": ["asset_id", "symbol", "name", "region"],
            "time_series": ["asset_id", "source_id"]}
OPT_STR = {"sources": ["vendor_type", "api_url", "license"], "assets": ["currency", "description"], "time_series": []}
OPT_OBJ = {"sources": ["attributes"], "assets": ["attributes"], "time_series": ["quality", "provenance"]}
OPT_TIME = {"sources": ["valid_from"], "assets": ["valid_from"], "time_series": []}


def instant(text):
    if not isinstance(text, str) or not TIME.match(text):
        return None
    t = text.replace("z", "Z")
    t = t[:-1] + "+00:00" if t.endswith("Z") else t
    m = re.match(r"^(.*\.\d{6})\d+(.*)$", t)
    if m:
        t = m.group(1) + m.group(2)
    try:
        d = datetime.fromisoformat(t)
    except ValueError:
        return None
    return d.replace(tzinfo=timezone.utc) if d.tzinfo is None else d.astimezone(timezone.utc)


def errors(section, rec):
    if not isinstance(rec, dict):
        return ["record"]
    out = [f for f in REQUIRED[section] if not isinstance(rec.get(f), str)]
    out += [f for f in OPT_STR[section] if rec.get(f) is not None and not isinstance(rec[f], str)]
    out += [f for f in OPT_OBJ[section] if rec.get(f) is not None and not isinstance(rec[f], dict)]
    out += [f for f in OPT_TIME[section] if rec.get(f) is not None and instant(rec[f]) is None]
    if section == "assets":
        cls = rec["class"] if "class" in rec else rec.get("asset_class")
        if not isinstance(cls, str):
            out.append("class")
    if section == "time_series":
        if instant(rec.get("timestamp")) is None:
            out.append("timestamp")
        if not isinstance(rec.get("indicators"), dict):
            out.append("indicators")
    return sorted(set(out))


def model(landed: pd.DataFrame):
    stores = {"sources": {}, "assets": {}, "time_series": {}}
    report = {}
    for b, at, body in sorted(zip(landed.batch_id, landed.landed_at, landed.body)):
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        sections = {s: (doc.get(s) if isinstance(doc, dict) and isinstance(doc.get(s), list) else []) for s in stores}
        ok = isinstance(doc, dict) and all(not errors(s, r) for s, recs in sections.items() for r in recs)
        report[int(b)] = {"accepted": ok, **{s: len(v) for s, v in sections.items()}}
        if not ok:
            continue
        landed_at = at.to_pydatetime()
        for s in ("sources", "assets", "time_series"):
            for rec in sections[s]:
                if s == "time_series":
                    key, undated = (rec["asset_id"], rec["source_id"], instant(rec["timestamp"])), False
                else:
                    vf = instant(rec.get("valid_from")) if rec.get("valid_from") is not None else None
                    undated = vf is None
                    key = (rec["source_id" if s == "sources" else "asset_id"], vf or landed_at)
                held = stores[s].get(key)
                if held is None or (undated and held[1] and held[0] == b):
                    stores[s][key] = (b, undated)
    inserted = {b: {s: 0 for s in stores} for b in report}
    for s, rows in stores.items():
        for b, _ in rows.values():
            inserted[int(b)][s] += 1
    return report, inserted


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
def test_ingest_report_matches_model(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    landed = pd.read_parquet(f"{folder}/payload_batches.parquet")
    report, inserted = model(landed)
    got = {r.batch_id: r for r in ingest.ingest_payload_report(read_landed(spark, folder, "payload_batches")).collect()}
    assert set(got) == set(report)
    for b, r in report.items():
        g = got[b]
        assert g.accepted == r["accepted"], b
        assert (g.sources_submitted, g.assets_submitted, g.observations_submitted) == (
            r["sources"], r["assets"], r["time_series"]), b
        assert (g.sources_inserted, g.assets_inserted, g.observations_inserted) == (
            inserted[b]["sources"], inserted[b]["assets"], inserted[b]["time_series"]), b
