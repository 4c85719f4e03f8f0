"""Daily-bar CSV handling compared with Python's csv module on made-up files."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timezone

import pytest

from marketframe.operators import bars

SCHEMA = (
    "file_id bigint, fetched_at timestamp, symbol string, asset_id string, asset_class string, region string, "
    "currency string, bar_limit int, content string"
)

# Made-up downloads covering the awkward shapes a provider sends.
FILES = {
    1: ("qzk.us", 2, "Date,Open,High,Low,Close,Volume\n2025-11-12,7.1,7.9,6.8,7.4,812\n"
                     "2025-11-13,7.4,7.6,7.0,7.05,640\n2025-11-14,7.05,8.3,7.05,8.2,2290\n"),
    8: ("odd.us", 1, "Date,Open,High,Low,Close,Volume\n2025-11-12,1,2,1,NaN,3\n"),
    9: ("hex.us", 1, "Date,Open,High,Low,Close,Volume\n2025-11-12,1d,2,0x1p3,1.5,3\n"),
    10: ("ret.us", 1, "Date,Open,High,Low,Close,Volume\r\n2025-11-12,1,2,1,1.5,3\r\r\n"),
    2: ("\tABC.us ", 2, "﻿Date,Open,High,Low,Close,Volume\r\n2026-05-04,1,2,0.5,1.5,10\r\n"
                       "2026-05-01,1,2,0.5,1.25,1e3\r\n2026-05-02,1,2,0.5,,15.9"),
    3: ("low.us", None, "date,open,high,low,close,volume\n2026-05-01,1,2,3,4,5\n"),
    4: ("re.us", 5, "Close,Date,Volume,Open,Low,High\n10,2026-05-01,7,9,8,11\n\n12,2026-05-02,,9,8,13\n"),
    5: ("nod.us", None, "No data"),
    6: ("q.us", 3, 'Date,Open,High,Low,Close,Volume\n2026-05-01,"1,5",2,1,"2""x",3\n2026-05-02,1,2,1,n/a,3\n2026-05-03,1,2\n'),
    7: ("hdr.us", None, "Date,Open,High,Low,Close,Volume\n"),
}


@pytest.fixture
def files(spark):
    now = datetime(2026, 5, 10, tzinfo=timezone.utc)
    rows = [(fid, now, sym, None, None, None, None, lim, text) for fid, (sym, lim, text) in FILES.items()]
    return spark.createDataFrame(rows, SCHEMA)


def python_lines(text: str):
    text = text[1:] if text.startswith("﻿") else text
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    lines = [ln for ln in lines if ln != ""]
    if not lines:
        return []
    header = next(csv.reader([lines[0]]))
    out = []
    for n, ln in enumerate(lines[1:], start=1):
        fields = next(csv.reader(io.StringIO(ln)))
        bound = {}
        for i, h in enumerate(header):
            bound.setdefault(h, fields[i] if i < len(fields) else None)
        names = ("Date", "Open", "High", "Low", "Close", "Volume")
        values = tuple(bound.get(k) for k in names)
        out.append((n, *values, bool(bound.get("Date")) and bool(bound.get("Close"))))
    return out


def test_tail_keeps_last_complete_lines_in_file_order(files):
    tail = {}
    for r in bars.bars_tail(files).collect():
        tail.setdefault(r.file_id, []).append((r.tail_rank, r.date_text))
    assert sorted(tail[1]) == [(0, "2025-11-14"), (1, "2025-11-13")]
    assert sorted(tail[2]) == [(0, "2026-05-01"), (1, "2026-05-04")]
    assert 5 not in tail and 7 not in tail


def test_observations_parse_and_reject_whole_files(files):
    obs = {}
    for r in bars.bars_to_observations(files).collect():
        obs.setdefault(r.file_id, []).append(r)
    assert sorted((o.asset_id, o.close, o.provenance_symbol) for o in obs[1]) == [
        ("asset-qzk-us", 7.05, "qzk.us"), ("asset-qzk-us", 8.2, "qzk.us")
    ]
    assert not {8, 9, 10} & set(obs)  # NaN, a type suffix, and a second carriage return are no numbers
    assert sorted(o.volume for o in obs[2]) == [10, 1000]
    assert 4 not in obs  # a kept bar has an empty Volume
    assert 6 not in obs  # a kept bar has 'n/a'
    report = {r.file_id: r for r in bars.daily_bars_load_report(files).collect()}
    assert report[4].status == "rejected" and report[4].bars_kept == 0
    assert report[7].status == "loaded" and report[7].bars_kept == 0
    assert report[1].bars_inserted == 2


def test_symbols_and_catalog(files):
    norm = {r.file_id: r for r in bars.normalize_symbols(files).collect()}
    assert (norm[2].normalized_symbol, norm[2].display_symbol, norm[2].asset_id) == ("abc.us", "ABC.US", "asset-abc-us")
    cat = {r.asset_id: r for r in bars.catalog_from_bars(files).collect()}
    assert len(cat) == len(FILES)
    assert cat["asset-qzk-us"].name == "QZK.US market instrument" and cat["asset-qzk-us"].region == "US"
    assert cat["asset-qzk-us"].valid_from == datetime(2026, 1, 1)
