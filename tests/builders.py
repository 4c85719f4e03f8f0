"""Small made-up inputs built by the tests, in the landed tables' shapes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

UTC = timezone.utc
DAY0 = datetime(2026, 5, 1, tzinfo=UTC)

OBS_SCHEMA = (
    "obs_seq bigint, batch_id bigint, received_at timestamp, asset_id string, source_id string, "
    "timestamp timestamp, indicators string, quality string, provenance string"
)
ASSET_SCHEMA = (
    "asset_seq bigint, batch_id bigint, received_at timestamp, record_kind string, asset_id string, symbol string, "
    "name string, asset_class string, region string, currency string, description string, attributes string, "
    "valid_from timestamp, reason string"
)
SOURCE_SCHEMA = (
    "provider_seq bigint, batch_id bigint, received_at timestamp, source_id string, name string, vendor_type string, "
    "api_url string, license string, attributes string, valid_from timestamp"
)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC) if "+" not in text else datetime.fromisoformat(text)


def observations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (asset_id, source_id, timestamp, indicators) or with obs_seq/batch_id appended."""
    out = []
    for i, r in enumerate(rows):
        asset, source, when, ind = r[:4]
        seq = r[4] if len(r) > 4 else i + 1
        batch = r[5] if len(r) > 5 else 1
        text = ind if isinstance(ind, str) or ind is None else json.dumps(ind)
        out.append((seq, batch, DAY0 + timedelta(days=400), asset, source, when, text, "{}", "{}"))
    return spark.createDataFrame(out, OBS_SCHEMA)


def series_of(spark: SparkSession, closes: list, asset: str = "a", source: str = "s", step=timedelta(days=1),
              key: str = "close") -> DataFrame:
    """One series with one row per value; None leaves the key out of that row."""
    rows = []
    for i, v in enumerate(closes):
        ind = {} if v is None else {key: v}
        rows.append((asset, source, DAY0 + i * step, ind))
    return observations(spark, rows)


def assets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = dict(batch_id=1, received_at=DAY0, record_kind="version", symbol=None, name=None, asset_class=None,
                    region=None, currency=None, description=None, attributes=None, valid_from=None, reason=None)
    out = []
    for i, r in enumerate(rows):
        d = {**defaults, "asset_seq": i + 1, **r}
        if d["record_kind"] == "version":
            d.setdefault("symbol", None)
            d["symbol"] = d["symbol"] or d["asset_id"].upper()
            d["name"] = d["name"] or d["asset_id"]
            d["asset_class"] = d["asset_class"] or "stock"
            d["region"] = d["region"] or "US"
        out.append(tuple(d[c.split()[0]] for c in ASSET_SCHEMA.split(", ")))
    return spark.createDataFrame(out, ASSET_SCHEMA)


def sources(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = dict(batch_id=1, received_at=DAY0, vendor_type=None, api_url=None, license=None, attributes="{}",
                    valid_from=None)
    out = []
    for i, r in enumerate(rows):
        d = {**defaults, "provider_seq": i + 1, **r}
        out.append(tuple(d[c.split()[0]] for c in SOURCE_SCHEMA.split(", ")))
    return spark.createDataFrame(out, SOURCE_SCHEMA)
