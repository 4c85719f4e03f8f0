"""Loads into the warehouse: submitted logs, provider CSV downloads and JSON payloads.

Each load validates every record before it writes, quarantines what fails,
and appends only identities the stored tables lack, so a rerun after a stop
adds nothing. The per-batch or per-file reports are computed from the inputs
alone (as if applied in order to empty stores), so a rerun reports the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.json_values import json_number
from marketframe.functions.times import parse_iso_instant, utc_month_start
from marketframe.operators import bars, store
from marketframe.plans.warehouse import Warehouse
from marketframe.sources import payloads

OBSERVATION_SORT = ("asset_id", "source_id", "timestamp")


def append_observations(wh: Warehouse, rows: DataFrame) -> None:
    """Append new identities to the stored observation log, which is partitioned by the UTC
    month of the observation time: a load only reads the months it touches to check
    which identities are already stored."""
    monthly = rows.withColumn("month", utc_month_start(F.col("timestamp")))
    wh.append("observations", monthly, store.OBSERVATION_IDENTITY, OBSERVATION_SORT, ("month",))


def load_observation_log(wh: Warehouse, submitted: DataFrame) -> DataFrame:
    """Quarantine invalid rows and append new identities to the stored observation log."""
    wh.append("quarantine_observations", store.observation_rejects(submitted), ("obs_seq",))
    append_observations(wh, store.store_observations(submitted))
    return wh.read("observations")


def load_asset_log(wh: Warehouse, submitted: DataFrame) -> DataFrame:
    """Quarantine invalid rows and append new identities (versions and markers) to the asset log."""
    wh.append("quarantine_assets", store.catalog_rejects(submitted), ("asset_seq",))
    wh.append("assets", store.store_assets(submitted), store.ASSET_IDENTITY)
    return wh.read("assets")


def load_provider_log(wh: Warehouse, submitted: DataFrame) -> DataFrame:
    wh.append("sources", store.store_sources(submitted), store.SOURCE_IDENTITY)
    return wh.read("sources")


def append_markers(wh: Warehouse, submitted: DataFrame) -> DataFrame:
    """Append the valid deactivation markers of a submission to the stored asset log."""
    markers = submitted.where(F.col("record_kind") == "availability_marker")
    wh.append("quarantine_assets", store.catalog_rejects(markers), ("asset_seq",))
    wh.append("assets", store.store_assets(markers), store.ASSET_IDENTITY)
    return wh.read("assets")


# ---------------------------------------------------------------- daily bars


def ingest_daily_bars(
    wh: Warehouse, bar_files: DataFrame, provider: bars.BarProvider = bars.BarProvider()
) -> DataFrame:
    """Load every downloaded daily-bar file: provider version, asset versions, new observations.

    Files apply in (fetched_at, file_id) order; the first applied identity wins and
    a rejected file writes nothing. Stored observations keep the file that inserted
    them in ``batch_id`` and the line of their bar in ``obs_seq``.
    Returns one report row per file.
    """
    source_id = provider.source_id
    report = bars.daily_bars_load_report(bar_files, source_id)
    loaded = report.where(F.col("status") == "loaded").select("file_id")
    files = bar_files.join(loaded, "file_id", "left_semi")
    version = files.groupBy().agg(F.min("fetched_at").alias("received_at")).select(
        F.lit(0).cast("long").alias("provider_seq"),
        F.lit(0).cast("long").alias("batch_id"),
        "received_at",
        F.lit(source_id).alias("source_id"),
        F.lit(provider.name).alias("name"),
        F.lit("public_rest_csv").alias("vendor_type"),
        F.lit(provider.url).alias("api_url"),
        F.lit(provider.license).alias("license"),
        F.lit('{"format": "csv", "frequency": "daily"}').alias("attributes"),
        F.lit(bars.CATALOG_VALID_FROM).cast("timestamp").alias("valid_from"),
    ).where(F.col("received_at").isNotNull())
    wh.append("sources", store.store_sources(version), store.SOURCE_IDENTITY)
    catalog = bars.catalog_from_bars(files).select(
        "asset_id",
        "valid_from",
        F.lit("version").alias("record_kind"),
        F.col("file_id").alias("asset_seq"),
        "symbol",
        "name",
        "asset_class",
        "region",
        "currency",
        F.lit(None).cast("string").alias("description"),
        F.to_json(
            F.create_map(F.lit("provider_symbol"), "provider_symbol", F.lit("provider"), F.lit(source_id))
        ).alias("attributes"),
        F.lit("active").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        F.current_timestamp().alias("ingested_at"),
        F.col("file_id").alias("batch_id"),
    )
    wh.append("assets", catalog, store.ASSET_IDENTITY)
    first = bars.first_applied_bars(bars.loaded_bars(files, source_id))
    observations = first.select(
        "asset_id",
        "source_id",
        "timestamp",
        F.col("w.line_no").cast("long").alias("obs_seq"),
        F.col("w.file_id").alias("batch_id"),
        F.col("w.fetched_at").alias("ingested_at"),
        F.to_json(
            F.struct(*[F.col(f"w.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")])
        ).alias("indicators"),
        F.lit("{}").alias("quality"),
        F.to_json(
            F.struct(
                F.lit(provider.provider).alias("provider"),
                F.lit(provider.url).alias("url"),
                F.col("w.normalized_symbol").alias("symbol"),
                F.col("w.date_text").alias("date"),
            )
        ).alias("provenance"),
    )
    append_observations(wh, observations)
    return report


def bar_observation_lineage(wh: Warehouse, source_id: str = bars.DEFAULT_BAR_SOURCE) -> DataFrame:
    """Every stored observation of the daily-bar load with its file, line, provider, licence and provenance."""
    provider = wh.read("sources").where(
        (F.col("source_id") == source_id) & (F.col("valid_from") == F.lit(bars.CATALOG_VALID_FROM).cast("timestamp"))
    )
    observations = wh.read("observations").where(F.col("source_id") == source_id)
    told = {f"provenance_{c}": F.get_json_object("provenance", f"$.{c}") for c in ("provider", "url", "symbol", "date")}
    return observations.join(
        provider.select("source_id", F.col("name").alias("source_name"), "vendor_type", "api_url", "license"), "source_id"
    ).select(
        "asset_id",
        "source_id",
        "timestamp",
        F.col("batch_id").alias("file_id"),
        F.col("obs_seq").cast("int").alias("line_no"),
        json_number("indicators", "close").alias("close"),
        "source_name",
        "vendor_type",
        "api_url",
        "license",
        *[value.alias(name) for name, value in told.items()],
    )


# ---------------------------------------------------------------- JSON payloads


def _variant_text(rec: Column, name: str) -> Column:
    return F.try_variant_get(rec, f"$.{name}", "string")


def _object_text(rec: Column, name: str) -> Column:
    v = F.try_variant_get(rec, f"$.{name}", "variant")
    return F.when(v.isNull() | F.is_variant_null(v), F.lit("{}")).otherwise(F.to_json(v))


def payload_batch_status(payload_batches: DataFrame) -> DataFrame:
    """Per batch: accepted flag, submitted counts per section and the errors that rejected it."""
    parsed = payloads.parsed_bodies(payload_batches)
    sizes = {
        f"{s}_submitted": F.when(
            F.col("is_object"), F.coalesce(F.size(payloads.section_array(F.col("doc"), s)), F.lit(0))
        ).otherwise(F.lit(0)).cast("long")
        for s in payloads.SECTIONS
    }
    counts = parsed.select("batch_id", "is_object", *[c.alias(n) for n, c in sizes.items()]).withColumnRenamed(
        "time_series_submitted", "observations_submitted"
    )
    errors = (
        payloads.conform_payload_records(payload_batches)
        .where(~F.col("valid"))
        .groupBy("batch_id")
        .agg(F.collect_list(F.struct("section", "position", "errors")).alias("errors"))
    )
    return counts.join(errors, "batch_id", "left").withColumn(
        "accepted", F.col("is_object") & F.col("errors").isNull()
    )


def payload_rows(payload_batches: DataFrame, accepted: DataFrame) -> dict[str, DataFrame]:
    """Records of accepted batches, typed into the three logs' shapes (with batch and position)."""
    el = payloads.payload_elements(payload_batches).join(accepted.select("batch_id"), "batch_id", "left_semi")
    rec = F.col("rec")
    src = el.where(F.col("section") == "sources").select(
        "batch_id",
        "position",
        F.col("landed_at").alias("received_at"),
        _variant_text(rec, "source_id").alias("source_id"),
        _variant_text(rec, "name").alias("name"),
        _variant_text(rec, "vendor_type").alias("vendor_type"),
        _variant_text(rec, "api_url").alias("api_url"),
        _variant_text(rec, "license").alias("license"),
        _object_text(rec, "attributes").alias("attributes"),
        parse_iso_instant(_variant_text(rec, "valid_from")).alias("valid_from"),
    )
    ast = el.where(F.col("section") == "assets").select(
        "batch_id",
        "position",
        F.col("landed_at").alias("received_at"),
        F.lit("version").alias("record_kind"),
        _variant_text(rec, "asset_id").alias("asset_id"),
        _variant_text(rec, "symbol").alias("symbol"),
        _variant_text(rec, "name").alias("name"),
        payloads.asset_class_value(rec).alias("asset_class"),
        _variant_text(rec, "region").alias("region"),
        _variant_text(rec, "currency").alias("currency"),
        _variant_text(rec, "description").alias("description"),
        _object_text(rec, "attributes").alias("attributes"),
        parse_iso_instant(_variant_text(rec, "valid_from")).alias("valid_from"),
        F.lit(None).cast("string").alias("reason"),
    )
    obs = el.where(F.col("section") == "time_series").select(
        "batch_id",
        "position",
        F.col("landed_at").alias("received_at"),
        _variant_text(rec, "asset_id").alias("asset_id"),
        _variant_text(rec, "source_id").alias("source_id"),
        parse_iso_instant(_variant_text(rec, "timestamp")).alias("timestamp"),
        F.to_json(F.try_variant_get(rec, "$.indicators", "variant")).alias("indicators"),
        _object_text(rec, "quality").alias("quality"),
        _object_text(rec, "provenance").alias("provenance"),
    )
    return {"sources": src, "assets": ast, "observations": obs}


def payload_stored_rows(payload_batches: DataFrame, accepted: DataFrame) -> dict[str, DataFrame]:
    """The rows the accepted batches store, per log (first applied identity wins).

    Records apply by batch, then by position in their array. Stored rows keep the two apart,
    as ``batch_id`` and sequence, so neither has a limit.
    """
    rows = payload_rows(payload_batches, accepted)
    logs = {
        "sources": (store.store_sources, "provider_seq"),
        "assets": (store.store_assets, "asset_seq"),
        "observations": (store.store_observations, "obs_seq"),
    }
    return {
        log: store_rows(rows[log].withColumn(seq, F.struct("batch_id", "position"))).withColumn(
            seq, F.col(f"{seq}.position").cast("long")
        )
        for log, (store_rows, seq) in logs.items()
    }


def ingest_payload_report(payload_batches: DataFrame) -> DataFrame:
    """Per batch: accepted, submitted and inserted counts per section."""
    status = payload_batch_status(payload_batches)
    stored = payload_stored_rows(payload_batches, status.where("accepted"))
    out = status
    for name, df in stored.items():
        out = out.join(df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(f"{name}_inserted")), "batch_id", "left")
    return out.select(
        "batch_id",
        "accepted",
        "sources_submitted",
        "assets_submitted",
        "observations_submitted",
        *[F.coalesce(f"{n}_inserted", F.lit(0)).cast("long").alias(f"{n}_inserted") for n in stored],
    )


def ingest_payloads(wh: Warehouse, payload_batches: DataFrame) -> DataFrame:
    """Validate each landed batch, keep rejected batches with their errors, append new rows."""
    status = payload_batch_status(payload_batches).checkpoint(eager=True)
    wh.append(
        "rejected_batches",
        status.where(~F.col("accepted")).select("batch_id", "is_object", "errors"),
        ("batch_id",),
    )
    stored = payload_stored_rows(payload_batches, status.where("accepted"))
    wh.append("sources", stored["sources"], store.SOURCE_IDENTITY)
    wh.append("assets", stored["assets"], store.ASSET_IDENTITY)
    append_observations(wh, stored["observations"])
    return ingest_payload_report(payload_batches)
