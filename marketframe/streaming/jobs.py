"""Continuous loads and continuously maintained per-series tables.

Every job reads a landed table as a file stream (``readStream``), processes
each micro-batch with ``foreachBatch`` and records its progress in a
checkpoint folder inside the warehouse, so stopping after any micro-batch and
starting again resumes where it left off. Rows are accepted however late
they are relative to their own timestamps; there is no watermark.

- The stored logs only grow by identities they lack (first write wins), so a
  replayed micro-batch inserts nothing twice.
- Per-series tables are kept as per-(series, time slice) states: a micro-batch
  rebuilds the slices it touched and recombines the touched series, so a late
  observation in a long series costs one slice, not the whole history (see
  :mod:`marketframe.streaming.slice_states` and :mod:`marketframe.streaming.maintained`).
- Load reports count inserted rows from the stored rows themselves (each
  stored row keeps the batch or file that inserted it), so a replay reports
  the same numbers.

Arrival order is the submitted sequence (``obs_seq``, ``asset_seq``,
``batch_id``, or ``(fetched_at, file_id)`` for bar files); a micro-batch
applies its rows in that order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.times import utc_month_start
from marketframe.operators import bars, series, store, temporal
from marketframe.plans import ingest
from marketframe.plans.warehouse import Warehouse
from marketframe.sources.landing import landed_path, read_landed
from marketframe.streaming import slice_states
from marketframe.streaming.maintained import read_maintained, upsert_keys

SERIES = ("asset_id", "source_id")


def landed_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed table, a single file or a folder of part files, read as a file stream.

    A micro-batch takes all files that are new, unless ``max_files_per_trigger`` limits them. Files that landed at the
    same time come in no certain order, so only a micro-batch that holds them all applies their rows as submitted.
    """
    path = landed_path(folder, name)
    landed = spark.read.parquet(path)
    reader = spark.readStream.schema(landed.schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent, own_name = path.rsplit("/", 1)
    if [file.rsplit("/", 1)[1] for file in landed.inputFiles()] == [own_name]:  # streams read folders only
        return reader.option("pathGlobFilter", own_name).parquet(parent)
    return reader.parquet(path)


def run_to_end(source: DataFrame, wh: Warehouse, name: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, batch by batch, with progress checkpointed."""
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", wh.path(f"_progress/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _observation_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Quarantine rejects and append new identities; returns the batch's valid series keys."""
    wh.append("quarantine_observations", store.observation_rejects(batch), ("obs_seq",))
    ingest.append_observations(wh, store.store_observations(batch))
    return store.valid_observations(batch).select(*SERIES).distinct()


def stream_observation_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Continuously load observations into the stored log; returns the stored log."""
    wh = Warehouse(spark, warehouse)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _observation_batch(wh, batch)

    run_to_end(landed_stream(spark, folder, "observations"), wh, "observation_load", handle)
    return wh.read("observations").select(*store.STORED_OBSERVATION_COLUMNS)


def stream_lookup_values(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Point-in-time price lookups, answered from the observation log that the stream has stored so far."""
    stored = stream_observation_load(spark, folder, warehouse)
    return temporal.lookup_values_as_of(read_landed(spark, folder, "lookups"), stored)


def months_of_slices(touched: DataFrame, slice_seconds: int) -> DataFrame:
    """Every UTC month that a slice of ``touched`` reaches into, whichever of its months the new rows lie in."""
    first, last = (
        utc_month_start(F.timestamp_micros((F.col(series.SLICE) + after) * (slice_seconds * 1_000_000) - after))
        for after in (0, 1)
    )
    slices = touched.select(series.SLICE).distinct()
    return slices.select(F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")).distinct()


def _slice_state_stream(
    spark: SparkSession,
    folder: str,
    warehouse: str | None,
    name: str,
    states: Callable[[DataFrame, int], DataFrame],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Maintain a per-series table from per-(series, slice) states.

    A micro-batch appends its new identities to the stored log, rebuilds the states
    of the slices its valid rows fall in (reading only their months of the stored
    log), then recombines each touched series from all of its slice states.
    Rebuilding from stored rows, not from the batch, makes a replayed micro-batch
    produce the same tables.
    """
    wh = Warehouse(spark, warehouse)
    width = series.DEFAULT_SLICE_SECONDS
    state_path = wh.path(f"{name}_slices")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        keys = _observation_batch(wh, batch).checkpoint(eager=True)
        touched = (
            series.with_slice(store.valid_observations(batch).select(*SERIES, "timestamp"), width)
            .select(*SERIES, series.SLICE)
            .distinct()
            .checkpoint(eager=True)
        )
        rows = (
            wh.read("observations")
            .join(months_of_slices(touched, width), "month", "left_semi")
            .drop("month")
            .transform(lambda df: series.with_slice(df, width))
            .join(touched.select(*SERIES, series.SLICE), [*SERIES, series.SLICE], "left_semi")
        )
        fresh = states(rows, width)
        upsert_keys(spark, state_path, (*SERIES, series.SLICE), touched, fresh)
        stored_states = read_maintained(spark, state_path)
        if stored_states is None:
            stored_states = spark.createDataFrame([], fresh.schema)
        touched_states = stored_states.join(keys, list(SERIES), "left_semi")
        upsert_keys(spark, wh.path(name), SERIES, keys, combine(touched_states, keys))
        batch.unpersist()

    run_to_end(landed_stream(spark, folder, "observations"), wh, name, handle)
    return read_maintained(spark, wh.path(name))


def stream_series_risk(spark: SparkSession, folder: str, warehouse: str | None = None,
                       indicator: str = "close") -> DataFrame:
    """series_risk of every series, kept current as observations arrive (late ones included).

    State per (series, slice): value counts, first and last value, and return sums
    (see :mod:`marketframe.streaming.slice_states`).
    """
    return _slice_state_stream(
        spark, folder, warehouse, "series_risk",
        lambda rows, width: slice_states.slice_states(rows, indicator, width),
        lambda states, keys: slice_states.combine_states(states, keys, indicator),
    )


def stream_forecast(spark: SparkSession, folder: str, warehouse: str | None = None,
                    indicator: str = "close") -> DataFrame:
    """series_forecast of every series, refitted as observations arrive.

    A late row shifts the positions of every later row of its series; the state per
    (series, slice) holds centred moments in slice-local positions, which do not change
    under such a shift, so only the touched slices are rebuilt and the series refit is
    recombined from them (see :mod:`marketframe.streaming.slice_states`).
    """
    return _slice_state_stream(
        spark, folder, warehouse, "series_forecast",
        lambda rows, width: slice_states.forecast_states(rows, indicator, width),
        lambda states, keys: slice_states.combine_forecast(states, keys, indicator),
    )


def stream_series_details(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """series_details of every series; replays of stored identities are not counted again."""
    return _slice_state_stream(
        spark, folder, warehouse, "series_details",
        slice_states.details_states,
        lambda states, keys: slice_states.combine_details(states),
    )


def stream_latest_values(spark: SparkSession, folder: str, warehouse: str | None = None,
                         indicator: str = "close") -> DataFrame:
    """The latest stored observation of every series; late rows never replace a newer one."""
    return _slice_state_stream(
        spark, folder, warehouse, "latest_values",
        slice_states.latest_states,
        lambda states, keys: slice_states.combine_latest(states, indicator),
    )


STATE_COLUMNS = ("status", "valid_from", "asset_seq", "symbol", "name", "asset_class", "region", "currency", "reason")


def _state_order() -> Column:
    """Newest valid_from wins, a marker wins a tie, and for one identity the first stored row
    (smallest asset_seq) wins, as in the stored log."""
    return F.struct(
        "valid_from", F.when(F.col("status") == "inactive", 1).otherwise(0), (-F.col("asset_seq")).alias("_first")
    )


def stream_asset_state(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Current state of every asset as versions and markers arrive out of order.

    The state is the newest stored row of each asset, an associative maximum, so a
    micro-batch merges its own stored rows into the current state of the assets it
    touched; the asset log itself is appended but not re-read. Taking the same
    maximum again on a replayed micro-batch changes nothing.
    """
    wh = Warehouse(spark, warehouse)
    name = "asset_state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        wh.append("quarantine_assets", store.catalog_rejects(batch), ("asset_seq",))
        candidates = store.store_assets(batch)
        wh.append("assets", candidates, store.ASSET_IDENTITY)
        incoming = temporal.asset_state_as_of(candidates).checkpoint(eager=True)
        current = read_maintained(spark, wh.path(name))
        merged = incoming
        if current is not None:
            merged = incoming.unionByName(current.join(incoming.select("asset_id"), "asset_id", "left_semi"))
        newest = merged.groupBy("asset_id").agg(F.max_by(F.struct(*STATE_COLUMNS), _state_order()).alias("_s"))
        upsert_keys(spark, wh.path(name), ("asset_id",), incoming, newest.select("asset_id", "_s.*"))
        batch.unpersist()

    run_to_end(landed_stream(spark, folder, "asset_records"), wh, name, handle)
    return read_maintained(spark, wh.path(name))


def stream_bar_files(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Provider load of daily-bar files as they land; returns the per-file report."""
    wh = Warehouse(spark, warehouse)
    name = "bar_file_report"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ingest.ingest_daily_bars(wh, batch)
        stored = wh.read("observations")
        inserted = stored.groupBy(F.col("batch_id").alias("file_id")).agg(F.count(F.lit(1)).alias("_stored"))
        report = (
            bars.daily_bars_load_report(batch)
            .drop("bars_inserted")
            .join(inserted, "file_id", "left")
            .withColumn("bars_inserted", F.coalesce("_stored", F.lit(0)).cast("long"))
            .drop("_stored")
        )
        wh.append(name, report, ("file_id",))
        batch.unpersist()

    run_to_end(landed_stream(spark, folder, "bar_files"), wh, name, handle)
    return wh.read(name)


def stream_payload_ingest(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Continuous JSON ingest into the three logs; returns the per-batch report."""
    wh = Warehouse(spark, warehouse)
    name = "payload_report"

    def inserted_by_batch(table: str, label: str) -> DataFrame:
        return wh.read(table).groupBy("batch_id").agg(F.count(F.lit(1)).alias(label))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ingest.ingest_payloads(wh, batch)
        status = ingest.payload_batch_status(batch).select(
            "batch_id", "accepted", "sources_submitted", "assets_submitted", "observations_submitted"
        )
        report = status
        for table in ("sources", "assets", "observations"):
            label = f"{table}_inserted"
            if wh.read(table) is None:
                report = report.withColumn(label, F.lit(0).cast("long"))
            else:
                report = report.join(inserted_by_batch(table, label), "batch_id", "left").withColumn(
                    label, F.coalesce(label, F.lit(0)).cast("long")
                )
        wh.append(name, report, ("batch_id",))
        batch.unpersist()

    run_to_end(landed_stream(spark, folder, "payload_batches"), wh, name, handle)
    return wh.read(name)
