"""As-of questions over the catalog logs.

The asset log holds versions and deactivation markers; the provider log holds
versions only. An asset's row at time t is its stored row with the greatest
``valid_from <= t``; a marker wins a tie with a version at the same
``valid_from``. The asset is visible when that row is a version, so a later
version reactivates it. A null ``as_of`` means no cutoff: future-dated rows
already apply.

Snapshots at one time are a filter plus a per-key ``max_by`` (partial
aggregation, so a key with many versions is pre-reduced map-side). Lookups
for a table of (key, time) probes merge the probes into the log in time order
and carry the last log row forward (:func:`with_row_in_force`): the work grows
with the number of probes and log rows, never with their product, and a hot
key is spread over its time slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.json_values import json_number
from marketframe.functions.times import epoch_slice

ASSET_PAYLOAD = (
    "asset_seq",
    "symbol",
    "name",
    "asset_class",
    "region",
    "currency",
    "description",
    "attributes",
    "record_kind",
    "status",
    "reason",
)
SOURCE_PAYLOAD = ("provider_seq", "name", "vendor_type", "api_url", "license", "attributes")

# Instant standing for "no cutoff".
END_OF_TIME = "9999-12-31 23:59:59.999999"

# Catalog histories are ordered in time slices of this width (a small per-key, per-slice
# table carries counts and boundary times), so a key with a very long history is not
# ordered in one task.
HISTORY_SLICE_SECONDS = 30 * 86_400


def _cutoff(as_of) -> Column:
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.lit(END_OF_TIME).cast("timestamp")


def kind_rank(kind: Column | None = None) -> Column:
    """Tie order at one valid_from: a version (0) before a marker (1), so the marker wins."""
    k = F.col("record_kind") if kind is None else kind
    return F.when(k == "availability_marker", F.lit(1)).otherwise(F.lit(0))


def newest_per_key(log: DataFrame, key: str, payload: tuple[str, ...], as_of=None, ranked: bool = True) -> DataFrame:
    """Per key, the row with the greatest (valid_from, kind rank) at or before ``as_of``."""
    rows = log.where(F.col("valid_from") <= _cutoff(as_of)) if as_of is not None else log
    order = F.struct("valid_from", kind_rank()) if ranked else F.col("valid_from")
    chosen = rows.groupBy(key).agg(F.max_by(F.struct("valid_from", *payload), order).alias("_row"))
    return chosen.select(key, "_row.*")


def asset_state_as_of(assets: DataFrame, as_of=None) -> DataFrame:
    """State of every asset with a stored row at or before ``as_of``: the chosen row, active or not."""
    state = newest_per_key(assets, "asset_id", ASSET_PAYLOAD, as_of)
    return state.select(
        "asset_id",
        "status",
        "valid_from",
        "asset_seq",
        "symbol",
        "name",
        "asset_class",
        "region",
        "currency",
        F.when(F.col("record_kind") == "availability_marker", F.col("reason")).alias("reason"),
    )


def global_rank(rows: DataFrame, *order: Column, name: str = "list_rank") -> DataFrame:
    """0-based position of every row in a total order, without a single-partition window.

    The rows are range-partitioned and sorted (Spark's distributed sort), each
    row's position inside its partition comes from the monotonically increasing
    id, and partition offsets come from a table of one count per partition.
    ``order`` must be a total order (unique), so reruns assign the same ranks. The
    sorted rows are checkpointed: both uses must see the same partitions, and a
    second evaluation may cut them differently.
    """
    ordered = rows.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}
    ).checkpoint()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    # One row per partition: the offsets table is bounded by the partition count.
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_part", "_mono", "_offset")
    )


def assets_as_of(assets: DataFrame, as_of=None) -> DataFrame:
    """Every asset visible at ``as_of`` with its chosen version, ranked newest first."""
    state = newest_per_key(assets, "asset_id", ASSET_PAYLOAD, as_of).where(F.col("record_kind") == "version")
    visible = state.select(
        "asset_id", "symbol", "name", "asset_class", "region", "currency", "description", "attributes",
        "valid_from", "asset_seq",
    )
    return global_rank(visible, F.desc("valid_from"), F.asc("asset_id"))


def _page(rows: DataFrame, key: str, offset: int, limit: int, columns: tuple[str, ...]) -> DataFrame:
    """One ordered page, newest first then by key; a bounded top-k, not a global sort."""
    order = [F.desc("valid_from"), F.asc(key)]
    page = rows.orderBy(*order).offset(offset).limit(limit)
    return page.select(
        (F.row_number().over(Window.orderBy(*order)) - 1 + F.lit(offset)).cast("long").alias("list_rank"),
        *columns,
    )


def assets_page(assets: DataFrame, as_of=None, offset: int = 0, limit: int = 100) -> DataFrame:
    """One page of the visible asset list, taken after hidden assets are removed."""
    state = newest_per_key(assets, "asset_id", ASSET_PAYLOAD, as_of).where(F.col("record_kind") == "version")
    return _page(state, "asset_id", offset, limit, ("asset_id", "name", "valid_from", "asset_seq"))


def sources_as_of(sources: DataFrame, as_of=None) -> DataFrame:
    """The provider version in force at ``as_of`` for every provider, ranked newest first."""
    state = newest_per_key(sources, "source_id", SOURCE_PAYLOAD, as_of, ranked=False)
    chosen = state.select(
        "source_id", "name", "vendor_type", "api_url", "license", "attributes", "valid_from", "provider_seq"
    )
    return global_rank(chosen, F.desc("valid_from"), F.asc("source_id"))


def sources_page(sources: DataFrame, as_of=None, offset: int = 0, limit: int = 100) -> DataFrame:
    state = newest_per_key(sources, "source_id", SOURCE_PAYLOAD, as_of, ranked=False)
    return _page(state, "source_id", offset, limit, ("source_id", "name", "valid_from", "provider_seq"))


def effective_intervals(log: DataFrame, key: str, payload: tuple[str, ...], ranked: bool = True) -> DataFrame:
    """Per key, the rows that win their valid_from, each with ``valid_until`` (next winner's
    valid_from, null for the last). The next time is found per time slice, so a key with a
    very long history is not ordered in one task."""
    from marketframe.operators.series import with_next_time

    order = kind_rank() if ranked else F.lit(0)
    winners = log.groupBy(key, "valid_from").agg(F.max_by(F.struct(*payload), order).alias("_row"))
    timed = with_next_time(winners, (key,), "valid_from", HISTORY_SLICE_SECONDS, "valid_until")
    return timed.select(key, "valid_from", "valid_until", "_row.*")


def with_row_in_force(
    probes: DataFrame, time: Column, log: DataFrame, keys: tuple[str, ...], log_time: str, payload: tuple[str, ...],
    order: Column | None = None, slice_seconds: int = HISTORY_SLICE_SECONDS,
) -> DataFrame:
    """Add ``_row`` to each probe: the latest log row of its ``keys`` at or before ``time``, else null.

    ``order`` decides between log rows of one time (the greatest wins). Probes and log
    rows are merged per key and time slice, and the last log row is carried forward
    inside each slice; a probe that has none before it in its slice takes the last row of
    the nearest earlier slice, from a table with one row per key and slice.
    """
    others = [c for c in probes.columns if c not in keys]
    rows = log.select(
        *keys,
        F.col(log_time).alias("_t"),
        F.lit(False).alias("_asked"),
        (F.lit(0) if order is None else order).alias("_order"),
        F.struct(log_time, *payload).alias("_row"),
    )
    asked = probes.select(
        *keys, time.alias("_t"), F.lit(True).alias("_asked"), F.lit(0).alias("_order"), F.struct(*others).alias("_probe")
    )
    merged = rows.unionByName(asked, allowMissingColumns=True).withColumn("slice", epoch_slice(F.col("_t"), slice_seconds))
    so_far = (
        Window.partitionBy(*keys, "slice").orderBy("_t", "_asked", "_order").rowsBetween(Window.unboundedPreceding, 0)
    )
    local = merged.withColumn("_local", F.last("_row", ignorenulls=True).over(so_far)).where("_asked")
    slice_last = merged.groupBy(*keys, "slice").agg(
        F.max_by("_row", F.when(~F.col("_asked"), F.struct("_t", "_order"))).alias("_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_last.select(*keys, "slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return local.join(carried, [*keys, "slice"], "left").select(
        *keys, "_probe.*", F.coalesce("_local", "_carried").alias("_row")
    )


def with_row_as_of(
    probes: DataFrame, log: DataFrame, keys: tuple[str, ...], log_time: str, payload: tuple[str, ...],
    order: Column | None = None, slice_seconds: int = HISTORY_SLICE_SECONDS,
) -> DataFrame:
    """Add ``_row`` to each probe: the latest log row of its ``keys`` at or before ``as_of``, the latest of all if that is null.

    Probes without a time would all fall in a key's last slice; they join the newest row of their key instead, so that
    any number of them is spread over many tasks.
    """
    timed = with_row_in_force(
        probes.where("as_of is not null"), F.col("as_of"), log, keys, log_time, payload, order, slice_seconds
    )
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(log_time, *payload), F.struct(log_time, F.lit(0) if order is None else order)).alias("_row")
    )
    return timed.unionByName(probes.where("as_of is null").join(newest, list(keys), "left"))


def lookup_assets(probes: DataFrame, assets: DataFrame) -> DataFrame:
    """Resolve (asset_id, as_of) probes to the version in force; not found when unknown,
    not yet valid or deactivated."""
    resolved = with_row_as_of(
        probes.select("probe_id", "asset_id", "as_of"), assets, ("asset_id",), "valid_from", ASSET_PAYLOAD, kind_rank()
    )
    found = F.coalesce(F.col("_row.record_kind") == "version", F.lit(False))
    shown = ("asset_seq", "valid_from", "symbol", "name", "asset_class", "region", "currency")
    return resolved.select(
        "probe_id", "asset_id", "as_of", found.alias("found"), *[F.when(found, F.col(f"_row.{c}")).alias(c) for c in shown]
    )


def lookup_sources(probes: DataFrame, sources: DataFrame) -> DataFrame:
    """Resolve (source_id, as_of) probes to the provider version in force at each time."""
    shown = ("provider_seq", "valid_from", "name", "vendor_type", "api_url")
    resolved = with_row_as_of(
        probes.select("probe_id", "source_id", "as_of"), sources, ("source_id",), "valid_from", SOURCE_PAYLOAD
    )
    return resolved.select(
        "probe_id", "source_id", "as_of", F.col("_row").isNotNull().alias("found"), *[f"_row.{c}" for c in shown]
    )


def observations_with_asset_version(stored: DataFrame, assets: DataFrame) -> DataFrame:
    """Every stored observation with the asset row in force at its own time."""
    resolved = with_row_in_force(
        stored.select("asset_id", "source_id", "timestamp", "obs_seq"), F.col("timestamp"), assets, ("asset_id",),
        "valid_from", ("record_kind", "asset_seq", "name", "asset_class"), kind_rank(),
    )
    active = F.coalesce(F.col("_row.record_kind") == "version", F.lit(False))
    return resolved.select(
        "asset_id", "source_id", "timestamp", "obs_seq", active.alias("asset_active"),
        F.when(active, F.col("_row.asset_seq")).alias("asset_seq"),
        F.when(active, F.col("_row.name")).alias("asset_name"),
        F.when(active, F.col("_row.asset_class")).alias("asset_class"),
    )


def _history(log: DataFrame, key: str, tie: Column | None) -> DataFrame:
    from marketframe.operators.series import with_positions

    return with_positions(
        log, HISTORY_SLICE_SECONDS, keys=(key,), time_col="valid_from", tie_breaker=tie,
        name="history_position", total=None,
    )


def asset_history(assets: DataFrame) -> DataFrame:
    """Every stored version and marker, oldest first; a version precedes a marker at one valid_from."""
    return _history(assets, "asset_id", kind_rank()).select(
        "asset_id", "history_position", "valid_from", "record_kind", "status", "asset_seq", "name", "reason",
    )


def source_history(sources: DataFrame) -> DataFrame:
    """Every stored provider version, oldest first; provider ids that differ in case are separate."""
    return _history(sources, "source_id", None).select(
        "source_id", "history_position", "valid_from", "provider_seq", "name", "vendor_type", "api_url",
    )


def asset_activity_intervals(assets: DataFrame) -> DataFrame:
    """Maximal intervals [active_from, active_until) during which each asset is visible.

    Among the rows that win their valid_from, the versions between two consecutive
    markers form one interval, which the later marker closes. Each version finds the
    marker interval it falls in by time slices, so no asset's history is ordered in one task.
    """
    from marketframe.operators.series import with_next_time

    eff = effective_intervals(assets, "asset_id", ("record_kind",))
    is_marker = F.col("record_kind") == "availability_marker"
    markers = eff.where(is_marker).select("asset_id", "valid_from")
    marker_iv = with_next_time(markers, ("asset_id",), "valid_from", HISTORY_SLICE_SECONDS, "valid_until")
    versions = eff.where(~is_marker).select("asset_id", F.col("valid_from").alias("_vf"))
    placed = with_row_in_force(versions, F.col("_vf"), marker_iv, ("asset_id",), "valid_from", ("valid_until",))
    first_marker = markers.groupBy("asset_id").agg(F.min("valid_from").alias("_first_marker"))
    runs = placed.groupBy("asset_id", F.col("_row.valid_from").alias("_after")).agg(
        F.min("_vf").alias("active_from"),
        F.count(F.lit(1)).alias("versions_in_interval"),
        F.max("_row.valid_until").alias("_closing"),
    )
    return runs.join(first_marker, "asset_id", "left").select(
        "asset_id",
        "active_from",
        F.when(F.col("_after").isNull(), F.col("_first_marker")).otherwise(F.col("_closing")).alias("active_until"),
        "versions_in_interval",
    )


def catalog_changes_between(assets: DataFrame, t1, t2) -> DataFrame:
    """Assets added, removed or changed (another chosen version) between two times."""
    before = assets_as_of_plain(assets, t1).select(
        "asset_id", F.col("asset_seq").alias("asset_seq_before"), F.col("name").alias("name_before")
    )
    after = assets_as_of_plain(assets, t2).select(
        "asset_id", F.col("asset_seq").alias("asset_seq_after"), F.col("name").alias("name_after")
    )
    both = before.join(after, "asset_id", "full")
    change = (
        F.when(F.col("asset_seq_before").isNull(), F.lit("added"))
        .when(F.col("asset_seq_after").isNull(), F.lit("removed"))
        .when(F.col("asset_seq_before") != F.col("asset_seq_after"), F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "asset_id", "change", "asset_seq_before", "asset_seq_after", "name_before", "name_after"
    )


def assets_as_of_plain(assets: DataFrame, as_of=None) -> DataFrame:
    """Visible assets at ``as_of`` without the list rank."""
    return newest_per_key(assets, "asset_id", ASSET_PAYLOAD, as_of).where(F.col("record_kind") == "version")


def deactivation_report(assets: DataFrame) -> DataFrame:
    """Per stored marker: whether the asset has any version, and the first later version."""
    markers = assets.where(F.col("record_kind") == "availability_marker").select(
        "asset_id", "valid_from", "asset_seq", "reason"
    )
    versions = assets.where(F.col("record_kind") == "version")
    # Seen backwards in time, the first later version is the last one before the marker.
    backwards = versions.select(
        "asset_id", "valid_from", F.timestamp_micros(-F.unix_micros("valid_from")).alias("_backwards")
    )
    just_after = F.timestamp_micros(-F.unix_micros("valid_from") - 1)
    reactivated = with_row_in_force(markers, just_after, backwards, ("asset_id",), "_backwards", ("valid_from",))
    known = versions.groupBy("asset_id").agg(F.lit(True).alias("_known"))
    return reactivated.join(known, "asset_id", "left").select(
        "asset_id", "valid_from", "asset_seq", "reason", F.coalesce("_known", F.lit(False)).alias("known_asset"),
        F.col("_row.valid_from").alias("reactivated_at"),
    )


def lookup_values_as_of(probes: DataFrame, stored: DataFrame, indicator: str = "close",
                        slice_seconds: int = HISTORY_SLICE_SECONDS) -> DataFrame:
    """Resolve (asset_id, source_id, as_of) probes to the latest stored observation at or before
    each time (a point-in-time price lookup); null as_of means no cutoff."""
    keys = ("asset_id", "source_id")
    resolved = with_row_as_of(
        probes.select("probe_id", *keys, "as_of"), stored, keys, "timestamp", ("obs_seq", "indicators"),
        slice_seconds=slice_seconds,
    )
    return resolved.select(
        "probe_id",
        *keys,
        "as_of",
        F.col("_row").isNotNull().alias("found"),
        "_row.timestamp",
        "_row.obs_seq",
        "_row.indicators",
        json_number(F.col("_row.indicators"), indicator).alias(indicator),
    )
