"""Append-only logs with first-write-wins identity.

Submitted rows are validated, given their defaults, and reduced to one row
per identity: the first submission (smallest arrival sequence) wins, even
when a later one carries different content, so a replay never changes what
is stored. The pure functions here compute the stored log from submitted
rows; ``append_new`` writes only identities that a stored table lacks, which
makes a rerun after a stop add nothing.

Scale notes: deduplication groups by the full identity, so a hot asset or
provider spreads over many reducers; ``min(struct(seq, ...))`` keeps the
first submission in a single shuffle without a sort of the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketframe.functions.json_values import is_json_object

OBSERVATION_IDENTITY = ("asset_id", "source_id", "timestamp")
ASSET_IDENTITY = ("asset_id", "valid_from", "record_kind")
SOURCE_IDENTITY = ("source_id", "valid_from")

DEFAULT_REASON = "not available anymore"
DEFAULT_VENDOR_TYPE = "sample"

STORED_OBSERVATION_COLUMNS = (
    "asset_id",
    "source_id",
    "timestamp",
    "obs_seq",
    "batch_id",
    "ingested_at",
    "indicators",
    "quality",
    "provenance",
)


# ---------------------------------------------------------------- observations


def observation_reject_reason(indicators_ok: Column | None = None) -> Column:
    """First failing check of a submitted observation, or null when it is valid."""
    ok = is_json_object("indicators") if indicators_ok is None else indicators_ok
    return (
        F.when(F.col("asset_id").isNull(), F.lit("missing_asset_id"))
        .when(F.col("source_id").isNull(), F.lit("missing_source_id"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
        .when(~ok, F.lit("bad_indicators"))
    )


def classify_observations(submitted: DataFrame) -> DataFrame:
    """Submitted observations with a ``reject_reason`` column (null when valid)."""
    return submitted.withColumn("reject_reason", observation_reject_reason())


def observation_rejects(submitted: DataFrame) -> DataFrame:
    """Quarantine rows: obs_seq, batch_id and the first failing check."""
    return (
        classify_observations(submitted)
        .where(F.col("reject_reason").isNotNull())
        .select("obs_seq", "batch_id", F.col("reject_reason").alias("reason"))
    )


def valid_observations(submitted: DataFrame) -> DataFrame:
    """Submitted observations that pass every check.

    Written as plain conjunctions (not through the reject reason) so the optimizer
    sees the keys are non-null: the branches of a query over the stored log then
    plan identically and Spark can reuse their shuffle.
    """
    return submitted.where(
        F.col("asset_id").isNotNull()
        & F.col("source_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & is_json_object("indicators")
    )


STORED_PAYLOAD = ("obs_seq", "batch_id", "ingested_at", "indicators", "quality", "provenance")


def store_observations(
    submitted: DataFrame, payload: tuple[str, ...] = STORED_PAYLOAD, cluster_seconds: int | None = None
) -> DataFrame:
    """The stored observation log: one row per identity, the valid row with the smallest obs_seq.

    Content is kept as submitted (JSON text unchanged); a null quality becomes ``{}``.
    There is no check against the catalogs. ``payload`` names the stored columns
    to carry besides the identity; a query that needs fewer names fewer, so the
    scan skips the rest (the first-write-wins aggregate would otherwise keep them).

    With ``cluster_seconds`` the rows are hash-partitioned by series and time slice
    of that width (an identity always falls in one slice) and the result keeps the
    ``slice`` column: the series operators then order each slice without another
    shuffle, so deduplication and positions share one exchange, and a hot series
    is spread over its slices.
    """
    cols = ("obs_seq",) + tuple(c for c in payload if c != "obs_seq")
    group = list(OBSERVATION_IDENTITY)
    if cluster_seconds:
        from marketframe.functions.times import slice_column

        submitted = submitted.withColumn("slice", slice_column(F.col("timestamp"), cluster_seconds)).repartition(
            "asset_id", "source_id", "slice"
        )
        group = ["asset_id", "source_id", "slice", "timestamp"]
    source = {"ingested_at": F.col("received_at")}
    first = F.min(F.struct(*[source.get(c, F.col(c)).alias(c) for c in cols])).alias("first")
    out = {c: F.col(f"first.{c}") for c in cols}
    if "quality" in out:
        out["quality"] = F.coalesce(out["quality"], F.lit("{}"))
    extra = ["slice"] if cluster_seconds else []
    return (
        valid_observations(submitted)
        .groupBy(*group)
        .agg(first)
        .select(*OBSERVATION_IDENTITY, *[out[c].alias(c) for c in payload], *extra)
    )


def observation_record_ids(submitted: DataFrame) -> DataFrame:
    """Per valid submitted row: the obs_seq its identity resolves to and whether it was inserted."""
    valid = valid_observations(submitted).select(*OBSERVATION_IDENTITY, "obs_seq", "indicators")
    kept = (
        valid.groupBy(*OBSERVATION_IDENTITY)
        .agg(F.min(F.struct("obs_seq", "indicators")).alias("kept"))
        .select(
            *OBSERVATION_IDENTITY,
            F.col("kept.obs_seq").alias("kept_obs_seq"),
            F.col("kept.indicators").alias("kept_indicators"),
        )
    )
    return (
        valid.join(kept, list(OBSERVATION_IDENTITY))
        .select(
            "obs_seq",
            "kept_obs_seq",
            (F.col("obs_seq") == F.col("kept_obs_seq")).alias("inserted"),
            F.coalesce(F.col("indicators") == F.col("kept_indicators"), F.lit(False)).alias("same_content"),
        )
    )


def identity_conflicts(submitted: DataFrame) -> DataFrame:
    """Identities submitted more than once, with how many distinct contents they carried."""
    return (
        valid_observations(submitted)
        .groupBy(*OBSERVATION_IDENTITY)
        .agg(
            F.count("*").alias("submissions"),
            F.count_distinct("indicators").alias("distinct_contents"),
            F.min("obs_seq").alias("kept_obs_seq"),
            F.max("obs_seq").alias("last_obs_seq"),
        )
        .where(F.col("submissions") > 1)
        .withColumn("conflicting", F.col("distinct_contents") > 1)
    )


def load_batch_report(submitted: DataFrame) -> DataFrame:
    """Per load batch: submitted, rejected, inserted and duplicate rows, and its time bounds.

    submitted = rejected + inserted + duplicates.
    """
    rows = classify_observations(submitted).select(
        "batch_id", "received_at", "obs_seq", *OBSERVATION_IDENTITY, "reject_reason"
    )
    valid = rows.where(F.col("reject_reason").isNull())
    first_seq = valid.groupBy(*OBSERVATION_IDENTITY).agg(F.min("obs_seq").alias("kept_obs_seq"))
    marked = rows.join(first_seq, list(OBSERVATION_IDENTITY), "left")
    is_valid = F.col("reject_reason").isNull()
    is_first = is_valid & (F.col("obs_seq") == F.col("kept_obs_seq"))
    return marked.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.count("*").alias("submitted"),
        F.count_if(~is_valid).alias("rejected"),
        F.count_if(is_first).alias("inserted"),
        F.count_if(is_valid & ~is_first).alias("duplicates"),
        F.min(F.when(is_valid, F.col("timestamp"))).alias("min_timestamp"),
        F.max(F.when(is_valid, F.col("timestamp"))).alias("max_timestamp"),
    )


# ---------------------------------------------------------------- asset log


def asset_reject_reason() -> Column:
    """'missing_<first null required field>' for versions, 'missing_valid_from' for markers."""
    kind = F.col("record_kind")
    version_missing = (
        F.when(F.col("symbol").isNull(), F.lit("missing_symbol"))
        .when(F.col("name").isNull(), F.lit("missing_name"))
        .when(F.col("asset_class").isNull(), F.lit("missing_asset_class"))
        .when(F.col("region").isNull(), F.lit("missing_region"))
    )
    return (
        F.when(F.col("asset_id").isNull(), F.lit("missing_asset_id"))
        .when(kind == "version", version_missing)
        .when(kind == "availability_marker", F.when(F.col("valid_from").isNull(), F.lit("missing_valid_from")))
        .otherwise(F.lit("unknown_kind"))
    )


def catalog_rejects(submitted_assets: DataFrame) -> DataFrame:
    """Quarantine rows of the asset log: asset_seq, asset_id, record_kind and the reason."""
    return (
        submitted_assets.withColumn("reason", asset_reject_reason())
        .where(F.col("reason").isNotNull())
        .select("asset_seq", "asset_id", "record_kind", "reason")
    )


def _first_write_wins(
    rows: DataFrame, identity: Sequence[str], seq: str, payload: Sequence[str], undated: Column
) -> DataFrame:
    """One row per identity: the smallest ``seq``, except that an identity made only of
    undated rows from one batch keeps its largest ``seq`` (the last one submitted)."""
    packed = F.struct(F.col(seq).alias("seq"), *[F.col(c) for c in payload])
    chosen = (
        rows.withColumn("_undated", undated)
        .groupBy(*identity)
        .agg(
            F.min(packed).alias("_first"),
            F.max(packed).alias("_last"),
            F.bool_and("_undated").alias("_all_undated"),
            (F.min("batch_id") == F.max("batch_id")).alias("_one_batch"),
        )
        .withColumn(
            "_row",
            F.when(F.col("_all_undated") & F.col("_one_batch"), F.col("_last")).otherwise(F.col("_first")),
        )
    )
    return chosen.select(
        *identity, F.col("_row.seq").alias(seq), *[F.col(f"_row.{c}").alias(c) for c in payload]
    )


def store_assets(submitted_assets: DataFrame) -> DataFrame:
    """The stored asset log: valid versions and markers, one row per (asset_id, valid_from, record_kind).

    An undated version takes its row's received_at. Versions get status 'active';
    markers 'inactive' with reason defaulting to 'not available anymore'. Text is kept as given.
    """
    valid = submitted_assets.where(asset_reject_reason().isNull())
    prepared = valid.withColumns(
        {
            "_undated": (F.col("record_kind") == "version") & F.col("valid_from").isNull(),
            "valid_from": F.coalesce("valid_from", "received_at"),
            "ingested_at": F.col("received_at"),
        }
    )
    payload = (
        "symbol",
        "name",
        "asset_class",
        "region",
        "currency",
        "description",
        "attributes",
        "reason",
        "ingested_at",
        "batch_id",
    )
    stored = _first_write_wins(prepared, ASSET_IDENTITY, "asset_seq", payload, F.col("_undated"))
    is_marker = F.col("record_kind") == "availability_marker"
    return stored.select(
        "asset_id",
        "valid_from",
        "record_kind",
        "asset_seq",
        "symbol",
        "name",
        "asset_class",
        "region",
        "currency",
        "description",
        "attributes",
        F.when(is_marker, F.lit("inactive")).otherwise(F.lit("active")).alias("status"),
        F.when(is_marker, F.coalesce("reason", F.lit(DEFAULT_REASON))).alias("reason"),
        "ingested_at",
        "batch_id",
    )


def store_sources(submitted_sources: DataFrame) -> DataFrame:
    """The stored provider log: one version per (source_id, valid_from); providers are never deactivated."""
    prepared = submitted_sources.withColumns(
        {
            "_undated": F.col("valid_from").isNull(),
            "valid_from": F.coalesce("valid_from", "received_at"),
            "ingested_at": F.col("received_at"),
        }
    )
    payload = ("name", "vendor_type", "api_url", "license", "attributes", "ingested_at", "batch_id")
    stored = _first_write_wins(prepared, SOURCE_IDENTITY, "provider_seq", payload, F.col("_undated"))
    return stored.select(
        "source_id",
        "valid_from",
        "provider_seq",
        "name",
        F.coalesce("vendor_type", F.lit(DEFAULT_VENDOR_TYPE)).alias("vendor_type"),
        "api_url",
        "license",
        "attributes",
        F.lit("active").alias("status"),
        F.lit("version").alias("record_kind"),
        "ingested_at",
        "batch_id",
    )


# ---------------------------------------------------------------- writing


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new(
    spark: SparkSession,
    candidates: DataFrame,
    path: str,
    identity: Sequence[str],
    sort_within: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Append the rows of ``candidates`` whose identity the table at ``path`` lacks.

    With ``partition_by`` (columns derived from the identity, such as the month of
    a timestamp) the table is written in those partitions and only the partitions
    the candidates touch are read for the existence check, so a load of recent
    rows does not scan the whole history.

    One writer per table is assumed; a rerun after a stop inserts nothing twice.
    """
    existing = read_stored(spark, path)
    new_rows = candidates
    if existing is not None:
        keys = existing.select(*identity, *partition_by)
        if partition_by:
            touched = candidates.select(*partition_by).distinct()
            keys = keys.join(touched, list(partition_by), "left_semi")
        match = [candidates[c].eqNullSafe(keys[c]) for c in (*identity, *partition_by)]
        new_rows = candidates.join(keys, match, "left_anti")
    # Partition columns lead the sort so the writer keeps the series order inside each file.
    order = [*partition_by, *sort_within]
    out = new_rows.sortWithinPartitions(*order) if order else new_rows
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
