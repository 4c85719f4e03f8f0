"""Ordered operations on series.

A series is the stored observations sharing ``(asset_id, source_id)``, in
timestamp order. Positions, previous values and as-of carry-forward all need
that order. Sorting each series in one task would put a hot series (one asset
may hold a large share of all rows) on a single core, so every ordered step
here works on *time slices*: the series is cut into fixed-width slices of
``slice_seconds``, each slice is ordered by its own task, and a small
per-slice table (one row per series and slice, bounded by the time span, not
by the row count) carries counts and last values across slice boundaries.

Every function takes and returns DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.json_values import indicator_map, json_number
from marketframe.functions.times import slice_column

SERIES = ("asset_id", "source_id")
SLICE = "slice"
# Thirty days: a few dozen rows of a daily series, while a dense or long one still spreads over many tasks.
DEFAULT_SLICE_SECONDS = 30 * 86_400


def has_slice(rows: DataFrame, slice_seconds: int) -> bool:
    """True when ``rows`` already carries a slice column of this width (for example because
    the stored log was clustered by series and slice), so its partitioning can be reused."""
    return SLICE in rows.columns and rows.schema[SLICE].metadata.get("slice_seconds") == slice_seconds


def series_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the series keys and ``columns``, keeping a ``slice`` column when there is one."""
    keep = [SLICE] if SLICE in rows.columns else []
    return rows.select(*SERIES, *columns, *keep)


def with_slice(rows: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS, time_col: str = "timestamp") -> DataFrame:
    if has_slice(rows, slice_seconds):
        return rows
    return rows.withColumn(SLICE, slice_column(F.col(time_col), slice_seconds))


def _by_series_slice() -> Window:
    return Window.partitionBy(*SERIES, SLICE)


def with_positions(
    stored: DataFrame,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    keys: tuple[str, ...] = SERIES,
    time_col: str = "timestamp",
    tie_breaker: Column | None = None,
    name: str = "idx",
    total: str | None = "series_rows",
) -> DataFrame:
    """Add ``name`` (0-based rank by ``time_col``, then ``tie_breaker``, within ``keys``)
    and the key's row count ``total``.

    For series the identity makes timestamps unique. Keeps the ``slice`` column
    so later ordered steps can reuse the partitioning.
    """
    sliced = with_slice(stored, slice_seconds, time_col) if keys == SERIES else stored.withColumn(
        SLICE, slice_column(F.col(time_col), slice_seconds)
    )
    counts = sliced.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys).orderBy(SLICE)
    offset_cols = [
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    ]
    if total:
        offset_cols.append(F.sum("_n").over(Window.partitionBy(*keys)).alias(total))
    offsets = counts.select(*keys, SLICE, *offset_cols)
    order = [F.col(time_col)] + ([tie_breaker] if tie_breaker is not None else [])
    local = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, SLICE).orderBy(*order)))
    return (
        local.join(offsets, [*keys, SLICE])
        .withColumn(name, (F.col("_offset") + F.col("_local") - 1).cast("long"))
        .drop("_offset", "_local")
    )


def series_positions(stored: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Every stored row with its 0-based position in its series and the series' row count."""
    return with_positions(stored, slice_seconds).select(
        *SERIES, "timestamp", "obs_seq", "idx", "series_rows"
    )


def with_value(rows: DataFrame, indicator: str = "close") -> DataFrame:
    """Replace the indicator text by ``value``: the indicator's finite number (or boolean), else null.

    Done before any ordering shuffle, so the JSON text does not travel through it.
    """
    return rows.withColumn("value", json_number("indicators", indicator)).drop("indicators")


def numeric_values(rows: DataFrame, indicator: str = "close") -> DataFrame:
    """Rows whose indicator holds a finite number (or boolean), with it as ``value``.

    The key matches exactly; rows without a numeric value are dropped but keep
    any positions they were given, so ``idx`` can have gaps.
    """
    valued = rows if "value" in rows.columns and "indicators" not in rows.columns else with_value(rows, indicator)
    return valued.where(F.col("value").isNotNull())


def positioned_values(stored: DataFrame, indicator: str = "close", slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Numeric values of ``indicator`` with their positions among all stored rows of the series."""
    return numeric_values(with_positions(with_value(stored, indicator), slice_seconds))


def numeric_series(stored: DataFrame, indicator: str = "close", slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per stored row with a numeric value of ``indicator``: identity, idx, value."""
    return positioned_values(stored, indicator, slice_seconds).select(*SERIES, "timestamp", "idx", "value")


def with_previous(rows: DataFrame, order_col: str = "timestamp", carry: tuple[str, ...] = ("value",)) -> DataFrame:
    """Add ``previous_<c>`` for each carried column: the values of the nearest earlier row of
    the series (in ``order_col`` order) whose ``value`` is not null, bridging rows without a
    value and slice boundaries.

    ``rows`` must carry the ``slice`` column. Inside a slice a running "last non-null"
    window finds the previous value; the first rows of a slice take the last value of
    the nearest earlier slice that has one, from a per-slice table.
    """
    has_value = F.col("value").isNotNull()
    packed = F.when(has_value, F.struct(*[F.col(c) for c in carry]))
    before = _by_series_slice().orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_prev_local", F.last(packed, ignorenulls=True).over(before))
    slice_last = rows.groupBy(*SERIES, SLICE).agg(
        F.max_by(packed, F.when(has_value, F.col(order_col))).alias("_last")
    )
    earlier = Window.partitionBy(*SERIES).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = slice_last.select(*SERIES, SLICE, F.last("_last", ignorenulls=True).over(earlier).alias("_carry_in"))
    joined = local.join(carry_in, [*SERIES, SLICE], "left").withColumn(
        "_prev", F.coalesce("_prev_local", "_carry_in")
    )
    return joined.select(
        *[c for c in rows.columns],
        *[F.col(f"_prev.{c}").alias(f"previous_{c}") for c in carry],
    )


def with_next_time(rows: DataFrame, keys: tuple[str, ...], time_col: str, slice_seconds: int,
                   name: str = "next_time") -> DataFrame:
    """Add ``name``: the next greater ``time_col`` of the same key (null for the last).

    ``time_col`` must be unique within a key. Rows are ordered within time slices;
    the last row of a slice takes the first time of the nearest later slice.
    """
    sliced = rows.withColumn(SLICE, slice_column(F.col(time_col), slice_seconds))
    local = sliced.withColumn("_next_local", F.lead(time_col).over(Window.partitionBy(*keys, SLICE).orderBy(time_col)))
    firsts = sliced.groupBy(*keys, SLICE).agg(F.min(time_col).alias("_first"))
    carry = firsts.select(
        *keys, SLICE, F.lead("_first").over(Window.partitionBy(*keys).orderBy(SLICE)).alias("_next_carry")
    )
    return (
        local.join(carry, [*keys, SLICE], "left")
        .withColumn(name, F.coalesce("_next_local", "_next_carry"))
        .drop("_next_local", "_next_carry", SLICE)
    )


def simple_return_col(value: str = "value", previous: str = "previous_value"):
    """(value - previous) / previous; null when there is no previous value or it is zero."""
    return F.when(F.col(previous) != 0, (F.col(value) - F.col(previous)) / F.col(previous))


def returns_frame(stored: DataFrame, indicator: str = "close", slice_seconds: int = DEFAULT_SLICE_SECONDS,
                  positions: bool = False) -> DataFrame:
    """Every stored row with ``value`` (null when not numeric), the previous numeric value and
    the simple return (null unless both are present); ``idx`` only when ``positions``.

    Rows without a value stay in the frame, so a grouped aggregate over it still
    gives a row for a series that has no numeric value at all.
    """
    valued = with_value(stored, indicator)
    rows = with_positions(valued, slice_seconds) if positions else with_slice(valued, slice_seconds)
    carry = ("value", "idx") if positions else ("value",)
    return with_previous(rows, "timestamp", carry).withColumn("simple_return", simple_return_col())


def simple_returns(stored: DataFrame, indicator: str = "close", slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Simple returns between consecutive numeric values of every series."""
    return (
        returns_frame(stored, indicator, slice_seconds, positions=True)
        .where(F.col("value").isNotNull() & F.col("previous_value").isNotNull())
        .select(*SERIES, "timestamp", "idx", "value", "previous_value", "simple_return")
    )


def series_range(stored: DataFrame, start=None, end=None, limit: int | None = 500,
                 slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Stored rows with start <= timestamp <= end (each optional), earliest first,
    the first ``limit`` per series (all when None), with their rank in range."""
    rows = stored
    if start is not None:
        rows = rows.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    ranked = with_positions(rows, slice_seconds).withColumnRenamed("idx", "rank")
    if limit is not None:
        ranked = ranked.where(F.col("rank") < limit)
    return ranked.select(*SERIES, "timestamp", "rank", "obs_seq", "indicators", "quality", "provenance")


def series_keys(stored: DataFrame) -> DataFrame:
    """Distinct series of the stored log (partial aggregation keeps hot series cheap)."""
    return stored.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("stored_rows"))


def series_details(stored: DataFrame) -> DataFrame:
    """Per series: stored rows, time bounds and sorted distinct indicator names (all rows)."""
    keys = F.map_keys(indicator_map("indicators"))
    return stored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(keys)))).alias("indicator_fields"),
    )


def latest_values(stored: DataFrame, indicator: str = "close") -> DataFrame:
    """Latest stored row of every series, its numeric close (no fallback) and the series' row count."""
    latest = stored.groupBy(*SERIES).agg(
        F.max_by(F.struct("timestamp", "obs_seq", "indicators"), F.col("timestamp")).alias("_latest"),
        F.count(F.lit(1)).alias("stored_rows"),
    )
    return latest.select(
        *SERIES,
        "_latest.timestamp",
        "_latest.obs_seq",
        "_latest.indicators",
        json_number(F.col("_latest.indicators"), indicator).alias(indicator),
        "stored_rows",
    )
