"""Provider daily bars: symbols, the kept tail of each file, typed observations, catalog rows.

A provider load keeps the last N complete bars of a file in *file order*
(N is the request's bar limit, 100 by default), then parses them; a file
whose kept bars do not all parse is rejected whole, while bars that were not
kept never reject. Lines are exploded from each file's text; the per-file
tail and the reject flag come from one window keyed by file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.symbols import asset_id_for_symbol, display_symbol, normalize_symbol
from marketframe.functions.times import daily_timestamp
from marketframe.sources.bar_files import bar_line_rows

DEFAULT_BAR_LIMIT = 100
DEFAULT_BAR_SOURCE = "daily-bars-public"


@dataclass(frozen=True)
class BarProvider:
    """Who serves the bars: kept in the provider log and in each observation's provenance."""

    source_id: str = DEFAULT_BAR_SOURCE
    provider: str = "public-quotes"
    name: str = "Public Daily Bars"
    url: str = "https://bars.public-quotes.test/v1/"
    license: str = "public web endpoint; terms apply"


# Derived catalog rows are valid from this fixed instant, so reloading a symbol
# with other request options changes nothing.
CATALOG_VALID_FROM = "2026-01-01T00:00:00Z"
DEFAULT_ASSET_CLASS = "stock"
DEFAULT_REGION = "US"
DEFAULT_CURRENCY = "USD"


def normalize_symbols(bar_files: DataFrame) -> DataFrame:
    """Per file: normalized symbol, display symbol and asset id."""
    norm = normalize_symbol(F.col("symbol"))
    return bar_files.select(
        "file_id",
        norm.alias("normalized_symbol"),
        display_symbol(norm).alias("display_symbol"),
        asset_id_for_symbol(norm, F.col("asset_id")).alias("asset_id"),
    )


def kept_bars(bar_files: DataFrame) -> DataFrame:
    """The last N complete lines of every file (file order), with ``tail_rank`` 0 for the last.

    Files read from a folder come with their last bars instead of their text.
    """
    if "kept" in bar_files.columns:
        return bar_files.select("file_id", F.posexplode("kept").alias("tail_rank", "_bar")).select(
            "file_id", "_bar.*", "tail_rank"
        )
    lines = bar_line_rows(bar_files.select("file_id", "content", "bar_limit"), keep=("bar_limit",)).where("complete")
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc("line_no"))) - 1
    limit = F.coalesce(F.col("bar_limit"), F.lit(DEFAULT_BAR_LIMIT))
    return lines.withColumn("tail_rank", rank.cast("int")).where(F.col("tail_rank") < limit).drop("bar_limit")


def bars_tail(bar_files: DataFrame) -> DataFrame:
    return kept_bars(bar_files).select("file_id", "line_no", "tail_rank", "date_text", "close_text")


# Plain or exponent notation; a cast alone also takes "NaN", "1d" and hexadecimal text.
_DECIMAL = r"^[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*\z"


def _number(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def typed_bars(bar_files: DataFrame) -> DataFrame:
    """Kept bars parsed to typed values, each with its file's ``rejected`` flag."""
    kept = kept_bars(bar_files)
    volume = _number(F.col("volume_text"))
    typed = kept.select(
        "file_id",
        "line_no",
        F.when(F.col("date_text").rlike(r"^\d{4}-\d{2}-\d{2}$"), daily_timestamp(F.col("date_text"))).alias("timestamp"),
        _number(F.col("open_text")).alias("open"),
        _number(F.col("high_text")).alias("high"),
        _number(F.col("low_text")).alias("low"),
        _number(F.col("close_text")).alias("close"),
        volume.try_cast("long").alias("volume"),
        "date_text",
    )
    failed = F.greatest(*[F.col(c).isNull() for c in ("timestamp", "open", "high", "low", "close", "volume")])
    return typed.withColumn("rejected", F.max(failed).over(Window.partitionBy("file_id")))


def file_requests(bar_files: DataFrame, source_id: str = DEFAULT_BAR_SOURCE) -> DataFrame:
    """Per file: request options, normalized symbol and ids."""
    norm = normalize_symbol(F.col("symbol"))
    return bar_files.select(
        "file_id",
        "fetched_at",
        norm.alias("normalized_symbol"),
        display_symbol(norm).alias("display_symbol"),
        asset_id_for_symbol(norm, F.col("asset_id")).alias("asset_id"),
        F.lit(source_id).alias("source_id"),
        F.coalesce("asset_class", F.lit(DEFAULT_ASSET_CLASS)).alias("asset_class"),
        F.coalesce("region", F.lit(DEFAULT_REGION)).alias("region"),
        F.coalesce("currency", F.lit(DEFAULT_CURRENCY)).alias("currency"),
    )


def bars_to_observations(bar_files: DataFrame, source_id: str = DEFAULT_BAR_SOURCE) -> DataFrame:
    """One typed observation per kept bar of every file that is not rejected."""
    typed = typed_bars(bar_files).where(~F.col("rejected"))
    req = file_requests(bar_files, source_id).select("file_id", "asset_id", "source_id", "normalized_symbol")
    return typed.join(req, "file_id").select(
        "file_id",
        "asset_id",
        "source_id",
        "timestamp",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("normalized_symbol").alias("provenance_symbol"),
        F.col("date_text").alias("provenance_date"),
    )


def catalog_from_bars(bar_files: DataFrame) -> DataFrame:
    """One asset version per downloaded symbol, defined by its first file in (fetched_at, file_id) order."""
    req = file_requests(bar_files)
    first = req.groupBy("asset_id").agg(
        F.min(F.struct("fetched_at", "file_id", "normalized_symbol", "asset_class", "region", "currency")).alias("f")
    )
    shown = display_symbol(F.col("f.normalized_symbol"))
    return first.select(
        "asset_id",
        shown.alias("symbol"),
        F.concat(shown, F.lit(" market instrument")).alias("name"),
        "f.asset_class",
        "f.region",
        "f.currency",
        F.lit(CATALOG_VALID_FROM).cast("timestamp").alias("valid_from"),
        F.col("f.normalized_symbol").alias("provider_symbol"),
        "f.file_id",
    )


def first_applied_bars(bars: DataFrame) -> DataFrame:
    """Per observation identity, the bar of the first applied file (fetched_at, file_id, line)."""
    return bars.groupBy("asset_id", "source_id", "timestamp").agg(
        F.min(F.struct("fetched_at", "file_id", "line_no", "normalized_symbol", "open", "high", "low", "close",
                       "volume", "date_text")).alias("w")
    )


def loaded_bars(bar_files: DataFrame, source_id: str = DEFAULT_BAR_SOURCE) -> DataFrame:
    """Typed kept bars of files that are not rejected, with the file's ids."""
    req = file_requests(bar_files, source_id).select("file_id", "fetched_at", "asset_id", "source_id",
                                                     "normalized_symbol")
    return typed_bars(bar_files).where(~F.col("rejected")).join(req, "file_id")


def daily_bars_load_report(bar_files: DataFrame, source_id: str = DEFAULT_BAR_SOURCE) -> DataFrame:
    """Per file, applied in (fetched_at, file_id) order to empty stores: loaded or rejected,
    bars kept and observations newly stored (the first applied identity wins)."""
    typed = typed_bars(bar_files)
    per_file = typed.groupBy("file_id").agg(
        F.max("rejected").alias("rejected"), F.count(F.lit(1)).alias("_kept")
    )
    winners = first_applied_bars(loaded_bars(bar_files, source_id))
    inserted = winners.groupBy(F.col("w.file_id").alias("file_id")).agg(F.count(F.lit(1)).alias("bars_inserted"))
    req = file_requests(bar_files, source_id).select("file_id", "asset_id")
    rejected = F.coalesce(F.col("rejected"), F.lit(False))
    return (
        req.join(per_file, "file_id", "left")
        .join(inserted, "file_id", "left")
        .select(
            "file_id",
            "asset_id",
            F.when(rejected, F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
            F.when(rejected, F.lit(0)).otherwise(F.coalesce("_kept", F.lit(0))).cast("long").alias("bars_kept"),
            F.coalesce("bars_inserted", F.lit(0)).cast("long").alias("bars_inserted"),
        )
    )
