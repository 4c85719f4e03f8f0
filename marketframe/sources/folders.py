"""Provider files read from folders: CSV downloads of daily bars and JSON payloads.

Files get numbers that follow their modification times, so that loads apply them in the order in which
they arrived, also when a later load finds more of them. The results have the shape of the landed tables
``bar_files`` and ``payload_batches``, so everything that reads those works on folders too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.functions.json_values import keep_last_of_repeated_keys
from marketframe.sources.bar_files import BAR_FIELDS, bind_fields

#: Files that may have been written in one millisecond.
FILES_AT_ONCE = 1 << 20


def _decoded(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def numbered(files: DataFrame) -> DataFrame:
    """``files`` (one row per ``path`` with its time ``written``) with a ``number`` that is greater for later files."""
    moment = F.unix_millis("written")
    at_once = F.row_number().over(Window.partitionBy(moment).orderBy("path")) - 1
    return files.withColumn("number", moment * FILES_AT_ONCE + at_once)


def symbol_of(path: Column) -> Column:
    """The symbol that a file is for: that of a folder ``symbol=...`` above it, else the file's name without ``.csv``."""
    real = _decoded(path)
    folder = F.nullif(F.regexp_extract(real, "/symbol=([^/]*)/", 1), F.lit(""))
    return F.coalesce(_decoded(folder), F.regexp_replace(F.regexp_extract(real, "([^/]*)$", 1), "(?i)\\.csv$", ""))


def read_bar_folder(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """One row per CSV file of daily bars anywhere in ``folder``, as in the table ``bar_files``, but with the last
    ``limit`` complete bars (``kept``) in place of the file's text.

    Large files are read in splits by many tasks. A line's place follows from the place of its split in the file and its
    order within the split, so lines keep their numbers however the file is cut. Each split gives its own last bars
    first; only these are brought together. Fields bind to header names as in
    :func:`marketframe.sources.bar_files.bar_line_rows`; the header is the file's first line that isn't empty.
    """
    text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("written"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace(F.regexp_replace("value", "^﻿", ""), r"\r\z", "").alias("line"),
    )
    full = lines.where("line != ''")
    files = lines.groupBy("path", "written").agg(
        F.min_by("line", F.when(F.col("line") != "", F.struct("split", "place"))).alias("header")
    )
    counts = full.groupBy("path", "split").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", "split", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    in_split = Window.partitionBy("path", "split").orderBy("place")
    bound = bind_fields(
        full.withColumn("nth", F.row_number().over(in_split)).join(files.select("path", "header"), "path"), ("path", "split", "nth")
    )
    last_of_split = Window.partitionBy("path", "split").orderBy(F.desc("nth"))
    bars = (
        bound.join(offsets, ["path", "split"])
        # The header is line 0.
        .withColumn("line_no", (F.col("before") + F.col("nth") - 1).cast("int"))
        .where(F.col("complete") & (F.col("line_no") > 0))
        .withColumn("from_end", F.row_number().over(last_of_split))
        .where(F.col("from_end") <= limit)
    )
    bar = F.struct("line_no", *BAR_FIELDS.values())
    tails = bars.groupBy("path").agg(F.slice(F.reverse(F.array_sort(F.collect_list(bar))), 1, limit).alias("kept"))
    nothing = F.lit(None).cast("string")
    return numbered(files).join(tails, "path", "left").select(
        F.col("number").alias("file_id"), F.col("written").alias("fetched_at"), symbol_of(F.col("path")).alias("symbol"),
        *(nothing.alias(name) for name in ("asset_id", "asset_class", "region", "currency")),
        F.lit(limit).alias("bar_limit"), "kept",
    )


def read_payload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file anywhere in ``folder``, each holding one JSON payload, as in the table ``payload_batches``."""
    keep_last_of_repeated_keys(spark)
    text = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    files = text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("written")
    )
    bodies = text.select(F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", "^﻿", "").alias("body"))
    return bodies.join(numbered(files), "path").select(
        F.col("number").alias("batch_id"), F.col("written").alias("landed_at"), "body"
    )
