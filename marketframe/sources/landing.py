"""Landed input tables.

A landing folder holds one Parquet table per input, named after it:
``provider_records``, ``asset_records``, ``observations``, ``bar_files``,
``payload_batches`` and ``lookups``. Each may be a single file or a folder of
part files; Spark reads either with the same call, and filters and column
selections applied later are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketframe.functions.json_values import keep_last_of_repeated_keys

LANDED_TABLES = (
    "provider_records",
    "asset_records",
    "observations",
    "bar_files",
    "payload_batches",
    "lookups",
)


def landed_path(folder: str, name: str) -> str:
    """Path of a landed table: ``<folder>/<name>.parquet`` if present, else ``<folder>/<name>``."""
    with_suffix = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" in folder and not folder.startswith("file:"):
        return with_suffix
    local = with_suffix[len("file:") :] if with_suffix.startswith("file:") else with_suffix
    if os.path.exists(local):
        return with_suffix
    return f"{folder.rstrip('/')}/{name}"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from a landing folder."""
    keep_last_of_repeated_keys(spark)
    return spark.read.parquet(landed_path(folder, name))
