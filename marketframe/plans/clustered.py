"""The observation log as a table that is clustered by series and time slice.

Statistics of a series need its rows in time order. Over plain files every such job first shuffles the
whole log. This table is written once in hash buckets of (series, slice), each in time order, and Spark
then reads it as if it had been shuffled already: only one row per series and slice still moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketframe.operators.series import DEFAULT_SLICE_SECONDS, SERIES, SLICE, with_slice

#: So many rows fit a bucket well: a task sorts and reads one bucket at a time.
ROWS_A_BUCKET = 5_000_000


def buckets_for(rows: int) -> int:
    """The number of buckets for a log of so many rows: a power of two, so that tables of different ages fit each other."""
    return 1 << max(3, (rows // ROWS_A_BUCKET).bit_length())


def write_clustered_log(stored: DataFrame, table: str, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Writes a stored log as the new table ``table`` of the session's catalog and returns it.

    A series is spread over the buckets of its slices, however many rows it has. Fails if the table exists. Operators
    find the ``slice`` column and keep to its partitions when they are asked for slices of the same width.
    """
    rows, order = with_slice(stored, slice_seconds), (*SERIES, SLICE)
    buckets = buckets_for(stored.count())
    # Partitions that equal the buckets give one file for each.
    placed = rows.repartition(buckets, *order)
    placed.write.bucketBy(buckets, *order).sortBy(*order, "timestamp").format("parquet").saveAsTable(table)
    return stored.sparkSession.table(table)
