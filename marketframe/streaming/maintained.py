"""Per-key result tables maintained by streaming micro-batches.

A maintained table is a Parquet folder partitioned by a hash ``bucket`` of
its key. A micro-batch recomputes the rows of the keys it touched and
rewrites only the buckets holding them (dynamic partition overwrite), so the
cost of a batch follows the batch, not the table. The new bucket contents are
checkpointed before the write, which cuts their lineage from the files being
replaced. Replaying a micro-batch rewrites the same buckets with the same
rows, so a restart after a stop neither loses nor double-counts anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.store import read_stored

DEFAULT_BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def upsert_keys(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    affected: DataFrame,
    recomputed: DataFrame,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Replace the rows of ``affected`` keys in the table at ``path`` by ``recomputed``.

    ``affected`` holds the touched keys; keys absent from ``recomputed`` are removed.
    """
    touched = affected.select(*keys).distinct().withColumn("bucket", bucket_of(keys, buckets))
    fresh = recomputed.withColumn("bucket", bucket_of(keys, buckets))
    current = read_stored(spark, path)
    if current is not None:
        kept = current.join(touched.select("bucket").distinct(), "bucket", "left_semi").join(
            touched.drop("bucket"), list(keys), "left_anti"
        )
        fresh = kept.unionByName(fresh.select(*current.columns))
    fresh = fresh.checkpoint(eager=True)
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_maintained(spark: SparkSession, path: str) -> DataFrame | None:
    table = read_stored(spark, path)
    return None if table is None else table.drop("bucket")
