"""The warehouse: stored logs, quarantine tables and derived tables under one root folder.

Tables are Parquet folders named after their content. Writes go through
``store.append_new`` (only identities a table lacks are appended), so loading
the same input again, or rerunning a load that stopped half-way, adds no rows.
One writer per table is assumed.

On a cluster the root must be a shared folder. When a caller gives none, a
fresh folder under the session's ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import store


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed for stored tables")
    return root.rstrip("/")


class Warehouse:
    """Named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{checkpoint_root(spark)}/marketframe-warehouse-{uuid.uuid4().hex}").rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame | None:
        return store.read_stored(self.spark, self.path(name))

    def append(
        self,
        name: str,
        rows: DataFrame,
        identity: Sequence[str],
        sort_within: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows whose identity the table lacks."""
        store.append_new(self.spark, rows, self.path(name), identity, sort_within, partition_by)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a derived table in full and return it as read back."""
        rows.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def replace_parts(self, name: str, rows: DataFrame, part: str) -> DataFrame:
        """Write ``rows`` to a derived table in place of the parts (values of column ``part``) that they belong to, and
        return the whole table."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(part).parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))
