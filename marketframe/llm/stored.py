"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marketframe.plans.warehouse import checkpoint_root


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as compressed Parquet to a new folder under ``spark.checkpoint.dir``, and read back.

    The folder stays, as later actions read it; clear it as you clear checkpoints.
    """
    path = f"{checkpoint_root(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
