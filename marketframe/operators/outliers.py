"""Values that stand out from their neighbours in time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.json_values import is_json_object, json_number
from marketframe.operators.series import SERIES, numeric_values, with_positions, with_value
from marketframe.operators.store import OBSERVATION_IDENTITY

#: Values of a series that one task compares in one go.
BLOCK_VALUES = 10_000
#: Numbers held at once while medians are taken.
HELD_NUMBERS = 1 << 20


def _medians(rows: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Of each row the median of its ``n`` numbers; the others are NaN."""
    ordered, at = np.sort(rows, axis=1), np.arange(len(rows))
    return (ordered[at, (n - 1) // 2] + ordered[at, n // 2]) / 2


def surroundings(values: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each value the number, the median and the median distance from it of the values up to ``neighbours`` places
    away, itself included."""
    at = np.arange(len(values))
    near = np.minimum(at + neighbours, len(values) - 1) - np.maximum(at - neighbours, 0) + 1
    around = np.lib.stride_tricks.sliding_window_view(np.pad(values, neighbours, constant_values=np.nan), 2 * neighbours + 1)
    median, spread = np.empty(len(values)), np.empty(len(values))
    step = max(1, HELD_NUMBERS // (2 * neighbours + 1))
    with np.errstate(over="ignore"):
        for part in (slice(start, start + step) for start in range(0, len(values), step)):
            median[part] = _medians(around[part], near[part])
            spread[part] = _medians(np.abs(around[part] - median[part, None]), near[part])
    return near, median, spread


def with_surroundings(values: DataFrame, neighbours: int, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Adds to every value of a series (``idx`` counts them) what surrounds it: itself and up to ``neighbours`` values on
    either side. ``near`` is their number, ``median`` their median and ``spread`` their median distance from it.

    Series are cut into blocks of equal size, so the longest one is spread over many tasks. The values next to a border
    are copied to the block across it, where they serve as neighbours only.
    """
    own, idx = F.floor(F.col("idx") / block_values), F.col("idx")
    reach = F.sequence(F.floor(F.greatest(idx - neighbours, F.lit(0)) / block_values), F.floor((idx + neighbours) / block_values))
    copied = values.withColumns({"own": own, "block": F.explode(reach)})

    def add(block: pa.Table) -> pa.Table:
        block = block.sort_by("idx")
        found = surroundings(block.column("value").to_numpy(), neighbours)
        for name, column in zip(("near", "median", "spread"), found):
            block = block.append_column(name, pa.array(column))
        return block.filter(pc.equal(block.column("own"), block.column("block"))).drop_columns(["own", "block"])

    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in values.schema]
    return copied.groupBy(*SERIES, "block").applyInArrow(add, ", ".join([*kinds, "near long, median double, spread double"]))


def rolling_outliers(
    stored: DataFrame, submitted: DataFrame, indicator: str = "close", neighbours: int = 10, limit: float = 8.0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Stored values that are further from the median of their surroundings than ``limit`` times the median distance.

    A value is judged only among more than ``neighbours`` values, itself included. ``correction`` is what the latest
    valid submission of the same observation says, if that fits the surroundings: the log keeps the first submission,
    so corrections never reach it.
    """
    # Values and outliers are read twice each, so they are stored: parsing and comparing them is the main work.
    rows = with_value(stored.select(*OBSERVATION_IDENTITY, "obs_seq", "indicators"), indicator).checkpoint()
    placed = with_positions(numeric_values(rows), total=None).drop("slice")
    judged = with_surroundings(placed, neighbours, block_values).where(F.col("near") > neighbours)

    def stands_out(value: Column) -> Column:
        return F.abs(value - F.col("median")) > limit * F.col("spread")

    found = judged.where(stands_out(F.col("value"))).select(
        *OBSERVATION_IDENTITY, "obs_seq", "value", "median", "spread"
    ).checkpoint()
    again = submitted.select(*OBSERVATION_IDENTITY, F.col("obs_seq").alias("seq"), "indicators")
    valid = F.when(is_json_object("indicators"), F.col("seq"))  # only read where there is an outlier
    latest = again.join(found.select(*OBSERVATION_IDENTITY), list(OBSERVATION_IDENTITY), "left_semi").groupBy(
        *OBSERVATION_IDENTITY
    ).agg(json_number(F.max_by("indicators", valid), indicator).alias("latest"))
    return found.join(latest, list(OBSERVATION_IDENTITY), "left").select(
        *found.columns, F.when(~stands_out(F.col("latest")), F.col("latest")).alias("correction")
    )
