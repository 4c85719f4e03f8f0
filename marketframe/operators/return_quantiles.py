"""How returns were distributed in each month, quarter and year.

Every series and month gets a *state*: a quantile sketch of the returns inside the month, and the first
and last value. A state depends on the rows of its month alone, so new data rebuild only the months
they fall in. States merge into any longer period; the return from one month's last value to the next
value is added then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.times import utc_month_start
from marketframe.operators.series import SERIES, numeric_values, simple_return_col

PERIODS = ("month", "quarter", "year")
QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)

#: Size of a sketch. Ranks are then off by a quarter of a percent of the values; up to so many values all are kept.
SKETCH_SIZE = 2000


def monthly_return_states(stored: DataFrame, indicator: str = "close") -> DataFrame:
    """One row per series and UTC ``month`` with a numeric value: ``returns`` (their number) and ``sketch`` of the returns
    between values of the month, ``first`` and ``last`` value."""
    rows = numeric_values(stored.select(*SERIES, "timestamp", "indicators"), indicator)
    rows = rows.withColumn("month", utc_month_start(F.col("timestamp")))
    before = F.lag("value").over(Window.partitionBy(*SERIES, "month").orderBy("timestamp"))
    changes = rows.withColumn("previous_value", before).withColumn("change", simple_return_col())
    return changes.groupBy(*SERIES, "month").agg(
        F.count("change").alias("returns"),
        F.kll_sketch_agg_double("change", SKETCH_SIZE).alias("sketch"),
        F.min_by("value", "timestamp").alias("first"),
        F.max_by("value", "timestamp").alias("last"),
    )


def return_quantiles_by_period(states: DataFrame) -> DataFrame:
    """Number and quantiles of the returns of each series in each month, quarter and year that has one.

    A return belongs to the period of its later value. Each quantile is a return of the period whose rank is off by less
    than one percent of their number.
    """
    before = F.lag("last").over(Window.partitionBy(*SERIES).orderBy("month"))
    bridged = states.withColumn("bridge", F.when(before != 0, (F.col("first") - before) / before))
    periods = F.explode(F.array(*(
        F.struct(F.lit(name).alias("period"), F.trunc("month", name).alias("period_start")) for name in PERIODS
    )))
    merged = bridged.withColumn("p", periods).groupBy(*SERIES, "p").agg(
        (F.sum("returns") + F.count("bridge")).alias("returns"),
        F.kll_sketch_merge_double(
            F.kll_merge_agg_double("sketch", SKETCH_SIZE), F.kll_sketch_agg_double("bridge", SKETCH_SIZE)
        ).alias("sketch"),
    ).where("returns > 0")
    ranks = F.array(*map(F.lit, QUANTILES))
    found = merged.withColumn("q", F.kll_sketch_get_quantile_double("sketch", ranks))
    return found.select(
        *SERIES, "p.*", "returns", *(F.col("q")[at].alias(f"q{round(100 * q):02d}") for at, q in enumerate(QUANTILES))
    )
