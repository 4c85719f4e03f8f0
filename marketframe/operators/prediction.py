"""Predicts which series will be labelled high-risk in their next month.

What is known of a series at the end of a month is condensed to a few figures, all of them running
aggregates over its months so far. A logistic regression learns from past months how these figures
go with the label of the month after. It is split in time: it learns only from labels of months
before a chosen one and predicts that month and later ones, each from the months before it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import DEFAULT_RISK, RiskThresholds
from marketframe.operators.analytics import monthly_risk
from marketframe.operators.series import SERIES

#: Past months that the model is fitted on at most; they are chosen by a hash of series and month.
TRAINING_ROWS = 100_000

#: Figures of a series at the end of a month, from which the next month is predicted.
FIGURES = ("volatility_now", "volatility_lately", "volatility_ever", "high_share", "fall_now", "months")

# Volatilities below this are alike: the series hardly moves.
_STILL = 1e-5


def month_ends(months: DataFrame) -> DataFrame:
    """``FIGURES`` for each series and month with a known label, the ``month`` that follows, and ``high``, whether that
    month is labelled high (null when it has no label).

    ``months`` is what :func:`~marketframe.operators.analytics.monthly_risk` returns. A series has one row a month, so its
    months are ordered in one task.
    """
    in_time = Window.partitionBy(*SERIES).orderBy("month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    lately = in_time.rowsBetween(-2, 0)
    variance = F.col("volatility") * F.col("volatility") * F.col("observations")
    weight = F.when(F.col("volatility").isNotNull(), F.col("observations"))

    def size(volatility: F.Column) -> F.Column:
        return F.log(F.greatest(volatility, F.lit(_STILL)))

    def mean_over(window) -> F.Column:
        return size(F.sqrt(F.sum(variance).over(window) / F.sum(weight).over(window)))

    known = F.col("risk") != "unknown"
    next_label = F.when(F.lead("month").over(in_time) == F.add_months("month", 1), F.lead("risk").over(in_time))
    return months.select(
        *SERIES,
        F.add_months("month", 1).alias("month"),
        size(F.col("volatility")).alias("volatility_now"),
        mean_over(lately).alias("volatility_lately"),
        mean_over(so_far).alias("volatility_ever"),
        F.avg(F.when(known, (F.col("risk") == "high").cast("double"))).over(so_far).alias("high_share"),
        F.least(F.greatest(-F.col("last_return"), F.lit(-1.0)), F.lit(1.0)).alias("fall_now"),
        F.log(F.count(weight).over(so_far).cast("double")).alias("months"),
        F.when(next_label != "unknown", next_label == "high").alias("high"),
        known.alias("known"),
    ).where("known").drop("known")


def predict_high_risk(
    stored: DataFrame, split, indicator: str = "close", thresholds: RiskThresholds = DEFAULT_RISK,
    most_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """For every series and month from ``split`` on that follows a month with a label: the learned chance that the month
    is labelled high, and whether it is (null when it has no label, as months still to come).

    Learns from at most ``most_rows`` months before ``split``, chosen and ordered by a hash, so that later observations
    can't change the model. Without any label before ``split`` the chance is null.
    """
    first = F.lit(split).cast("date")
    # Both learning and predicting read the figures, which are few; the log behind them is read once.
    figures = month_ends(monthly_risk(stored, indicator, thresholds)).checkpoint()
    past = figures.where((F.col("month") < first) & F.col("high").isNotNull())
    chosen = past.orderBy(F.xxhash64(*SERIES, "month"), *SERIES, "month").limit(most_rows).coalesce(1).checkpoint()
    ahead = figures.where(F.col("month") >= first)
    shown = (*SERIES, "month")
    if chosen.isEmpty():
        return ahead.select(*shown, F.lit(None).cast("double").alias("high_probability"), F.col("high").alias("actual_high"))
    vectors = VectorAssembler(inputCols=list(FIGURES), outputCol="figures")
    labelled = vectors.transform(chosen).select("figures", F.col("high").cast("double").alias("label"))
    model = LogisticRegression(featuresCol="figures", regParam=1e-4).fit(labelled)
    predicted = model.transform(vectors.transform(ahead))
    chance = F.get(vector_to_array("probability"), F.lit(1))
    return predicted.select(*shown, F.coalesce(chance, F.lit(0.0)).alias("high_probability"), F.col("high").alias("actual_high"))
