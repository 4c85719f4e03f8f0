"""Prices by calendar period, across providers and against the whole market.

The stored log holds ticks, daily bars and irregular values side by side. The
operators here first condense every series to one row per UTC day, inside the
time slices by which the log is clustered, so that step needs no shuffle of its
own. What follows works on days: a series has at most one row for each,
however many observations it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import DEFAULT_RISK, RiskThresholds
from marketframe.functions.times import utc_date
from marketframe.operators.analytics import series_risk, walk_forward
from marketframe.operators.series import (
    DEFAULT_SLICE_SECONDS,
    SERIES,
    SLICE,
    numeric_values,
    series_columns,
    series_keys,
    with_slice,
    with_value,
)
from marketframe.operators.temporal import global_rank

PERIODS = ("day", "week", "month")


def _change(value: str, previous: Column) -> Column:
    """(value - previous) / previous; null when there is no previous value or it is zero."""
    return F.when(previous != 0, (F.col(value) - previous) / previous)


def daily_bars(stored: DataFrame, indicator: str = "close") -> DataFrame:
    """Open, high, low, close, total and number of the numeric values of each series and UTC day."""
    rows = with_slice(series_columns(stored, "timestamp", "indicators"), DEFAULT_SLICE_SECONDS)
    values = numeric_values(rows, indicator).withColumn("day", utc_date(F.col("timestamp")))
    # A slice is a whole number of days, so grouping by it too changes no group.
    return values.groupBy(*SERIES, SLICE, "day").agg(
        F.min_by("value", "timestamp").alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", "timestamp").alias("close"),
        F.sum("value").alias("total"),
        F.count(F.lit(1)).alias("ticks"),
    ).drop(SLICE)


def price_bars(stored: DataFrame, indicator: str = "close", period: str = "day") -> DataFrame:
    """One bar per series and UTC day, week (from Monday) or month that has a numeric value.

    ``change`` compares a bar's close with that of the bar before it, however long ago.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    bars = daily_bars(stored, indicator)
    if period == "day":
        bars = bars.withColumnRenamed("day", "period_start")
    else:
        bars = bars.groupBy(*SERIES, F.trunc("day", period).alias("period_start")).agg(
            F.min_by("open", "day").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "day").alias("close"),
            F.sum("total").alias("total"),
            F.sum("ticks").alias("ticks"),
        )
    before = F.lag("close").over(Window.partitionBy(*SERIES).orderBy("period_start"))
    return bars.withColumn("_before", before).select(
        *SERIES, "period_start", "open", "high", "low", "close", (F.col("total") / F.col("ticks")).alias("average"),
        "ticks", _change("close", F.col("_before")).alias("change"),
    )


def consolidated_prices(stored: DataFrame, indicator: str = "close", max_deviation: float = 0.01) -> DataFrame:
    """One agreed price per asset and UTC day: the median of its providers' latest values that day.

    ``outliers`` names the providers whose price is further from it than ``max_deviation`` of its size.
    The list behind a median holds one entry per provider of the asset.
    """
    quotes = daily_bars(stored, indicator).groupBy("asset_id", "day").agg(
        F.array_sort(F.collect_list(F.struct("close", "source_id"))).alias("_quotes")
    )
    n = F.size("_quotes")
    low_middle = F.element_at("_quotes", F.floor((n + 1) / 2).cast("int"))["close"]
    high_middle = F.element_at("_quotes", (F.floor(n / 2) + 1).cast("int"))["close"]
    price = F.when(n % 2 == 1, low_middle).otherwise((low_middle + high_middle) / 2)
    lowest, highest = F.element_at("_quotes", 1)["close"], F.element_at("_quotes", -1)["close"]
    far = F.filter("_quotes", lambda q: F.abs(q["close"] - F.col("price")) > max_deviation * F.abs(F.col("price")))
    return quotes.withColumn("price", price).select(
        "asset_id",
        "day",
        n.cast("long").alias("providers"),
        "price",
        lowest.alias("lowest"),
        highest.alias("highest"),
        F.when(F.col("price") != 0, (highest - lowest) / F.col("price")).alias("spread"),
        F.array_sort(F.transform(far, lambda q: q["source_id"])).alias("outliers"),
    )


def daily_returns(stored: DataFrame, indicator: str = "close") -> DataFrame:
    """Return of each series on each UTC day with a price, against its latest earlier day with one."""
    before = F.lag("close").over(Window.partitionBy(*SERIES).orderBy("day"))
    return (
        daily_bars(stored, indicator)
        .select(*SERIES, "day", _change("close", before).alias("daily_return"))
        .where(F.col("daily_return").isNotNull())
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """The median return of all series on each day.

    All returns are sorted once across the cluster, by day and size; the median of a day is
    the row (or the mean of the two rows) in the middle of its ranks. No task holds a whole day.
    """
    ranked = global_rank(
        returns.select("day", "daily_return", *SERIES), F.col("day"), F.col("daily_return"), *map(F.col, SERIES),
        name="rank",
    )
    days = ranked.groupBy("day").agg(F.min("rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    place = F.col("rank") - F.col("_first")
    middle = (place == F.floor((F.col("_n") - 1) / 2)) | (place == F.floor(F.col("_n") / 2))
    return ranked.join(days, "day").where(middle).groupBy("day").agg(F.avg("daily_return").alias("market_return"))


def market_beta(stored: DataFrame, indicator: str = "close") -> DataFrame:
    """How strongly the daily returns of each series move with the market's median return.

    Both figures are null with fewer than three returns or when the market's do not vary on
    the days of the series; the correlation also when the series' own do not.
    """
    returns = daily_returns(stored, indicator)
    both = returns.join(market_returns(returns), "day")
    own, market = F.col("daily_return"), F.col("market_return")
    stats = both.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("returns"),
        F.covar_pop(own, market).alias("_covariance"),
        F.var_pop(market).alias("_variance"),
        F.stddev_pop(own).alias("_own_deviation"),
        (F.min(market) < F.max(market)).alias("_market_varies"),
        (F.min(own) < F.max(own)).alias("_own_varies"),
    )
    known = (F.col("returns") >= 3) & F.col("_market_varies") & (F.col("_variance") > 0)
    deviations = F.col("_own_deviation") * F.sqrt("_variance")
    return stats.select(
        *SERIES,
        "returns",
        F.when(known, F.col("_covariance") / F.col("_variance")).alias("beta"),
        F.when(known & F.col("_own_varies") & (deviations > 0), F.col("_covariance") / deviations).alias("correlation"),
    )


def series_drawdown(stored: DataFrame, indicator: str = "close",
                    slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Largest fall of each series from an earlier peak, and when it was made good.

    A value's peak is the largest value up to it (the earliest of equal ones). Peaks run inside
    time slices and are carried from slice to slice, so a long series is spread over its slices.
    Series without numeric values get a row with null figures.
    """
    rows = with_slice(series_columns(stored, "timestamp", "indicators"), slice_seconds)
    valued = with_value(rows, indicator)
    # The larger value wins, then the earlier time.
    top = F.when(F.col("value").isNotNull(), F.struct("value", (-F.unix_micros("timestamp")).alias("_early")))
    so_far = Window.partitionBy(*SERIES, SLICE).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    slices = valued.groupBy(*SERIES, SLICE).agg(F.max(top).alias("_top"))
    earlier = Window.partitionBy(*SERIES).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*SERIES, SLICE, F.max("_top").over(earlier).alias("_carried"))
    peaks = (
        valued.withColumn("_local", F.max(top).over(so_far))
        .join(carried, [*SERIES, SLICE])
        .withColumn("_peak", F.greatest("_local", "_carried"))
    )
    peak = F.col("_peak.value")
    fall = F.when(F.col("value").isNotNull() & (peak > 0), (peak - F.col("value")) / peak)
    deepest = F.struct(fall.alias("fall"), (-F.unix_micros("timestamp")).alias("_early"), "timestamp", "value", "_peak")
    worst = peaks.groupBy(*SERIES).agg(
        F.count("value").alias("observations"), F.max(F.when(fall.isNotNull(), deepest)).alias("_w")
    )
    fell = F.col("_w.fall") > 0
    figures = worst.select(
        *SERIES,
        F.lit(indicator).alias("indicator"),
        "observations",
        F.col("_w.fall").alias("max_drawdown"),
        F.when(fell, F.timestamp_micros(-F.col("_w._peak._early"))).alias("peak_timestamp"),
        F.when(fell, F.col("_w._peak.value")).alias("peak_value"),
        F.when(fell, F.col("_w.timestamp")).alias("trough_timestamp"),
        F.when(fell, F.col("_w.value")).alias("trough_value"),
    )
    # Only slices that reach the peak again can hold the recovery.
    wanted = slices.join(figures.select(*SERIES, "peak_value", "trough_timestamp"), list(SERIES)).where(
        F.col("_top.value") >= F.col("peak_value")
    ).select(*SERIES, SLICE, "peak_value", "trough_timestamp")
    recovered = (
        valued.join(wanted, [*SERIES, SLICE])
        .where((F.col("timestamp") > F.col("trough_timestamp")) & (F.col("value") >= F.col("peak_value")))
        .groupBy(*SERIES)
        .agg(F.min("timestamp").alias("recovered_at"))
    )
    return figures.join(recovered, list(SERIES), "left")


def risk_restatements(stored: DataFrame, as_of, indicator: str = "close",
                      thresholds: RiskThresholds = DEFAULT_RISK) -> DataFrame:
    """Risk of each series at a past time: as the data received by then showed it, and as all data show it now."""
    moment = F.lit(as_of).cast("timestamp")
    past = stored.where(F.col("timestamp") <= moment)
    late = past.groupBy(*SERIES).agg(F.count_if(F.col("ingested_at") > moment).alias("late_rows"))

    def risk(rows: DataFrame, name: str) -> DataFrame:
        return series_risk(rows, indicator, thresholds).select(
            *SERIES, F.col("volatility").alias(f"{name}_volatility"), F.col("risk").alias(f"{name}_risk")
        )

    both = late.join(risk(past, "restated"), list(SERIES)).join(
        risk(past.where(F.col("ingested_at") <= moment), "reported"), list(SERIES), "left"
    )
    reported = F.coalesce("reported_risk", F.lit("unknown"))
    return both.select(
        *SERIES,
        "late_rows",
        "reported_volatility",
        reported.alias("reported_risk"),
        "restated_volatility",
        "restated_risk",
        (reported != F.col("restated_risk")).alias("changed"),
    )


def best_forecast(stored: DataFrame, indicator: str = "close",
                  slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """The simple forecast that would have served each series best so far, and its next value.

    ``last`` repeats the last value, ``drift`` adds the mean step since the first one, ``line``
    is the least-squares forecast. Each predicts every value from the third on from those
    before it; the smallest mean absolute error wins. Errors closer than 1e-9 of the largest
    value are equal, and the simpler forecast then wins.
    """
    steps = walk_forward(stored, indicator, slice_seconds)
    value, last, first, n = (F.col(c) for c in ("value", "previous_value", "first_value", "values_before"))
    drift = last + F.when(n >= 2, (last - first) / (n - 1))
    scored = n >= 2
    stats = steps.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(scored, F.abs(value - last))).alias("mae_last"),
        F.avg(F.when(scored, F.abs(value - drift))).alias("mae_drift"),
        F.avg(F.when(scored, F.abs(value - F.col("line_prediction")))).alias("mae_line"),
        (1e-9 * F.max(F.abs(value))).alias("_tolerance"),
        F.min_by("value", "idx").alias("_first"),
        F.max_by("value", "idx").alias("_last"),
        F.max("idx").alias("_last_idx"),
        F.regr_slope("value", "idx").alias("_slope"),
        F.regr_intercept("value", "idx").alias("_intercept"),
    )
    limit = F.least("mae_last", "mae_drift", "mae_line") + F.col("_tolerance")
    model = (
        F.when(F.col("mae_last") <= limit, F.lit("last"))
        .when(F.col("mae_drift") <= limit, F.lit("drift"))
        .when(F.col("mae_line") <= limit, F.lit("line"))
    )
    next_value = (
        F.when(F.col("best_model") == "last", F.col("_last"))
        .when(F.col("best_model") == "drift",
              F.col("_last") + (F.col("_last") - F.col("_first")) / F.nullif(F.col("_n") - 1, F.lit(0)))
        .when(F.col("best_model") == "line", F.col("_intercept") + F.col("_slope") * (F.col("_last_idx") + 1))
    )
    return (
        series_keys(stored)
        .join(stats.withColumn("best_model", model), list(SERIES), "left")
        .select(
            *SERIES,
            F.greatest(F.coalesce("_n", F.lit(0)) - 2, F.lit(0)).cast("long").alias("predictions"),
            "mae_last",
            "mae_drift",
            "mae_line",
            "best_model",
            next_value.alias("forecast_next_value"),
        )
    )
