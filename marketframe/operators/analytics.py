"""Per-series statistics for the whole market in one job.

Each statistic is one row per series of the stored log, computed by
ordinary partial-plus-final aggregates (so a hot series is pre-aggregated on
every map task before the shuffle) on top of the slice-based ordered steps of
:mod:`marketframe.operators.series`. A series with too few numeric values
still gets a row, with null metrics and a message.

Definitions:

- summary: count, min, max, mean, first and last numeric value (optional
  inclusive time range);
- trend: first-to-last change, percent change and an up/down/flat label
  (needs 2 values);
- forecast: least-squares line of value on position, next-position
  prediction and in-sample RMSE (needs 2 values);
- risk: population standard deviation of simple returns and last return,
  labelled high/medium/low (needs 3 values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import DEFAULT_RISK, RiskThresholds, percent_change, risk_level, trend_direction
from marketframe.functions.times import utc_month_start
from marketframe.operators.series import (
    DEFAULT_SLICE_SECONDS,
    SERIES,
    SLICE,
    numeric_values,
    positioned_values,
    returns_frame,
    with_positions,
    with_value,
    series_columns,
    series_keys,
)

NO_VALUES = "No numeric values found for the requested indicator."
NEED_TWO = "At least two values are required."
NEED_THREE = "At least three values are required."


def _in_range(stored: DataFrame, start, end) -> DataFrame:
    rows = stored
    if start is not None:
        rows = rows.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rows = rows.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    return rows


def _when_value(c: str):
    """An ordering that skips rows without a numeric value (min_by and max_by skip null orderings)."""
    return F.when(F.col("value").isNotNull(), F.col(c))


def _summary_aggs():
    return [
        F.count("value").alias("count"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("average"),
        F.min_by("value", _when_value("timestamp")).alias("first"),
        F.max_by("value", _when_value("timestamp")).alias("last"),
    ]


def series_summary(stored: DataFrame, indicator: str = "close", start=None, end=None) -> DataFrame:
    """Count, min, max, average, first and last of one indicator per series, optionally in a range.

    Every series of the stored log gets a row, even with nothing in range.
    """
    rows = series_columns(_in_range(stored, start, end), "timestamp", "indicators")
    numeric = numeric_values(rows.select(*SERIES, "timestamp", "indicators"), indicator)
    stats = numeric.groupBy(*SERIES).agg(*_summary_aggs())
    return (
        series_keys(stored)
        .join(stats, list(SERIES), "left")
        .select(
            *SERIES,
            F.lit(indicator).alias("indicator"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "min",
            "max",
            "average",
            "first",
            "last",
            F.when(F.coalesce("count", F.lit(0)) == 0, F.lit(NO_VALUES)).alias("message"),
        )
    )


def _trend_columns(count, first, last):
    enough = count >= 2
    pct = percent_change(first, last)
    return [
        F.when(enough, first).alias("first"),
        F.when(enough, last).alias("last"),
        F.when(enough, last - first).alias("absolute_change"),
        F.when(enough, pct).alias("percent_change"),
        F.when(enough, trend_direction(pct)).otherwise(F.lit("unknown")).alias("direction"),
    ]


def series_trend(stored: DataFrame, indicator: str = "close") -> DataFrame:
    """First-to-last change per series with an up/down/flat label; 'unknown' under two values."""
    rows = series_columns(stored, "timestamp", "indicators")
    # Rows without a numeric value stay, so every series of the log gets a row.
    valued = with_value(rows.select(*SERIES, "timestamp", "indicators"), indicator)
    stats = valued.groupBy(*SERIES).agg(*_summary_aggs())
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return (
        stats
        .select(
            *SERIES,
            F.lit(indicator).alias("indicator"),
            count.alias("count"),
            *_trend_columns(count, F.col("first"), F.col("last")),
            F.when(count < 2, F.lit(NEED_TWO)).alias("message"),
        )
    )


def _fit_aggs() -> list:
    return [
        F.count("value").alias("training_rows"),
        F.regr_slope("value", "idx").alias("slope"),
        F.regr_intercept("value", "idx").alias("intercept"),
        F.max(_when_value("idx")).alias("_last_idx"),
        F.max_by("value", _when_value("idx")).alias("last_value"),
    ]


def _with_rmse(numeric: DataFrame, fit: DataFrame) -> DataFrame:
    """Add forecast_next_value and the in-sample RMSE (explicit residuals) to per-series fits.

    Coefficients reach the rows through a per-slice table, so the residual pass
    stays split by slice even for a hot series.
    """
    slices = numeric.groupBy(*SERIES, SLICE).agg(F.count(F.lit(1)).alias("_rows"))
    slice_fit = slices.join(fit.select(*SERIES, "slope", "intercept"), list(SERIES))
    residual = F.col("value") - (F.col("intercept") + F.col("slope") * F.col("idx"))
    sse = (
        numeric.join(slice_fit, [*SERIES, SLICE])
        .groupBy(*SERIES)
        .agg(F.sum(residual * residual).alias("_sse"))
    )
    return fit.join(sse, list(SERIES), "left").withColumns(
        {
            "forecast_next_value": F.col("intercept") + F.col("slope") * (F.col("_last_idx") + 1),
            "training_rmse": F.sqrt(F.col("_sse") / F.col("training_rows")),
        }
    ).drop("_sse", "_last_idx")


def forecast_fit(numeric: DataFrame) -> DataFrame:
    """Least-squares fit of value on idx per series plus the in-sample RMSE.

    ``numeric`` carries series keys, ``slice``, ``idx`` and ``value``. The fit
    uses Spark's numerically stable regression aggregates; the RMSE is computed
    from explicit residuals.
    """
    return _with_rmse(numeric, numeric.groupBy(*SERIES).agg(*_fit_aggs())).select(
        *SERIES, "training_rows", "last_value", "slope", "intercept", "forecast_next_value", "training_rmse"
    )


def series_forecast(stored: DataFrame, indicator: str = "close", slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Linear next-value forecast per series; positions keep the gaps of non-numeric rows."""
    rows = series_columns(stored, "timestamp", "indicators")
    # All positioned rows (value null where not numeric): the fit skips the nulls and
    # every series of the log gets a row.
    positioned = with_positions(with_value(rows, indicator), slice_seconds)
    fit = forecast_fit(positioned)
    n = F.coalesce(F.col("training_rows"), F.lit(0)).cast("long")
    ok = n >= 2
    return (
        fit
        .select(
            *SERIES,
            F.lit(indicator).alias("indicator"),
            F.when(ok, n).alias("training_rows"),
            F.when(ok, F.col("last_value")).alias("last_value"),
            F.when(ok, F.array(F.col("slope"))).alias("model_coefficients"),
            F.when(ok, F.col("intercept")).alias("model_intercept"),
            F.when(ok, F.col("forecast_next_value")).alias("forecast_next_value"),
            F.when(ok, F.col("training_rmse")).alias("training_rmse"),
            F.when(~ok, F.lit(NEED_TWO)).alias("message"),
        )
    )


def risk_stats(returns: DataFrame, group: tuple[str, ...] = SERIES) -> DataFrame:
    """observations, return_observations, volatility and last_return per group."""
    ret = F.col("simple_return")
    return returns.groupBy(*group).agg(
        F.count("value").alias("observations"),
        F.count(ret).alias("return_observations"),
        F.stddev_pop(ret).alias("_vol"),
        F.max_by(ret, F.when(ret.isNotNull(), F.col("timestamp"))).alias("_last_return"),
    )


def risk_columns(t: RiskThresholds = DEFAULT_RISK) -> dict:
    """Risk metrics and label from risk_stats columns; 'unknown' under three values."""
    n = F.coalesce(F.col("observations"), F.lit(0)).cast("long")
    ok = n >= 3
    vol = F.coalesce(F.col("_vol"), F.lit(0.0))
    last = F.coalesce(F.col("_last_return"), F.lit(0.0))
    return {
        "observations": n,
        "return_observations": F.when(ok, F.coalesce(F.col("return_observations"), F.lit(0))).cast("long"),
        "volatility": F.when(ok, vol),
        "last_return": F.when(ok, last),
        "risk": F.when(ok, risk_level(vol, last, t)).otherwise(F.lit("unknown")),
        "message": F.when(~ok, F.lit(NEED_THREE)),
    }


def _pick(columns: dict, *names: str) -> list:
    return [columns[n].alias(n) for n in names]


RISK_OUTPUT = ("observations", "return_observations", "volatility", "last_return", "risk", "message")


def series_risk(stored: DataFrame, indicator: str = "close", thresholds: RiskThresholds = DEFAULT_RISK,
                slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Volatility of simple returns and last return per series, labelled high/medium/low/unknown."""
    rows = series_columns(stored, "timestamp", "indicators")
    stats = risk_stats(returns_frame(rows, indicator, slice_seconds))
    return stats.select(*SERIES, F.lit(indicator).alias("indicator"), *_pick(risk_columns(thresholds), *RISK_OUTPUT))


def series_risk_as_of(stored: DataFrame, as_of, indicator: str = "close",
                      thresholds: RiskThresholds = DEFAULT_RISK) -> DataFrame:
    """series_risk over the rows with timestamp <= as_of; series with no such row are left out."""
    cut = stored.where(F.col("timestamp") <= F.lit(as_of).cast("timestamp")) if as_of is not None else stored
    return series_risk(cut, indicator, thresholds).drop("indicator")


def series_scorecard(stored: DataFrame, indicator: str = "close", thresholds: RiskThresholds = DEFAULT_RISK,
                     slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Summary, trend, forecast and risk of one indicator per series, computed over one
    shared positions-and-returns frame (one big shuffle for the whole scorecard)."""
    rows = series_columns(stored, "timestamp", "indicators")
    frame = returns_frame(rows, indicator, slice_seconds, positions=True)
    ret = F.col("simple_return")
    # Summary, regression and return statistics in one aggregate over the shared frame.
    stats = frame.groupBy(*SERIES).agg(
        *_summary_aggs(),
        *_fit_aggs(),
        F.count("value").alias("observations"),
        F.count(ret).alias("return_observations"),
        F.stddev_pop(ret).alias("_vol"),
        F.max_by(ret, F.when(ret.isNotNull(), F.col("timestamp"))).alias("_last_return"),
    )
    fitted = _with_rmse(frame, stats)
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    two = count >= 2
    return (
        fitted
        .select(
            *SERIES,
            F.lit(indicator).alias("indicator"),
            count.alias("count"),
            "min",
            "max",
            "average",
            F.col("first"),
            F.col("last"),
            F.when(two, F.col("last") - F.col("first")).alias("absolute_change"),
            F.when(two, percent_change(F.col("first"), F.col("last"))).alias("percent_change"),
            F.when(two, trend_direction(percent_change(F.col("first"), F.col("last"))))
            .otherwise(F.lit("unknown"))
            .alias("direction"),
            F.when(two, F.col("slope")).alias("slope"),
            F.when(two, F.col("intercept")).alias("intercept"),
            F.when(two, F.col("forecast_next_value")).alias("forecast_next_value"),
            F.when(two, F.col("training_rmse")).alias("training_rmse"),
            *_pick(risk_columns(thresholds), "volatility", "last_return", "risk"),
        )
    )


def top_risky_series(stored: DataFrame, k: int = 20, indicator: str = "close") -> DataFrame:
    """The k most volatile series with a known risk label, ties broken by ids."""
    risk = series_risk(stored, indicator).where(F.col("risk") != "unknown")
    top = risk.orderBy(F.desc("volatility"), "asset_id", "source_id").limit(k)
    w = Window.orderBy(F.desc("volatility"), "asset_id", "source_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), *SERIES, "volatility", "last_return", "risk"
    )


def indicator_summary_all(stored: DataFrame) -> DataFrame:
    """Summary of every numeric indicator key of every series, whatever its name."""
    from marketframe.functions.json_values import indicator_map, variant_number

    entries = stored.select(*SERIES, "timestamp", F.explode(indicator_map("indicators")).alias("indicator", "_v"))
    numeric = entries.withColumn("value", variant_number(F.col("_v"))).where(F.col("value").isNotNull())
    return numeric.groupBy(*SERIES, "indicator").agg(*_summary_aggs())


def monthly_risk(stored: DataFrame, indicator: str = "close", thresholds: RiskThresholds = DEFAULT_RISK,
                 slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """series_risk of each series within each UTC calendar month, returns not bridging months."""
    rows = stored.select(*SERIES, "timestamp", "indicators").withColumn("month", utc_month_start(F.col("timestamp")))
    # Treat (series, month) as the series: a composite source key keeps months apart.
    keyed = rows.withColumn("_src", F.struct("source_id", "month"))
    months = keyed.groupBy("asset_id", "_src").agg(F.count(F.lit(1)).alias("_rows"))
    renamed = keyed.drop("source_id").withColumnRenamed("_src", "source_id")
    stats = risk_stats(returns_frame(renamed.select(*SERIES, "timestamp", "indicators"), indicator, slice_seconds))
    return (
        months.withColumnRenamed("_src", "source_id")
        .join(stats, list(SERIES), "left")
        .select(
            "asset_id",
            F.col("source_id.source_id").alias("source_id"),
            F.col("source_id.month").alias("month"),
            *_pick(risk_columns(thresholds), "observations", "volatility", "last_return", "risk"),
        )
    )


def walk_forward(stored: DataFrame, indicator: str = "close",
                 slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Every numeric value with what the values before it predict.

    Adds ``values_before`` (their number), ``first_value``, ``previous_value`` and, from the
    third value on, ``line_prediction``: the least-squares line of all earlier values at the
    position after the last of them.

    Prefix fits come from running sums of (1, x, y, x*x, x*y) within each time
    slice plus the totals of earlier slices, so no series is ordered in one task.
    """
    numeric = positioned_values(series_columns(stored, "timestamp", "indicators"), indicator, slice_seconds).select(
        *SERIES, SLICE, "timestamp", "idx", "value"
    )
    x = F.col("idx").cast("double")
    y = F.col("value")
    terms = {"_n": F.lit(1.0), "_sx": x, "_sy": y, "_sxx": x * x, "_sxy": x * y}
    numeric = numeric.withColumns(terms)
    in_slice = Window.partitionBy(*SERIES, SLICE).orderBy("timestamp")
    before = in_slice.rowsBetween(Window.unboundedPreceding, -1)
    local = numeric.select(
        *SERIES, SLICE, "timestamp", "idx", "value",
        *[F.coalesce(F.sum(c).over(before), F.lit(0.0)).alias(f"{c}_local") for c in terms],
        F.lag(F.struct("idx", "value")).over(in_slice).alias("_previous_local"),
    )
    slice_tot = numeric.groupBy(*SERIES, SLICE).agg(
        *[F.sum(c).alias(c) for c in terms],
        F.min(F.struct("idx", "value")).alias("_first"),
        F.max(F.struct("idx", "value")).alias("_last"),
    )
    by_slice = Window.partitionBy(*SERIES).orderBy(SLICE)
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carry = slice_tot.select(
        *SERIES, SLICE,
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_carry") for c in terms],
        F.first("_first").over(by_slice).alias("_series_first"),
        F.lag("_last").over(by_slice).alias("_previous_carry"),
    )
    n, sx, sy, sxx, sxy = (F.col(f"{c}_local") + F.col(f"{c}_carry") for c in terms)
    slope = (n * sxy - sx * sy) / (n * sxx - sx * sx)
    previous = F.coalesce(F.col("_previous_local"), F.col("_previous_carry"))
    line = (sy - slope * sx) / n + slope * (previous["idx"] + 1)
    return local.join(carry, [*SERIES, SLICE]).select(
        *SERIES, "timestamp", "idx", "value",
        n.cast("long").alias("values_before"),
        F.col("_series_first.value").alias("first_value"),
        previous["value"].alias("previous_value"),
        F.when(n >= 2, line).alias("line_prediction"),
    )


def forecast_backtest(stored: DataFrame, indicator: str = "close",
                      slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Walk-forward test of the linear forecast: for every numeric value from the third on,
    fit on all earlier values, predict at (previous idx + 1) and score the error."""
    scored = (
        walk_forward(stored, indicator, slice_seconds)
        .where(F.col("values_before") >= 2)
        .withColumn("_err", F.col("value") - F.col("line_prediction"))
    )
    return scored.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(F.abs("_err")).alias("mae"),
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
        F.avg("_err").alias("bias"),
        F.max_by("_err", "idx").alias("last_error"),
    )
