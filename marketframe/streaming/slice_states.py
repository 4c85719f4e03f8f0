"""Per-(series, slice) states behind the continuously maintained per-series tables.

Recomputing whole series per micro-batch would re-read a hot series' entire
history each time, so state is kept per series and time slice instead and a
micro-batch rebuilds only the slices it touched (reading only their months of
the stored log), then recombines each touched series from its slice states.

- risk: value counts, the first and last numeric value, and the count, sum and
  sum of squares of the returns inside the slice; the return across a slice
  boundary comes from the neighbouring slices' last and first values;
- details: row counts, time bounds and indicator names;
- latest values: the latest row and the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import DEFAULT_RISK, RiskThresholds
from marketframe.operators.analytics import RISK_OUTPUT, _pick, risk_columns
from marketframe.operators.series import SERIES, SLICE, simple_return_col, with_slice, with_value


def slice_states(rows: DataFrame, indicator: str, slice_seconds: int) -> DataFrame:
    """Per (series, slice) with at least one numeric value: the slice's value and return state."""
    valued = with_slice(with_value(rows.select(*SERIES, "timestamp", "indicators"), indicator), slice_seconds)
    numeric = valued.where(F.col("value").isNotNull())
    local = numeric.withColumn(
        "previous_value", F.lag("value").over(Window.partitionBy(*SERIES, SLICE).orderBy("timestamp"))
    ).withColumn("r", simple_return_col())
    r = F.col("r")
    return local.groupBy(*SERIES, SLICE).agg(
        F.count("value").alias("n_values"),
        F.min_by("value", "timestamp").alias("first_value"),
        F.max_by("value", "timestamp").alias("last_value"),
        F.count(r).alias("n_returns"),
        F.sum(r).alias("sum_returns"),
        F.sum(r * r).alias("sumsq_returns"),
        F.max_by(r, F.when(r.isNotNull(), F.col("timestamp"))).alias("last_return_in_slice"),
    )


def combine_states(states: DataFrame, keys: DataFrame, indicator: str,
                   thresholds: RiskThresholds = DEFAULT_RISK) -> DataFrame:
    """Risk of each series in ``keys`` from all of its slice states (series without numeric
    values get an 'unknown' row)."""
    by_slice = Window.partitionBy(*SERIES).orderBy(SLICE)
    prev_last = F.lag("last_value").over(by_slice)
    boundary = F.when(prev_last != 0, (F.col("first_value") - prev_last) / prev_last)
    with_boundary = states.withColumn("_boundary", boundary).withColumn(
        "_slice_last", F.coalesce(F.col("last_return_in_slice"), F.col("_boundary"))
    )
    b = F.col("_boundary")
    agg = with_boundary.groupBy(*SERIES).agg(
        F.sum("n_values").alias("observations"),
        (F.sum("n_returns") + F.count(b)).alias("return_observations"),
        (F.coalesce(F.sum("sum_returns"), F.lit(0.0)) + F.coalesce(F.sum(b), F.lit(0.0))).alias("_sum"),
        (F.coalesce(F.sum("sumsq_returns"), F.lit(0.0)) + F.coalesce(F.sum(b * b), F.lit(0.0))).alias("_sumsq"),
        F.max_by("_slice_last", F.when(F.col("_slice_last").isNotNull(), F.col(SLICE))).alias("_last_return"),
    )
    n = F.col("return_observations")
    mean = F.col("_sum") / n
    variance = F.greatest(F.col("_sumsq") / n - mean * mean, F.lit(0.0))
    stats = agg.withColumn("_vol", F.when(n > 0, F.sqrt(variance)))
    return keys.select(*SERIES).distinct().join(stats, list(SERIES), "left").select(
        *SERIES, F.lit(indicator).alias("indicator"), *_pick(risk_columns(thresholds), *RISK_OUTPUT)
    )


def details_states(rows: DataFrame, slice_seconds: int) -> DataFrame:
    """Per (series, slice): stored rows, time bounds and the indicator names seen."""
    from marketframe.functions.json_values import indicator_map

    sliced = with_slice(rows.select(*SERIES, "timestamp", "indicators"), slice_seconds)
    keys = F.map_keys(indicator_map("indicators"))
    return sliced.groupBy(*SERIES, SLICE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(keys)))).alias("fields"),
    )


def combine_details(states: DataFrame) -> DataFrame:
    return states.groupBy(*SERIES).agg(
        F.sum("rows").alias("count"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("fields")))).alias("indicator_fields"),
    )


def latest_states(rows: DataFrame, slice_seconds: int) -> DataFrame:
    """Per (series, slice): the latest stored row and the slice's row count."""
    sliced = with_slice(rows.select(*SERIES, "timestamp", "obs_seq", "indicators"), slice_seconds)
    return sliced.groupBy(*SERIES, SLICE).agg(
        F.max_by(F.struct("timestamp", "obs_seq", "indicators"), F.col("timestamp")).alias("latest"),
        F.count(F.lit(1)).alias("rows"),
    )


def combine_latest(states: DataFrame, indicator: str = "close") -> DataFrame:
    from marketframe.functions.json_values import json_number

    agg = states.groupBy(*SERIES).agg(
        F.max_by("latest", F.col("latest.timestamp")).alias("_latest"), F.sum("rows").alias("stored_rows")
    )
    return agg.select(
        *SERIES,
        "_latest.timestamp",
        "_latest.obs_seq",
        "_latest.indicators",
        json_number(F.col("_latest.indicators"), indicator).alias(indicator),
        "stored_rows",
    )


def forecast_states(rows: DataFrame, indicator: str, slice_seconds: int) -> DataFrame:
    """Per (series, slice): all stored rows (for position offsets), the centred moments of
    (local position, value) over the numeric rows, and the squared residuals around the
    slice's own least-squares line (summed exactly from the rows).

    Local positions count every stored row of the slice. Centred moments do not
    change when a late row elsewhere shifts positions; only the slice's offset does.
    """
    valued = with_slice(with_value(rows.select(*SERIES, "timestamp", "indicators"), indicator), slice_seconds)
    local = valued.withColumn(
        "_p", (F.row_number().over(Window.partitionBy(*SERIES, SLICE).orderBy("timestamp")) - 1).cast("double")
    )
    y, p = F.col("value"), F.col("_p")
    numeric = local.where(y.isNotNull())
    n = F.count(y)
    moments = numeric.groupBy(*SERIES, SLICE).agg(
        n.alias("n_values"),
        F.avg(p).alias("mean_p"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(p) * n).alias("m2_p"),
        (F.covar_pop(p, y) * n).alias("c_py"),
        F.max_by(y, F.col("timestamp")).alias("last_value"),
        F.max(p).alias("last_p"),
    )
    own_slope = F.coalesce(F.try_divide(F.col("c_py"), F.col("m2_p")), F.lit(0.0))
    line = moments.select(*SERIES, SLICE, own_slope.alias("_bs"), "mean_p", "mean_y")
    own_residual = y - (F.col("mean_y") + F.col("_bs") * (p - F.col("mean_p")))
    own = (
        numeric.join(line, [*SERIES, SLICE])
        .groupBy(*SERIES, SLICE)
        .agg(F.sum(own_residual * own_residual).alias("sse_own"))
    )
    counts = local.groupBy(*SERIES, SLICE).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        counts.join(moments, [*SERIES, SLICE], "left")
        .join(own, [*SERIES, SLICE], "left")
        .withColumn("n_values", F.coalesce("n_values", F.lit(0)).cast("long"))
    )


def combine_forecast(states: DataFrame, keys: DataFrame, indicator: str = "close") -> DataFrame:
    """The least-squares forecast of each series in ``keys`` from its slice moments.

    Slices merge with the parallel-moment formulas; the squared residuals are summed
    per slice around the fitted line: the slice's exact residuals around its own line,
    the part a different slope adds, and the slice mean's residual. No term cancels,
    so the error stays close to that of an explicit residual pass.
    """
    from marketframe.operators.analytics import NEED_TWO

    offset = F.coalesce(
        F.sum("n_rows").over(Window.partitionBy(*SERIES).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    placed = states.withColumn("_offset", offset).where(F.col("n_values") > 0).withColumn(
        "_xs", F.col("_offset") + F.col("mean_p")
    )
    totals = placed.groupBy(*SERIES).agg(
        F.sum("n_values").alias("_n"),
        (F.sum(F.col("n_values") * F.col("_xs")) / F.sum("n_values")).alias("_xbar"),
        (F.sum(F.col("n_values") * F.col("mean_y")) / F.sum("n_values")).alias("_ybar"),
        F.max_by(F.struct("last_value", (F.col("_offset") + F.col("last_p")).alias("last_idx")), F.col(SLICE)).alias(
            "_last"
        ),
    )
    dx = F.col("_xs") - F.col("_xbar")
    dy = F.col("mean_y") - F.col("_ybar")
    moments = placed.join(totals, list(SERIES)).groupBy(*SERIES).agg(
        F.sum(F.col("m2_p") + F.col("n_values") * dx * dx).alias("_sxx"),
        F.sum(F.col("c_py") + F.col("n_values") * dx * dy).alias("_sxy"),
    )
    fit = totals.join(moments, list(SERIES)).withColumn("_b", F.try_divide("_sxy", "_sxx")).withColumn(
        "_a", F.col("_ybar") - F.col("_b") * F.col("_xbar")
    )
    b, a = F.col("_b"), F.col("_a")
    mean_residual = F.col("mean_y") - a - b * F.col("_xs")
    # Residuals around the series line inside a slice: those around the slice's own line,
    # plus the part the difference of slopes adds; both are non-negative.
    own_slope = F.coalesce(F.try_divide(F.col("c_py"), F.col("m2_p")), b)
    within = F.coalesce(F.col("sse_own"), F.lit(0.0)) + F.col("m2_p") * (b - own_slope) * (b - own_slope)
    sse = placed.join(fit.select(*SERIES, "_a", "_b"), list(SERIES)).groupBy(*SERIES).agg(
        F.sum(within + F.col("n_values") * mean_residual * mean_residual).alias("_sse")
    )
    out = fit.join(sse, list(SERIES))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    ok = n >= 2
    return keys.select(*SERIES).distinct().join(out, list(SERIES), "left").select(
        *SERIES,
        F.lit(indicator).alias("indicator"),
        F.when(ok, n).alias("training_rows"),
        F.when(ok, F.col("_last.last_value")).alias("last_value"),
        F.when(ok, F.array(b)).alias("model_coefficients"),
        F.when(ok, a).alias("model_intercept"),
        F.when(ok, a + b * (F.col("_last.last_idx") + 1)).alias("forecast_next_value"),
        F.when(ok, F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / n)).alias("training_rmse"),
        F.when(~ok, F.lit(NEED_TWO)).alias("message"),
    )
