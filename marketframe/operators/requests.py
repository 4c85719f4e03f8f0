"""Answers to many questions about stored series at once.

A request names a series and a time and asks for the statistics of the period before it. Many
requests may concern one series, and their periods overlap, so none of them reads the rows of its
period. Instead, rows are summed up once per series and time slice in a *state* that can be merged
with the state of the rows after it. Slices divide the period evenly, so a request's period always
consists of the end of one slice, a fixed number of whole slices and the start of another:

- the states of both ends come from running aggregates over rows and requests in time order, and
  only in slices that a request cuts;
- whole slices are merged once for all requests that end in the same slice.

The work follows the number of rows plus the number of requests, never their product.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import DEFAULT_RISK, RiskThresholds, percent_change, trend_direction
from marketframe.operators import temporal
from marketframe.operators.analytics import risk_columns
from marketframe.operators.series import DEFAULT_SLICE_SECONDS, SERIES, numeric_values, series_columns

DEFAULT_PERIOD = timedelta(days=90)

MICROSECOND = timedelta(microseconds=1)

# Stands for the time and the slice of a request that has no time, so that keys have no nulls.
NO_END = 2**63 - 1


def _until() -> Column:
    """The time that a request asks for, in microseconds."""
    return F.coalesce(F.unix_micros("as_of"), F.lit(NO_END)).alias("until")


def slices_a_period(period: timedelta, widest: timedelta = timedelta(seconds=DEFAULT_SLICE_SECONDS)) -> int:
    """Into how many equal slices a period is cut: as few as keep them within ``widest``, where whole microseconds allow it."""
    micros = period // MICROSECOND
    least = -(-micros // (widest // MICROSECOND))
    return next((n for n in range(least, 4 * least) if micros % n == 0), 1)


def _state(value: Column, time: Column, change: Column, over=lambda column: column) -> Column:
    """What is known of some values of a series in time order; ``change`` is the return between two of them.

    ``over`` turns each aggregate into one over a window.
    """
    valued, changed = F.when(value.isNotNull(), time), F.when(change.isNotNull(), time)
    returns = over(F.count(change))
    return F.struct(
        over(F.count(value)).alias("count"),
        over(F.sum(value)).alias("total"),
        over(F.min(value)).alias("min"),
        over(F.max(value)).alias("max"),
        over(F.min_by(value, valued)).alias("first"),
        over(F.max_by(value, valued)).alias("last"),
        returns.alias("returns"),
        F.coalesce(over(F.avg(change)), F.lit(0.0)).alias("mean_return"),
        F.coalesce(over(F.var_pop(change)) * returns, F.lit(0.0)).alias("squares"),
        over(F.max_by(change, changed)).alias("last_return"),
    )


def merge_states(before: Column, after: Column) -> Column:
    """The state of two successive stretches of a series, with the return from the one to the other."""
    bridge = F.when(before["last"] != 0, (after["first"] - before["last"]) / before["last"])
    bridges = F.when(bridge.isNotNull(), 1).otherwise(0)
    step = F.coalesce(bridge, F.lit(0.0))
    returns = before["returns"] + after["returns"] + bridges
    mean = F.coalesce(F.try_divide(
        before["returns"] * before["mean_return"] + after["returns"] * after["mean_return"] + step, returns
    ), F.lit(0.0))

    def moved(n: Column, old_mean: Column) -> Column:
        return n * (old_mean - mean) * (old_mean - mean)

    both = F.struct(
        (before["count"] + after["count"]).alias("count"),
        (before["total"] + after["total"]).alias("total"),
        F.least(before["min"], after["min"]).alias("min"),
        F.greatest(before["max"], after["max"]).alias("max"),
        before["first"].alias("first"),
        after["last"].alias("last"),
        returns.alias("returns"),
        mean.alias("mean_return"),
        (before["squares"] + after["squares"] + moved(before["returns"], before["mean_return"])
         + moved(after["returns"], after["mean_return"]) + moved(bridges, step)).alias("squares"),
        F.coalesce(after["last_return"], bridge, before["last_return"]).alias("last_return"),
    )
    empty_before, empty_after = (F.coalesce(state["count"], F.lit(0)) == 0 for state in (before, after))
    return F.when(empty_before, after).when(empty_after, before).otherwise(both)


def merged(states: Column) -> Column:
    """One state from an array of successive ones."""
    return F.aggregate(F.slice(states, 2, F.greatest(F.size(states) - 1, F.lit(0))), F.get(states, F.lit(0)), merge_states)


def _cut(rows: DataFrame, cuts: DataFrame, width: int, name: str, upto: bool) -> DataFrame:
    """The state of the values between each cut and the start (``upto``) or end of the slice that it falls in.

    ``cuts`` has the series keys and a time ``at``; a value at that very time belongs to the state.
    """
    asked = cuts.select(*SERIES, _slice(width), "at").distinct()
    in_slice = Window.partitionBy(*SERIES, "slice")
    known = rows.join(asked.select(*SERIES, "slice").distinct(), [*SERIES, "slice"], "left_semi")
    # Seen from the cut, a return belongs to the later of its values, or to the earlier one if time runs backwards.
    other = (F.lag("value") if upto else F.lead("value")).over(in_slice.orderBy("at"))
    old, new = (other, F.col("value")) if upto else (F.col("value"), other)
    known = known.withColumns({"change": F.when(old != 0, (new - old) / old), "asked": F.lit(False)})
    together = known.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = in_slice.orderBy(F.asc("at") if upto else F.desc("at"), "asked").rowsBetween(Window.unboundedPreceding, 0)
    # Aggregates by time see the rows in their true order, whichever way the window runs.
    state = _state(F.col("value"), F.col("at"), F.col("change"), lambda column: column.over(so_far))
    return together.withColumn(name, state).where("asked").select(*SERIES, "at", name)


def _slice(width: int, time: str = "at") -> Column:
    """Index of the slice that a time in microseconds falls in; only whole multiples are divided, so no digit is lost."""
    return ((F.col(time) - F.pmod(F.col(time), F.lit(width))) / F.lit(width)).cast("long").alias("slice")


def period_states(stored: DataFrame, requests: DataFrame, indicator: str, period: timedelta | None) -> DataFrame:
    """The ``state`` of the values in the period of every distinct request: series keys and ``until``."""
    length = period // MICROSECOND if period else None
    parts = slices_a_period(period) if period else None
    width = length // parts if period else DEFAULT_SLICE_SECONDS * 1_000_000
    asked = requests.select(*SERIES, _until()).distinct()
    wanted = series_columns(stored, "timestamp", "indicators").join(asked.select(*SERIES).distinct(), list(SERIES), "left_semi")
    values = numeric_values(wanted.select(*SERIES, F.unix_micros("timestamp").alias("at"), "indicators"), indicator)
    rows = values.select(*SERIES, _slice(width), "at", "value")
    before = F.lag("value").over(Window.partitionBy(*SERIES, "slice").orderBy("at"))
    change = F.when(before != 0, (F.col("value") - before) / before)
    slices = rows.withColumn("change", change).groupBy(*SERIES, "slice").agg(
        _state(F.col("value"), F.col("at"), F.col("change")).alias("state")
    )

    # Whole slices, merged once for all requests that end in the same slice; a request without a time takes them all.
    last = F.when(F.col("until") == NO_END, F.lit(NO_END)).otherwise(_slice(width, "until"))
    asked = asked.withColumn("upto", last)
    inside = F.col("slice") < F.col("upto")
    if period:
        inside = inside & ((F.col("upto") == NO_END) | (F.col("slice") > F.col("upto") - parts))
    middle = asked.select(*SERIES, "upto").distinct().join(slices, list(SERIES)).where(inside).groupBy(*SERIES, "upto").agg(
        merged(F.transform(F.array_sort(F.collect_list(F.struct("slice", "state"))), lambda s: s["state"])).alias("middle")
    )
    answers = asked.join(middle, [*SERIES, "upto"], "left")

    timed = asked.where(F.col("until") != NO_END)
    ending = _cut(rows, timed.select(*SERIES, F.col("until").alias("at")), width, "ending", upto=True)
    answers = answers.join(ending.withColumnRenamed("at", "until"), [*SERIES, "until"], "left")
    pieces = [F.col("middle"), F.col("ending")]
    if period:
        since = (F.col("until") - length).alias("at")
        starting = _cut(rows, timed.select(*SERIES, since), width, "starting", upto=False)
        answers = answers.withColumn("at", since).join(starting, [*SERIES, "at"], "left")
        pieces = [F.col("starting"), *pieces]
    return answers.select(*SERIES, "until", merged(F.array_compact(F.array(*pieces))).alias("state"))


def answer_requests(
    requests: DataFrame, stored: DataFrame, assets: DataFrame, sources: DataFrame, indicator: str = "close",
    period: timedelta | None = DEFAULT_PERIOD, thresholds: RiskThresholds = DEFAULT_RISK,
) -> DataFrame:
    """Names, summary, trend and risk for every request (``probe_id``, ``asset_id``, ``source_id``, ``as_of``).

    The statistics cover the stored values of the series from ``as_of - period`` to ``as_of``, both included, or all of
    them when ``as_of`` is null; without ``period`` there is no lower bound. They don't depend on the catalogs: a series
    that no catalog describes is answered too, and a series that isn't stored has the count 0.
    """
    named = temporal.lookup_assets(requests, assets).select(
        "probe_id", F.col("found").alias("asset_found"), F.col("name").alias("asset_name")
    )
    provided = temporal.lookup_sources(requests, sources).select(
        "probe_id", F.col("found").alias("source_found"), F.col("name").alias("source_name")
    )
    states = period_states(stored, requests, indicator, period)
    known = requests.select("probe_id", *SERIES, "as_of", _until()).join(states, [*SERIES, "until"], "left").select(
        "probe_id", *SERIES, "as_of", "state.*"
    )
    count = F.coalesce("count", F.lit(0))
    change = percent_change(F.col("first"), F.col("last"))
    returns = F.col("returns")
    risk = risk_columns(thresholds)
    figures = known.withColumns({
        "observations": count,
        "return_observations": returns,
        "_vol": F.when(returns > 0, F.sqrt(F.col("squares") / returns)),
        "_last_return": F.col("last_return"),
    })
    return figures.join(named, "probe_id").join(provided, "probe_id").select(
        "probe_id", *SERIES, "as_of", "asset_found", "asset_name", "source_found", "source_name",
        count.alias("count"), "min", "max", (F.col("total") / count).alias("average"), "first", "last",
        F.when(count >= 2, trend_direction(change)).otherwise(F.lit("unknown")).alias("direction"),
        risk["volatility"].alias("volatility"), risk["last_return"].alias("last_return"), risk["risk"].alias("risk"),
    )
