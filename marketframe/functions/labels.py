"""Labels derived from series statistics.

Thresholds are parameters; the defaults are the published ones:
trend is 'up' above +1 percent and 'down' below -1 percent; risk is 'high'
at volatility >= 0.04 or last return <= -0.05, 'medium' at volatility >= 0.02
or last return <= -0.025, otherwise 'low'.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RiskThresholds:
    """Cut points of the risk label; volatility is not annualised."""

    high_volatility: float = 0.04
    high_drop: float = -0.05
    medium_volatility: float = 0.02
    medium_drop: float = -0.025


DEFAULT_RISK = RiskThresholds()


def percent_change(first: Column, last: Column) -> Column:
    """(last - first) / first * 100, or 0 when first is 0; a negative first flips the sign."""
    return F.when(first == 0, F.lit(0.0)).otherwise((last - first) / first * 100.0)


def trend_direction(pct: Column, up_above: float = 1.0, down_below: float = -1.0) -> Column:
    """'up', 'down' or 'flat' from a percent change; null stays null."""
    return (
        F.when(pct > up_above, F.lit("up"))
        .when(pct < down_below, F.lit("down"))
        .when(pct.isNotNull(), F.lit("flat"))
    )


def risk_level(volatility: Column, last_return: Column, t: RiskThresholds = DEFAULT_RISK) -> Column:
    """'high', 'medium' or 'low', decided on unrounded values; null inputs count as 0."""
    vol = F.coalesce(volatility, F.lit(0.0))
    ret = F.coalesce(last_return, F.lit(0.0))
    return (
        F.when((vol >= t.high_volatility) | (ret <= t.high_drop), F.lit("high"))
        .when((vol >= t.medium_volatility) | (ret <= t.medium_drop), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
