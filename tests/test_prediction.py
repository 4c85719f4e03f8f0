"""The risk prediction is split in time and orders series at least as well as last month's volatility."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import builders
from marketframe.operators import analytics, prediction, store
from marketframe.plans import jobs

SPLIT = "2025-07-01"


def area_under_curve(scores, high) -> float:
    """The share of (high, not high) pairs that the scores order rightly."""
    ranks = scores.rank()
    n_high = int(high.sum())
    return (ranks[high].sum() - n_high * (n_high + 1) / 2) / (n_high * (len(high) - n_high))


def test_it_beats_last_months_volatility(spark, data_dir):
    stored = jobs.analytic_observations(spark, f"{data_dir}/sf0.1")
    months = analytics.monthly_risk(stored).select(
        "asset_id", "source_id", F.add_months("month", 1).alias("month"), "volatility", "risk"
    )
    predicted = prediction.predict_high_risk(stored, SPLIT)
    both = predicted.join(months, ["asset_id", "source_id", "month"]).toPandas()
    # One row for each month that follows one with a label, and none besides.
    assert len(both) == predicted.count() == months.where((F.col("risk") != "unknown") & (F.col("month") >= SPLIT)).count()
    known = both[both.actual_high.notna()]
    high = known.actual_high.astype(bool)
    assert len(known) > 1000
    assert area_under_curve(known.high_probability, high) > area_under_curve(known.volatility, high)


def test_later_observations_change_nothing(spark, sf001):
    stored = jobs.stored_observations(spark, sf001)
    upto = "2025-10-01"
    keys = ["asset_id", "source_id", "month"]
    whole = prediction.predict_high_risk(stored, SPLIT).where(F.col("month") <= upto).toPandas().set_index(keys)
    cut = prediction.predict_high_risk(stored.where(F.col("timestamp") < upto), SPLIT).toPandas().set_index(keys)
    assert len(cut) == len(whole) > 0
    assert (cut.high_probability.sort_index() == whole.high_probability.sort_index()).all()
    assert cut.actual_high.xs(cut.index.get_level_values("month").max(), level="month").isna().all()


@pytest.mark.parametrize(("split", "chance"), [("2026-06-01", None), ("2026-07-01", 1.0)])
def test_without_labels_or_with_one_kind_only(spark, split, chance):
    # Ninety days from May 2026 on, rising and falling by a tenth: every month is labelled high.
    stored = store.store_observations(builders.series_of(spark, [100 + 10 * (i % 2) for i in range(90)], step=timedelta(days=1)))
    rows = prediction.predict_high_risk(stored, split).orderBy("month").collect()
    assert [row.actual_high for row in rows][-1] is None
    assert all(row.high_probability == (chance if chance is None else pytest.approx(chance)) for row in rows)
    assert len(rows) == (3 if chance is None else 2)
