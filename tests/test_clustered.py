"""A clustered log gives the same statistics without moving its rows."""

from __future__ import annotations

import re
import uuid

from helpers import assert_same_rows
from marketframe.operators import analytics, series
from marketframe.plans import clustered, jobs


def test_statistics_move_no_rows_of_a_clustered_log(spark, sf001):
    stored = jobs.stored_observations(spark, sf001, jobs.ANALYTIC_PAYLOAD)
    name = f"observations_{uuid.uuid4().hex}"
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        log = clustered.write_clustered_log(stored, name)
        assert series.has_slice(log, series.DEFAULT_SLICE_SECONDS)
        risk = analytics.series_risk(log)
        assert_same_rows(analytics.series_risk(stored).toPandas(), risk.toPandas(), rel=1e-9)
        plan = analytics.series_risk(log)._jdf.queryExecution().executedPlan().toString()
        exchanges = [match.end() for match in re.finditer(r"\bExchange ", plan)]
        # Whatever is moved was aggregated between the scan and the exchange.
        assert exchanges and all("Aggregate(" in plan[at:].split("FileScan")[0] for at in exchanges), plan
        # The rows themselves go from the scan through their window into the join.
        assert "Exchange" not in plan.split("FileScan")[0].split("SortMergeJoin")[-1], plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_buckets_follow_the_size():
    assert [clustered.buckets_for(n) for n in (0, 10**6, 10**9, 10**11)] == [8, 8, 256, 32768]
