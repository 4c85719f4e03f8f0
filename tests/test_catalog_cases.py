"""As-of catalog behaviour on small made-up logs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from builders import assets, sources
from marketframe.operators import store, temporal

UTC = timezone.utc


def t(y, m, d):
    return datetime(y, m, d, tzinfo=UTC)


def stored_assets(spark, rows):
    return store.store_assets(assets(spark, rows))


def test_versions_as_of_and_history(spark):
    log = stored_assets(
        spark,
        [dict(asset_id="x", name="Old", valid_from=t(2026, 1, 1)), dict(asset_id="x", name="New", valid_from=t(2026, 2, 1))],
    )
    assert temporal.asset_state_as_of(log).first().name == "New"
    assert temporal.asset_state_as_of(log, t(2026, 1, 15)).first().name == "Old"
    hist = temporal.asset_history(log).orderBy("history_position").collect()
    assert [h.name for h in hist] == ["Old", "New"]
    assert temporal.asset_state_as_of(log, t(2025, 1, 1)).count() == 0


def test_deactivation_hides_and_page_skips_hidden(spark):
    rows = [dict(asset_id=a, valid_from=t(2026, 1, 1)) for a in ("AAA", "BBB", "CCC")]
    rows.append(dict(asset_id="BBB", record_kind="availability_marker", valid_from=t(2026, 2, 1), reason="delisted"))
    log = stored_assets(spark, rows)
    assert [r.asset_id for r in temporal.assets_as_of(log).orderBy("list_rank").collect()] == ["AAA", "CCC"]
    assert temporal.assets_as_of(log, t(2026, 1, 15)).count() == 3
    page = temporal.assets_page(log, offset=1, limit=1).collect()
    assert [(p.list_rank, p.asset_id) for p in page] == [(1, "CCC")]
    page_before = temporal.assets_page(log, t(2026, 1, 15), offset=1, limit=1).collect()
    assert [p.asset_id for p in page_before] == ["BBB"]
    probes = spark.createDataFrame([(1, "BBB", "s", None), (2, "BBB", "s", t(2026, 1, 2))],
                                   "probe_id bigint, asset_id string, source_id string, as_of timestamp")
    found = {r.probe_id: r.found for r in temporal.lookup_assets(probes, log).collect()}
    assert found == {1: False, 2: True}


def test_future_marker_tie_and_reactivation(spark):
    log = stored_assets(
        spark,
        [
            dict(asset_id="f", valid_from=t(2026, 1, 1)),
            dict(asset_id="f", record_kind="availability_marker", valid_from=t(2099, 1, 1)),
            dict(asset_id="tie", valid_from=t(2026, 1, 1)),
            dict(asset_id="tie", record_kind="availability_marker", valid_from=t(2026, 1, 1)),
            dict(asset_id="r", valid_from=t(2026, 1, 1)),
            dict(asset_id="r", record_kind="availability_marker", valid_from=t(2026, 2, 1)),
            dict(asset_id="r", name="again", valid_from=t(2026, 3, 1)),
        ],
    )
    state = {r.asset_id: r.status for r in temporal.asset_state_as_of(log).collect()}
    assert state == {"f": "inactive", "tie": "inactive", "r": "active"}
    mid = {r.asset_id: r.status for r in temporal.asset_state_as_of(log, t(2050, 1, 1)).collect()}
    assert mid["f"] == "active"
    exact = {r.asset_id: r.status for r in temporal.asset_state_as_of(log, t(2099, 1, 1)).collect()}
    assert exact["f"] == "inactive"
    hist = temporal.asset_history(log).where("asset_id = 'tie'").orderBy("history_position").collect()
    assert [h.record_kind for h in hist] == ["version", "availability_marker"]
    iv = temporal.asset_activity_intervals(log).orderBy("asset_id", "active_from").collect()
    got = [(r.asset_id, r.active_from.year, r.active_until and (r.active_until.year, r.active_until.month)) for r in iv]
    assert got == [("f", 2026, (2099, 1)), ("r", 2026, (2026, 2)), ("r", 2026, None)]
    report = {r.asset_id: r for r in temporal.deactivation_report(log).collect()}
    assert report["r"].reactivated_at.month == 3 and report["tie"].reactivated_at is None
    assert report["f"].reason == "not available anymore"


def test_first_write_wins_and_undated_last(spark):
    log = stored_assets(
        spark,
        [
            dict(asset_id="a", name="first", valid_from=t(2026, 1, 1)),
            dict(asset_id="a", name="second", valid_from=t(2026, 1, 1), batch_id=2),
            dict(asset_id="u", name="one"),
            dict(asset_id="u", name="two"),
        ],
    )
    names = {r.asset_id: r.name for r in log.collect()}
    assert names == {"a": "first", "u": "two"}


def test_rejects_name_first_missing_field(spark):
    rows = assets(spark, [dict(asset_id="ok", valid_from=t(2026, 1, 1))]).unionByName(
        assets(spark, [dict(asset_id="m", record_kind="availability_marker")])
    ).unionByName(
        assets(spark, [dict(asset_id="v", valid_from=t(2026, 1, 1))]).withColumn("region", F.lit(None).cast("string"))
    )
    rej = {r.asset_id: r.reason for r in store.catalog_rejects(rows).collect()}
    assert rej == {"m": "missing_valid_from", "v": "missing_region"}


def test_source_versions(spark):
    log = store.store_sources(
        sources(
            spark,
            [dict(source_id="p", name="Old", valid_from=t(2026, 1, 1)), dict(source_id="p", name="New", valid_from=t(2026, 2, 1)),
             dict(source_id="P", name="Other", valid_from=t(2026, 1, 1))],
        )
    )
    listed = {r.source_id: r.name for r in temporal.sources_as_of(log).collect()}
    assert listed == {"p": "New", "P": "Other"}
    assert {r.source_id: r.name for r in temporal.sources_as_of(log, t(2026, 1, 15)).collect()}["p"] == "Old"
    assert log.where("vendor_type = 'sample'").count() == 3


def test_catalog_changes_between_is_symmetric(spark):
    log = stored_assets(
        spark,
        [
            dict(asset_id="keep", valid_from=t(2026, 1, 1)),
            dict(asset_id="new", valid_from=t(2026, 3, 1)),
            dict(asset_id="gone", valid_from=t(2026, 1, 1)),
            dict(asset_id="gone", record_kind="availability_marker", valid_from=t(2026, 2, 1)),
            dict(asset_id="chg", valid_from=t(2026, 1, 1)),
            dict(asset_id="chg", name="renamed", valid_from=t(2026, 2, 15)),
        ],
    )
    fwd = {r.asset_id: r.change for r in temporal.catalog_changes_between(log, t(2026, 1, 15), t(2026, 4, 1)).collect()}
    assert fwd == {"new": "added", "gone": "removed", "chg": "changed"}
    back = {r.asset_id: r.change for r in temporal.catalog_changes_between(log, t(2026, 4, 1), t(2026, 1, 15)).collect()}
    assert back == {"new": "removed", "gone": "added", "chg": "changed"}


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 977).alias("k"), F.col("id").alias("v")).repartition(7)
    ranked = temporal.global_rank(df, F.desc("k"), F.asc("v"))
    got = [r.v for r in ranked.orderBy("list_rank").collect()]
    want = [r.v for r in df.orderBy(F.desc("k"), F.asc("v")).collect()]
    assert got == want
    assert ranked.agg(F.min("list_rank"), F.max("list_rank")).first() == (0, 4999)


def test_one_asset_with_many_versions_markers_and_probes(spark):
    """A version every hour, a marker half an hour after each: work must not grow with versions times probes."""
    n, start = 20_000, 1_600_000_000
    at = f"timestamp_seconds({start} + id * 1800)"
    log = spark.range(2 * n).selectExpr(
        "'a' asset_id", "id asset_seq", f"{at} valid_from", "if(id % 2 = 0, 'version', 'availability_marker') record_kind",
        *[f"concat('{c}', id) {c}" for c in ("symbol", "name", "asset_class", "region", "currency", "description",
                                             "attributes", "status", "reason")],
    )
    # Probe i asks a second after row i % 2n; those after a marker find nothing.
    probes = spark.range(5 * n).selectExpr(
        "id probe_id", "'a' asset_id", f"timestamp_seconds({start} + (id % {2 * n}) * 1800 + 1) as_of"
    )
    got = temporal.lookup_assets(probes, log)
    right = got.where(f"if(probe_id % 2 = 0, found and asset_seq = probe_id % {2 * n}, not found and asset_seq is null)")
    assert got.count() == right.count() == 5 * n
    report = temporal.deactivation_report(log)
    assert report.count() == n
    assert report.where("known_asset and unix_seconds(reactivated_at) = unix_seconds(valid_from) + 1800").count() == n - 1


def test_a_version_at_the_time_of_a_marker_does_not_reactivate(spark):
    marker = dict(record_kind="availability_marker")
    log = stored_assets(spark, [
        dict(asset_id="x", valid_from=t(2026, 1, 1)), dict(asset_id="x", valid_from=t(2026, 1, 1), **marker),
        dict(asset_id="x", valid_from=t(2027, 1, 1)), dict(asset_id="y", valid_from=t(2026, 1, 1), **marker),
    ])
    got = {r.asset_id: r for r in temporal.deactivation_report(log).collect()}
    assert got["x"].reactivated_at == datetime(2027, 1, 1) and got["x"].known_asset
    assert got["y"].reactivated_at is None and not got["y"].known_asset
