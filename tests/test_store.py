"""First-write-wins stores: replays add nothing and a rerun after a stop adds nothing."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from builders import DAY0, observations
from marketframe.operators import bars, store
from marketframe.plans import ingest, jobs
from marketframe.plans.warehouse import Warehouse
from marketframe.sources.landing import read_landed


def test_replay_keeps_first_content(spark):
    sub = observations(spark, [("a", "s", DAY0, {"close": 100.0}, 1, 1), ("a", "s", DAY0, {"close": 200.0}, 2, 2)])
    log = store.store_observations(sub).collect()
    assert len(log) == 1 and log[0].obs_seq == 1 and "100" in log[0].indicators
    ids = {r.obs_seq: (r.kept_obs_seq, r.inserted, r.same_content) for r in store.observation_record_ids(sub).collect()}
    assert ids == {1: (1, True, True), 2: (1, False, False)}
    conflicts = store.identity_conflicts(sub).first()
    assert (conflicts.submissions, conflicts.distinct_contents, conflicts.conflicting) == (2, 2, True)


def test_rejects_and_batch_report_cover_every_row(spark):
    sub = observations(
        spark,
        [("a", "s", DAY0, {"close": 1}, 1, 1), (None, "s", DAY0, {}, 2, 1), ("a", None, DAY0, {}, 3, 1),
         ("a", "s", None, {}, 4, 2), ("a", "s", DAY0 + timedelta(days=1), "{oops", 5, 2),
         ("a", "s", DAY0, {"close": 1}, 6, 2), ("a", "s", DAY0 + timedelta(days=2), "{}", 7, 2)],
    )
    rej = {r.obs_seq: r.reason for r in store.observation_rejects(sub).collect()}
    assert rej == {2: "missing_asset_id", 3: "missing_source_id", 4: "missing_timestamp", 5: "bad_indicators"}
    ids = {r.obs_seq for r in store.observation_record_ids(sub).collect()}
    assert ids | set(rej) == set(range(1, 8)) and not ids & set(rej)
    rep = {r.batch_id: (r.submitted, r.rejected, r.inserted, r.duplicates) for r in store.load_batch_report(sub).collect()}
    assert rep == {1: (3, 2, 1, 0), 2: (4, 2, 1, 1)}


def test_load_twice_adds_nothing(spark, sf001, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    submitted = read_landed(spark, sf001, "observations")
    first = ingest.load_observation_log(wh, submitted).count()
    again = ingest.load_observation_log(wh, submitted).count()
    assert first == again == jobs.stored_observations(spark, sf001).count()
    assert wh.read("quarantine_observations").count() == store.observation_rejects(submitted).count()


def test_daily_bar_load_reruns_add_nothing(spark, sf001, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    files = read_landed(spark, sf001, "bar_files")
    report = ingest.ingest_daily_bars(wh, files).collect()
    stored = wh.read("observations").count()
    assert stored == sum(r.bars_inserted for r in report)
    ingest.ingest_daily_bars(wh, files)
    assert wh.read("observations").count() == stored
    assert wh.read("sources").count() == 1


def test_bar_observations_name_their_file_and_provider(spark, sf001, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    files = read_landed(spark, sf001, "bar_files")
    provider = bars.BarProvider(source_id="b", provider="made-up", name="Bars", url="https://b.test/?a=1", license="free")
    inserted = {r.file_id: r.bars_inserted for r in ingest.ingest_daily_bars(wh, files, provider).collect() if r.bars_inserted}
    rows = ingest.bar_observation_lineage(wh, "b").collect()
    assert inserted and Counter(r.file_id for r in rows) == inserted
    assert {(r.source_name, r.vendor_type, r.api_url, r.license, r.provenance_provider, r.provenance_url) for r in rows} == {
        ("Bars", "public_rest_csv", provider.url, "free", "made-up", provider.url)
    }
    typed = {(r.file_id, r.line_no): r for r in bars.typed_bars(files).collect()}
    for r in rows:
        bar = typed[r.file_id, r.line_no]
        assert (r.close, r.timestamp, r.provenance_date) == (bar.close, bar.timestamp, bar.date_text)
