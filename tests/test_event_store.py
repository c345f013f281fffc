"""Writers that share one event store keep each other's rows, and results follow changed inputs.

All log lines and CSV records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from shoplens.plans.ingest import (backfill_from_archive, ingest_tracking_lines, replace_from_latest_loads,
                                   upsert_csv_loads)
from shoplens.plans.similarity_jobs import run_cooccurrence_counts
from shoplens.session import new_work_dir
from shoplens.sources.event_store import EventStore

NOW = dt.datetime(2026, 9, 1)


def view_line(event: str, user: str, product: str) -> str:
    fields = ["ProductDetailPageViewEvent", "s", event, "t", user, "x", "x", "x", product, "1", "1", "EUR", "/", "", "c1"]
    return ",".join(fields)


def log(spark, drop: str, *lines: str, day: int = 0):
    at = NOW + dt.timedelta(days=day)
    return spark.createDataFrame([(drop, at, line) for line in lines], "drop_name string, arrived_at timestamp_ntz, line string")


def load(spark, load_id: int, *keys: str, values: str = "1,A,c1", day: int = 0):
    at = NOW + dt.timedelta(days=day)
    return spark.createDataFrame([(load_id, "view", at, f"{k},{values}") for k in keys],
                                 "load_id bigint, target string, loaded_at timestamp_ntz, record string")


def keys(store) -> set[str]:
    return {r.event_key for r in store.read_events("view").collect()}


@pytest.fixture
def store(spark):
    return EventStore(spark, new_work_dir(spark, "store-test"))


LOGGED = {"1_1_A_c1", "2_1_B_c1"}


def test_log_then_csv_load(spark, store):
    lines = log(spark, "f1", view_line("1", "1", "A"), view_line("2", "1", "B"))
    for _ in range(2):                                  # the second time is a retry
        ingest_tracking_lines(store, lines)
        upsert_csv_loads(store, load(spark, 1, "k1"))
    assert keys(store) == LOGGED | {"k1"}
    assert store.archived_lines().count() == 2


def test_new_lines_are_archived_without_a_sort(spark, store, monkeypatch, capsys):
    archive = EventStore.archive_lines
    monkeypatch.setattr(EventStore, "archive_lines", lambda self, lines, batch: lines.explain() or archive(self, lines, batch))
    for drop in ("f1", "f2"):
        ingest_tracking_lines(store, log(spark, drop, view_line(drop[1], "1", "A")))
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin [drop_name") == 2 and "SortMergeJoin [drop_name" not in plans
    assert store.archived_lines().count() == 2


def test_csv_loads_around_a_compaction(spark, store):
    upsert_csv_loads(store, load(spark, 1, "k1"))
    upsert_csv_loads(store, load(spark, 2, "k2"))
    store.compact("view")
    upsert_csv_loads(store, load(spark, 3, "k3"))
    assert keys(store) == {"k1", "k2", "k3"}


def test_backfill_then_stream_batch(spark, store):
    ingest_tracking_lines(store, log(spark, "f1", view_line("1", "1", "A")))
    for _ in range(2):
        ingest_tracking_lines(store, log(spark, "f2", view_line("2", "1", "B")))
    assert keys(store) == LOGGED


def test_late_csv_load_after_a_compaction(spark, store):
    upsert_csv_loads(store, load(spark, 1, "k1", "both"))
    upsert_csv_loads(store, load(spark, 3, "k3", "both", values="3,C,c3"))
    store.compact("view")
    upsert_csv_loads(store, load(spark, 2, "k2", "both", values="2,B,c2"))
    rows = {r.event_key: r.product_id for r in store.read_events("view").collect()}
    assert rows == {"k1": "A", "k2": "B", "k3": "C", "both": "C"}


@pytest.mark.parametrize("compacted", [False, True])
def test_the_row_stored_later_is_in_force(spark, store, compacted):
    key = "1_1_A_c1"
    upsert_csv_loads(store, load(spark, 1, key, values="9,old,c9"))
    if compacted:
        store.compact("view")
    ingest_tracking_lines(store, log(spark, "f1", view_line("1", "1", "A"), day=9))
    assert [(r.product_id, r.source) for r in store.in_force("view").collect()] == [("A", "log")]
    upsert_csv_loads(store, load(spark, 2, key, values="9,new,c9", day=9))      # at the same time: the CSV row
    assert [(r.product_id, r.source) for r in store.in_force("view").collect()] == [("new", "csv")]
    upsert_csv_loads(store, load(spark, 3, key, values="9,newest,c9", day=8))   # applied last of the CSV loads
    assert [(r.product_id, r.source) for r in store.in_force("view").collect()] == [("A", "log")]


def test_a_load_that_stopped_leaves_nothing_visible(spark, store, monkeypatch):
    lines = log(spark, "f1", view_line("1", "1", "A"), "ProductDetailPageViewEvent,short")

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            ingest_tracking_lines(store, lines)
    assert keys(store) == set() and store.archived_lines().isEmpty() and store.quarantine().isEmpty()
    ingest_tracking_lines(store, lines)
    assert keys(store) == {"1_1_A_c1"} and store.archived_lines().count() == 2 and store.quarantine().count() == 1


def test_backfill_of_another_event_type(spark, store):
    def removal(event: str) -> str:
        return view_line(event, "1", "A").replace("ProductDetailPageViewEvent", "RemoveFromCartEvent")

    ingest_tracking_lines(store, log(spark, "f1", view_line("1", "1", "A"), removal("2"), removal("2"), "RemoveFromCartEvent,short"))
    for _ in range(2):                                  # the second time there is nothing new
        backfill_from_archive(store)
        assert store.rows("removefromcart").count() == 1
    ingest_tracking_lines(store, log(spark, "f2", removal("3")))
    backfill_from_archive(store)
    assert {r.event_key for r in store.read_events("removefromcart").collect()} == {"2_1_A_c1", "3_1_A_c1"}
    assert keys(store) == {"1_1_A_c1"} and store.archived_lines().count() == 5
    assert [r.record for r in store.quarantine().collect()] == ["RemoveFromCartEvent,short"]


def test_full_refresh_drops_every_writers_rows(spark, store):
    for i in range(3):
        ingest_tracking_lines(store, log(spark, f"f{i}", view_line(str(i), "1", "A")))
    for _ in range(2):
        replace_from_latest_loads(store, load(spark, 2, "new"))
    assert keys(store) == {"new"}
    ingest_tracking_lines(store, log(spark, "later", view_line("9", "1", "Z")))
    assert keys(store) == {"new", "9_1_Z_c1"}


def test_results_follow_a_changed_table(spark):
    root = new_work_dir(spark, "changed-table")
    log(spark, "f1", view_line("1", "1", "A"), view_line("2", "1", "B")).write.parquet(f"{root}/tracking_lines.parquet")
    assert run_cooccurrence_counts(spark, root).count() == 1
    log(spark, "f2", view_line("3", "1", "C")).write.mode("append").parquet(f"{root}/tracking_lines.parquet")
    assert run_cooccurrence_counts(spark, root).count() == 3


def test_stored_batches_are_compressed_well(spark):
    store = EventStore(spark, f"{new_work_dir(spark, 'shop')}/store")
    batch = ingest_tracking_lines(store, log(spark, "a", view_line("1", "7", "A")))
    for table in ("archive", "events"):
        files = spark.read.option("recursiveFileLookup", "true").parquet(f"{store.root}/{table}/batch={batch}").inputFiles()
        assert files and all(name.endswith(".zstd.parquet") for name in files)
