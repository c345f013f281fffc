"""Erased users leave no trace in a shop's event tables, archive, quarantine and results.

All log lines, CSV records and user ids here are made up for the tests.
"""

from __future__ import annotations

from dataclasses import replace

import pytest

from shoplens.config import DEFAULTS
from shoplens.plans.erasure import copy_without_users, erase_users
from shoplens.plans.ingest import ingest_tracking_lines, upsert_csv_loads
from shoplens.plans.rebuild import SavedRun
from shoplens.session import new_work_dir
from shoplens.sources.event_store import EventStore
from tests.test_event_store import load, log, view_line

GONE = 7


def contents(store) -> dict[str, list]:
    return {"events": sorted(map(tuple, store.in_force().collect())),
            "archive": sorted(map(tuple, store.archived_lines().collect())),
            "quarantine": sorted(map(tuple, store.quarantine().collect())),
            "ledger": sorted(map(tuple, store.ledger().collect()))}


@pytest.fixture
def store(spark):
    store = EventStore(spark, new_work_dir(spark, "store-test"))
    ignored = view_line("5", "7", "A").replace("ProductDetailPageViewEvent", "SearchEvent")
    ingest_tracking_lines(store, log(
        spark, "f1", view_line("1", "1", "A"), view_line("2", "007", "A"), view_line("3", " 7 ", "B"), view_line("4", "77", "B"), ignored,
        "ProductDetailPageViewEvent,s,6,t,7", "ProductDetailPageViewEvent,s,6,t,8", "short"))
    # k1: theirs is replaced; k2: theirs is in force over another user's row; the last ones are malformed
    upsert_csv_loads(store, load(spark, 1, "k1", values="7,A,c1", day=1).union(load(spark, 1, "k2", values="2,A,c1", day=1)))
    upsert_csv_loads(store, load(spark, 2, "k1", values="2,B,c1", day=2).union(load(spark, 2, "k2", values="07,B,c1", day=2))
                     .union(load(spark, 2, "k3", values="7,B", day=2)).union(load(spark, 2, "k4", values="8,B", day=2)))
    return store


def test_nothing_of_an_erased_user_is_kept(spark, store):
    before = contents(store)
    copy = copy_without_users(store, new_work_dir(spark, "store-test"), [GONE])
    kept = contents(copy)
    assert {r[1] for r in kept["events"]} == {"1_1_A_c1", "4_77_B_c1", "k1"}
    assert set(kept["events"]) <= set(before["events"])
    assert [r.user_id for r in copy.rows().where("event_key = 'k1'").collect()] == ["2"]
    assert sorted(line.split(",")[4:5] for _, _, line in kept["archive"]) == [[], ["1"], ["77"], ["8"]]
    assert sorted(r[2] for r in kept["quarantine"]) == ["ProductDetailPageViewEvent,s,6,t,8", "k4,8,B"]
    assert kept["ledger"] == before["ledger"]
    assert contents(store) == before

    again = copy_without_users(copy, new_work_dir(spark, "store-test"), [GONE, 123456])
    assert contents(again) == kept


def test_files_taken_in_before_do_not_come_back(spark, store):
    copy = copy_without_users(store, new_work_dir(spark, "store-test"), [GONE])
    before = contents(copy)["events"]
    ingest_tracking_lines(copy, log(spark, "f1", view_line("2", "7", "A")))
    upsert_csv_loads(copy, load(spark, 2, "k2", values="7,B,c1", day=2))
    assert contents(copy)["events"] == before


def test_results_are_rebuilt_without_them(spark, store):
    shop = new_work_dir(spark, "shop-test")
    erase_users(store, shop, [GONE], replace(DEFAULTS, als_rank=2, als_iterations=2))
    run = SavedRun.latest(spark, f"{shop}/runs")
    assert {r.user_id for r in run.interactions.collect()} == {1, 2, 77}
    assert {r.user_id for r in run.bundle.history.collect()} == {1, 2, 77}


def test_nobody_left(spark, store):
    shop = new_work_dir(spark, "shop-test")
    assert erase_users(store, shop, [1, 2, 7, 77]).in_force().count() == 0
