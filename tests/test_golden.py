"""Hand-worked cases: small rows built here, with the odd ones the log really has."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.ordering import dense_positions
from shoplens.operators import ranking as R
from shoplens.operators import routing
from shoplens.operators import similarity as S
from shoplens.operators.interactions import distinct_interactions, interactions_from_lines
from shoplens.plans.ingest import ingest_tracking_lines, replace_from_latest_loads, upsert_csv_loads
from shoplens.session import new_work_dir
from shoplens.sources.event_csv import csv_rejects, valid_event_records
from shoplens.sources.event_store import EventStore

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)

# made-up raw log lines: repeats, a zero-padded user, both markers, a short line,
# a non-numeric user, an empty product and a line of another event type
RAW = [
    "ProductDetailPageViewEvent,x,1001,x,1,x,x,x,A,x,x,x,x,x,c1",
    "ProductDetailPageViewEvent,x,1001,x,1,x,x,x,A,x,x,x,x,x,c1",
    "ProductDetailPageViewEvent,x,1002,x,001,x,x,x,A,x,x,x,x,x,c1,extra",
    "AddToCartEvent,x,1003,x,2,x,x,x,B,x,x,x,x,x,c2",
    "AddToCartEvent,ProductDetailPageViewEvent,1004,x,3,x,x,x,C,x,x,x,x,x,",
    "ProductDetailPageViewEvent,x,1005,x,anon,x,x,x,A,x,x,x,x,x,c1",
    "ProductDetailPageViewEvent,x,1006,x,4,x,x,x,,x,x,x,x,x,c1",
    "ProductDetailPageViewEvent,x,1007",
    "SearchEvent,x,1008,x,5,x,x,x,D,x,x,x,x,x,c1",
]


@pytest.fixture(scope="module")
def raw_lines(spark):
    rows = [("trk/events.20260901120000.tsv", T0, line) for line in RAW]
    return spark.createDataFrame(rows, "drop_name string, arrived_at timestamp_ntz, line string")


def test_route_and_keys(raw_lines):
    keys = {(r.event_type, r.event_key) for r in routing.event_key_counts(raw_lines).collect()}
    assert {k for t, k in keys if t == "view"} == {"1001_1_A_c1", "1002_001_A_c1", "1004_3_C_", "1005_anon_A_c1", "1006_4__c1"}
    assert {k for t, k in keys if t == "addtocart"} == {"1003_2_B_c2", "1004_3_C_"}
    counts = {(r.event_type, r.event_key): r.n_lines for r in routing.event_key_counts(raw_lines).collect()}
    assert counts[("view", "1001_1_A_c1")] == 2


def test_view_interactions_parse_users_before_dedup(raw_lines):
    got = {tuple(r) for r in distinct_interactions(interactions_from_lines(raw_lines)).collect()}
    assert got == {(1, "A"), (3, "C")}


def test_rejects_and_summary(raw_lines):
    reasons = sorted(r.reason for r in routing.tracking_rejects(raw_lines).collect())
    assert reasons == ["bad_user", "no_product", "short_line"]
    s = routing.drop_ingest_summary(raw_lines).first()
    assert (s.n_lines, s.n_view, s.n_addtocart, s.n_short, s.n_ignored) == (9, 6, 2, 1, 1)


def test_batch_ingest_store_and_replay(spark, raw_lines):
    store = EventStore(spark, new_work_dir(spark, "golden-store"))
    for _ in range(2):                                # the second time there is nothing new
        ingest_tracking_lines(store, raw_lines)
        assert store.rows().count() == store.current().count() == 7
        assert store.quarantine().count() == 1


def test_compaction_keeps_the_tables(spark, raw_lines):
    store = EventStore(spark, new_work_dir(spark, "golden-compact"))
    ingest_tracking_lines(store, raw_lines)
    before = sorted(tuple(r) for r in store.current().collect())
    batch = store.compact("view")
    assert sorted(tuple(r) for r in store.current().collect()) == before
    assert store.live_batches("view") == {"view": [batch]}


def test_published_tables(spark):
    from shoplens.plans.interaction_jobs import publish_tables, release_tables
    history = spark.createDataFrame([(1, 2), (2, 1)], "user_id bigint, n_products bigint")
    lists = spark.createDataFrame([("A", ["B"])], "product_id string, sims array<string>")
    got = {r.table_name: r.n_rows for r in publish_tables(history, lists).collect()}
    assert got == {"userbyproductcount": 2, "cooccurences": 1}
    assert spark.sql("SELECT pdtCount FROM userbyproductcount WHERE usr = 1").first()[0] == 2
    release_tables(spark)
    assert not spark.catalog.tableExists("cooccurences")


def test_latest_file_wins(spark):
    # made-up lines: both give the key 9_1_2_A_c1, once for user 1_2 and once for product 2_A
    by_user = "ProductDetailPageViewEvent,x,9,x,1_2,x,x,x,A,x,x,x,x,x,c1"
    by_product = "ProductDetailPageViewEvent,x,9,x,1,x,x,x,2_A,x,x,x,x,x,c1"
    for late, early, user in ((by_user, by_product, "1_2"), (by_product, by_user, "1")):
        rows = [("t/events.1.tsv", T0 + dt.timedelta(hours=1), late), ("t/events.2.tsv", T0, early)]
        df = spark.createDataFrame(rows, "drop_name string, arrived_at timestamp_ntz, line string")
        assert [r.user_id for r in routing.resolve_log_events(df).collect()] == [user]


@pytest.fixture(scope="module")
def loads(spark):
    # made-up CSV loads: a repeated key with a new product, a 2-field and a 5-field record
    rows = [(1, "view", T0, "﻿k1,1,A,c"), (1, "view", T0, "k2,2,B,c"),
            (2, "view", T0, "k2,2,C,c"), (2, "view", T0, "k3,3"), (2, "view", T0, "k4,4,D,c,x"),
            (2, "view", T0, "")]
    return spark.createDataFrame(rows, "load_id bigint, target string, loaded_at timestamp_ntz, record string")


def test_csv_parse_and_rejects(loads):
    assert valid_event_records(loads).count() == 3
    assert sorted(r.reason for r in csv_rejects(loads).collect()) == ["field_count", "field_count"]


def test_upsert_and_replace(spark, loads):
    up = EventStore(spark, new_work_dir(spark, "golden-upsert"))
    upsert_csv_loads(up, loads)
    upsert_csv_loads(up, loads)   # replaying the loads changes nothing
    assert {(r.event_key, r.product_id) for r in up.read_events("view").collect()} == {("k1", "A"), ("k2", "C")}
    rep = EventStore(spark, new_work_dir(spark, "golden-replace"))
    replace_from_latest_loads(rep, loads)
    assert {(r.event_key, r.product_id) for r in rep.read_events("view").collect()} == {("k2", "C")}


FIVE_USERS = {1: "ABC", 2: "AB", 3: "ABD", 4: "AC", 5: "BCE"}


@pytest.fixture(scope="module")
def five(spark):
    rows = [(u, p) for u, ps in FIVE_USERS.items() for p in ps]
    return spark.createDataFrame(rows, "user_id bigint, product_id string")


def test_pair_counts(five):
    got = {(r.product_a, r.product_b): r.n_users for r in S.cooccurrence_counts(S.product_pairs(five)).collect()}
    assert got == {("A", "B"): 3, ("A", "C"): 2, ("B", "C"): 2, ("A", "D"): 1, ("B", "D"): 1,
                   ("B", "E"): 1, ("C", "E"): 1}


def test_split_users_give_the_same_pairs(five):
    plain = sorted(tuple(r) for r in S.product_pairs(five, split_products=1000).collect())
    split = sorted(tuple(r) for r in S.product_pairs(five, split_products=1).collect())
    assert plain == split and len(plain) == 11


@pytest.mark.parametrize("support, expected", [
    (0.07, {"A": ["B", "C", "D"], "B": ["A", "C", "D"], "C": ["A", "B", "E"], "D": ["A", "B"], "E": ["B", "C"]}),
    (0.1, {"A": ["B", "C"], "B": ["A", "C"], "C": ["A", "B"]}),
    (0.16, {"A": ["B"], "B": ["A"]}),
])
def test_neighbour_lists(five, support, expected):
    lists = S.neighbour_lists(S.similar_products(five, 3, support))
    assert {r.product_id: list(r.sims) for r in lists.collect()} == expected


@pytest.fixture(scope="module")
def fixed(spark):
    ranking = spark.createDataFrame([(1, "A", 0.9), (2, "C", 0.8), (3, "B", 0.7), (4, "D", 0.6), (5, "E", 0.5)],
                                    "position bigint, product_id string, score double")
    seen = spark.createDataFrame([(2, "A"), (2, "B")], "user_id bigint, product_id string")
    history = spark.createDataFrame([(2, 2)], "user_id bigint, n_products bigint")
    return ranking, seen, history


def _by_request(df):
    out = {}
    for r in df.orderBy("request_id", "rank").collect():
        out.setdefault(r.request_id, []).append(r.product_id)
    return out


def test_history_rules(spark, fixed):
    ranking, seen, history = fixed
    skip = [r.product_id for r in R.skip_history(history, ranking, 3).orderBy("rank").collect()]
    excl = [r.product_id for r in R.exclude_seen_top_n(history, seen, ranking, 3).orderBy("rank").collect()]
    assert skip == ["B", "D", "E"] and excl == ["C", "D", "E"]


def test_requests_skip_then_remove_current(spark, fixed):
    ranking, _, history = fixed
    requests = spark.createDataFrame(
        [(1, 2, 3, None), (2, 2, 2, ["D"]), (3, 2, 5, ["Z"]), (4, 99, 3, None), (5, 2, 0, None),
         (6, None, 3, None), (7, 2, None, ["B", None])],
        "request_id bigint, user_id bigint, n int, current_items array<string>")
    got = _by_request(R.answer_requests(requests, history, ranking))
    assert got == {1: ["B", "D", "E"], 2: ["B", "E"], 3: ["B", "D", "E"]}
    any_user = _by_request(R.exclude_items(requests, ranking))
    assert any_user[2] == ["A", "C"] and any_user[4] == ["A", "C", "B"] and 5 not in any_user


def test_dense_positions_ignore_partitioning(spark):
    keys = spark.range(0, 500).select(F.format_string("P%05d", (F.col("id") * 7919) % 500).alias("k"))
    a = {r.k: r.position for r in dense_positions(keys.repartition(7), [F.col("k")]).collect()}
    b = {r.k: r.position for r in dense_positions(keys.repartition(3), [F.col("k")]).collect()}
    assert a == b and sorted(a.values()) == list(range(500))
    assert a["P00000"] == 0 and a["P00499"] == 499
