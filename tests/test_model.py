"""Factor model laws, a planted preference case, and reloading a saved run."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.config import Settings
from shoplens.operators import factors
from shoplens.operators import ranking as R
from shoplens.plans.model_run import FactorBundle, train_bundle
from shoplens.plans.rebuild import SavedRun, rebuild
from shoplens.session import new_work_dir


def planted(spark):
    """Two groups of 10 users with 5 products each; user u misses product u % 5."""
    rows = []
    for g in range(2):
        for u in range(10):
            user = 1000 + 100 * g + u
            for p in range(5):
                if p != u % 5:
                    rows.append((user, f"G{g}P{p}"))
    return spark.createDataFrame(rows, "user_id bigint, product_id string")


@pytest.fixture(scope="module")
def planted_bundle(spark):
    v = planted(spark).persist()
    return v, train_bundle(v, Settings(als_rank=2))


def test_withheld_product_comes_first(planted_bundle):
    v, b = planted_bundle
    top = R.recommend_all(b.model, b.history, v, b.user_dictionary, b.product_dictionary, 1, "exclude_seen")
    got = {r.user_id: r.product_id for r in top.collect()}
    assert len(got) == 20
    for user, product in got.items():
        g, u = (user - 1000) // 100, (user - 1000) % 100
        assert product == f"G{g}P{u % 5}"


def _factors(b):
    users = {r.user_id: np.array(r.features, dtype=np.float64) for r in
             b.model.userFactors.join(b.user_dictionary, F.col("id") == F.col("user_idx")).collect()}
    items = {r.product_id: np.array(r.features, dtype=np.float64) for r in
             b.model.itemFactors.join(b.product_dictionary, F.col("id") == F.col("product_idx")).collect()}
    return users, items


def test_user_vectors_solve_their_normal_equations(spark, sf0001):
    from shoplens.plans.common import view_interactions
    v = view_interactions(spark, sf0001).persist()
    settings = Settings()
    b = train_bundle(v, settings)
    users, items = _factors(b)
    y = np.stack(list(items.values()))
    yty = y.T @ y
    seen = {}
    for r in v.collect():
        seen.setdefault(r.user_id, []).append(items[r.product_id])
    worst = 0.0
    for user, vecs in seen.items():
        yu = np.stack(vecs)
        a = yty + settings.als_alpha * (yu.T @ yu) + settings.als_reg_param * len(vecs) * np.eye(settings.als_rank)
        rhs = (1 + settings.als_alpha) * yu.sum(axis=0)
        worst = max(worst, np.linalg.norm(a @ users[user] - rhs) / np.linalg.norm(rhs))
    assert worst < 1e-3
    assert all(np.isfinite(x).all() for x in users.values())


def test_recommendations_follow_scores(spark, planted_bundle):
    v, b = planted_bundle
    users, items = _factors(b)
    for rule in ("skip_top", "exclude_seen"):
        recs = R.recommend_all(b.model, b.history, v, b.user_dictionary, b.product_dictionary, 3, rule).collect()
        by_user = {}
        for r in recs:
            assert abs(r.score - users[r.user_id] @ items[r.product_id]) <= 1e-5 * max(1.0, abs(r.score))
            by_user.setdefault(r.user_id, []).append((r.rank, r.score))
        for ranked in by_user.values():
            scores = [s for _, s in sorted(ranked)]
            assert scores == sorted(scores, reverse=True)
        if rule == "skip_top":
            assert all(len(x) <= 3 for x in by_user.values())


def test_saved_run_answers_like_the_run(spark, planted_bundle):
    v, b = planted_bundle
    runs_root = new_work_dir(spark, "model-runs")
    rebuild(v, runs_root, Settings(als_rank=2, cooccurrence_support=0.0, min_support=0.5))
    saved = SavedRun.latest(spark, runs_root)
    requests = spark.createDataFrame(
        [(1, 1000, 2, None), (2, 1101, 3, ["G1P0"]), (3, 5, 3, None), (4, None, 3, None)],
        "request_id bigint, user_id bigint, n int, current_items array<string>")
    first = sorted(tuple(r) for r in saved.recommend(requests).collect())
    again = SavedRun.load(spark, saved.run_dir)
    second = sorted(tuple(r) for r in again.recommend(requests).collect())
    assert first == second and {r[0] for r in first} == {1, 2}
    assert all(r[2] != "G1P0" for r in first if r[0] == 2)
    with pytest.raises(RuntimeError):
        SavedRun.load(spark, f"{runs_root}/missing-run")


def test_saved_run_keeps_its_history_rule(spark, planted_bundle):
    v, _ = planted_bundle
    runs_root = new_work_dir(spark, "model-runs")
    rebuild(v, runs_root, Settings(als_rank=2, cooccurrence_support=0.0, min_support=0.5, history_rule="exclude_seen"))
    saved = SavedRun.latest(spark, runs_root)
    seen, products = {}, set()
    for r in v.collect():
        seen.setdefault(r.user_id, set()).add(r.product_id)
        products.add(r.product_id)
    asked = {1: (min(seen), 2, []), 2: (max(seen), 100, ["G1P0", None])}
    requests = spark.createDataFrame([(k, *request) for k, request in asked.items()],
                                     "request_id bigint, user_id bigint, n int, current_items array<string>")
    users, items = _factors(saved.bundle)
    found = {k: [] for k in asked}
    for r in saved.recommend(requests).orderBy("request_id", "rank").collect():
        found[r.request_id].append(r.product_id)
    for k, (user, n, current) in asked.items():
        left = products - seen[user] - set(current)
        assert len(found[k]) == len(set(found[k])) == min(n, len(left)) and set(found[k]) <= left
        worst = min(users[user] @ items[p] for p in found[k])
        assert all(users[user] @ items[p] <= worst + 1e-5 for p in left - set(found[k]))


def test_empty_input_is_an_error(spark):
    empty = spark.createDataFrame([], "user_id bigint, product_id string")
    with pytest.raises(ValueError):
        train_bundle(empty)
    with pytest.raises(ValueError):
        rebuild(empty, new_work_dir(spark, "empty-runs"))


def test_bundle_round_trip(spark, planted_bundle):
    _, b = planted_bundle
    path = new_work_dir(spark, "bundle")
    b.save(path)
    loaded = FactorBundle.load(spark, path)
    assert sorted(tuple(r) for r in loaded.user_dictionary.collect()) == sorted(tuple(r) for r in b.user_dictionary.collect())
    assert loaded.factors().count() == b.factors().count() == 30


def test_requests_under_exclude_seen(spark, planted_bundle):
    v, b = planted_bundle
    requests = spark.createDataFrame(
        [(1, 1000, 1, None), (2, 1101, 2, ["G1P1"]), (3, 1102, 3, None), (4, 7, 2, None)],
        "request_id bigint, user_id bigint, n int, current_items array<string>")
    got = R.recommend_for_requests(b.model, requests, b.history, b.user_dictionary, b.product_dictionary,
                                   rule="exclude_seen", interactions=v)
    rows = {}
    for r in got.orderBy("request_id", "rank").collect():
        rows.setdefault(r.request_id, []).append(r.product_id)
    seen = {(r.user_id, r.product_id) for r in v.collect()}
    assert rows[1] == ["G0P0"]                      # the withheld product, never a seen one
    assert rows[2][0] != "G1P1" and all((1101, p) not in seen for p in rows[2])
    assert rows[3][0] == "G1P2" and len(rows[3]) == 3
    assert 4 not in rows


def test_factor_blocks_follow_the_ratings(spark, planted_bundle, monkeypatch):
    v, _ = planted_bundle
    blocks = lambda: [side.rdd.getNumPartitions() for b in [train_bundle(v, Settings(als_rank=2, als_iterations=1)).model]
                      for side in (b.userFactors, b.itemFactors)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 30)
        assert blocks() == [factors.USER_BLOCKS, factors.PRODUCT_BLOCKS]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    monkeypatch.setattr(factors, "BLOCK_RATINGS", 10)
    assert blocks() == [8, 8]


def test_requests_get_one_list_per_user(spark, planted_bundle):
    """Ranked products aren't dealt out by position, and requests that share an id share their current items."""
    v, b = planted_bundle
    requests = spark.createDataFrame(
        [(1, 1000, 2, ["G0P0"]), (1, 1000, 2, None), (2, 1000, 9, ["G1P0", None]), (3, 1101, 1, []), (None, 1101, 1, None)],
        "request_id bigint, user_id bigint, n int, current_items array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        for rule in R.HISTORY_RULES:
            got = R.recommend_for_requests(b.model, requests, b.history, b.user_dictionary, b.product_dictionary, rule, v)
            plan = got._jdf.queryExecution().executedPlan().toString()
            dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
            assert dealt and not [line for line in dealt if "position" in line]
            found = {}
            for r in got.orderBy("request_id", "rank").collect():
                found.setdefault(r.request_id, []).append(r.product_id)
            assert set(found) == {None, 1, 2, 3} and len(found[1]) == 2 and "G0P0" not in found[1]
            assert "G1P0" not in found[2] and len(found[2]) == 5
            assert found[3] == found[None]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_views_are_not_gathered_in_the_driver(spark, planted_bundle):
    """Leaving out seen products doesn't broadcast the views, however few they are."""
    v, b = planted_bundle
    requests = spark.createDataFrame([(1, 1000, 1, ["G0P1"])], "request_id bigint, user_id bigint, n int, current_items array<string>")
    tables = b.history, b.user_dictionary, b.product_dictionary
    for result in (R.recommend_for_requests(b.model, requests, *tables, "exclude_seen", v),
                   R.recommend_all(b.model, b.history, v, *tables[1:], 1, "exclude_seen")):
        assert result.count() > 0
        plan = result._jdf.queryExecution().executedPlan().toString()
        leaving_out = [line for line in plan.splitlines() if "LeftAnti" in line]
        assert leaving_out and all("SortMergeJoin" in line for line in leaving_out)
