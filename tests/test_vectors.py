"""User vectors between trainings, user segments, and exact scoring in blocks."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.config import Settings
from shoplens.operators import ranking as R
from shoplens.operators.audiences import find_audiences
from shoplens.operators.segments import segment_users
from shoplens.operators.user_vectors import refresh_user_vectors

RANK = 5


@pytest.mark.parametrize("split_products", [1000, 3])
def test_refreshed_vectors_solve_their_equations(spark, split_products):
    rng = np.random.default_rng(1)
    y = {f"P{i}": rng.normal(size=RANK).astype(np.float32) for i in range(40)}
    seen = {u: {f"P{i}" for i in rng.choice(40, size=1 + u % 12, replace=False)} for u in range(60)}
    seen[99] = {"unknown"}                      # a user without a product the model knows
    settings = Settings(als_rank=RANK)
    got = refresh_user_vectors(
        spark.createDataFrame([(u, p) for u, ps in seen.items() for p in ps | {"unknown"}], "user_id bigint, product_id string"),
        spark.createDataFrame([(p, v.tolist()) for p, v in y.items()], "product_id string, features array<float>"),
        settings, split_products).collect()
    assert sorted(r.user_id for r in got) == list(range(60))
    every = np.stack(list(y.values())).astype(float)
    for row in got:
        own = np.stack([y[p] for p in seen[row.user_id]]).astype(float)
        a = every.T @ every + settings.als_alpha * own.T @ own + settings.als_reg_param * len(own) * np.eye(RANK)
        want = (1 + settings.als_alpha) * own.sum(axis=0)
        assert np.linalg.norm(a @ np.array(row.features) - want) < 1e-4 * np.linalg.norm(want)


def assert_segments(rows, k):
    features = np.array([r.features for r in rows], dtype=float)
    segment = np.array([r.segment for r in rows])
    distinct = {tuple(f) for f in features.tolist()}
    assert len(set(segment)) == min(k, len(distinct)) and segment.min() >= 0 and segment.max() < k
    assert len({(tuple(f), s) for f, s in zip(features.tolist(), segment)}) == len(distinct)
    names = sorted(set(segment))
    centres = np.stack([features[segment == s].mean(axis=0) for s in names])
    distance = np.linalg.norm(features[:, None] - centres[None], axis=2)
    own = distance[np.arange(len(rows)), np.searchsorted(names, segment)]
    assert np.mean(own <= distance.min(axis=1) * 1.01 + 1e-9) >= 0.95
    if len(distinct) > 1:
        assert (own ** 2).sum() < ((features - features.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_distinct, copies", [(400, 1), (9, 50), (8, 50), (3, 20), (1, 5)])
def test_segments(spark, n_distinct, copies):
    rng = np.random.default_rng(n_distinct)
    vectors = rng.normal(size=(n_distinct, 4)).tolist()
    if n_distinct > 1:
        vectors[0] = [0.0] * 4
    rows = [(i, v) for i, v in enumerate(vectors * copies)]
    got = segment_users(spark.createDataFrame(rows, "user_id bigint, features array<float>"), k=8).collect()
    assert sorted(r.user_id for r in got) == list(range(len(rows)))
    lengths = {round(float(np.linalg.norm(r.features)), 5) for r in got}
    assert lengths <= {0.0, 1.0}
    assert_segments(got, 8)


def test_segments_without_users(spark):
    assert segment_users(spark.createDataFrame([], "user_id bigint, features array<float>")).isEmpty()


def test_top_k_over_many_blocks(spark):
    rng = np.random.default_rng(2)
    users, products = rng.integers(-3, 4, size=(1500, 6)).astype(float), rng.integers(-3, 4, size=(700, 6)).astype(float)
    frames = [spark.createDataFrame([(i, v) for i, v in enumerate(side.tolist())], "id bigint, vec array<float>") for side in (users, products)]
    got = R.top_k_by_score(*frames, k=4, block_rows=300)
    scores = users @ products.T                  # whole numbers, so there are many ties
    best = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    assert {(r.user_vec, r["rank"]): (r.product_vec, r.score) for r in got.collect()} == {
        (u, i + 1): (int(p), scores[u, p]) for u in range(1500) for i, p in enumerate(best[u])}
    assert R.top_k_by_score(frames[0], frames[1].limit(0)).isEmpty()
    few = R.top_k_by_score(frames[0], frames[1].where(F.col("id") < 2), k=4)
    assert few.count() == 3000


def test_long_shared_ranking_is_matched_in_copies(spark, monkeypatch):
    ranking = spark.createDataFrame([(i + 1, f"P{i}", 1.0 / (i + 1)) for i in range(50)], "position bigint, product_id string, score double")
    history = spark.createDataFrame([(u, u % 40) for u in range(200)], "user_id bigint, n_products bigint")
    short = sorted(tuple(r) for r in R.skip_history(history, ranking, 3).collect())
    monkeypatch.setattr(R, "BROADCAST_POSITIONS", 10)
    assert sorted(tuple(r) for r in R.skip_history(history, ranking, 3).collect()) == short


def test_jobs_over_the_log(spark, sf0001):
    """Vectors of users with freshly loaded views, and segments of all users, from trained models."""
    from shoplens.plans.common import view_interactions
    from shoplens.plans.ingest_jobs import run_csv_view_interactions
    from shoplens.plans.recommend_jobs import run_refresh_user_vectors, run_segment_users

    def histories(v):
        seen = {}
        for r in v.collect():
            seen.setdefault(r.user_id, set()).add(r.product_id)
        return seen

    settings = Settings()
    views, fresh = histories(view_interactions(spark, sf0001)), histories(run_csv_view_interactions(spark, sf0001))
    sides = {"user": {}, "product": {}}
    for r in run_refresh_user_vectors(spark, sf0001).collect():
        sides[r.side][r.id] = np.array(r.features, dtype=float)
    products = sides["product"]
    assert set(products) == set().union(*views.values())
    known = {u: (views.get(u, set()) | fresh[u]) & set(products) for u in fresh}
    assert {int(u) for u in sides["user"]} == {u for u, seen in known.items() if seen}
    every = np.stack(list(products.values()))
    for user, x in sides["user"].items():
        own = np.stack([products[p] for p in known[int(user)]])
        a = every.T @ every + settings.als_alpha * own.T @ own + settings.als_reg_param * len(own) * np.eye(settings.als_rank)
        want = (1 + settings.als_alpha) * own.sum(axis=0)
        assert np.linalg.norm(a @ x - want) < 1e-3 * np.linalg.norm(want)
    rows = run_segment_users(spark, sf0001).collect()
    assert sorted(r.user_id for r in rows) == sorted(views)
    assert_segments(rows, 8)


@pytest.mark.parametrize("n, blocks", [(7, (50, 6)), (7, (1000, 1000)), (500, (50, 6))])
def test_audiences_equal_brute_force(spark, n, blocks):
    rng = np.random.default_rng(23)
    x, y = rng.normal(size=(120, 5)).astype(np.float32), rng.normal(size=(20, 5)).astype(np.float32)
    views = {(int(u), int(p)) for u, p in zip(rng.integers(0, 120, 500), rng.integers(0, 19, 500))} | {(u, 19) for u in range(120)}
    users = spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(x)], "user_id long, features array<float>")
    products = spark.createDataFrame([(f"p{p}", v.tolist()) for p, v in enumerate(y)], "product_id string, features array<float>")
    seen = spark.createDataFrame([(u, f"p{p}") for u, p in views], "user_id long, product_id string")
    found = {(r.product_id, r.rank): (r.user_id, round(r.score, 9)) for r in find_audiences(users, products, seen, n, *blocks).collect()}
    scores = y.astype(float) @ x.astype(float).T
    wanted = {}
    for p in range(20):
        best = [u for u in np.argsort(-scores[p]) if (u, p) not in views][:n]
        wanted |= {(f"p{p}", rank): (u, round(scores[p, u], 9)) for rank, u in enumerate(best, 1)}
    assert found == wanted and not any(p == "p19" for p, _ in found)
    assert find_audiences(users.limit(0), products, seen.limit(0), n).count() == 0


def test_model_rankings_hold_as_many_products_as_each_user_wants(spark, monkeypatch):
    monkeypatch.setattr(R, "SCORED_PRODUCTS", 50)
    monkeypatch.setattr(R, "MODEL_PRODUCTS", 150)
    rng = np.random.default_rng(3)
    users, products = rng.integers(-3, 4, size=(40, 5)).astype(float), rng.integers(-3, 4, size=(400, 5)).astype(float)
    factors = [spark.createDataFrame([(i, v) for i, v in enumerate(side.tolist())], "id int, features array<float>") for side in (users, products)]
    model = SimpleNamespace(userFactors=factors[0], itemFactors=factors[1])
    wanted = {u: 1 + u * 7 % 90 for u in range(40)} | {39: 500}
    got = R.model_rankings(model, spark.createDataFrame([(1000 + u, k) for u, k in wanted.items()], "user_id long, k long"),
                           spark.createDataFrame([(1000 + u, u) for u in range(40)], "user_id long, user_idx int"),
                           spark.createDataFrame([(f"p{p:03d}", p) for p in range(400)], "product_id string, product_idx int"))
    scores = users @ products.T
    best = np.argsort(-scores, axis=1, kind="stable")
    assert {(r.user_id, r.position): (r.product_id, r.score) for r in got.collect()} == {
        (1000 + u, i + 1): (f"p{p:03d}", scores[u, p]) for u, k in wanted.items() for i, p in enumerate(best[u, :k])}
