"""Stream jobs over a landing folder equal the batch jobs, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens.operators import similarity as S
from shoplens.operators.interactions import distinct_interactions, interactions_from_lines, user_product_counts
from shoplens.operators.routing import resolve_log_events
from shoplens.session import new_work_dir

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def _line(event_id, user, product, marker="ProductDetailPageViewEvent", c="c1"):
    return f"{marker},x,{event_id},x,{user},x,x,x,{product},x,x,x,x,x,{c}"


# made-up delivered files: (name, hours after T0, lines); the last one re-delivers the first
FILES = [
    ("trk1/events.20260901120000.tsv", 0, [_line(1, 1, "A"), _line(2, 1, "B"), _line(3, 2, "A"), "junk,line"]),
    ("trk2/events.20260901130000.tsv", 1, [_line(4, 2, "B"), _line(5, 3, "A"), _line(6, "003", "C") + "\r"]),
    ("trk1/events.20260901140000.tsv", 2, [_line(7, 1, "C"), _line(8, 2, "C"), _line(9, 1, "A"),
                                           _line(10, 4, "D", "AddToCartEvent")]),
    ("trk2/events.20260901150000.tsv", 3, [_line(11, 3, "B"), _line(12, 5, "A"), _line(13, 5, "B")]),
    ("trk1/events.20260901160000.tsv", 4, [_line(1, 1, "A"), _line(2, 1, "B"), _line(3, 2, "A"), "junk,line"]),
]


def _stage(root, files):
    local = root[len("file:"):] if root.startswith("file:") else root
    for name, hours, lines in files:
        path = os.path.join(local, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
        stamp = (T0 + dt.timedelta(hours=hours)).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def _twice(spark, run):
    work = new_work_dir(spark, "stream-test")
    landing, state, ckpt = f"{work}/landing", f"{work}/state", f"{work}/ckpt"
    _stage(landing, FILES[:2])
    run(landing, state, ckpt)
    _stage(landing, FILES[2:])
    return run(landing, state, ckpt), landing


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# made-up files of three days; the last day completes pairs with earlier views
DAYS = [(f"trk/events.{i}.tsv", hours, lines) for i, (hours, lines) in enumerate([
    (0, [_line(1, 1, "A"), _line(2, 1, "B"), _line(3, 2, "A")]), (2, [_line(4, 2, "B"), _line(5, 1, "B")]),
    (14, [_line(6, 1, "C"), _line(7, 3, "A")]), (15, ["junk,line"]), (40, [_line(8, 3, "B"), _line(9, 1, "A")]), (41, [_line(10, 2, "C")])])]


def _pair_totals(lines):
    pairs = lambda rows: {(r.product_a, r.product_b): r.n_users for r in S.cooccurrence_counts(
        S.product_pairs(distinct_interactions(interactions_from_lines(rows)))).collect()}
    last = lines.agg({"arrived_at": "max"}).first()[0]
    merged = pairs(lines.where(lines.arrived_at < dt.datetime(last.year, last.month, last.day)))
    return {(pair, n, merged.get(pair, 0)) for pair, n in pairs(lines).items()}


@pytest.mark.parametrize("job", ["users", "products", "total"])
def test_approximate_counts_within_bounds(spark, sf001, job):
    from shoplens.plans import interaction_jobs as J
    from shoplens.plans.common import view_interactions
    v = view_interactions(spark, sf001)
    if job == "users":
        exact = {r.user_id: r.n_products for r in user_product_counts(v).collect()}
        est = {r.user_id: r.n_products_est for r in J.run_approx_user_product_counts(spark, sf001).collect()}
        bound = 0.02
    elif job == "products":
        exact = {r.product_id: r.n for r in v.groupBy("product_id").count().withColumnRenamed("count", "n").collect()}
        est = {r.product_id: r.n_users_est for r in J.run_approx_product_user_counts(spark, sf001).collect()}
        bound = 0.02
    else:
        exact = {0: v.count()}
        est = {0: J.run_approx_interaction_count(spark, sf001).first()[0]}
        bound = 0.01
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(1, bound * exact[k]) for k in exact)
