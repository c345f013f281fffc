"""Similarity jobs at supports that some pairs of the test tables pass, and the order of itemsets."""

from __future__ import annotations

import random

import pytest

from shoplens.operators.patterns import order_itemsets
from shoplens.plans import similarity_jobs as sim
from shoplens.plans.common import V_SQL, interactions_sql, similar_ctes, similar_sql
from tests.oracle import assert_same

VIEWED = f"WITH {V_SQL}, {similar_ctes(0.005, 3)}"

CASES = [
    (sim.run_filter_by_support, 0.005, f"{VIEWED} SELECT product_a, product_b, n_users, threshold FROM passing"),
    (sim.run_mirror_pairs, 0.005, f"{VIEWED} SELECT * FROM mirrored"),
    (sim.run_write_similar_pairs, 0.005, f"{VIEWED} SELECT product_a || ',' || product_b AS line FROM passing"),
    (sim.run_neighbour_lists, 0.005, f"{VIEWED} SELECT product_id, list(similar_id ORDER BY rank) AS sims FROM top GROUP BY product_id"),
    (sim.run_similar_products, 0.005, similar_sql(V_SQL, 0.005, 3)),
    (sim.run_addtocart_similar_products, 0.002, similar_sql(interactions_sql("AddToCartEvent"), 0.002, 3)),
    (sim.run_purchase_similar_products, 0.00008, similar_sql(sim.PURCHASE_V_SQL, 0.00008, 3)),
]


@pytest.mark.parametrize("job, support, sql", CASES, ids=[job.__name__ for job, _, _ in CASES])
def test_pairs_above_a_support(spark, sf001, job, support, sql):
    assert assert_same(job(spark, sf001, support=support), sf001, sql) > 10


def test_itemsets_come_smallest_first(spark):
    sets = [["a"], ["b"], ["c"], ["b", "a"], ["c", "a"], ["b", "c"], ["c", "b", "a"]]
    shuffled = random.Random(3).sample(sets, len(sets))
    found = order_itemsets(spark.createDataFrame([(items, 5) for items in shuffled], "items array<string>, freq bigint").repartition(4)).collect()
    assert [sorted(row["items"]) for row in found] == [sorted(items) for items in sets]
    assert [row["size"] for row in found] == [1, 1, 1, 2, 2, 2, 3]
