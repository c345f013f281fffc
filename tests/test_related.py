"""Products related through their users, and the measured worth of recommendations."""

from __future__ import annotations

import pytest

from shoplens.config import Settings
from shoplens.plans import evaluation_jobs as evaluation
from tests.oracle import rows_of_spark, rows_of_sql

VIEWS = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (3, "a"), (3, "c"), (4, "d"), (5, "e"), (5, "a")]


def test_recommendations_are_measured_on_later_views(spark, sf001):
    found = rows_of_spark(evaluation.run_evaluate_recommendations(spark, sf001, settings=Settings(als_rank=4, als_iterations=3)), digits=12)
    assert [row[0] for row in found] == ["skip_top", "exclude_seen", "popular"]
    assert found[2:] == rows_of_sql(sf001, evaluation.BESTSELLER_HITS_SQL, digits=12)
    assert found[2][1] > 0 and found[2][2] > 0 and all(row[2] == found[2][2] and row[3] <= row[1] for row in found)


def test_measuring_needs_earlier_views(spark):
    nothing = spark.createDataFrame([], "user_id long, product_id string")
    with pytest.raises(ValueError, match="no views before the split"):
        evaluation.evaluate_recommendations(nothing, nothing)
