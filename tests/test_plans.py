"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from shoplens.operators import similarity as S
from shoplens.plans.common import view_interactions


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_one_column_with_the_marker_pushed(spark, sf001):
    spark.catalog.clearCache()   # earlier jobs may have cached these interactions
    text = plan_text(view_interactions(spark, sf001))
    assert "StringContains(line,ProductDetailPageViewEvent)" in text
    assert "ReadSchema: struct<line:string>" in text
    # fields are split once, by the generator, not inside every filter condition
    assert text.count("split(line") == 1


def test_top_neighbours_limit_before_the_shuffle(spark, sf001):
    spark.catalog.clearCache()
    v = view_interactions(spark, sf001)
    text = plan_text(S.similar_products(v, 3, 0.002))
    assert text.count("WindowGroupLimit") >= 2


def test_heavy_users_are_split_in_the_pair_join(spark, five_users_big):
    text = plan_text(S.product_pairs(five_users_big, split_products=2))
    assert "_part" in text and "explode(sequence" in text
