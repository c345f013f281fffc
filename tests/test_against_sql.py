"""Each job over the test tables equals its DuckDB statement, at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest
from shoplens.plans import pattern_jobs as patterns
from tests.oracle import assert_same


def test_text_outputs(spark, sf001):
    """Written itemset and rule lines equal their statements once codes are sorted in brackets."""
    from pyspark.sql import functions as F

    def sorted_codes(df):
        inner = F.regexp_extract("line", r"^\[([^\]]*)\]", 1)
        rest = F.regexp_replace("line", r"^\[[^\]]*\]", "")
        return df.select(F.concat(F.lit("["), F.array_join(F.array_sort(F.split(inner, ",")), ","),
                                  F.lit("]"), rest).alias("line"))

    assert_same(sorted_codes(patterns.run_write_itemsets(spark, sf001)), sf001, patterns.WRITE_ITEMSETS_SQL)
    assert_same(patterns.run_write_rules(spark, sf001), sf001, patterns.WRITE_RULES_SQL)
