"""Frequent itemsets and association rules with MLlib's parallel FP-Growth.

An itemset is frequent when at least ``ceil(min_support * B)`` of the B baskets
hold all of it.  A product that is not frequent on its own is in no frequent
itemset, so such products are left out of the basket arrays before mining; the
baskets themselves are all kept so B stays the same.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.interactions import build_baskets

ITEMSETS_SCHEMA = "items array<string>, freq bigint"
RULES_SCHEMA = "antecedent array<string>, consequent array<string>, confidence double"


def min_count(n_baskets: int, min_support: float) -> int:
    """``ceil(min_support * B)`` in double precision."""
    return int(math.ceil(float(min_support) * float(n_baskets)))


def pruned_baskets(interactions: DataFrame, basket_col: str, item_col: str,
                   min_support: float) -> tuple[DataFrame, int]:
    """Baskets holding only individually frequent items, and the basket count B."""
    v = interactions.select(F.col(basket_col).alias("user_id"), F.col(item_col).alias("product_id")).distinct()
    n_baskets = v.select("user_id").distinct().count()
    need = min_count(n_baskets, min_support)
    frequent = (v.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= F.lit(max(need, 1))).select("product_id"))
    return build_baskets(v, keep_products=frequent), n_baskets


def mine_patterns(baskets: DataFrame, min_support: float = 0.4, min_confidence: float = 0.7,
                  num_partitions: int | None = None, n_baskets: int | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """``(itemsets, rules)`` of an ``items`` array column, one basket per row.

    Itemsets are ``items, freq``; rules are ``antecedent, consequent,
    confidence`` with one consequent and confidence at least ``min_confidence``.
    """
    spark = baskets.sparkSession
    n = baskets.count() if n_baskets is None else n_baskets
    if n == 0:
        return spark.createDataFrame([], ITEMSETS_SCHEMA), spark.createDataFrame([], RULES_SCHEMA)
    fp = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=float(min_confidence))
    fp = fp.setNumPartitions(int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions")))
    model = fp.fit(baskets.select("items"))
    itemsets = model.freqItemsets.select(F.col("items").cast("array<string>"),
                                         F.col("freq").cast("bigint"))
    rules = model.associationRules.select(F.col("antecedent").cast("array<string>"),
                                          F.col("consequent").cast("array<string>"),
                                          F.col("confidence").cast("double"))
    return itemsets, rules


def frequent_patterns(interactions: DataFrame, min_support: float = 0.4, min_confidence: float = 0.7,
                      num_partitions: int | None = None, basket_col: str = "user_id",
                      item_col: str = "product_id") -> tuple[DataFrame, DataFrame]:
    """Mine (basket, item) rows: one basket per distinct ``basket_col`` value."""
    baskets, n_baskets = pruned_baskets(interactions, basket_col, item_col, min_support)
    return mine_patterns(baskets, min_support, min_confidence, num_partitions, n_baskets)


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets with their ``size``, smallest first."""
    return (itemsets.withColumn("size", F.size("items").cast("int"))
            .orderBy("size", F.array_sort("items")))
