"""Co-occurrence similarity: products viewed by the same users.

For products a < b (binary string order) ``n_users`` is the number of users who
have both among their distinct interactions.  A pair passes when n_users exceeds
``floor(support * N)``, N the number of distinct interactions, and each product
keeps its top neighbours by n_users, then code.

Pair building is an equi-join of the interactions with themselves on the user.
A user's pairs grow with the square of the user's product count, so users with
more than ``split_products`` products are split: their left rows are spread over
``ceil(n / split_products)`` sub-keys by a hash of the product, and their right
rows are copied to every sub-key.  Each task then holds at most about
``split_products`` left rows of one user, and adaptive execution can split any
remaining skewed partition.  Counting pairs is a partial-then-final aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.interactions import product_user_counts, user_product_counts

# Most heavy users whose split counts are broadcast to the pair join; beyond it
# the counts are joined by a shuffle instead.
SPLIT_BROADCAST_ROWS = 2_000_000


def split_counts(interactions: DataFrame, split_products: int) -> DataFrame | None:
    """Users to split, with their number of sub-keys; None when there are none."""
    heavy = (user_product_counts(interactions)
             .where(F.col("n_products") > F.lit(split_products))
             .select("user_id", F.ceil(F.col("n_products") / F.lit(split_products)).cast("int").alias("_splits")))
    n_heavy = heavy.count()
    if n_heavy == 0:
        return None
    return F.broadcast(heavy) if n_heavy <= SPLIT_BROADCAST_ROWS else heavy


def product_pairs(interactions: DataFrame, split_products: int = 2000) -> DataFrame:
    """``user_id, product_a, product_b``: every pair a < b of one user's products, once."""
    v = interactions.select("user_id", "product_id")
    splits = split_counts(v, split_products)
    if splits is None:
        left = v.select("user_id", F.col("product_id").alias("product_a"))
        right = v.select("user_id", F.col("product_id").alias("product_b"))
        keys = ["user_id"]
    else:
        tagged = (v.join(splits, "user_id", "left")
                  .withColumn("_splits", F.coalesce(F.col("_splits"), F.lit(1))))
        left = tagged.select("user_id", F.col("product_id").alias("product_a"),
                             F.pmod(F.xxhash64("product_id"), F.col("_splits")).cast("int").alias("_part"))
        right = tagged.select("user_id", F.col("product_id").alias("product_b"),
                              F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)).alias("_part"))
        keys = ["user_id", "_part"]
    return (left.join(right, keys).where(F.col("product_a") < F.col("product_b"))
            .select("user_id", "product_a", "product_b"))


def added_pairs(new: DataFrame, old: DataFrame, split_products: int = 2000) -> DataFrame:
    """The pairs that ``new`` interactions complete, with ``old`` ones or among themselves.

    Both have ``user_id, product_id, first_at`` and share no (user, product).  Returns
    ``product_a, product_b, completed_at``, a row per user, with the time of the pair's later half.
    """
    old = old.join(new.select("user_id").distinct(), "user_id", "left_semi")
    known = new.withColumn("_new", F.lit(True)).unionByName(old.withColumn("_new", F.lit(False)))
    splits = split_counts(known, split_products)
    left = new.select("user_id", F.col("product_id").alias("_p"), F.col("first_at").alias("_p_at"))
    right = known.select("user_id", F.col("product_id").alias("_q"), F.col("first_at").alias("_q_at"), "_new")
    keys = ["user_id"]
    if splits is not None:
        keys.append("_part")
        part = F.coalesce("_splits", F.lit(1))
        left = left.join(splits, "user_id", "left").withColumn("_part", F.pmod(F.xxhash64("_p"), part).cast("int")).drop("_splits")
        right = right.join(splits, "user_id", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), part - 1))).drop("_splits")
    return (left.join(right, keys).where(~F.col("_new") | (F.col("_p") < F.col("_q")))
            .select(F.least("_p", "_q").alias("product_a"), F.greatest("_p", "_q").alias("product_b"),
                    F.greatest("_p_at", "_q_at").alias("completed_at")))


def cooccurrence_counts(pairs: DataFrame) -> DataFrame:
    """``product_a, product_b, n_users`` from per-user pairs."""
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_users"))


def support_threshold(n_interactions: int, support: float) -> int:
    """``floor(support * N)`` in double precision."""
    return int(math.floor(float(support) * float(n_interactions)))


def pairs_above(interactions: DataFrame, threshold: int, split_products: int = 2000) -> DataFrame:
    """Pairs with more than ``threshold`` common users: ``product_a, product_b, n_users, threshold``.

    A pair never has more common users than either product has users, so
    products at or below the threshold are dropped before pairs are built.
    """
    v = interactions.select("user_id", "product_id")
    if threshold > 0:
        popular = product_user_counts(v).where(F.col("n_users") > F.lit(int(threshold))).select("product_id")
        v = v.join(popular, "product_id", "left_semi")
    counts = cooccurrence_counts(product_pairs(v, split_products))
    return (counts.where(F.col("n_users") > F.lit(int(threshold)))
            .withColumn("threshold", F.lit(int(threshold)).cast("bigint")))


def filter_by_support(interactions: DataFrame, support: float = 0.07,
                      split_products: int = 2000, n_interactions: int | None = None) -> DataFrame:
    """Pairs whose n_users exceeds ``floor(support * N)``, N the number of interactions."""
    n = interactions.count() if n_interactions is None else n_interactions
    return pairs_above(interactions, support_threshold(n, support), split_products)


def mirror_pairs(passing: DataFrame) -> DataFrame:
    """Each pair in both directions: ``product_id, similar_id, n_users``."""
    both = F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("similar_id"), "n_users"),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("similar_id"), "n_users"))
    return passing.select(F.inline(both))


def top_neighbours(mirrored: DataFrame, n: int = 3) -> DataFrame:
    """Each product's first ``n`` neighbours by n_users desc, then code: ``product_id, rank, similar_id, n_users``."""
    order = Window.partitionBy("product_id").orderBy(F.desc("n_users"), F.asc("similar_id"))
    return (mirrored.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= F.lit(int(n)))
            .select("product_id", F.col("rank").cast("int").alias("rank"), "similar_id", "n_users"))


def similar_products(interactions: DataFrame, n: int = 3, support: float = 0.07,
                     split_products: int = 2000, n_interactions: int | None = None) -> DataFrame:
    """Top ``n`` neighbours of every product with a passing pair."""
    passing = filter_by_support(interactions, support, split_products, n_interactions)
    return top_neighbours(mirror_pairs(passing), n)


def neighbour_lists(similar: DataFrame) -> DataFrame:
    """``product_id, sims``: the kept neighbours in rank order (at most n per product)."""
    return (similar.groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "similar_id"))).alias("_s"))
            .select("product_id", F.transform("_s", lambda s: s["similar_id"]).alias("sims")))


def lookup_similar(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Neighbour list of each request's product, exact match; empty when there is none."""
    return (requests.join(lists, "product_id", "left")
            .select("request_id", "product_id",
                    F.coalesce(F.col("sims"), F.array().cast("array<string>")).alias("sims")))
