"""The users most likely to want a product that they haven't viewed yet, by a factor model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import vector_matrix

USER_BLOCK = 16_384
PRODUCT_BLOCK = 4_096
SCORED_PRODUCTS = 512         # scored at once against a block of users (64 MB of scores)


def _best_of_block(users: pa.Table, products: pa.Table, n: int) -> Iterator[pa.Table]:
    """Each product's n best users of one block, without those who viewed it."""
    users, products = users.sort_by("user_id"), products.sort_by("product_id")
    x, y = vector_matrix(users["features"]), vector_matrix(products["features"])
    seen = users["seen"].combine_chunks()
    viewer = pc.list_parent_indices(seen).to_numpy(zero_copy_only=False)
    viewed = pc.index_in(seen.flatten(), products["product_id"].combine_chunks()).to_numpy(zero_copy_only=False)
    for start in range(0, len(y), SCORED_PRODUCTS):
        scores = y[start:start + SCORED_PRODUCTS] @ x.T
        own = (viewed >= start) & (viewed < start + len(scores))
        scores[viewed[own].astype(np.int64) - start, viewer[own]] = -np.inf
        best = np.argpartition(-scores, n - 1, axis=1)[:, :n] if n < len(x) else np.tile(np.arange(len(x)), (len(scores), 1))
        row = np.repeat(np.arange(len(scores)), best.shape[1])
        score = scores[row, best.ravel()]
        kept = score > -np.inf
        yield pa.table({"product_id": products["product_id"].take(pa.array(row[kept] + start)),
                        "user_id": users["user_id"].take(pa.array(best.ravel()[kept])), "score": pa.array(score[kept])})


def find_audiences(users: DataFrame, products: DataFrame, interactions: DataFrame, n: int = 100,
                   user_block: int = USER_BLOCK, product_block: int = PRODUCT_BLOCK) -> DataFrame:
    """The ``n`` best users per product who haven't viewed it: ``product_id, rank, user_id, score``.

    ``users`` and ``products`` hold the model's ``features``.  Both are dealt into blocks, and each
    task scores one block of users against one of products.  A user's views travel with the
    user, each only to the block of its product, so a popular product's viewers are never gathered.
    """
    if n < 1:
        raise ValueError("an audience needs at least one user")
    user_blocks, product_blocks = 1 + users.count() // user_block, 1 + products.count() // product_block

    def block(key: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    seen = (interactions.select("user_id", "product_id", block("product_id", product_blocks).alias("product_block"))
            .groupBy("user_id", "product_block").agg(F.collect_list("product_id").alias("seen")))
    dealt_users = (users.select("user_id", "features", block("user_id", user_blocks).alias("user_block"), every(product_blocks).alias("product_block"))
                   .join(seen, ["user_id", "product_block"], "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))))
    dealt_products = products.select("product_id", "features", block("product_id", product_blocks).alias("product_block"),
                                     every(user_blocks).alias("user_block"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        nothing = pa.table({"product_id": pa.array([], pa.string()), "user_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([nothing, *_best_of_block(left, right, n)]) if left.num_rows and right.num_rows else nothing

    best = (dealt_users.groupBy("user_block", "product_block").cogroup(dealt_products.groupBy("user_block", "product_block"))
            .applyInArrow(score, "product_id string, user_id long, score double"))
    order = Window.partitionBy("product_id").orderBy(F.desc("score"), "user_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(int(n)))
            .select("product_id", "rank", "user_id", "score"))
