"""Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, ICDM 2008).

A viewed cell has preference 1 and confidence 1 + alpha, every other cell
preference 0 and confidence 1; MLlib's ALS scales the regularisation by each
user's and product's number of ratings.  Every parameter is passed explicitly,
since MLlib's defaults differ from the recommender's settings.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS, Settings
from shoplens.session import checkpoint_root

# Every iteration sends each vector to all blocks of the other side that hold one of its
# ratings, so few blocks mean little to shuffle.  There are more only where a block would
# hold more ratings than this.
USER_BLOCKS = 4
PRODUCT_BLOCKS = 2
BLOCK_RATINGS = 15_000_000


def train_implicit_als(ratings: DataFrame, settings: Settings = DEFAULTS) -> ALSModel:
    """Fit ALS on ``user_idx, product_idx, rating``; raises on empty input.

    The seed is fixed, and the blocks follow the number of ratings unless
    set, so that a refit under the same settings gives the same model,
    and lineage is cut every 10 iterations in the shared checkpoint folder.
    """
    n_ratings = ratings.count()
    if n_ratings == 0:
        raise ValueError("cannot train the factor model: there are no interactions")
    checkpoint_root(ratings.sparkSession)
    als = ALS(rank=settings.als_rank, maxIter=settings.als_iterations, regParam=settings.als_reg_param,
              alpha=settings.als_alpha, implicitPrefs=True, nonnegative=False,
              userCol="user_idx", itemCol="product_idx", ratingCol="rating",
              seed=settings.als_seed, numUserBlocks=settings.als_user_blocks or max(USER_BLOCKS, n_ratings // BLOCK_RATINGS),
              numItemBlocks=settings.als_item_blocks or max(PRODUCT_BLOCKS, n_ratings // BLOCK_RATINGS), checkpointInterval=10,
              coldStartStrategy="drop")
    return als.fit(ratings)


def factor_table(model: ALSModel, user_dictionary: DataFrame, product_dictionary: DataFrame) -> DataFrame:
    """``side, id, features``: user vectors keyed by decimal user id, product vectors by code."""
    users = (model.userFactors.join(user_dictionary, F.col("id") == F.col("user_idx"))
             .select(F.lit("user").alias("side"), F.col("user_id").cast("string").alias("id"), "features"))
    products = (model.itemFactors.join(product_dictionary, F.col("id") == F.col("product_idx"))
                .select(F.lit("product").alias("side"), F.col("product_id").alias("id"), "features"))
    return users.unionByName(products)
