"""Dense integer ids for the factor model.

ALS needs INT ids, while user ids exceed the 32-bit range and products are codes.
Each distinct key gets its position in sorted key order, 0 .. K-1, so the
dictionary is the same in every run over the same keys, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ordering import dense_positions


def build_dictionary(df: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """``key_col, index_col``: one row per distinct non-null key, indexes 0 .. K-1."""
    keys = df.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    return (dense_positions(keys, [F.col(key_col)], index_col)
            .select(key_col, F.col(index_col).cast("int").alias(index_col)))


def build_product_dictionary(interactions: DataFrame) -> DataFrame:
    return build_dictionary(interactions, "product_id", "product_idx")


def build_user_dictionary(interactions: DataFrame) -> DataFrame:
    return build_dictionary(interactions, "user_id", "user_idx")


def encode_ids(interactions: DataFrame, product_dictionary: DataFrame) -> DataFrame:
    """Add ``product_idx`` to each interaction."""
    return interactions.join(product_dictionary, "product_id").select(
        "user_id", "product_id", "product_idx")


def implicit_ratings(interactions: DataFrame, user_dictionary: DataFrame,
                     product_dictionary: DataFrame) -> DataFrame:
    """``user_idx, product_idx, rating``: weight 1.0 per distinct interaction."""
    return (interactions.join(user_dictionary, "user_id").join(product_dictionary, "product_id")
            .select("user_idx", "product_idx", F.lit(1.0).alias("rating")))


def decode_ids(ratings: DataFrame, user_dictionary: DataFrame,
               product_dictionary: DataFrame) -> DataFrame:
    """Back from indexes to ``user_id, product_id`` (plus any other rating columns)."""
    rest = [c for c in ratings.columns if c not in ("user_idx", "product_idx")]
    return (ratings.join(user_dictionary, "user_idx").join(product_dictionary, "product_idx")
            .select("user_id", "product_id", *rest))
