"""A trained factor model together with the tables needed to use it.

The bundle holds the ALS model, both id dictionaries, the users' history sizes
and the interactions it was trained on.  It saves to and loads from one folder,
so a later job can answer requests without retraining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS, Settings
from shoplens.operators import dictionary as D
from shoplens.operators.factors import factor_table, train_implicit_als
from shoplens.operators.interactions import user_product_counts

BUNDLE_PARTS = ("model", "user_dictionary", "product_dictionary", "history_sizes")


@dataclass
class FactorBundle:
    model: ALSModel
    user_dictionary: DataFrame
    product_dictionary: DataFrame
    history: DataFrame

    def factors(self) -> DataFrame:
        return factor_table(self.model, self.user_dictionary, self.product_dictionary)

    def product_vectors(self) -> DataFrame:
        """``product_id, features`` of every product the model knows."""
        return (self.model.itemFactors.join(self.product_dictionary, F.col("id") == F.col("product_idx"))
                .select("product_id", "features"))

    def user_vectors(self) -> DataFrame:
        """``user_id, features`` of every user the model was trained on."""
        return (self.model.userFactors.join(self.user_dictionary, F.col("id") == F.col("user_idx"))
                .select("user_id", "features"))

    def save(self, path: str) -> None:
        path = path.rstrip("/")
        self.model.save(f"{path}/model")
        self.user_dictionary.write.mode("errorifexists").parquet(f"{path}/user_dictionary")
        self.product_dictionary.write.mode("errorifexists").parquet(f"{path}/product_dictionary")
        self.history.write.mode("errorifexists").parquet(f"{path}/history_sizes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorBundle":
        path = path.rstrip("/")
        return cls(model=ALSModel.load(f"{path}/model"),
                   user_dictionary=spark.read.parquet(f"{path}/user_dictionary"),
                   product_dictionary=spark.read.parquet(f"{path}/product_dictionary"),
                   history=spark.read.parquet(f"{path}/history_sizes"))


def train_bundle(interactions: DataFrame, settings: Settings = DEFAULTS) -> FactorBundle:
    """Dictionaries, ratings and the implicit ALS fit of distinct interactions."""
    v = interactions.select("user_id", "product_id")
    users = D.build_user_dictionary(v)
    products = D.build_product_dictionary(v)
    ratings = D.implicit_ratings(v, users, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = train_implicit_als(ratings, settings)
    finally:
        ratings.unpersist()
    return FactorBundle(model, users, products, user_product_counts(v))
