"""Segments of users with similar taste: k-means over the user vectors of a factor model."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITERATIONS = 100
STARTS = 20         # random starts tried when a segment stays empty


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` to length 1, so that taste counts and not activity; a zero vector stays."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return (vectors.withColumn("_length", length)
            .withColumn("features", F.when(F.col("_length") > 0, F.transform("features", lambda x: (x / F.col("_length")).cast("float")))
                        .otherwise(F.col("features"))).drop("_length"))


def _fit(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k segments to distinct points weighted by their users, none of them empty.

    The scalable start can leave segments empty when there are few distinct points; random
    starts among distinct points take over then.
    """
    def kmeans(mode: str, seed: int) -> KMeansModel:
        return KMeans(k=k, initMode=mode, maxIter=ITERATIONS, tol=1e-6, seed=seed, weightCol="weight", featuresCol="point").fit(points)

    model = kmeans("k-means||", seed)
    for start in range(STARTS):
        sizes = model.summary.clusterSizes
        if len(sizes) == k and all(sizes):
            break
        model = kmeans("random", seed + start)
    return model


def segment_users(vectors: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """``user_id, segment, features`` of every user: ``features`` at length 1, ``segment`` from 0 to k-1.

    Users with equal features share a segment.  With fewer than k distinct features each
    of them is a segment of its own.
    """
    units = unit_vectors(vectors.select("user_id", "features"))
    points = (units.groupBy("features").agg(F.count(F.lit(1)).cast("double").alias("weight"))
              .select(array_to_vector("features").alias("point"), "weight")).persist()
    try:
        distinct = points.limit(k).count()
        if min(k, distinct) < 2:
            return units.select("user_id", F.lit(0).alias("segment"), "features")
        model = _fit(points, min(k, distinct), seed)
    finally:
        points.unpersist()
    return (model.setPredictionCol("segment").transform(units.withColumn("point", array_to_vector("features")))
            .select("user_id", "segment", "features"))
