"""New user vectors for a trained factor model, without retraining it.

With the product vectors y_i fixed, a user's vector is the solution of one small linear
system over the products S the user has viewed::

    (Y'Y + alpha * sum(y_i y_i') + lambda * |S| * I) x = (1 + alpha) * sum(y_i)     i in S

Y'Y is summed once over all products.  The systems are solved where the user's product
vectors meet, many users per Arrow batch.  Users with more than ``split_products`` products
are summed in parts first, so that no task holds one heavy user's whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS, Settings
from shoplens.operators.similarity import split_counts


def _matrix(lists: pa.Array) -> np.ndarray:
    """Equally long number lists as the rows of a float64 matrix."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(lists), -1)


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """The sum of y y' over all ``features``: rank x rank numbers, summed per partition first."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            if batch.num_rows:
                y = _matrix(batch.column(0))
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rank * rank), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    cells = (vectors.select("features").mapInArrow(partial, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    gram = np.zeros(rank * rank)
    for row in cells:
        gram[row["cell"]] = row["value"]
    return gram.reshape(rank, rank)


def _solver(gram: np.ndarray, settings: Settings) -> Callable[[np.ndarray, np.ndarray, float], np.ndarray]:
    """Solve one user's system from the sums of y y' and y over n products."""
    def solve(outer: np.ndarray, total: np.ndarray, n: float) -> np.ndarray:
        a = gram + settings.als_alpha * outer + settings.als_reg_param * n * np.eye(len(total))
        return np.linalg.solve(a, (1 + settings.als_alpha) * total).astype(np.float32)
    return solve


def refresh_user_vectors(interactions: DataFrame, product_vectors: DataFrame, settings: Settings = DEFAULTS,
                         split_products: int | None = None) -> DataFrame:
    """``user_id, features`` for every user with a product the model knows.

    ``interactions`` holds all distinct products of the users to refresh, ``product_vectors``
    the model's ``product_id, features``.
    """
    rank = settings.als_rank
    solve = _solver(gram_matrix(product_vectors, rank), settings)
    v = interactions.select("user_id", "product_id")
    splits = split_counts(v, split_products or settings.pair_split_products)
    parts = (v.withColumn("_splits", F.lit(1)) if splits is None
             else v.join(splits, "user_id", "left").withColumn("_splits", F.coalesce("_splits", F.lit(1))))
    histories = (parts.join(product_vectors.select("product_id", "features"), "product_id")
                 .groupBy("user_id", "_splits", F.pmod(F.xxhash64("product_id"), F.col("_splits")).alias("_part"))
                 .agg(F.flatten(F.collect_list("features")).alias("values")))

    def solve_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = []
            for values in batch.column("values"):
                y = values.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, rank)
                solved.append(solve(y.T @ y, y.sum(axis=0), len(y)))
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(solved, pa.list_(pa.float32()))], ["user_id", "features"])

    whole = histories.where(F.col("_splits") == 1).select("user_id", "values").mapInArrow(solve_whole, "user_id bigint, features array<float>")
    if splits is None:
        return whole

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moments = []
            for values in batch.column("values"):
                y = values.values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, rank)
                moments.append(np.concatenate([(y.T @ y).ravel(), y.sum(axis=0), [len(y)]]))
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(moments, pa.list_(pa.float64()))], ["user_id", "moments"])

    def solve_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = [solve(m[:rank * rank].reshape(rank, rank), m[rank * rank:-1], m[-1]) for m in _matrix(batch.column("moments"))] \
                if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), pa.array(solved, pa.list_(pa.float32()))], ["user_id", "features"])

    summed = (histories.where(F.col("_splits") > 1).select("user_id", "values").mapInArrow(sums, "user_id bigint, moments array<double>")
              .select("user_id", F.posexplode("moments").alias("cell", "value"))
              .groupBy("user_id", "cell").agg(F.sum("value").alias("value"))
              .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("cell", "value"))).alias("_m"))
              .select("user_id", F.transform("_m", lambda m: m["value"]).alias("moments")))
    return whole.unionByName(summed.mapInArrow(solve_sums, "user_id bigint, features array<float>"))
