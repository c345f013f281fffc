"""Ranking products for users and answering recommendation requests.

A ranking is a table of ``position`` (from 1), ``product_id`` and ``score``,
either one shared by all users or one per user (with ``user_id``).  Two rules
turn a ranking and a user's history of h distinct products into n results:

- ``skip_top``: keep positions h+1 .. h+n, whether or not the user saw them;
- ``exclude_seen``: keep the n best products the user has not seen.

Both only need the first h + n positions, so candidates are generated per user
as that many positions and matched to the ranking by an equi-join; no user is
ever paired with the whole catalogue.  Requests also drop the visitor's current
basket items after the skip, keeping order, and so need h + n + |current| positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.functions.ordering import dense_positions
from shoplens.operators.interactions import product_user_counts
from shoplens.session import stored

HISTORY_RULES = ("skip_top", "exclude_seen")
# Vectors in a block, and users and products scored at once (8 MB of scores).
BLOCK_ROWS = 16_384
SCORED_USERS = 256
SCORED_PRODUCTS = 4_096
# Most users and products in a block of a factor model's vectors, which are short.  Every
# block of users is sent all products, so there are few: so many while they stay small.
MODEL_USERS = 131_072
MODEL_PRODUCTS = 262_144
MODEL_BLOCKS = 16
# A shared ranking is sent to every task up to this many positions.
BROADCAST_POSITIONS = 1_000_000
POSITION_COPIES = 64


def popularity_ranking(interactions: DataFrame) -> DataFrame:
    """Stand-in shared ranking: score = distinct users of the product, ties by code.

    It is the ranking of a factor model where every user's factor is 1 and each
    product's factor is its number of users.
    """
    counts = product_user_counts(interactions).select(
        "product_id", F.col("n_users").cast("double").alias("score"))
    return dense_positions(counts, [F.desc("score"), F.asc("product_id")], "position", start=1)


def _positions(first: Column, last: Column) -> Column:
    """Positions first .. last as an array (empty when last < first)."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _match(candidates: DataFrame, ranking: DataFrame) -> DataFrame:
    """Products at the candidates' positions.

    All users want the first positions of a shared ranking, so it is sent to the candidates
    while it is short enough.  A longer one is joined by position, where the users are spread
    over copies of each of its rows.
    """
    if "user_id" in ranking.columns:
        return candidates.join(ranking, ["user_id", "position"])
    ranking = stored(ranking, "ranking")
    if ranking.count() <= BROADCAST_POSITIONS:
        return candidates.join(F.broadcast(ranking), "position")
    copies = ranking.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(POSITION_COPIES - 1))))
    spread = candidates.withColumn("_copy", F.pmod(F.xxhash64(*candidates.columns), F.lit(POSITION_COPIES)).cast("int"))
    return spread.join(copies, ["position", "_copy"]).drop("_copy")


def _first_n(df: DataFrame, group_col: str, n_col: Column | int) -> DataFrame:
    order = Window.partitionBy(group_col).orderBy("position")
    limit = F.lit(n_col) if isinstance(n_col, int) else n_col
    return (df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
            .withColumn("rank", F.col("rank").cast("int")))


def skip_history(history: DataFrame, ranking: DataFrame, n: int = 3) -> DataFrame:
    """Positions h+1 .. h+n of the ranking for each ``user_id, n_products`` row."""
    h = F.col("n_products").cast("long")
    candidates = history.select("user_id", h.alias("_h"), F.explode(
        _positions(h + 1, h + F.lit(int(n)))).alias("position"))
    return (_match(candidates, ranking)
            .select("user_id", (F.col("position") - F.col("_h")).cast("int").alias("rank"),
                    "product_id", F.col("score").cast("double").alias("score")))


def exclude_seen_top_n(history: DataFrame, interactions: DataFrame, ranking: DataFrame,
                       n: int = 3) -> DataFrame:
    """The n best-ranked products each user has not viewed."""
    h = F.col("n_products").cast("long")
    candidates = history.select("user_id", F.explode(_positions(F.lit(1).cast("long"), h + F.lit(int(n))))
                                .alias("position"))
    unseen = _match(candidates, ranking).join(
        interactions.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    return _first_n(unseen, "user_id", int(n)).select(
        "user_id", "rank", "product_id", F.col("score").cast("double").alias("score"))


def _current_items(requests: DataFrame) -> DataFrame:
    return (requests.select("request_id", F.explode("current_items").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())


def _answer(requests: DataFrame, ranking: DataFrame, skip: Column) -> DataFrame:
    """Positions after ``skip``, minus current items, first n, per request."""
    n_current = F.size(F.coalesce("current_items", F.array().cast("array<string>"))).cast("long")
    per_user = "user_id" in ranking.columns
    base = requests.where(F.col("n").isNotNull() & (F.col("n") >= 1))
    cols = ["request_id", "n", skip.alias("_skip"), n_current.alias("_c")] + (["user_id"] if per_user else [])
    last = F.col("_skip") + F.col("n").cast("long") + F.col("_c")
    candidates = base.select(*cols).select(
        "*", F.explode(_positions(F.col("_skip") + 1, last)).alias("position"))
    matched = _match(candidates, ranking)
    kept = matched.join(_current_items(base), ["request_id", "product_id"], "left_anti")
    return _first_n(kept, "request_id", F.col("n")).select(
        "request_id", "rank", "product_id", F.col("score").cast("double").alias("score"))


def exclude_items(requests: DataFrame, ranking: DataFrame) -> DataFrame:
    """Each request (n >= 1, any user): the shared ranking minus its current items, first n."""
    return _answer(requests, ranking, F.lit(0).cast("long"))


def lookup_history_size(requests: DataFrame, history: DataFrame) -> DataFrame:
    """``request_id, user_id, n_products``: 0 when the user is null or has no history."""
    return (requests.join(history, "user_id", "left")
            .select("request_id", "user_id",
                    F.coalesce(F.col("n_products"), F.lit(0)).cast("bigint").alias("n_products")))


def answer_requests(requests: DataFrame, history: DataFrame, ranking: DataFrame) -> DataFrame:
    """Requests of known users with n >= 1: skip h, drop current items, keep n."""
    known = requests.where(F.col("user_id").isNotNull()).join(history, "user_id")
    return _answer(known, ranking, F.col("n_products").cast("long"))


# --- factor-model rankings -------------------------------------------------

def model_rankings(model: ALSModel, wanted: DataFrame, user_dictionary: DataFrame,
                   product_dictionary: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Per-user ranking prefixes from a factor model: ``user_id, position, product_id, score``.

    ``wanted`` holds ``user_id`` and ``k``, the number of top products each user
    needs.  All users are scored in one pass, each keeping its own k products, so one
    user's large k does not raise the cost of every other user.  With ``seen`` interactions
    the user's own products are left out of the k before they get their positions.
    """
    ks = wanted.groupBy("user_id").agg(F.max("k").alias("k")).join(user_dictionary, "user_id")
    users = stored(model.userFactors.join(ks, F.col("id") == F.col("user_idx"))
                   .select(F.col("user_id").alias("id"), F.col("features").alias("vec"), "k"), "wanted-users")
    products = stored(model.itemFactors.join(product_dictionary, F.col("id") == F.col("product_idx"))
                      .select(F.col("product_id").alias("id"), F.col("features").alias("vec")), "product-vectors")
    n_users = users.count()
    user_blocks = max(1 + n_users // MODEL_USERS, min(MODEL_BLOCKS, 1 + n_users // SCORED_USERS))
    return (_best_products(users, products, user_blocks, 1 + products.count() // MODEL_PRODUCTS, seen=seen)
            .select(F.col("user_vec").alias("user_id"), F.col("rank").cast("long").alias("position"),
                    F.col("product_vec").alias("product_id"), "score"))


def recommend_all(model: ALSModel, history: DataFrame, interactions: DataFrame,
                  user_dictionary: DataFrame, product_dictionary: DataFrame, n: int = 3,
                  rule: str = "exclude_seen") -> DataFrame:
    """n recommendations per user of ``history`` under a history rule."""
    if rule not in HISTORY_RULES:
        raise ValueError(f"unknown history rule {rule!r}; use one of {HISTORY_RULES}")
    wanted = history.select("user_id", (F.col("n_products") + F.lit(int(n))).alias("k"))
    skip = F.col("n_products") if rule == "skip_top" else F.lit(0)
    ranking = model_rankings(model, wanted, user_dictionary, product_dictionary,
                             interactions if rule == "exclude_seen" else None)
    return (ranking.join(history, "user_id").where((F.col("position") > skip) & (F.col("position") <= skip + F.lit(int(n))))
            .select("user_id", (F.col("position") - skip).cast("int").alias("rank"), "product_id", "score"))


def recommend_for_requests(model: ALSModel, requests: DataFrame, history: DataFrame,
                           user_dictionary: DataFrame, product_dictionary: DataFrame,
                           rule: str = "skip_top", interactions: DataFrame | None = None) -> DataFrame:
    """Answer ``request_id, user_id, n, current_items`` rows from a factor model.

    ``skip_top`` drops the first h positions; ``exclude_seen`` instead removes
    the user's own viewed products (``interactions``), then the current items.
    """
    if rule not in HISTORY_RULES:
        raise ValueError(f"unknown history rule {rule!r}; use one of {HISTORY_RULES}")
    if rule == "exclude_seen" and interactions is None:
        raise ValueError("the exclude_seen rule needs the interactions")
    same_id = Window.partitionBy("request_id")
    n_current = F.size(F.coalesce("current_items", F.array().cast("array<string>")))
    known = (requests.where(F.col("user_id").isNotNull() & F.col("n").isNotNull() & (F.col("n") >= 1))
             .select("request_id", "user_id", "n", (F.col("n").cast("long") + n_current).alias("_last"),
                     F.when(F.col("request_id").isNotNull(), F.flatten(F.collect_list("current_items").over(same_id))).alias("_current"))
             .join(history, "user_id"))
    users = known.groupBy("user_id").agg(F.max("n_products").alias("_h"), F.max("_last").alias("_last"))
    ranking = model_rankings(model, users.select("user_id", (F.col("_h") + F.col("_last")).alias("k")), user_dictionary,
                             product_dictionary, interactions if rule == "exclude_seen" else None)
    skip = F.col("_h") if rule == "skip_top" else F.lit(0)
    # One short list per user, after the skip, goes to the user's requests.
    lists = (ranking.join(users, "user_id").where((F.col("position") > skip) & (F.col("position") <= skip + F.col("_last")))
             .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("position", "product_id", "score"))).alias("_list")))
    first = F.slice("_list", F.lit(1), F.least("_last", F.size("_list")).cast("int"))
    kept = known.join(lists, "user_id").select("request_id", "n", F.inline(F.filter(
        first, lambda p: ~F.coalesce(F.array_contains("_current", p["product_id"]), F.lit(False)))))
    return _first_n(kept, "request_id", F.col("n")).select("request_id", "rank", "product_id", "score")


# --- fixed factor vectors ---------------------------------------------------

def _best_of_block(users: pa.Table, products: pa.Table, digits: int | None) -> Iterator[pa.Table]:
    """Each user's ``k`` best products within one block, ties to the smaller product id.

    A score is looked at again only if it reaches the user's k-th best of the products before.
    """
    products = products.sort_by("id")
    users = users.sort_by("k")              # those scored together want about as many
    y = vector_matrix(products["vec"])
    for start in range(0, users.num_rows, SCORED_USERS):
        some = users.slice(start, SCORED_USERS)
        x, k = vector_matrix(some["vec"]), some["k"].to_numpy()
        least = np.full(len(x), -np.inf)
        row, col, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for first in range(0, len(y), SCORED_PRODUCTS):
            scores = x @ y[first:first + SCORED_PRODUCTS].T
            if digits is not None:
                scores = np.round(scores, digits)
            if first == 0 and k.max() < scores.shape[1]:
                least = np.partition(scores, -k.max(), axis=1)[:, -k.max()]
            new_row, new_col = np.nonzero(scores >= least[:, None])       # with every tie of the last place
            row, col = np.concatenate([row, new_row]), np.concatenate([col, new_col + first])
            score = np.concatenate([score, scores[new_row, new_col]])
            order = np.lexsort((col, -score, row))
            row, col, score = row[order], col[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            last = place == k[row] - 1
            least[row[last]] = score[last]
            kept = place < k[row]
            row, col, score = row[kept], col[kept], score[kept]
        yield pa.table({"user_vec": some["id"].take(pa.array(row)), "product_vec": products["id"].take(pa.array(col)),
                        "score": pa.array(score), "k": pa.array(k[row])})


def vector_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as the rows of a float64 matrix."""
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in vectors.chunks])
    return flat.astype(np.float64).reshape(len(vectors), -1)


def top_k_by_score(users: DataFrame, products: DataFrame, k: int = 3, digits: int | None = 6,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Top k products per user by dot product: ``user_vec, rank, product_vec, score``.

    ``users`` and ``products`` have ``id`` and ``vec``, without nulls and all of one length.
    Both are dealt into blocks by a hash of the id.  A task scores one block of users against
    one block of products and passes on k rows per user, so a vector is copied once per block
    of the other side and no task or driver holds a whole side.
    """
    user_blocks, product_blocks = (1 + side.count() // block_rows for side in (users, products))
    return _best_products(users.select("id", "vec", F.lit(int(k)).cast("long").alias("k")), products, user_blocks, product_blocks, digits)


def _best_products(users: DataFrame, products: DataFrame, user_blocks: int, product_blocks: int,
                   digits: int | None = None, seen: DataFrame | None = None) -> DataFrame:
    """As ``top_k_by_score``, with each user's own ``k`` (at least 1) and given numbers of blocks.

    Products that the user has ``seen`` don't count for the rank.  They are joined by ``merge``:
    while the views' files are small, a broadcast join would gather all views in the driver.
    """

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select("*", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return result.empty_table()
        return pa.concat_tables(_best_of_block(left, right, digits))

    ids = {"user_vec": users.schema["id"].dataType, "product_vec": products.schema["id"].dataType}
    schema = T.StructType([T.StructField(name, of) for name, of in ids.items()]
                          + [T.StructField("score", T.DoubleType()), T.StructField("k", T.LongType())])
    result = to_arrow_schema(schema)
    best = (dealt(users, "user_block", user_blocks, "product_block", product_blocks).groupBy("user_block", "product_block")
            .cogroup(dealt(products.select("id", "vec"), "product_block", product_blocks, "user_block", user_blocks)
                     .groupBy("user_block", "product_block"))
            .applyInArrow(score, schema))
    if seen is not None:
        best = best.join(seen.select(F.col("user_id").alias("user_vec"), F.col("product_id").alias("product_vec")).hint("merge"),
                         ["user_vec", "product_vec"], "left_anti")
    order = Window.partitionBy("user_vec").orderBy(F.desc("score"), F.asc("product_vec"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.col("k"))
            .select("user_vec", F.col("rank").cast("int"), "product_vec", "score"))
