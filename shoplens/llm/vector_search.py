"""Nearest neighbours by inner product with a permutation index.

A bounded sample of the vectors serves as pivots.  Every vector is represented by its
nearest pivots in order and posted, with the pivot's place in that order, in each of those
pivots' inverted files.  A query walks the files of its own nearest pivots, ranks what it
meets by the footrule distance of the two orders, and the best are ranked again by their
exact inner product in double precision.

Vectors are first lifted by one component that evens out their lengths, so that being near
in the lifted space means a large inner product in the original one.

The index is built block by block: vectors and queries are dealt into blocks of bounded
size and every pair of blocks is searched on its own.  Equal vectors are indexed once with
the smallest ids that any answer can need, so a vector with very many copies adds one entry.

Defined results: vectors that are null, zero, or hold a null, NaN or infinite component take
no part.  Vectors are compared only with those of their own length.  Equal scores go to the
smaller id.  A query gets fewer rows when there are fewer candidates.  Columns other than
``vec_id`` and ``embedding`` are ignored; ids are taken to be unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
NEAREST = 128             # pivots kept per vector, 255 at most
RERANKED = 768            # candidates per query and block whose inner product is computed
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024
KEY = ["size", "hash_a", "hash_b"]


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """The vectors that take part, as doubles, with their size and a 96-bit key of their values."""
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", doubles.alias("embedding"))
            .where(F.col("embedding").isNotNull() & finite & F.exists(F.col("embedding"), lambda x: x != 0))
            .select("vec_id", "embedding", F.size("embedding").alias("size"),
                    F.xxhash64("embedding").alias("hash_a"), F.hash("embedding").alias("hash_b")))


def choose_pivots(valid: DataFrame) -> np.ndarray:
    """The ``PIVOTS`` vectors of least hash; copies of one vector count once, however many there are."""
    least = [r["hash_a"] for r in valid.select("hash_a").distinct().orderBy("hash_a").limit(PIVOTS).collect()]
    chosen = valid.where(F.col("hash_a") <= least[-1]).groupBy("hash_a").agg(F.first("embedding").alias("embedding"))
    return np.array([r["embedding"] for r in chosen.orderBy("hash_a").collect()])


def _lift(rows: np.ndarray, longest: float, query: bool = False) -> np.ndarray:
    rest = np.zeros(len(rows)) if query else np.sqrt(np.maximum(0, longest ** 2 - (rows ** 2).sum(axis=1)))
    return np.column_stack([rows, rest])


def _orders(lifted: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each row, nearest first."""
    distances = (pivots ** 2).sum(axis=1) - 2 * lifted @ pivots.T
    return np.argsort(distances, axis=1, kind="stable")[:, :NEAREST]


def search_block(vectors: np.ndarray, queries: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """The places of each query's candidates: the ``RERANKED`` of least footrule distance."""
    if len(vectors) <= RERANKED:
        return np.tile(np.arange(len(vectors)), (len(queries), 1))
    own, asked = _orders(_lift(vectors, longest), pivots), _orders(_lift(queries, longest, query=True), pivots)
    depth = own.shape[1]
    # a pivot's inverted file: the place it takes in each vector's order, ``depth`` if none
    files = np.full((len(pivots), len(vectors)), depth, np.uint8)
    files[own, np.arange(len(vectors))[:, None]] = np.arange(depth)
    places = np.arange(depth, dtype=np.uint8)[:, None]
    found = np.empty((len(queries), RERANKED), np.int64)
    for row, order in zip(found, asked):
        # up to a constant, half the footrule distance: the later of a pivot's two places, summed
        distance = np.maximum(files[order], places).sum(axis=0, dtype=np.uint16)
        row[:] = np.argpartition(distance, RERANKED - 1)[:RERANKED]
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` largest inner products of each query.

    ``is_query`` selects the queries among ``vectors``; a query never meets its own id.
    """
    spark = vectors.sparkSession
    valid = valid_vectors(vectors)
    smallest = Window.partitionBy(*KEY, "embedding").orderBy("vec_id")
    # k ids of equal vectors and one more for the query itself are all that an answer can hold
    classes = (valid.withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k + 1)
               .groupBy(*KEY, "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    queries = valid.where(is_query).select(F.col("vec_id").alias("query_id"), *KEY)
    asked = valid.where(is_query).groupBy(*KEY).agg(F.first("embedding").alias("embedding"))

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = {r["size"]: r for r in valid.groupBy("size").agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_query.cast("long")).alias("n_queries"), F.max(length).alias("longest")).collect()}
    pivots = {size: choose_pivots(valid.where(F.col("size") == size)) for size in sizes}
    longest = {size: r["longest"] for size, r in sizes.items()}
    lifted = {size: _lift(p, longest[size]) for size, p in pivots.items()}
    most = max([r["n"] for r in sizes.values()], default=0)
    most_queries = max([r["n_queries"] or 0 for r in sizes.values()], default=0)
    vector_blocks, query_blocks = -(-most // VECTOR_BLOCK) or 1, -(-most_queries // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("hash_a", "hash_b"), F.lit(n)).cast("int")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (classes.select(*KEY, "embedding", "ids", block(vector_blocks).alias("vector_block"), every(query_blocks).alias("query_block"))
             .unionByName(asked.select(*KEY, "embedding", F.lit(None).cast("array<long>").alias("ids"),
                                       every(vector_blocks).alias("vector_block"), block(query_blocks).alias("query_block"))))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        size = table.column("size")[0].as_py()
        is_vector = np.asarray(table.column("ids").is_valid())
        rows = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        own, wanted = rows[is_vector], rows[~is_vector]
        ids = table.column("ids").filter(pa.array(is_vector)).to_pylist()
        out: list[tuple] = []
        if len(own) and len(wanted):
            keys = [table.column(c).to_numpy()[~is_vector] for c in KEY]
            first = np.array([i[0] for i in ids])
            for q, places in enumerate(search_block(own, wanted, lifted[size], longest[size])):
                scores = (own[places] * wanted[q]).sum(axis=1)
                best = np.lexsort((first[places], -scores))[:k + 1]
                hits = sorted((-scores[b], i) for b in best for i in ids[places[b]])[:k + 1]
                out += [(*(c[q] for c in keys), i, -s) for s, i in hits]
        columns = [*zip(*out)] or [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                        [*KEY, "vec_id", "score"])

    found = dealt.groupBy("size", "vector_block", "query_block").applyInArrow(
        search, "size int, hash_a long, hash_b int, vec_id long, score double")
    order = Window.partitionBy(*KEY).orderBy(F.desc("score"), "vec_id")
    hits = (found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
            .groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("hits")))
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (queries.join(hits, KEY).select("query_id", F.posexplode(others).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"))
