"""Co-occurrence jobs: pairs, counts, thresholds and neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS
from shoplens.operators import similarity as S
from shoplens.plans.common import (PAIR_COUNTS_SQL, V_SQL, interactions_sql, similar_ctes, similar_sql,
                                   view_interactions)
from shoplens.plans.export import write_similar_pairs
from shoplens.session import new_work_dir, stored
from shoplens.sources.tables import read_table

SPLIT = DEFAULTS.pair_split_products


def _v(spark, tables_dir):
    return stored(view_interactions(spark, tables_dir), "interactions")


def run_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.product_pairs(_v(spark, tables_dir), SPLIT)


PRODUCT_PAIRS_SQL = f"""WITH {V_SQL}
SELECT a.user_id, a.product_id AS product_a, b.product_id AS product_b
FROM v a JOIN v b ON a.user_id = b.user_id AND a.product_id < b.product_id"""


def run_cooccurrence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.cooccurrence_counts(S.product_pairs(_v(spark, tables_dir), SPLIT))


COOCCURRENCE_COUNTS_SQL = f"WITH {V_SQL}, {PAIR_COUNTS_SQL} SELECT * FROM pc"


def run_filter_by_support(spark: SparkSession, tables_dir: str, support: float = 0.07) -> DataFrame:
    return S.filter_by_support(_v(spark, tables_dir), support, SPLIT)


FILTER_BY_SUPPORT_SQL = f"""WITH {V_SQL}, {similar_ctes(0.07, 3)}
SELECT product_a, product_b, n_users, threshold FROM passing"""


def run_mirror_pairs(spark: SparkSession, tables_dir: str, support: float = 0.07) -> DataFrame:
    return S.mirror_pairs(S.filter_by_support(_v(spark, tables_dir), support, SPLIT))


MIRROR_PAIRS_SQL = f"WITH {V_SQL}, {similar_ctes(0.07, 3)} SELECT * FROM mirrored"


def run_similar_products(spark: SparkSession, tables_dir: str, n: int = 3, support: float = 0.07) -> DataFrame:
    return S.similar_products(_v(spark, tables_dir), n, support, SPLIT)


SIMILAR_PRODUCTS_SQL = similar_sql(V_SQL, 0.07, 3)


def run_neighbour_lists(spark: SparkSession, tables_dir: str, n: int = 3, support: float = 0.07) -> DataFrame:
    return S.neighbour_lists(S.similar_products(_v(spark, tables_dir), n, support, SPLIT))


# neighbour lists over relation top, in rank order
NEIGHBOUR_LISTS_SQL = f"""WITH {V_SQL}, {similar_ctes(0.07, 3)}
SELECT product_id, list(similar_id ORDER BY rank) AS sims FROM top GROUP BY product_id"""


def run_write_similar_pairs(spark: SparkSession, tables_dir: str, support: float = 0.07) -> DataFrame:
    passing = S.filter_by_support(_v(spark, tables_dir), support, SPLIT)
    return write_similar_pairs(passing, new_work_dir(spark, "similar-pairs"))


WRITE_SIMILAR_PAIRS_SQL = f"""WITH {V_SQL}, {similar_ctes(0.07, 3)}
SELECT product_a || ',' || product_b AS line FROM passing"""


def run_addtocart_similar_products(spark: SparkSession, tables_dir: str, n: int = 3,
                                   support: float = 0.07) -> DataFrame:
    v = stored(view_interactions(spark, tables_dir, "addtocart"), "interactions")
    return S.similar_products(v, n, support, SPLIT)


ADDTOCART_SIMILAR_PRODUCTS_SQL = similar_sql(interactions_sql("AddToCartEvent"), 0.07, 3)


def shared_event_interactions(events: DataFrame, event_type: str = "view") -> DataFrame:
    """(user, product) rows of the shared ``events`` table: the JSON property k is the product."""
    k = F.get_json_object("props", "$.k")
    return (events.where((F.col("event_type") == F.lit(event_type)) & F.col("user_id").isNotNull())
            .select("user_id", k.alias("product_id")).where(F.col("product_id").isNotNull())
            .distinct())


def run_view_similar_products_shared(spark: SparkSession, tables_dir: str, n: int = 3,
                                     support: float = 0.002) -> DataFrame:
    v = stored(shared_event_interactions(read_table(spark, tables_dir, "events")), "interactions")
    return S.similar_products(v, n, support, SPLIT)


SHARED_V_SQL = """v AS (
    SELECT DISTINCT user_id, json_extract_string(props, '$.k') AS product_id FROM events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND json_extract_string(props, '$.k') IS NOT NULL
)"""

VIEW_SIMILAR_PRODUCTS_SHARED_SQL = similar_sql(SHARED_V_SQL, 0.002, 3)


def purchase_interactions(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Distinct (customer, part) rows of the order lines; the part key as decimal text."""
    return (lineitem.select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
            .join(orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
                  .where(F.col("o_custkey").isNotNull()), "l_orderkey")
            .select(F.col("o_custkey").alias("user_id"), F.col("l_partkey").cast("string").alias("product_id"))
            .distinct())


def run_purchase_similar_products(spark: SparkSession, tables_dir: str, n: int = 3,
                                  support: float = 0.001) -> DataFrame:
    v = stored(purchase_interactions(read_table(spark, tables_dir, "orders"),
                                     read_table(spark, tables_dir, "lineitem")), "purchases")
    return S.similar_products(v, n, support, SPLIT)


PURCHASE_V_SQL = """v AS (
    SELECT DISTINCT o.o_custkey AS user_id, CAST(l.l_partkey AS VARCHAR) AS product_id
    FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
    WHERE o.o_custkey IS NOT NULL AND l.l_partkey IS NOT NULL
)"""

PURCHASE_SIMILAR_PRODUCTS_SQL = similar_sql(PURCHASE_V_SQL, 0.001, 3)


def valid_calls(calls: DataFrame) -> DataFrame:
    """The rebuild calls whose neighbour count and support can be used."""
    return (calls.where((F.col("n_max_sims") >= 1) & F.col("support").between(0.0, 1.0))
            .select("call_id", "n_max_sims", "support"))


def similar_products_per_call(interactions: DataFrame, calls: DataFrame, split_products: int = SPLIT) -> DataFrame:
    """Similar products for each rebuild call's ``n_max_sims`` and ``support``.

    Calls with n below 1, support outside [0, 1] or a null give no rows.  The
    pair counts are computed once, at the lowest threshold of the valid calls;
    each pair then fans out to the calls it passes, and every call keeps its own
    top n per product.  The call list is a small parameter table.
    """
    picked = valid_calls(calls).collect()
    spark = interactions.sparkSession
    if not picked:
        return spark.createDataFrame([], "call_id bigint, product_id string, rank int, similar_id string, n_users bigint")
    n = interactions.count()
    params = [(int(r["call_id"]), int(r["n_max_sims"]), S.support_threshold(n, r["support"])) for r in picked]
    lowest = min(t for _, _, t in params)
    passing = S.pairs_above(interactions, lowest, split_products)
    call_array = F.array(*[F.struct(F.lit(c).cast("bigint").alias("call_id"), F.lit(k).alias("n"),
                                    F.lit(t).cast("bigint").alias("t")) for c, k, t in params])
    fanned = (S.mirror_pairs(passing)
              .select("*", F.explode(F.filter(call_array, lambda c: F.col("n_users") > c["t"])).alias("_c"))
              .select(F.col("_c.call_id").alias("call_id"), F.col("_c.n").alias("_n"),
                      "product_id", "similar_id", "n_users"))
    order = Window.partitionBy("call_id", "product_id").orderBy(F.desc("n_users"), F.asc("similar_id"))
    return (fanned.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.col("_n"))
            .select("call_id", "product_id", F.col("rank").cast("int"), "similar_id", "n_users"))


def run_rebuild_call_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_products_per_call(_v(spark, tables_dir), read_table(spark, tables_dir, "rebuild_calls"))


REBUILD_CALL_SWEEP_SQL = f"""WITH {V_SQL}, {PAIR_COUNTS_SQL}, n AS (SELECT count(*) AS n FROM v),
calls AS (
    SELECT call_id, n_max_sims, CAST(floor(support * CAST(n.n AS DOUBLE)) AS BIGINT) AS t
    FROM rebuild_calls, n
    WHERE n_max_sims >= 1 AND support BETWEEN 0 AND 1
), mirrored AS (
    SELECT product_a AS product_id, product_b AS similar_id, n_users FROM pc
    UNION ALL SELECT product_b, product_a, n_users FROM pc
), ranked AS (
    SELECT c.call_id, c.n_max_sims, m.product_id, m.similar_id, m.n_users,
           row_number() OVER (PARTITION BY c.call_id, m.product_id ORDER BY m.n_users DESC, m.similar_id) AS rank
    FROM mirrored m JOIN calls c ON m.n_users > c.t
)
SELECT call_id, product_id, CAST(rank AS INTEGER) AS rank, similar_id, n_users FROM ranked WHERE rank <= n_max_sims"""
