"""Jobs over the distinct view interactions of a table folder's tracking log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import dictionary as D
from shoplens.operators.interactions import (approx_interaction_count, approx_product_user_counts,
                                             approx_user_product_counts, build_baskets,
                                             interaction_count, interactions_from_lines,
                                             user_product_counts)
from shoplens.operators.ranking import lookup_history_size
from shoplens.operators.similarity import neighbour_lists, similar_products
from shoplens.plans.common import V_SQL, similar_ctes, tracking_lines, view_interactions
from shoplens.session import stored
from shoplens.sources.tables import read_table


def run_distinct_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_interactions(spark, tables_dir)


DISTINCT_INTERACTIONS_SQL = f"WITH {V_SQL} SELECT user_id, product_id FROM v"


def run_interaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interaction_count(view_interactions(spark, tables_dir))


INTERACTION_COUNT_SQL = f"WITH {V_SQL} SELECT count(*) AS n_interactions FROM v"


def run_user_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_product_counts(view_interactions(spark, tables_dir))


USER_PRODUCT_COUNTS_SQL = f"WITH {V_SQL} SELECT user_id, count(*) AS n_products FROM v GROUP BY user_id"


def _view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interactions_from_lines(tracking_lines(spark, tables_dir), "view")


def run_approx_user_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_user_product_counts(_view_rows(spark, tables_dir))


def run_approx_product_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_product_user_counts(_view_rows(spark, tables_dir))


def run_approx_interaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_interaction_count(_view_rows(spark, tables_dir))


def run_build_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_product_dictionary(view_interactions(spark, tables_dir))


# the dictionaries number keys in sorted order
PRODUCT_DICTIONARY_SQL = f"""{V_SQL}, pd AS (
    SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER) AS product_idx
    FROM (SELECT DISTINCT product_id FROM v)
), ud AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx
    FROM (SELECT DISTINCT user_id FROM v)
)"""

BUILD_DICTIONARY_SQL = f"WITH {PRODUCT_DICTIONARY_SQL} SELECT product_id, product_idx FROM pd"


def run_build_user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.build_user_dictionary(view_interactions(spark, tables_dir))


BUILD_USER_DICTIONARY_SQL = f"WITH {PRODUCT_DICTIONARY_SQL} SELECT user_id, user_idx FROM ud"


def run_encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = view_interactions(spark, tables_dir)
    return D.encode_ids(v, D.build_product_dictionary(v))


ENCODE_IDS_SQL = f"""WITH {PRODUCT_DICTIONARY_SQL}
SELECT user_id, product_id, product_idx FROM v JOIN pd USING (product_id)"""


def _ratings(spark: SparkSession, tables_dir: str):
    v = stored(view_interactions(spark, tables_dir), "interactions")
    users, products = D.build_user_dictionary(v), D.build_product_dictionary(v)
    return D.implicit_ratings(v, users, products), users, products


def run_implicit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ratings(spark, tables_dir)[0]


IMPLICIT_RATINGS_SQL = f"""WITH {PRODUCT_DICTIONARY_SQL}
SELECT user_idx, product_idx, 1.0::DOUBLE AS rating FROM v JOIN ud USING (user_id) JOIN pd USING (product_id)"""


def run_decode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings, users, products = _ratings(spark, tables_dir)
    return D.decode_ids(ratings, users, products).select("user_id", "product_id")


DECODE_IDS_SQL = DISTINCT_INTERACTIONS_SQL


def run_build_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_baskets(view_interactions(spark, tables_dir))


BUILD_BASKETS_SQL = f"WITH {V_SQL} SELECT user_id, list(product_id) AS items FROM v GROUP BY user_id"


def run_lookup_history_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "rec_requests")
    return lookup_history_size(requests, user_product_counts(view_interactions(spark, tables_dir)))


LOOKUP_HISTORY_SIZE_SQL = f"""WITH {V_SQL}, h AS (SELECT user_id, count(*) AS n FROM v GROUP BY user_id)
SELECT r.request_id, r.user_id, coalesce(h.n, 0) AS n_products
FROM rec_requests r LEFT JOIN h ON r.user_id = h.user_id"""


def publish_tables(history: DataFrame, lists: DataFrame) -> DataFrame:
    """Register ``userbyproductcount(usr, pdtCount)`` and ``cooccurences(product, sims)``.

    Both are cached until the caller unpersists them; returns ``table_name, n_rows``.
    """
    spark = history.sparkSession
    counts = history.select(F.col("user_id").alias("usr"), F.col("n_products").alias("pdtCount")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    sims = lists.select(F.col("product_id").alias("product"), "sims").persist(StorageLevel.MEMORY_AND_DISK)
    counts.createOrReplaceTempView("userbyproductcount")
    sims.createOrReplaceTempView("cooccurences")
    return spark.sql("""
        SELECT 'userbyproductcount' AS table_name, count(*) AS n_rows FROM userbyproductcount
        UNION ALL
        SELECT 'cooccurences', count(*) FROM cooccurences""")


def release_tables(spark: SparkSession) -> None:
    """Drop the two lookup tables published by ``publish_tables`` and free their cache."""
    for name in ("userbyproductcount", "cooccurences"):
        if spark.catalog.tableExists(name):
            spark.table(name).unpersist()
            spark.catalog.dropTempView(name)


def run_publish_tables(spark: SparkSession, tables_dir: str, n: int = 3, support: float = 0.07) -> DataFrame:
    v = stored(view_interactions(spark, tables_dir), "interactions")
    return publish_tables(user_product_counts(v), neighbour_lists(similar_products(v, n, support)))


PUBLISH_TABLES_SQL = f"""WITH {V_SQL}, {similar_ctes(0.07, 3)}
SELECT 'userbyproductcount' AS table_name, count(DISTINCT user_id) AS n_rows FROM v
UNION ALL
SELECT 'cooccurences', count(DISTINCT product_id) FROM top"""
