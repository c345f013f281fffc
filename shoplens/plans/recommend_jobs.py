"""Recommendation jobs: the ALS model and fixed-factor rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS, Settings
from shoplens.operators import ranking as R
from shoplens.operators.audiences import find_audiences
from shoplens.operators.interactions import user_product_counts
from shoplens.operators.segments import segment_users
from shoplens.operators.user_vectors import refresh_user_vectors
from shoplens.plans.common import V_SQL, view_interactions
from shoplens.plans.export import write_recommendations
from shoplens.plans.ingest_jobs import run_csv_view_interactions
from shoplens.plans.model_run import FactorBundle, train_bundle
from shoplens.session import new_work_dir, stored
from shoplens.sources.tables import read_table


def _v(spark, tables_dir):
    return stored(view_interactions(spark, tables_dir), "interactions")


def run_train_implicit_als(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the model, save it with its dictionaries, and return its factor vectors."""
    bundle = train_bundle(_v(spark, tables_dir), settings)
    path = new_work_dir(spark, "factor-model")
    bundle.save(path)
    return FactorBundle.load(spark, path).factors()


def run_recommend_all(spark: SparkSession, tables_dir: str, n: int = 3, rule: str = "skip_top",
                      settings: Settings = DEFAULTS) -> DataFrame:
    v = _v(spark, tables_dir)
    b = train_bundle(v, settings)
    return R.recommend_all(b.model, b.history, v, b.user_dictionary, b.product_dictionary, n, rule)


def run_recommend_all_exclude_seen(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return run_recommend_all(spark, tables_dir, n, "exclude_seen")


def run_recommend_for_requests(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    b = train_bundle(_v(spark, tables_dir), settings)
    requests = read_table(spark, tables_dir, "rec_requests")
    return R.recommend_for_requests(b.model, requests, b.history, b.user_dictionary, b.product_dictionary)


def run_recommend_for_requests_exclude_seen(spark: SparkSession, tables_dir: str,
                                            settings: Settings = DEFAULTS) -> DataFrame:
    """Requests answered among products the user has not viewed, minus current items."""
    v = _v(spark, tables_dir)
    b = train_bundle(v, settings)
    requests = read_table(spark, tables_dir, "rec_requests")
    return R.recommend_for_requests(b.model, requests, b.history, b.user_dictionary, b.product_dictionary,
                                    rule="exclude_seen", interactions=v)


def run_refresh_user_vectors(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Train on the log's views, then take the CSV-loaded views into the user vectors.

    Returns ``side, id, features`` as ``factor_table`` does: the new vectors of the users with
    fresh views, and the unchanged product vectors of the saved base model.
    """
    v = _v(spark, tables_dir)
    path = new_work_dir(spark, "factor-model")
    train_bundle(v, settings).save(path)
    base = FactorBundle.load(spark, path)
    fresh = stored(run_csv_view_interactions(spark, tables_dir), "fresh-views")
    history = v.join(fresh.select("user_id").distinct(), "user_id", "left_semi").unionByName(fresh).distinct()
    products = base.product_vectors()
    users = refresh_user_vectors(stored(history, "refreshed-histories"), products, settings)
    return (users.select(F.lit("user").alias("side"), F.col("user_id").cast("string").alias("id"), "features")
            .unionByName(products.select(F.lit("product").alias("side"), F.col("product_id").alias("id"), "features")))


def run_segment_users(spark: SparkSession, tables_dir: str, k: int = 8, settings: Settings = DEFAULTS) -> DataFrame:
    """Segments of the users by the factor model trained on the log's views."""
    return segment_users(stored(train_bundle(_v(spark, tables_dir), settings).user_vectors(), "user-vectors"), k)


def run_find_product_audiences(spark: SparkSession, tables_dir: str, n: int = 100, settings: Settings = DEFAULTS) -> DataFrame:
    """For every viewed product, the users most likely to want it who haven't viewed it."""
    v = _v(spark, tables_dir)
    b = train_bundle(v, settings)
    return find_audiences(stored(b.user_vectors(), "user-vectors"), stored(b.product_vectors(), "product-vectors"), v, n)


# --- fixed factor models ------------------------------------------------------

def embedding_factors(embeddings: DataFrame, dims: int = 64) -> DataFrame:
    """``id, vec`` of the rows holding exactly ``dims`` non-null values."""
    return (embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") == dims)
                             & ~F.exists("embedding", lambda x: x.isNull()))
            .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec")))


def run_top_k_by_score(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    vectors = embedding_factors(read_table(spark, tables_dir, "embeddings"))
    users = vectors.where(F.col("id") < 20)
    products = vectors.where(F.col("id") >= 100)
    return R.top_k_by_score(users, products, k)


TOP_K_BY_SCORE_SQL = """WITH e AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
    WHERE embedding IS NOT NULL AND len(embedding) = 64 AND list_count(embedding) = 64
), s AS (
    SELECT u.vec_id AS user_vec, p.vec_id AS product_vec, round(list_dot_product(u.x, p.x), 6) AS score
    FROM e u, e p WHERE u.vec_id < 20 AND p.vec_id >= 100
), r AS (
    SELECT *, row_number() OVER (PARTITION BY user_vec ORDER BY score DESC, product_vec) AS rank FROM s
)
SELECT user_vec, CAST(rank AS INTEGER) AS rank, product_vec, score FROM r WHERE rank <= 3"""


def _stand_in(spark, tables_dir):
    v = _v(spark, tables_dir)
    return v, user_product_counts(v), R.popularity_ranking(v)


def run_skip_history(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    v, history, ranking = _stand_in(spark, tables_dir)
    return R.skip_history(history, ranking, n)


# rk: the stand-in ranking shared by all users; h: history sizes
STAND_IN_SQL = f"""{V_SQL}, pc AS (
    SELECT product_id, count(*) AS n FROM v GROUP BY product_id
), rk AS (
    SELECT product_id, CAST(n AS DOUBLE) AS score, row_number() OVER (ORDER BY n DESC, product_id) AS position FROM pc
), h AS (
    SELECT user_id, count(*) AS h FROM v GROUP BY user_id
)"""

SKIP_HISTORY_SQL = f"""WITH {STAND_IN_SQL}
SELECT h.user_id, CAST(rk.position - h.h AS INTEGER) AS rank, rk.product_id, rk.score
FROM h JOIN rk ON rk.position > h.h AND rk.position <= h.h + 3"""


def run_exclude_seen_top_n(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    v, history, ranking = _stand_in(spark, tables_dir)
    return R.exclude_seen_top_n(history, v, ranking, n)


EXCLUDE_SEEN_TOP_N_SQL = f"""WITH {STAND_IN_SQL}, c AS (
    SELECT h.user_id, rk.product_id, rk.score,
           row_number() OVER (PARTITION BY h.user_id ORDER BY rk.position) AS rank
    FROM h, rk WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = h.user_id AND v.product_id = rk.product_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM c WHERE rank <= 3"""


def run_exclude_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, _, ranking = _stand_in(spark, tables_dir)
    return R.exclude_items(read_table(spark, tables_dir, "rec_requests"), ranking)


EXCLUDE_ITEMS_SQL = f"""WITH {STAND_IN_SQL}, c AS (
    SELECT r.request_id, r.n, rk.product_id, rk.score,
           row_number() OVER (PARTITION BY r.request_id ORDER BY rk.position) AS rank
    FROM rec_requests r, rk
    WHERE r.n >= 1 AND NOT coalesce(list_contains(r.current_items, rk.product_id), false)
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM c WHERE rank <= n"""


def run_fixed_factor_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, history, ranking = _stand_in(spark, tables_dir)
    return R.answer_requests(read_table(spark, tables_dir, "rec_requests"), history, ranking)


FIXED_FACTOR_REQUESTS_SQL = f"""WITH {STAND_IN_SQL}, c AS (
    SELECT r.request_id, r.n, rk.product_id, rk.score,
           row_number() OVER (PARTITION BY r.request_id ORDER BY rk.position) AS rank
    FROM rec_requests r JOIN h ON r.user_id = h.user_id JOIN rk ON rk.position > h.h
    WHERE r.n >= 1 AND NOT coalesce(list_contains(r.current_items, rk.product_id), false)
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, score FROM c WHERE rank <= n"""


def run_write_recommendations(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    v, history, ranking = _stand_in(spark, tables_dir)
    recs = R.skip_history(history, ranking, n)
    return write_recommendations(history, recs, new_work_dir(spark, "recommendations"))


WRITE_RECOMMENDATIONS_SQL = f"""WITH {STAND_IN_SQL}, s AS (
    SELECT h.user_id, rk.position - h.h AS rank, rk.product_id
    FROM h JOIN rk ON rk.position > h.h AND rk.position <= h.h + 3
)
SELECT CAST(h.user_id AS VARCHAR) || ',' || coalesce(string_agg(s.product_id, ',' ORDER BY s.rank), '') AS line
FROM h LEFT JOIN s ON s.user_id = h.user_id GROUP BY h.user_id"""
