"""Jobs over the recorded rebuild calls: serving after each call, and measuring its parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.interactions import interactions_from_lines
from shoplens.plans.common import PAIR_COUNTS_SQL, V_SQL, interactions_sql, tracking_lines, view_interactions
from shoplens.plans.served_lists import ServedLists
from shoplens.plans.similarity_jobs import similar_products_per_call, valid_calls
from shoplens.session import new_work_dir, stored
from shoplens.sources.tables import read_table

SPLIT_AT = dt.datetime(2026, 11, 1)
CALLS_PER_MASK = 60


def serve_similar_per_call(interactions: DataFrame, calls: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Answer every request after each rebuild call, in call order.

    A valid call publishes new lists, made with its neighbour count and support, as a version
    under ``root``; other calls leave the served lists as they are.  Returns ``call_id,
    request_id, run_call_id, product_id, sims``, with the call whose lists were in force.
    """
    served = ServedLists(interactions.sparkSession, root)
    similar = similar_products_per_call(interactions, calls)
    lists = (similar.groupBy("call_id", "product_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "similar_id"))).alias("_s"))
             .select(F.col("call_id").alias("version"), "product_id", F.transform("_s", lambda s: s["similar_id"]).alias("sims")))
    valid = [row["call_id"] for row in valid_calls(calls).collect()]
    if valid:
        served.publish_versions(lists, valid)
    moments = [row["call_id"] for row in calls.select("call_id").collect()]
    return (served.answer(requests.select("request_id", "product_id"), moments)
            .select(F.col("moment").alias("call_id"), "request_id", F.col("version").alias("run_call_id"), "product_id", "sims"))


def run_serve_similar_per_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serve_similar_per_call(stored(view_interactions(spark, tables_dir), "interactions"),
                                  read_table(spark, tables_dir, "rebuild_calls"), read_table(spark, tables_dir, "similar_requests"),
                                  new_work_dir(spark, "served-lists"))


# ranked neighbours of each valid rebuild call, from a relation v
CALL_LISTS_SQL = f"""{PAIR_COUNTS_SQL}, calls AS (
    SELECT call_id, n_max_sims, CAST(floor(support * CAST(n.n AS DOUBLE)) AS BIGINT) AS t
    FROM rebuild_calls, (SELECT count(*) AS n FROM v) n
    WHERE n_max_sims >= 1 AND support BETWEEN 0 AND 1
), mirrored AS (
    SELECT product_a AS product_id, product_b AS similar_id, n_users FROM pc
    UNION ALL SELECT product_b, product_a, n_users FROM pc
), listed AS (
    SELECT c.call_id, m.product_id, m.similar_id,
           row_number() OVER (PARTITION BY c.call_id, m.product_id ORDER BY m.n_users DESC, m.similar_id) AS rank
    FROM mirrored m JOIN calls c ON m.n_users > c.t
    QUALIFY rank <= c.n_max_sims
)"""

SERVE_SIMILAR_PER_CALL_SQL = f"""WITH {V_SQL}, {CALL_LISTS_SQL}, nl AS (
    SELECT call_id, product_id, list(similar_id ORDER BY rank) AS sims FROM listed GROUP BY 1, 2
), moments AS (
    SELECT r.call_id, max(c.call_id) AS run_call_id
    FROM rebuild_calls r LEFT JOIN calls c ON c.call_id <= r.call_id GROUP BY 1
)
SELECT m.call_id, q.request_id, m.run_call_id, q.product_id, coalesce(nl.sims, CAST([] AS VARCHAR[])) AS sims
FROM moments m CROSS JOIN similar_requests q
LEFT JOIN nl ON nl.call_id = m.run_call_id AND nl.product_id = q.product_id"""


def split_views(lines: DataFrame, split_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Views known before a moment, and the later new views of the users known by then."""
    first = stored(interactions_from_lines(lines, "view", ("arrived_at",)).groupBy("user_id", "product_id")
                   .agg(F.min("arrived_at").alias("first_at")), "first-views")
    early = F.col("first_at") < F.lit(split_at)
    known = first.where(early).select("user_id", "product_id")
    later = first.where(~early).select("user_id", "product_id").join(known.select("user_id").distinct(), "user_id", "left_semi")
    return known, later


def hit_rates(counts: DataFrame) -> DataFrame:
    """Add precision and recall to ``n_suggested, n_later, n_hits``; null where nothing can be divided."""
    def share(total: str):
        return F.when(F.col(total) > 0, F.col("n_hits") / F.col(total))
    return counts.withColumn("precision", share("n_suggested")).withColumn("recall", share("n_later"))


def evaluate_calls(known: DataFrame, later: DataFrame, calls: DataFrame) -> DataFrame:
    """How well each valid call's lists, built from ``known``, predict the ``later`` views.

    A user is suggested every product listed for one of the user's known products.  The calls
    that suggest a (user, product) are kept as bits of one number, so a suggestion is
    counted once per call however many products lead to it, and isn't copied for each call.
    """
    spark = known.sparkSession
    valid = sorted(row["call_id"] for row in valid_calls(calls).collect())
    n_later = later.count()
    if not valid:
        return hit_rates(spark.createDataFrame([], "call_id bigint, n_suggested bigint, n_later bigint, n_hits bigint"))
    places = spark.createDataFrame([(c, i // CALLS_PER_MASK, i % CALLS_PER_MASK) for i, c in enumerate(valid)],
                                   "call_id bigint, word int, bit int")
    listed = (similar_products_per_call(known, calls).join(F.broadcast(places), "call_id")
              .groupBy("product_id", "similar_id", "word")
              .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")))
    suggested = (known.join(listed, "product_id").groupBy("user_id", F.col("similar_id").alias("product_id"), "word")
                 .agg(F.bit_or("mask").alias("mask"))
                 .join(known, ["user_id", "product_id"], "left_anti")
                 .join(later.withColumn("hit", F.lit(1)), ["user_id", "product_id"], "left"))
    # one row per set of calls, then per call
    sets = suggested.groupBy("word", "mask").agg(F.count(F.lit(1)).alias("n_suggested"), F.count("hit").alias("n_hits"))
    counted = (sets.join(F.broadcast(places), "word").where(F.expr("shiftright(mask, bit) & 1L") == 1)
               .groupBy("call_id").agg(F.sum("n_suggested").alias("n_suggested"), F.sum("n_hits").alias("n_hits")))
    return hit_rates(places.join(counted, "call_id", "left").select(
        "call_id", F.coalesce("n_suggested", F.lit(0)).alias("n_suggested"), F.lit(n_later).cast("bigint").alias("n_later"),
        F.coalesce("n_hits", F.lit(0)).alias("n_hits")))


def run_evaluate_rebuild_calls(spark: SparkSession, tables_dir: str, split_at: dt.datetime = SPLIT_AT) -> DataFrame:
    known, later = split_views(tracking_lines(spark, tables_dir), split_at)
    return evaluate_calls(known, later, read_table(spark, tables_dir, "rebuild_calls"))


# v: views known before the split; later: new views of their users afterwards
SPLIT_VIEWS_SQL = f"""{interactions_sql(name="every_view")},
{interactions_sql(condition="arrived_at < TIMESTAMP '2026-11-01'")}, later AS (
    SELECT * FROM every_view e WHERE user_id IN (SELECT user_id FROM v)
      AND NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = e.user_id AND v.product_id = e.product_id)
)"""

EVALUATE_REBUILD_CALLS_SQL = f"""WITH {SPLIT_VIEWS_SQL}, {CALL_LISTS_SQL}, suggested AS (
    SELECT DISTINCT l.call_id, v.user_id, l.similar_id AS product_id FROM v JOIN listed l USING (product_id)
), fresh AS (
    SELECT * FROM suggested s WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.user_id = s.user_id AND v.product_id = s.product_id)
), counted AS (
    SELECT c.call_id, count(f.user_id) AS n_suggested, (SELECT count(*) FROM later) AS n_later, count(l.user_id) AS n_hits
    FROM calls c LEFT JOIN fresh f USING (call_id)
    LEFT JOIN later l ON l.user_id = f.user_id AND l.product_id = f.product_id GROUP BY c.call_id
)
SELECT *, CASE WHEN n_suggested > 0 THEN n_hits / n_suggested END AS precision,
       CASE WHEN n_later > 0 THEN n_hits / n_later END AS recall FROM counted"""
