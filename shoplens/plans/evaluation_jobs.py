"""How well recommendations predict the users' later views, against plain bestsellers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS, Settings
from shoplens.operators import ranking as R
from shoplens.plans.call_jobs import SPLIT_AT, hit_rates, split_views
from shoplens.plans.common import V_SQL, interactions_sql, tracking_lines
from shoplens.plans.model_run import train_bundle
from shoplens.session import stored


def evaluate_recommendations(known: DataFrame, later: DataFrame, n: int = 3, settings: Settings = DEFAULTS) -> DataFrame:
    """Hits of the factor model under both history rules, and of the bestsellers a user hasn't seen.

    Everything suggested, the trained model included, comes from the ``known`` views.  Returns
    ``method, n_suggested, n_later, n_hits, precision, recall`` with a row for each method.
    """
    if known.isEmpty():
        raise ValueError("there are no views before the split to learn from")
    bundle = train_bundle(known, settings)
    suggested = {rule: R.recommend_all(bundle.model, bundle.history, known, bundle.user_dictionary, bundle.product_dictionary, n, rule)
                 for rule in R.HISTORY_RULES}
    suggested["popular"] = R.exclude_seen_top_n(bundle.history, known, R.popularity_ranking(known), n)
    later = stored(later.select("user_id", "product_id", F.lit(1).alias("hit")), "later-views")
    counted = [rows.join(later, ["user_id", "product_id"], "left")       # counts without groups: a row even if nothing is suggested
               .agg(F.count(F.lit(1)).alias("n_suggested"), F.count("hit").alias("n_hits"))
               .select(F.lit(method).alias("method"), "n_suggested", F.lit(later.count()).cast("long").alias("n_later"), "n_hits")
               for method, rows in suggested.items()]
    return hit_rates(counted[0].unionByName(counted[1]).unionByName(counted[2]))


def run_evaluate_recommendations(spark: SparkSession, tables_dir: str, split_at: dt.datetime = SPLIT_AT, n: int = 3,
                                 settings: Settings = DEFAULTS) -> DataFrame:
    known, later = split_views(tracking_lines(spark, tables_dir), split_at)
    return evaluate_recommendations(stored(known, "known-views"), later, n, settings)


# the row of the bestsellers; the others depend on the trained model
BESTSELLER_HITS_SQL = f"""WITH {V_SQL}, {interactions_sql(name="k", condition=f"arrived_at < TIMESTAMP '{SPLIT_AT}'")}, later AS (
    SELECT * FROM v WHERE user_id IN (SELECT user_id FROM k) EXCEPT SELECT * FROM k
), popular AS (
    SELECT product_id, count(*) AS n FROM k GROUP BY 1
), suggested AS (
    SELECT u.user_id, p.product_id FROM (SELECT DISTINCT user_id FROM k) u CROSS JOIN popular p
    WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.user_id = u.user_id AND k.product_id = p.product_id)
    QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY p.n DESC, p.product_id) <= 3
), counts AS (
    SELECT (SELECT count(*) FROM suggested) AS n_suggested, (SELECT count(*) FROM later) AS n_later,
           (SELECT count(*) FROM suggested JOIN later USING (user_id, product_id)) AS n_hits
)
SELECT 'popular' AS method, *, n_hits / nullif(n_suggested, 0) AS precision, n_hits / nullif(n_later, 0) AS recall FROM counts"""
