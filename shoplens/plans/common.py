"""Inputs shared by the jobs over a table folder, and SQL fragments of their checks.

The SQL constants here state, in DuckDB's dialect over the same tables, what
the jobs compute; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.interactions import distinct_interactions, interactions_from_lines
from shoplens.sources.tables import read_table


def tracking_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracking_lines").select("drop_name", "arrived_at", "line")


def view_interactions(spark: SparkSession, tables_dir: str, event_type: str = "view") -> DataFrame:
    """Distinct (user, product) interactions of one event type in the tracking log."""
    return distinct_interactions(interactions_from_lines(tracking_lines(spark, tables_dir), event_type))


def interactions_sql(marker: str = "ProductDetailPageViewEvent", name: str = "v", condition: str = "true") -> str:
    """``name(user_id, product_id)``: the distinct interactions of lines with ``marker``."""
    return f"""{name}_lines AS (
    SELECT string_split(line, ',') AS f FROM tracking_lines
    WHERE contains(line, '{marker}') AND {condition}
), {name} AS (
    SELECT DISTINCT TRY_CAST(f[5] AS BIGINT) AS user_id, f[9] AS product_id
    FROM {name}_lines
    WHERE len(f) >= 15 AND regexp_full_match(f[5], '[0-9]{{1,18}}') AND f[9] <> ''
)"""


# v: distinct view interactions of the tracking log
V_SQL = interactions_sql()

# pairs of co-viewed products and their common users, from a relation v
PAIR_COUNTS_SQL = """pc AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_users
    FROM v a JOIN v b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)"""


def similar_ctes(support: float, n: int) -> str:
    """CTEs ending in ``top(product_id, rank, similar_id, n_users)`` over relation v."""
    return f"""th AS (
    SELECT CAST(floor(CAST({float(support)!r} AS DOUBLE) * CAST(count(*) AS DOUBLE)) AS BIGINT) AS t FROM v
), {PAIR_COUNTS_SQL}, passing AS (
    SELECT product_a, product_b, n_users, th.t AS threshold FROM pc, th WHERE n_users > th.t
), mirrored AS (
    SELECT product_a AS product_id, product_b AS similar_id, n_users FROM passing
    UNION ALL
    SELECT product_b, product_a, n_users FROM passing
), nranked AS (
    SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY n_users DESC, similar_id) AS INTEGER) AS rank,
           similar_id, n_users
    FROM mirrored
), top AS (
    SELECT product_id, rank, similar_id, n_users FROM nranked WHERE rank <= {int(n)}
)"""


def similar_sql(v_sql: str, support: float, n: int) -> str:
    """Top ``n`` neighbours per product, given the CTE text defining v."""
    return f"WITH {v_sql}, {similar_ctes(support, n)} SELECT * FROM top"
