"""From events to the distinct (user, product) interactions every result uses.

The user is parsed before duplicates are removed, so ``007`` and ``7`` are one
user; a user must be 1 to 18 ASCII digits and a product a non-empty exact string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import (MARKER_OF, MIN_FIELDS, PRODUCT_FIELD, USER_FIELD, field,
                                       parse_user, product_ok, with_fields)

INTERACTION_COLUMNS = ["user_id", "product_id"]


def interactions_from_lines(lines: DataFrame, event_type: str = "view", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed (user, product) rows of the raw lines routed to ``event_type``, repeats kept.

    ``keep`` names columns of the lines to carry along.
    """
    f = F.col("_f")
    marked = lines.where(F.col("line").contains(MARKER_OF[event_type])).select("line", *keep)
    return (with_fields(marked)
            .where(F.size(f) >= MIN_FIELDS)
            .select(parse_user(field(f, USER_FIELD)).alias("user_id"),
                    field(f, PRODUCT_FIELD).alias("product_id"), *keep)
            .where(F.col("user_id").isNotNull() & product_ok("product_id")))


def project_interactions(events: DataFrame) -> DataFrame:
    """Typed (user, product) rows of stored events (``user_id``, ``product_id`` strings)."""
    return (events.select(parse_user("user_id").alias("user_id"), F.col("product_id"))
            .where(F.col("user_id").isNotNull() & product_ok("product_id")))


def event_rejects(events: DataFrame, origin_col: str = "event_key") -> DataFrame:
    """Stored events that give no interaction, with the reason."""
    reason = (F.when(~F.coalesce(parse_user("user_id").isNotNull(), F.lit(False)), F.lit("bad_user"))
              .when(~product_ok("product_id"), F.lit("no_product")))
    return events.select(F.col(origin_col).alias("origin"), reason.alias("reason")).where(
        F.col("reason").isNotNull())


def distinct_interactions(rows: DataFrame) -> DataFrame:
    """One row per (user_id, product_id); partial aggregation removes repeats map-side."""
    return rows.select(*INTERACTION_COLUMNS).distinct()


def interaction_count(interactions: DataFrame) -> DataFrame:
    """One row: the number of distinct interactions (0 when there are none)."""
    return interactions.agg(F.count(F.lit(1)).alias("n_interactions"))


def user_product_counts(interactions: DataFrame) -> DataFrame:
    """History size: distinct products per user, exact."""
    return interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_products"))


def product_user_counts(interactions: DataFrame) -> DataFrame:
    """Distinct users per product, exact."""
    return interactions.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_users"))


# Buckets of the HyperLogLog sketches as a power of two: a relative standard error of
# 0.4 % for large counts.  A sketch holds small counts as a short list, almost exactly.
SKETCH_BITS = 16


def _estimate(column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("bigint")


def approx_user_product_counts(rows: DataFrame) -> DataFrame:
    """Estimated distinct products per user, straight from possibly repeated rows.

    The sketch is merged map-side, so no distinct shuffle of the rows is needed.
    """
    return rows.groupBy("user_id").agg(_estimate("product_id").alias("n_products_est"))


def approx_product_user_counts(rows: DataFrame) -> DataFrame:
    """Estimated distinct viewers per product, straight from possibly repeated rows."""
    return rows.groupBy("product_id").agg(_estimate("user_id").alias("n_users_est"))


def approx_interaction_count(rows: DataFrame) -> DataFrame:
    """Estimated number of distinct (user, product) pairs."""
    return rows.agg(_estimate(F.xxhash64("user_id", "product_id")).alias("n_interactions_est"))


def build_baskets(interactions: DataFrame, keep_products: DataFrame | None = None) -> DataFrame:
    """Each user's set of products as one array, ``user_id, items``.

    With ``keep_products`` (a ``product_id`` table) only those products are put in
    the arrays; users left with none keep an empty basket so basket counts stay
    right.  A basket is bounded by the distinct products of one user.
    """
    if keep_products is None:
        return interactions.groupBy("user_id").agg(F.collect_set("product_id").alias("items"))
    flagged = interactions.join(keep_products.select("product_id", F.lit(True).alias("_keep")),
                                "product_id", "left")
    return flagged.groupBy("user_id").agg(
        F.collect_set(F.when(F.col("_keep"), F.col("product_id"))).alias("items"))
