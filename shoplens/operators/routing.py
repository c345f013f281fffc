"""Routing raw tracking lines to event types and cutting them into stored fields.

A line goes to ``view`` when it contains ``ProductDetailPageViewEvent`` and to
``addtocart`` when it contains ``AddToCartEvent``, anywhere and case-sensitive, so
one line may go to both.  A routed line needs 15 fields to be stored; shorter ones
are quarantined.  All of it is one scan with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import (C_FIELD, EVENT_MARKERS, KEY_FIELD, MIN_FIELDS, PRODUCT_FIELD, USER_FIELD,
                                       event_key, field, has_marker, is_routed, n_fields,
                                       product_ok, routed_types, user_digits_ok, with_fields)


def route_events(lines: DataFrame) -> DataFrame:
    """One row per line and matching event type: ``drop_name, line, event_type``."""
    return (lines.where(is_routed("line"))
            .select("drop_name", "line", F.explode(routed_types("line")).alias("event_type")))


def _routed_long_lines(lines: DataFrame, markers=EVENT_MARKERS) -> DataFrame:
    """Routed lines with at least 15 fields, one row per line and event type."""
    return (with_fields(lines.where(is_routed("line", markers)))
            .where(F.size("_f") >= MIN_FIELDS)
            .withColumn("event_type", F.explode(routed_types("line", markers))))


def extract_event_fields(lines: DataFrame) -> DataFrame:
    """Fields 3, 5, 9 and 15 of every storable routed line, as exact strings."""
    f = F.col("_f")
    return _routed_long_lines(lines).select(
        "drop_name", "event_type",
        field(f, KEY_FIELD).alias("key_part"), field(f, USER_FIELD).alias("user_id"),
        field(f, PRODUCT_FIELD).alias("product_id"), field(f, C_FIELD).alias("c_id"))


def event_rows(lines: DataFrame, markers=EVENT_MARKERS) -> DataFrame:
    """Storable events: file, arrival, type, key and the three stored values."""
    f = F.col("_f")
    return _routed_long_lines(lines, markers).select(
        "drop_name", "arrived_at", "event_type", event_key(f).alias("event_key"),
        field(f, USER_FIELD).alias("user_id"), field(f, PRODUCT_FIELD).alias("product_id"),
        field(f, C_FIELD).alias("c_id"))


def event_key_counts(lines: DataFrame) -> DataFrame:
    """Routed input rows per (event_type, event_key), repeats counted."""
    return (event_rows(lines).groupBy("event_type", "event_key")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def latest_per_key(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per (event_type, event_key): the greatest by ``order_cols``, then values.

    A max over a struct is combined map-side, so a key repeated in many files
    is reduced before the shuffle.
    """
    version = F.struct(*[F.col(c) for c in order_cols], "user_id", "product_id", "c_id")
    return (rows.groupBy("event_type", "event_key").agg(F.max(version).alias("_v"))
            .select("event_type", "event_key", "_v.user_id", "_v.product_id", "_v.c_id"))


def resolve_log_events(lines: DataFrame) -> DataFrame:
    """Event tables after loading every file: the last arriving file wins per key."""
    return latest_per_key(event_rows(lines), ["arrived_at", "drop_name"])


def drop_ingest_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, view and add-to-cart rows, short and ignored lines."""
    nf = n_fields("line")
    routed = is_routed("line")
    long_ = nf >= MIN_FIELDS

    def n_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return lines.groupBy("drop_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        n_if(has_marker("line", "view") & long_).alias("n_view"),
        n_if(has_marker("line", "addtocart") & long_).alias("n_addtocart"),
        n_if(routed & ~long_).alias("n_short"),
        n_if(~routed).alias("n_ignored"),
    )


def short_routed_lines(lines: DataFrame, markers=EVENT_MARKERS) -> DataFrame:
    """Routed lines under 15 fields, as quarantine rows."""
    return (lines.where(is_routed("line", markers) & (n_fields("line") < MIN_FIELDS))
            .select(F.lit("tracking").alias("source"), F.col("drop_name").alias("origin"),
                    F.col("line").alias("record"), F.lit("short_line").alias("reason")))


def tracking_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows of tracking lines: short routed lines, and view lines whose
    user is not 1 to 18 digits or whose product is empty (first reason only)."""
    f = F.col("_f")
    view = has_marker("line", "view")
    reason = (F.when(F.size(f) < MIN_FIELDS, F.lit("short_line"))
              .when(view & ~user_digits_ok(field(f, USER_FIELD)), F.lit("bad_user"))
              .when(view & ~product_ok(field(f, PRODUCT_FIELD)), F.lit("no_product")))
    return (with_fields(lines.where(is_routed("line")))
            .select(F.lit("tracking").alias("source"), F.col("drop_name").alias("origin"),
                    F.col("line").alias("record"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
