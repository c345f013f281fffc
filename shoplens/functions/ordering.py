"""Dense 0-based positions in a total order, computed without a single-task window.

A global ``row_number()`` runs in one task.  Instead the rows are range-sorted
across partitions, each row takes its place inside its partition, and each
partition adds the number of rows of all earlier partitions.  The sorted rows are
checkpointed first, so the positions stay the same if a task is retried.  Only the
per-partition row counts (one row per partition) are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def dense_positions(df: DataFrame, order_by: list, position_col: str = "position",
                    start: int = 0) -> DataFrame:
    """Add ``position_col``: ``start`` + the row's place in ``order_by`` order.

    ``order_by`` must be a total order over the rows (ties make positions
    depend on partitioning).  The result is reliably checkpointed.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order_by)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    per_part = (ordered.groupBy("_part")
                .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")))
    offsets = per_part.select(
        "_part", "_first",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                    F.lit(0)) + F.lit(start)).alias("_offset"))
    # one row per partition of the sorted data: small by construction
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long"))
            .drop("_part", "_row", "_first", "_offset"))
