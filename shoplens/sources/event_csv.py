"""Headerless event CSV records ``event_key,user_id,product_id,c_id``.

Records are split at every comma with no quoting rules.  A record is valid with
exactly four fields and a non-empty key; one leading byte-order mark is removed
first and a record that is then empty is skipped.  Values stay exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.fields import field, split_fields, strip_bom

CSV_FIELDS = ("event_key", "user_id", "product_id", "c_id")


def parse_event_records(loads: DataFrame) -> DataFrame:
    """Parse ``record`` of each load row; add the four fields and ``reason``.

    ``reason`` is null for a valid row, ``field_count`` or ``empty_key``
    otherwise.  Records empty after removing the byte-order mark are dropped.
    """
    clean = strip_bom("record")
    parsed = (loads.withColumn("_clean", clean)
              .where(F.col("_clean") != F.lit(""))
              .withColumn("_f", split_fields("_clean")))
    reason = (F.when(F.size("_f") != 4, F.lit("field_count"))
              .when(field(F.col("_f"), 1) == F.lit(""), F.lit("empty_key")))
    cols = [F.when(F.size("_f") == 4, field(F.col("_f"), i + 1)).alias(name)
            for i, name in enumerate(CSV_FIELDS)]
    return parsed.select(*[c for c in loads.columns], *cols, reason.alias("reason"))


def valid_event_records(loads: DataFrame) -> DataFrame:
    """Valid records with their load and target, repeats kept."""
    parsed = parse_event_records(loads)
    return parsed.where(F.col("reason").isNull()).select("load_id", "target", *CSV_FIELDS)


def csv_rejects(loads: DataFrame) -> DataFrame:
    """Quarantine rows of invalid records: source, origin (load id), raw record, reason."""
    parsed = parse_event_records(loads)
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("csv").alias("source"), F.col("load_id").cast("string").alias("origin"),
        F.col("record"), F.col("reason"))


def read_event_csv_file(spark: SparkSession, path: str, load_id: int, target: str) -> DataFrame:
    """One CSV load from text files, in the ``load_id, target, loaded_at, record`` shape."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.lit(load_id).cast("bigint").alias("load_id"), F.lit(target).alias("target"),
                    F.current_timestamp().cast("timestamp_ntz").alias("loaded_at"),
                    F.col("value").alias("record")))
