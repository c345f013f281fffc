"""Pair counts of a long-running log stream, with the changes of finished days merged into totals.

State under one folder::

    interactions/batch_id=<b>/    user_id, product_id, first_at: new in that micro-batch
    changes/batch_id=<b>/day=<d>/  product_a, product_b, n_new: users for whom the day completed the pair
    arrivals/batch_id=<b>/        latest: the latest arrival in the micro-batch
    totals/<name>/                product_a, product_b, n_users
    merges/                       name, through_batch, before_day: which changes a totals folder holds

When lines of a later day arrive, all changes of earlier days are added to the totals in a new
folder.  They count from the record in ``merges`` on, and from then on the merged changes are
never read again, so a micro-batch reads one totals folder and the changes of one day.  A
micro-batch that runs again rewrites its own partitions, and finds a finished merge recorded.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS
from shoplens.operators.interactions import interactions_from_lines
from shoplens.operators.similarity import added_pairs
from shoplens.session import stored
from shoplens.streaming.log_stream import FILES_PER_TRIGGER, log_lines_stream, run_available

PAIR = ["product_a", "product_b"]


class PairTotals:
    INTERACTIONS = "user_id bigint, product_id string, first_at timestamp_ntz, batch_id bigint"
    CHANGES = "product_a string, product_b string, n_new bigint, batch_id bigint, day date"
    ARRIVALS = "latest timestamp_ntz, batch_id bigint"
    TOTALS = "product_a string, product_b string, n_users bigint"
    MERGES = "name string, through_batch bigint, before_day date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, table: str, batch_id: int, *partition_cols: str) -> None:
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partition_cols).parquet(f"{self.root}/{table}"))

    def _state(self) -> tuple[DataFrame, DataFrame]:
        """The totals in force, and the changes that they don't hold."""
        changes = self._read("changes", self.CHANGES)
        last = self._read("merges", self.MERGES).orderBy(F.desc("through_batch"), F.desc("before_day")).limit(1).collect()
        if not last:
            return self.spark.createDataFrame([], self.TOTALS), changes
        merged = (F.col("batch_id") <= F.lit(last[0]["through_batch"])) & (F.col("day") < F.lit(last[0]["before_day"]))
        return self.spark.read.schema(self.TOTALS).parquet(f"{self.root}/totals/{last[0]['name']}"), changes.where(~merged)

    def apply(self, views: DataFrame, latest: DataFrame, batch_id: int) -> None:
        """Take in the views of a micro-batch (``user_id, product_id, arrived_at``) and its latest arrival."""
        before = F.col("batch_id") < F.lit(int(batch_id))
        old = self._read("interactions", self.INTERACTIONS).where(before).drop("batch_id")
        new = stored(views.groupBy("user_id", "product_id").agg(F.min("arrived_at").alias("first_at"))
                     .join(old.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti"), "new-interactions")
        changes = (added_pairs(new, old, DEFAULTS.pair_split_products)
                   .groupBy(*PAIR, F.to_date("completed_at").alias("day")).agg(F.count(F.lit(1)).alias("n_new")))
        self._write(changes, "changes", batch_id, "day")
        self._write(latest, "arrivals", batch_id)
        self._write(new, "interactions", batch_id)
        self.merge(batch_id)

    def merge(self, batch_id: int) -> None:
        """Add the changes of all days before that of the latest arrival to the totals."""
        day = self._read("arrivals", self.ARRIVALS).agg(F.to_date(F.max("latest"))).first()[0]
        totals, changes = self._state()
        finished = changes.where(F.col("day") < F.lit(day))
        if finished.isEmpty():
            return
        name = uuid.uuid4().hex
        (totals.unionByName(finished.select(*PAIR, F.col("n_new").alias("n_users")))
         .groupBy(*PAIR).agg(F.sum("n_users").alias("n_users")).write.parquet(f"{self.root}/totals/{name}"))
        self.record(name, batch_id, day)

    def record(self, name: str, batch_id: int, day) -> None:
        """Put new totals in force."""
        (self.spark.createDataFrame([(name, int(batch_id), day)], self.MERGES).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/merges"))

    def counts(self) -> DataFrame:
        """``product_a, product_b, n_users, merged_users``: all common users, and those in the totals."""
        totals, changes = self._state()
        return (totals.select(*PAIR, "n_users", F.col("n_users").alias("merged_users"))
                .unionByName(changes.select(*PAIR, F.col("n_new").alias("n_users"), F.lit(0).cast("bigint").alias("merged_users")))
                .groupBy(*PAIR).agg(F.sum("n_users").alias("n_users"), F.sum("merged_users").alias("merged_users")))


def stream_pair_totals(spark: SparkSession, landing_dir: str, state_root: str, checkpoint: str,
                       files_per_trigger: int = FILES_PER_TRIGGER, landing_format: str = "text") -> DataFrame:
    """Take in all new log files and return the pair counts so far."""
    state = PairTotals(spark, state_root)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            state.apply(interactions_from_lines(batch, "view", ("arrived_at",)), batch.agg(F.max("arrived_at").alias("latest")), batch_id)
        finally:
            batch.unpersist()

    run_available(log_lines_stream(spark, landing_dir, files_per_trigger, landing_format).writeStream.foreachBatch(step), checkpoint)
    return state.counts()
