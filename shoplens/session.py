"""Spark session settings and the shared work folder.

Jobs that must materialise intermediate tables (dense id dictionaries, ranked
catalogues, text outputs of a run) write them under the cluster's shared
checkpoint folder, named by ``spark.checkpoint.dir``.  A machine-local folder
would be lost with its executor, so nothing here falls back to one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for: adaptive execution with skew-join
# splitting, UTC wall-clock timestamps, Arrow transfer, and no web UI.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, activating it if needed.

    Reads ``SparkContext.getCheckpointDir()`` and else the
    ``spark.checkpoint.dir`` setting.  Raises when the cluster names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) before running shoplens jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_stamp(now: _dt.datetime | None = None) -> str:
    """A run time stamp in the yyyyMMddHHmmss form used in output names."""
    return (now or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y%m%d%H%M%S")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shoplens/{name}-{run_stamp()}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new work folder and read it from there.

    Used where several steps need one result: it is computed once, outlives lost
    executors, and unlike a cached plan never answers for a later query's input.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
