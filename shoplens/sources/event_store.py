"""Stored event tables (``view``, ``addtocart``, ...) as a log of committed Parquet batches.

Layout under the store root::

    events/batch=<b>/event_type=<t>/   event_key, user_id, product_id, c_id and the version columns
    archive/batch=<b>/                 the raw lines of a log load
    quarantine/batch=<b>/              source, origin, record, reason
    loaded/batch=<b>/                  source, name, stored_at: the files or loads taken in
    commits/                           batch, event_types, replaced: what counts

Each load writes a batch under a name of its own and then commits it.  Readers see committed
batches only, so a load that stops half-way leaves nothing visible, running it again is
harmless, and writers (log loads, streams with their own checkpoints, CSV loads, compaction)
can't overwrite each other.  Nothing is ever deleted: a full refresh or a compaction lists in its
commit the batches whose rows it replaces.

The row in force of a key doesn't depend on how the rows were split into batches.  Among log
rows the one of the last arriving file wins, among CSV rows the one of the greatest load; of
the two, the one stored later (file arrival against load time), and the CSV row at equal times.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import run_stamp

LOG, CSV = "log", "csv"
EVENT_COLUMNS = ["event_key", "user_id", "product_id", "c_id"]
# load_order: load_id of a CSV row, 0 for log rows; stored_at: arrival or load time; origin: log file
VERSION_COLUMNS = ["load_order", "stored_at", "origin"]
VALUE_COLUMNS = ["user_id", "product_id", "c_id"]

EVENTS = ("event_key string, user_id string, product_id string, c_id string, source string, load_order bigint, "
          "stored_at timestamp_ntz, origin string, batch string, event_type string")
ARCHIVE = "drop_name string, arrived_at timestamp_ntz, line string, batch string"
QUARANTINE = "source string, origin string, record string, reason string, batch string"
LOADED = "source string, name string, stored_at timestamp_ntz, batch string"
COMMITS = "batch string, event_types array<string>, replaced array<struct<event_type: string, batch: string>>"


def latest_version(condition: Column | None = None) -> Column:
    """The greatest version of a group of rows of one source, with its values."""
    version = F.struct(*VERSION_COLUMNS, *VALUE_COLUMNS)
    return F.max(version if condition is None else F.when(condition, version))


class EventStore:
    """The event tables of one shop, under ``root`` (any Hadoop file system path)."""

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

    def _write(self, df: DataFrame, table: str, batch: str, *partition_cols: str) -> None:
        df.write.partitionBy(*partition_cols).parquet(f"{self.root}/{table}/batch={batch}", compression="zstd")

    # writes
    def new_batch(self) -> str:
        """A batch name never used before."""
        return f"{run_stamp()}-{uuid.uuid4().hex[:12]}"

    def write_events(self, rows: DataFrame, batch: str) -> None:
        """Write event rows that carry ``event_type``, ``source`` and the version columns."""
        self._write(rows.select(*EVENT_COLUMNS, "source", *VERSION_COLUMNS, "event_type"), "events", batch, "event_type")

    def archive_lines(self, lines: DataFrame, batch: str) -> DataFrame:
        """Keep the raw lines of a log load; returns them as read from the archive."""
        self._write(lines.select("drop_name", "arrived_at", "line"), "archive", batch)
        return self.spark.read.schema(ARCHIVE).parquet(f"{self.root}/archive/batch={batch}").drop("batch")

    def write_quarantine(self, rejects: DataFrame, batch: str) -> None:
        self._write(rejects.select("source", "origin", "record", "reason"), "quarantine", batch)

    def write_loaded(self, names: DataFrame, source: str, batch: str) -> None:
        """Record the files or loads (``name, stored_at``) that a batch takes in."""
        self.write_ledger(names.select(F.lit(source).alias("source"), F.col("name").cast("string"), "stored_at"), batch)

    def write_ledger(self, entries: DataFrame, batch: str) -> None:
        """Record files and loads of any source: ``source, name, stored_at``."""
        self._write(entries.select("source", "name", "stored_at"), "loaded", batch)

    def commit(self, batch: str, event_types: list[str], replaces: dict[str, list[str]] | None = None) -> None:
        """Make a batch count, as the last step of its load.

        ``event_types`` are the tables it has rows for; ``replaces`` names, for each refreshed
        table, the batches whose rows stop counting.
        """
        replaced = [(event_type, old) for event_type, olds in (replaces or {}).items() for old in olds]
        (self.spark.createDataFrame([(batch, list(event_types), replaced)], COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/commits"))

    # reads
    def commits(self) -> DataFrame:
        return self._read("commits", COMMITS)

    def _committed(self, table: str, schema: str) -> DataFrame:
        return self._read(table, schema).join(self.commits().select("batch"), "batch", "left_semi")

    def loaded(self, source: str = LOG) -> DataFrame:
        """Names of the log files or CSV loads taken in so far, with the batch that holds each."""
        return (self._committed("loaded", LOADED).where(F.col("source") == F.lit(source))
                .groupBy("name").agg(F.min("batch").alias("batch")))

    def ledger(self) -> DataFrame:
        """All files and loads taken in so far: ``source, name, stored_at``."""
        return self._committed("loaded", LOADED).groupBy("source", "name").agg(F.max("stored_at").alias("stored_at"))

    def archived_lines(self) -> DataFrame:
        """The raw lines of every log file taken in, each file once."""
        files = self.loaded(LOG).withColumnRenamed("name", "drop_name")
        return self._read("archive", ARCHIVE).join(files, ["drop_name", "batch"], "left_semi").drop("batch")

    def quarantine(self) -> DataFrame:
        return self._committed("quarantine", QUARANTINE).drop("batch")

    def live_batches(self, event_type: str | None = None) -> dict[str, list[str]]:
        """The batches that count, by event table: as many as were committed since its last compaction."""
        commits = self.commits()
        live = (commits.select(F.explode("event_types").alias("event_type"), "batch")
                .join(commits.select(F.inline("replaced")), ["event_type", "batch"], "left_anti"))
        if event_type is not None:
            live = live.where(F.col("event_type") == F.lit(event_type))
        found: dict[str, list[str]] = {}
        for row in live.distinct().collect():
            found.setdefault(row["event_type"], []).append(row["batch"])
        return found

    def rows(self, event_type: str | None = None) -> DataFrame:
        """Stored rows of the batches that count, all versions; other batches aren't read."""
        live = self.live_batches(event_type)
        if not live:
            return self.spark.createDataFrame([], EVENTS)
        paths = sorted({f"{self.root}/events/batch={batch}" for batches in live.values() for batch in batches})
        events = self.spark.read.schema(EVENTS).option("basePath", f"{self.root}/events").parquet(*paths)
        counts = F.lit(False)
        for name, batches in live.items():
            counts = counts | ((F.col("event_type") == F.lit(name)) & F.col("batch").isin(batches))
        return events.where(counts)

    def _versions(self, event_type: str | None) -> DataFrame:
        """Per key the latest row of each source, ``_log`` and ``_csv``, and the one in force, ``_v``."""
        best = (self.rows(event_type).groupBy("event_type", "event_key")
                .agg(latest_version(F.col("source") == F.lit(LOG)).alias("_log"),
                     latest_version(F.col("source") == F.lit(CSV)).alias("_csv")))
        log_wins = F.col("_csv").isNull() | F.coalesce(F.col("_log.stored_at") > F.col("_csv.stored_at"), F.lit(False))
        return best.select("*", F.when(log_wins, F.col("_log")).otherwise(F.col("_csv")).alias("_v"),
                           F.when(log_wins, F.lit(LOG)).otherwise(F.lit(CSV)).alias("source"))

    def in_force(self, event_type: str | None = None) -> DataFrame:
        """The tables as they stand, one row per (event_type, event_key), with the row's source."""
        return self._versions(event_type).select("event_type", "event_key", *[f"_v.{c}" for c in VALUE_COLUMNS], "source")

    def latest_rows(self, event_type: str | None = None) -> DataFrame:
        """Each key's latest row of either source, with ``user_in_force``: the user of the row that counts."""
        versions = self._versions(event_type).select("event_type", "event_key", F.col("_v.user_id").alias("user_in_force"), F.explode(F.array(
            F.struct(F.lit(LOG).alias("source"), F.col("_log").alias("row")), F.struct(F.lit(CSV).alias("source"), F.col("_csv").alias("row")))).alias("_s"))
        return (versions.where(F.col("_s.row").isNotNull())
                .select("event_type", "event_key", "user_in_force", "_s.source", "_s.row.*"))

    def current(self, event_type: str | None = None) -> DataFrame:
        """The tables as they stand: ``event_type, event_key, user_id, product_id, c_id``."""
        return self.in_force(event_type).drop("source")

    def read_events(self, event_type: str = "view") -> DataFrame:
        """One stored table without the type column: ``event_key, user_id, product_id, c_id``."""
        return self.current(event_type).select(*EVENT_COLUMNS)

    def compact(self, event_type: str) -> str:
        """Fold one table's batches into a single new one, so that reads scan one batch again.

        Each key keeps its latest row of either source, so loads that come late are still
        judged by their own times.  Batches committed meanwhile keep counting.
        """
        live = self.live_batches(event_type)
        batch = self.new_batch()
        self.write_events(self.latest_rows(event_type), batch)
        self.commit(batch, [event_type], live)
        return batch
