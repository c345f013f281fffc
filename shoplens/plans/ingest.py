"""Loading raw tracking logs and event CSV loads into an ``EventStore``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.fields import EVENT_MARKERS
from shoplens.operators.routing import event_rows, short_routed_lines
from shoplens.sources.event_csv import csv_rejects, parse_event_records
from shoplens.sources.event_store import CSV, LOG, EventStore, latest_version

# Most names of loaded files that are sent to every task.
BROADCAST_FILES = 1_000_000


def _latest(rows: DataFrame, source: str) -> DataFrame:
    """One row per event key: the version that wins inside the batch."""
    return (rows.groupBy("event_type", "event_key").agg(latest_version().alias("_v"))
            .select("event_type", "event_key", F.lit(source).alias("source"), "_v.*"))


def _log_rows(lines: DataFrame, markers=EVENT_MARKERS) -> DataFrame:
    return _latest(event_rows(lines, markers).select(
        "event_type", "event_key", "user_id", "product_id", "c_id", F.lit(0).cast("bigint").alias("load_order"),
        F.col("arrived_at").alias("stored_at"), F.col("drop_name").alias("origin")), LOG)


def _csv_rows(loads: DataFrame) -> DataFrame:
    valid = parse_event_records(loads).where(F.col("reason").isNull())
    return _latest(valid.select(
        F.col("target").alias("event_type"), "event_key", "user_id", "product_id", "c_id",
        F.col("load_id").cast("bigint").alias("load_order"), F.col("loaded_at").alias("stored_at"),
        F.lit("").alias("origin")), CSV)


def _files(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("drop_name").alias("name")).agg(F.max("arrived_at").alias("stored_at"))


def _of_new_files(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """The lines of files not yet loaded; the names are sent to the lines while they are few."""
    done = loaded.select(F.col("name").alias("drop_name"))
    return lines.join(F.broadcast(done) if done.count() <= BROADCAST_FILES else done, "drop_name", "left_anti")


def ingest_tracking_lines(store: EventStore, lines: DataFrame) -> str:
    """Take in every log file that isn't loaded yet, as one batch; returns the batch.

    Archives the new raw lines first and reads them from there, then writes the event rows,
    the quarantined short lines and the names of the files.  All of it counts from the commit
    at the end on, so a file is loaded and archived only once its rows are stored, and a load
    that was stopped can simply run again.
    """
    batch = store.new_batch()
    new = store.archive_lines(_of_new_files(lines, store.loaded(LOG)), batch)
    store.write_events(_log_rows(new), batch)
    store.write_quarantine(short_routed_lines(new), batch)
    store.write_loaded(_files(new), LOG, batch)
    store.commit(batch, [event_type for event_type, _ in EVENT_MARKERS])
    return batch


def backfill_from_archive(store: EventStore, marker: str = "RemoveFromCartEvent", event_type: str = "removefromcart") -> str:
    """Load one more event type from the archived log files; returns the batch.

    For events that earlier loads had ignored: the lines with ``marker`` become the table
    ``event_type``, just as if it had been loaded from the original files.  Only the archive is
    read, other tables stay as they are, and the next call takes only files archived since.
    """
    batch = store.new_batch()
    markers = ((event_type, marker),)
    ledger = f"archive/{event_type}/{marker}"
    lines = _of_new_files(store.archived_lines(), store.loaded(ledger))
    store.write_events(_log_rows(lines, markers), batch)
    store.write_quarantine(short_routed_lines(lines, markers), batch)
    store.write_loaded(_files(lines), ledger, batch)
    store.commit(batch, [event_type])
    return batch


def _targets(loads: DataFrame) -> list[str]:
    return [row["target"] for row in loads.select("target").distinct().collect()]  # a row per event table


def _loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy(F.col("load_id").cast("string").alias("name")).agg(F.max("loaded_at").alias("stored_at"))


def upsert_csv_loads(store: EventStore, loads: DataFrame) -> str:
    """Apply the CSV loads that aren't stored yet, as one batch; returns the batch.

    A repeated key takes the row of the greatest ``load_id``, in whatever order and batches
    the loads come, and a replayed load changes nothing.
    """
    batch = store.new_batch()
    done = store.loaded(CSV).select(F.col("name").cast("bigint").alias("load_id"))
    new = loads.join(done, "load_id", "left_anti")
    store.write_events(_csv_rows(new), batch)
    store.write_quarantine(csv_rejects(new), batch)
    store.write_loaded(_loads(new), CSV, batch)
    store.commit(batch, _targets(new))
    return batch


def replace_from_latest_loads(store: EventStore, loads: DataFrame, targets: list[str] | None = None) -> str:
    """Full refresh: each target table holds only its latest load afterwards; returns the batch.

    Loads are applied in order and each one truncates its target, so only the greatest load_id
    per target counts, even when none of its rows is valid.  Tables that get no load keep
    their rows.
    """
    if targets is not None:
        loads = loads.where(F.col("target").isin(list(targets)))
    latest = loads.groupBy("target").agg(F.max("load_id").alias("load_id"))
    last_loads = loads.join(latest, ["target", "load_id"], "left_semi")
    batch = store.new_batch()
    store.write_events(_csv_rows(last_loads), batch)
    store.write_quarantine(csv_rejects(last_loads), batch)
    store.write_loaded(_loads(loads), CSV, batch)
    refreshed = _targets(loads)
    live = store.live_batches()
    store.commit(batch, refreshed, {target: live.get(target, []) for target in refreshed})
    return batch
