"""Erasing users, for a privacy request or to get rid of a crawler.

Stored files are never changed, so what is to be kept moves to a new shop folder: a store
without any trace of the users, and a run rebuilt from it.  The old folders still hold the
users' data.  Whoever owns them deletes them once readers and streams use the new ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.config import DEFAULTS, Settings
from shoplens.functions.fields import USER_FIELD, field, names_user, split_fields
from shoplens.operators.interactions import distinct_interactions, project_interactions
from shoplens.plans.rebuild import rebuild
from shoplens.sources.event_csv import CSV_FIELDS
from shoplens.sources.event_store import CSV, EventStore


def copy_without_users(store: EventStore, root: str, user_ids: Iterable[int]) -> EventStore:
    """Write everything in ``store`` that isn't of these users to a new store at ``root``.

    Goes through the event tables, the archived log lines and the quarantined records.  A key
    whose row in force is of an erased user disappears, and no older row takes its place; where
    only a replaced row was theirs, that row goes alone.  The new store knows which files and
    loads were taken in, so none of them is loaded again.  The ids are part of the query, which
    suits requests of some thousand users at a time.
    """
    user_ids = [*user_ids]

    def kept(user: Column) -> Column:
        return ~F.coalesce(names_user(user, user_ids), F.lit(False))

    copy = EventStore(store.spark, root)
    batch = copy.new_batch()
    copy.write_events(store.latest_rows().where(kept(F.col("user_id")) & kept(F.col("user_in_force"))), batch)
    copy.archive_lines(store.archived_lines().where(kept(field(split_fields("line"), USER_FIELD))), batch)
    position = F.when(F.col("source") == F.lit(CSV), CSV_FIELDS.index("user_id") + 1).otherwise(USER_FIELD)
    copy.write_quarantine(store.quarantine().where(kept(F.try_element_at(split_fields("record"), position))), batch)
    copy.write_ledger(store.ledger(), batch)
    copy.commit(batch, [*store.live_batches()])
    return copy


def erase_users(store: EventStore, shop_root: str, user_ids: Iterable[int], settings: Settings = DEFAULTS) -> EventStore:
    """Build a shop without these users under the new folder ``shop_root``; returns its store.

    ``store/`` holds all other events and ``runs/`` one run with every result rebuilt from them
    (none if no view is left), so answers no longer depend on what the users did.
    """
    copy = copy_without_users(store, f"{shop_root}/store", user_ids)
    views = distinct_interactions(project_interactions(copy.read_events("view")))
    if not views.isEmpty():
        rebuild(views, f"{shop_root}/runs", settings)
    return copy
