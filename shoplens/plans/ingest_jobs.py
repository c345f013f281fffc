"""Jobs over the raw tracking log and the event CSV loads of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.interactions import distinct_interactions, project_interactions
from shoplens.operators.routing import (drop_ingest_summary, event_key_counts, extract_event_fields,
                                        route_events, tracking_rejects)
from shoplens.plans.common import tracking_lines
from shoplens.plans.ingest import (backfill_from_archive, ingest_tracking_lines, replace_from_latest_loads,
                                   upsert_csv_loads)
from shoplens.session import new_work_dir
from shoplens.sources.event_csv import csv_rejects, valid_event_records
from shoplens.sources.event_store import EventStore
from shoplens.sources.tables import read_table
from shoplens.sources.tracking_log import event_log


def event_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_loads")


def run_read_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_log(tracking_lines(spark, tables_dir))


READ_EVENT_LOG_SQL = """
SELECT drop_name, arrived_at, line,
       CAST(length(line) - length(replace(line, ',', '')) + 1 AS INTEGER) AS n_fields
FROM tracking_lines"""


def run_route_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_events(tracking_lines(spark, tables_dir))


# routed lines: one row per line and matching marker
ROUTED_SQL = """routed AS (
    SELECT l.drop_name, l.arrived_at, l.line, m.event_type, string_split(l.line, ',') AS f
    FROM tracking_lines l
    JOIN (VALUES ('view', 'ProductDetailPageViewEvent'), ('addtocart', 'AddToCartEvent')) m(event_type, marker)
      ON contains(l.line, m.marker)
)"""

ROUTE_EVENTS_SQL = f"""WITH {ROUTED_SQL}
SELECT drop_name, line, event_type FROM routed"""


def run_extract_event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_event_fields(tracking_lines(spark, tables_dir))


EXTRACT_EVENT_FIELDS_SQL = f"""WITH {ROUTED_SQL}
SELECT drop_name, event_type, f[3] AS key_part, f[5] AS user_id, f[9] AS product_id, f[15] AS c_id
FROM routed WHERE len(f) >= 15"""


def run_event_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_key_counts(tracking_lines(spark, tables_dir))


EVENT_KEY_SQL = f"""WITH {ROUTED_SQL}
SELECT event_type, concat_ws('_', f[3], f[5], f[9], f[15]) AS event_key, count(*) AS n_lines
FROM routed WHERE len(f) >= 15 GROUP BY 1, 2"""


def run_drop_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_ingest_summary(tracking_lines(spark, tables_dir))


DROP_INGEST_SUMMARY_SQL = """
WITH t AS (
    SELECT drop_name, arrived_at,
           contains(line, 'ProductDetailPageViewEvent') AS is_view,
           contains(line, 'AddToCartEvent') AS is_cart,
           length(line) - length(replace(line, ',', '')) + 1 AS nf
    FROM tracking_lines
)
SELECT drop_name, max(arrived_at) AS arrived_at, count(*) AS n_lines,
       CAST(sum(CASE WHEN is_view AND nf >= 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_view,
       CAST(sum(CASE WHEN is_cart AND nf >= 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_addtocart,
       CAST(sum(CASE WHEN (is_view OR is_cart) AND nf < 15 THEN 1 ELSE 0 END) AS BIGINT) AS n_short,
       CAST(sum(CASE WHEN NOT is_view AND NOT is_cart THEN 1 ELSE 0 END) AS BIGINT) AS n_ignored
FROM t GROUP BY drop_name"""


def run_tracking_log_batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole log into a new event store and return both tables."""
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    ingest_tracking_lines(store, tracking_lines(spark, tables_dir))
    return store.current()


# both event tables after loading every file of the log
BATCH_INGEST_SQL = f"""WITH {ROUTED_SQL}, k AS (
    SELECT event_type, concat_ws('_', f[3], f[5], f[9], f[15]) AS event_key,
           f[5] AS user_id, f[9] AS product_id, f[15] AS c_id, arrived_at, drop_name
    FROM routed WHERE len(f) >= 15
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_type, event_key
        ORDER BY arrived_at DESC, drop_name DESC, user_id DESC, product_id DESC, c_id DESC) AS rn
    FROM k
)"""

TRACKING_LOG_BATCH_INGEST_SQL = f"""{BATCH_INGEST_SQL}
SELECT event_type, event_key, user_id, product_id, c_id FROM ranked WHERE rn = 1"""


def run_read_events(spark: SparkSession, tables_dir: str, event_type: str = "view") -> DataFrame:
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    ingest_tracking_lines(store, tracking_lines(spark, tables_dir))
    return store.read_events(event_type)


READ_EVENTS_SQL = f"""{BATCH_INGEST_SQL}
SELECT event_key, user_id, product_id, c_id FROM ranked WHERE rn = 1 AND event_type = 'view'"""


def run_project_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    ingest_tracking_lines(store, tracking_lines(spark, tables_dir))
    return project_interactions(store.read_events("view"))


PROJECT_INTERACTIONS_SQL = f"""{BATCH_INGEST_SQL}
SELECT CAST(user_id AS BIGINT) AS user_id, product_id FROM ranked
WHERE rn = 1 AND event_type = 'view' AND regexp_full_match(user_id, '[0-9]{{1,18}}') AND product_id <> ''"""


# --- event CSV loads ---------------------------------------------------------

# parsed CSV records with their reason (null when valid)
CSV_SQL = """c AS (
    SELECT load_id, target, loaded_at, record,
           CASE WHEN starts_with(record, chr(65279)) THEN substr(record, 2) ELSE record END AS clean
    FROM event_loads
), p AS (
    SELECT load_id, target, loaded_at, record, string_split(clean, ',') AS f,
           CASE WHEN len(string_split(clean, ',')) <> 4 THEN 'field_count'
                WHEN string_split(clean, ',')[1] = '' THEN 'empty_key' END AS reason
    FROM c WHERE clean <> ''
), ok AS (
    SELECT load_id, target, loaded_at, f[1] AS event_key, f[2] AS user_id, f[3] AS product_id, f[4] AS c_id
    FROM p WHERE reason IS NULL
)"""


def run_read_event_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_event_records(event_loads(spark, tables_dir))


READ_EVENT_CSV_SQL = f"""WITH {CSV_SQL}
SELECT load_id, target, event_key, user_id, product_id, c_id FROM ok"""


def run_upsert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    upsert_csv_loads(store, event_loads(spark, tables_dir))
    return store.current()


UPSERT_SQL = f"""WITH {CSV_SQL}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target, event_key
        ORDER BY load_id DESC, user_id DESC, product_id DESC, c_id DESC) AS rn
    FROM ok
), up AS (
    SELECT target AS event_type, event_key, user_id, product_id, c_id FROM ranked WHERE rn = 1
)"""

UPSERT_EVENTS_SQL = f"""{UPSERT_SQL}
SELECT * FROM up"""


def run_replace_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    replace_from_latest_loads(store, event_loads(spark, tables_dir))
    return store.current()


REPLACE_SQL = f"""WITH {CSV_SQL}, last_load AS (
    SELECT target, max(load_id) AS load_id FROM event_loads GROUP BY target
), ranked AS (
    SELECT ok.*, row_number() OVER (PARTITION BY ok.target, event_key
        ORDER BY user_id DESC, product_id DESC, c_id DESC) AS rn
    FROM ok JOIN last_load USING (target, load_id)
), rep AS (
    SELECT target AS event_type, event_key, user_id, product_id, c_id FROM ranked WHERE rn = 1
)"""

REPLACE_EVENTS_SQL = f"""{REPLACE_SQL}
SELECT * FROM rep"""


def run_csv_view_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    upsert_csv_loads(store, event_loads(spark, tables_dir))
    return distinct_interactions(project_interactions(store.read_events("view")))


CSV_VIEW_INTERACTIONS_SQL = f"""{UPSERT_SQL}
SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id, product_id FROM up
WHERE event_type = 'view' AND regexp_full_match(user_id, '[0-9]{{1,18}}') AND product_id <> ''"""


def run_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected log line and CSV record, written to a store's quarantine and read back."""
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    rejects = tracking_rejects(tracking_lines(spark, tables_dir)).unionByName(
        csv_rejects(event_loads(spark, tables_dir)))
    batch = store.new_batch()
    store.write_quarantine(rejects, batch)
    store.commit(batch, [])
    return store.quarantine()


REJECT_QUARANTINE_SQL = f"""WITH {CSV_SQL}, t AS (
    SELECT drop_name, line, string_split(line, ',') AS f,
           contains(line, 'ProductDetailPageViewEvent') AS is_view,
           contains(line, 'AddToCartEvent') AS is_cart
    FROM tracking_lines
), tr AS (
    SELECT 'tracking' AS source, drop_name AS origin, line AS record,
           CASE WHEN len(f) < 15 THEN 'short_line'
                WHEN is_view AND NOT coalesce(regexp_full_match(f[5], '[0-9]{{1,18}}'), false) THEN 'bad_user'
                WHEN is_view AND f[9] = '' THEN 'no_product' END AS reason
    FROM t WHERE is_view OR is_cart
)
SELECT * FROM tr WHERE reason IS NOT NULL
UNION ALL
SELECT 'csv', CAST(load_id AS VARCHAR), record, reason FROM p WHERE reason IS NOT NULL"""


# --- both sources, and the archive -------------------------------------------

def run_shared_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed one store from the log and from the CSV loads; each row tells where it came from."""
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    ingest_tracking_lines(store, tracking_lines(spark, tables_dir))
    upsert_csv_loads(store, event_loads(spark, tables_dir))
    return store.in_force()


SHARED_EVENT_STORE_SQL = f"""{BATCH_INGEST_SQL}, log AS (
    SELECT * FROM ranked WHERE rn = 1
), {CSV_SQL}, csv AS (
    SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY target, event_key
        ORDER BY load_id DESC, user_id DESC, product_id DESC, c_id DESC) = 1
)
SELECT coalesce(csv.target, log.event_type) AS event_type, coalesce(csv.event_key, log.event_key) AS event_key,
       CASE WHEN csv.event_key IS NULL OR log.arrived_at > csv.loaded_at THEN log.user_id ELSE csv.user_id END AS user_id,
       CASE WHEN csv.event_key IS NULL OR log.arrived_at > csv.loaded_at THEN log.product_id ELSE csv.product_id END AS product_id,
       CASE WHEN csv.event_key IS NULL OR log.arrived_at > csv.loaded_at THEN log.c_id ELSE csv.c_id END AS c_id,
       CASE WHEN csv.event_key IS NULL OR log.arrived_at > csv.loaded_at THEN 'log' ELSE 'csv' END AS source
FROM log FULL JOIN csv ON log.event_type = csv.target AND log.event_key = csv.event_key"""


def run_backfill_from_archive(spark: SparkSession, tables_dir: str, marker: str = "RemoveFromCartEvent",
                              event_type: str = "removefromcart") -> DataFrame:
    """Load the log, then load an event type that was left out from the archived files alone."""
    store = EventStore(spark, new_work_dir(spark, "event-store"))
    ingest_tracking_lines(store, tracking_lines(spark, tables_dir))
    backfill_from_archive(store, marker, event_type)
    return store.current(event_type)


BACKFILL_FROM_ARCHIVE_SQL = """
WITH marked AS (
    SELECT drop_name, arrived_at, string_split(line, ',') AS f FROM tracking_lines
    WHERE contains(line, 'RemoveFromCartEvent')
)
SELECT 'removefromcart' AS event_type, concat_ws('_', f[3], f[5], f[9], f[15]) AS event_key,
       f[5] AS user_id, f[9] AS product_id, f[15] AS c_id
FROM marked WHERE len(f) >= 15
QUALIFY row_number() OVER (PARTITION BY concat_ws('_', f[3], f[5], f[9], f[15])
    ORDER BY arrived_at DESC, drop_name DESC, f[5] DESC, f[9] DESC, f[15] DESC) = 1"""
