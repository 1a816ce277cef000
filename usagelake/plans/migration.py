"""Migration jobs for the legacy event log, and the legacy sensor queries."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake import schema as S
from usagelake.operators import migrate
from usagelake.operators.ingest import max_id
from usagelake.plans.defaults import AS_OF, RECENT_N
from usagelake.session import scratch_path
from usagelake.sources.tables import read_events, read_recorder, read_table, table_path, write_snapshot

log = logging.getLogger(__name__)

RUN_AT = AS_OF


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    events, data, types = read_recorder(spark, root)
    return migrate.decode_recorder(migrate.join_recorder(events, data, types))


def join_recorder_job(spark: SparkSession, root: str) -> DataFrame:
    """Usage events of the legacy log with their payload text."""
    return migrate.join_recorder(*read_recorder(spark, root))


JOIN_RECORDER_SQL = """
SELECT e.event_id, e.data_id, e.time_fired_ts, d.shared_data
FROM recorder_events e
JOIN recorder_types t ON t.event_type_id = e.event_type_id AND t.event_type = 'app_usage_event'
JOIN recorder_data d ON d.data_id = e.data_id
"""


def browse_recorder_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The newest legacy usage events, decoded, keeping those without a payload row."""
    events, data, types = read_recorder(spark, root)
    return migrate.browse_recorder(events, data, types, n)


def new_recorder_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Legacy usage events not yet in the event table."""
    return migrate.new_events(join_recorder_job(spark, root), read_events(spark, root))


NEW_RECORDER_EVENTS_SQL = """
SELECT e.event_id, e.data_id, e.time_fired_ts, d.shared_data
FROM recorder_events e
JOIN recorder_types t ON t.event_type_id = e.event_type_id AND t.event_type = 'app_usage_event'
JOIN recorder_data d ON d.data_id = e.data_id
WHERE e.event_id NOT IN (SELECT event_id FROM usage_events WHERE event_id IS NOT NULL)
"""


def decode_recorder_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded legacy usage events with their status."""
    return _decoded(spark, root).select(*migrate.DECODED_COLUMNS)


def migrate_recorder(
    spark: SparkSession, root: str, run_at: dt.datetime = RUN_AT, target: str | None = None, quarantine: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the legacy log into the event table; returns (table after the load, report).

    Undecodable payloads go to ``quarantine`` with their reason; new rows are
    appended to ``target`` (the event table's folder in production). The
    decoded source is kept (memory, spilling to disk) so payloads are parsed
    once for the rows, the quarantine and the report.
    """
    ev = read_events(spark, root)
    decoded = _decoded(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    out = target or scratch_path(spark, "migrated")
    decoded.filter(F.col("status") != F.lit(migrate.OK)).select("event_id", "status", "time_fired_ts").write.mode(
        "append"
    ).parquet(quarantine or scratch_path(spark, "migration_rejects"))
    report = migrate.migration_report(decoded, ev).first()
    migrate.migration_rows(decoded, ev, max_id(ev), run_at).write.mode("append").parquet(out)
    decoded.unpersist()
    summary = spark.createDataFrame([report.asDict()], "processed long, inserted long, skipped long, rejected long, target_total long")
    if out.rstrip("/") == table_path(root, "usage_events").rstrip("/"):
        return read_events(spark, root), summary
    return ev.unionByName(spark.read.schema(S.EVENTS).parquet(out)), summary


def migrate_recorder_job(spark: SparkSession, root: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """The event table after an idempotent load of the legacy log."""
    table, report = migrate_recorder(spark, root, run_at)
    log.info("legacy migration: %s", report.first().asDict())
    return table


def migration_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of one migration run."""
    return migrate.migration_report(_decoded(spark, root), read_events(spark, root))


def migration_counts_by_app_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-app counts of the migration's source and of the table after it.

    The table after the load is the current table plus the rows the load
    would add; only their app names matter here, so no ids are assigned.
    """
    decoded = _decoded(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    ev = read_events(spark, root)
    added = migrate.new_events(decoded.filter(F.col("status") == F.lit(migrate.OK)), ev)
    after = ev.select("app_name").unionByName(added.select("app_name"))
    try:
        return write_snapshot(migrate.counts_by_app(decoded, after), name="migration_counts")
    finally:
        decoded.unpersist()


def reconcile_migration_job(spark: SparkSession, root: str) -> DataFrame:
    """Which legacy events are missing, repeated, changed or without a source in the event table."""
    return migrate.reconcile(_decoded(spark, root), read_events(spark, root))


def payload_statistics_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Legacy sensor counters per app from payload rows, aliases merged."""
    return migrate.payload_statistics(read_table(spark, root, "recorder_data"), read_table(spark, root, "app_aliases"), as_of)


def recent_payloads_json_job(spark: SparkSession, root: str, n: int = RECENT_N) -> DataFrame:
    """Legacy sensor feeds: newest payloads per app and overall as JSON arrays."""
    return migrate.recent_payloads_json(read_table(spark, root, "recorder_data"), read_table(spark, root, "app_aliases"), n)
