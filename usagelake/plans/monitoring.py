"""Monitoring jobs: silent apps, failing operations, payload fields and full-text search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from usagelake.operators import monitor, search
from usagelake.plans.defaults import AS_OF
from usagelake.sources.tables import read_events, read_table

SEARCHES = ("dock réception", "WAVE 出荷", "NWR-01 auth failed")


def find_silent_apps_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Roster apps whose events stopped arriving, or never did."""
    return monitor.find_silent_apps(read_events(spark, root), read_table(spark, root, "app_roster"), as_of)


FIND_SILENT_APPS_SQL = """
WITH arrivals AS (
  SELECT app_name, created_at, created_at - lag(created_at) OVER (PARTITION BY app_name ORDER BY created_at) AS gap
  FROM usage_events WHERE event_id IS NULL AND created_at <= TIMESTAMP '2026-04-06'),
apps AS (
  SELECT app_name, count(*) AS n, max(created_at) AS last_arrival,
         CAST(floor(epoch_us(TIMESTAMP '2026-04-06') / 1e6 - epoch_us(max(created_at)) / 1e6) AS BIGINT) AS silence,
         CAST(floor(max(epoch(gap))) AS BIGINT) AS longest
  FROM arrivals GROUP BY app_name)
SELECT r.position, coalesce(r.app_name, replace(r.app_id, '_', '-')) AS app_key,
       CASE WHEN n IS NULL THEN 'never' WHEN n = 1 THEN 'new' WHEN silence > longest THEN 'silent' ELSE 'active' END AS status,
       last_arrival, silence, longest
FROM app_roster r LEFT JOIN apps a ON a.app_name = coalesce(r.app_name, replace(r.app_id, '_', '-'))
"""


def operation_outcomes_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Successes and failures of every operation that the apps report."""
    return monitor.operation_outcomes(read_events(spark, root), as_of)


OPERATION_OUTCOMES_SQL = r"""
WITH named AS (
  SELECT app_name, event_name, "timestamp", regexp_extract(event_name, '(?s)^(.+)_(completed|success|failed)$', 1) AS operation,
         regexp_extract(event_name, '_(completed|success|failed)$', 1) AS ending FROM usage_events),
ended AS (
  SELECT app_name, operation, count(*) FILTER (WHERE ending <> 'failed') AS succeeded, count(*) FILTER (WHERE ending = 'failed') AS failed,
         count(*) FILTER (WHERE ending = 'failed' AND "timestamp" >= TIMESTAMP '2026-04-05') AS recent,
         max("timestamp") FILTER (WHERE ending = 'failed') AS last_failure
  FROM named WHERE operation <> '' GROUP BY app_name, operation),
bare AS (SELECT app_name, event_name, count(*) AS n FROM named WHERE ending = '' GROUP BY app_name, event_name),
outcome AS (
  SELECT e.app_name, e.operation, CASE WHEN succeeded = 0 THEN coalesce(b.n, 0) ELSE succeeded END AS succeeded, failed, recent, last_failure
  FROM ended e LEFT JOIN bare b ON b.app_name = e.app_name AND b.event_name = e.operation)
SELECT app_name, operation, succeeded, failed, failed / (succeeded + failed) AS failure_rate, recent, last_failure FROM outcome
"""


def catalog_payload_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """The fields that each app's payloads hold, with type, frequency and period."""
    return monitor.catalog_payload_fields(read_events(spark, root))


def search_events_job(spark: SparkSession, root: str, queries: tuple[str, ...] = SEARCHES, index: str | None = None) -> DataFrame:
    """Events that contain all words of a query; ``index`` names a folder written by ``write_search_index``."""
    return search.search_events(read_events(spark, root), queries, spark.read.parquet(index) if index else None)
