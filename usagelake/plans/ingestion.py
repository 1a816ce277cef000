"""Ingestion jobs: raw feeds to event rows, with quarantine and append.

``ingest_bodies`` is the batch form of live ingest: it classifies posted
bodies, writes refused ones to a quarantine table with their reason, numbers
accepted ones above the event table's current maximum id in ``seq`` order and
appends them to the target event table. The streaming job in
:mod:`usagelake.streaming.ingest` runs the same steps per micro-batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake import schema as S
from usagelake.operators import ingest, quality
from usagelake.session import scratch_path
from usagelake.sources.tables import existing_table, read_events, read_table, write_snapshot


def ingest_bodies(raw: DataFrame, base_id: int, target: str, quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Classify, quarantine, number and append one batch of raw bodies.

    Returns the target's and the quarantine's rows, both read back from
    storage. The classification is kept (memory, spilling to disk) so the
    bodies are parsed once for both outputs. Running the same batch again
    adds nothing: bodies whose ``seq`` already sits in the target or the
    quarantine are skipped (only the batch's ``seq`` range of those tables is
    read, which their ``seq``-ordered files let the reader skip to), and
    numbering continues above ids already given.
    """
    spark = raw.sparkSession
    done_ok, done_bad = existing_table(spark, target), existing_table(spark, quarantine)
    if done_ok is not None or done_bad is not None:
        lo, hi = raw.agg(F.min("seq"), F.max("seq")).first()
        in_range = F.col("seq").between(lo, hi) if lo is not None else F.lit(False)
        if done_ok is not None:
            raw = raw.join(done_ok.filter(in_range).select("seq"), "seq", "left_anti")
            base_id = max(base_id, int(done_ok.agg(F.max("id")).first()[0] or 0))
        if done_bad is not None:
            raw = raw.join(done_bad.filter(in_range).select("seq"), "seq", "left_anti")
    classified = ingest.classify_bodies(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.rejected_bodies(classified).write.mode("append").parquet(quarantine)
        accepted = ingest.assign_ids_by_key(ingest.normalize_bodies(classified), base_id, "seq")
        accepted.select(*ingest.INGESTED_COLUMNS).write.mode("append").parquet(target)
    finally:
        classified.unpersist()
    return spark.read.parquet(target), spark.read.parquet(quarantine)


def ingest_http_bodies_job(spark: SparkSession, root: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Ingest every posted body of ``raw_bodies``; returns the appended event rows."""
    raw = read_table(spark, root, "raw_bodies")
    base = ingest.max_id(read_events(spark, root))
    appended, _ = ingest_bodies(
        raw, base, target or scratch_path(spark, "ingested"), quarantine or scratch_path(spark, "quarantine")
    )
    return appended


def reject_invalid_bodies_job(spark: SparkSession, root: str) -> DataFrame:
    """The bodies live ingest refuses, with the reason."""
    return ingest.rejected_bodies(ingest.classify_bodies(read_table(spark, root, "raw_bodies")))


def ingest_bus_messages_job(spark: SparkSession, root: str, target: str | None = None, rejects: str | None = None) -> DataFrame:
    """Usage messages of the legacy bus appended as events; null-named ones set aside."""
    normalized = ingest.normalize_bus_messages(read_table(spark, root, "bus_messages"))
    normalized = normalized.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = target or scratch_path(spark, "bus_events")
        normalized.filter(F.col("reason").isNotNull()).select("seq", "reason", "data", "received_at").write.mode(
            "append"
        ).parquet(rejects or scratch_path(spark, "bus_rejects"))
        normalized.filter(F.col("reason").isNull()).select(*BUS_COLUMNS).write.mode("append").parquet(out)
    finally:
        normalized.unpersist()
    return spark.read.parquet(out)


def load_feeds(table: str, raw: DataFrame, bus: DataFrame, ledger: str, quarantine: str) -> DataFrame:
    """Append what both live feeds delivered to the event table at ``table``.

    ``ledger`` records every loaded row with its feed and ``seq``, and
    ``quarantine`` the refused ones with their reason. New rows are numbered
    above the largest id: bodies by ``seq``, then messages by ``seq``. They
    reach the ledger before the table, so a load that broke off is completed by
    the next one, and loading the same feeds again adds nothing.
    """
    spark = raw.sparkSession
    bodies = ingest.classify_bodies(raw).select(F.lit("bodies").alias("feed"), "seq", "event_name", "app_name", "org", "timestamp", "event_data", "received_at", "reason", F.col("body").alias("content"))
    messages = ingest.refuse_long_texts(ingest.normalize_bus_messages(bus))
    messages = messages.select(F.lit("messages").alias("feed"), "seq", "event_name", "app_name", "org", "timestamp", "event_data", "received_at", "reason", F.col("data").alias("content"))
    rows = bodies.unionByName(messages)
    base = ingest.max_id(spark.read.schema(S.EVENTS).parquet(table))
    for done in (existing_table(spark, ledger), existing_table(spark, quarantine)):
        if done is not None:
            rows = rows.join(done.select("feed", "seq"), ["feed", "seq"], "left_anti")
            base = max(base, ingest.max_id(done)) if "id" in done.columns else base
    rows = write_snapshot(rows, name="feed_rows")
    rows.filter("reason is not null").select("feed", "seq", "reason", "content", "received_at").write.mode("append").parquet(quarantine)
    accepted = rows.filter("reason is null").select(
        "feed", "seq", F.lit(None).cast("long").alias("event_id"), "event_name", "app_name", "org", "timestamp", "event_data",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )
    ingest.assign_ids(accepted, base, [F.col("feed"), F.col("seq")]).write.mode("append").parquet(ledger)
    loaded = spark.read.parquet(ledger)
    present = spark.read.schema(S.EVENTS).parquet(table).select("id")
    loaded.join(present, "id", "left_anti").select(*S.EVENT_COLUMNS).write.mode("append").parquet(table)
    return spark.read.schema(S.EVENTS).parquet(table)


def load_live_feeds_job(spark: SparkSession, root: str, table: str | None = None, ledger: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The event table after loading posted bodies and bus messages into it.

    Without a ``table`` to append to, a copy of ``usage_events`` takes the new rows.
    """
    if table is None:
        table = scratch_path(spark, "event_table")
        write_snapshot(read_events(spark, root), table)
    return load_feeds(table, read_table(spark, root, "raw_bodies"), read_table(spark, root, "bus_messages"), ledger or scratch_path(spark, "feed_ledger"), quarantine or scratch_path(spark, "feed_quarantine"))


BUS_COLUMNS = ["seq", "event_name", "app_name", "org", "timestamp", "event_data", "created_at"]


def ingest_webhook_bodies_job(spark: SparkSession, root: str) -> DataFrame:
    """Webhook bodies normalised by the webhook script's rules."""
    return ingest.normalize_webhook_bodies(read_table(spark, root, "raw_bodies"))


def check_event_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the event table that break its constraints, one row per broken rule."""
    return ingest.check_constraints(read_events(spark, root))


CHECK_EVENT_CONSTRAINTS_SQL = """
SELECT id, reason FROM (
  SELECT id, 'null_event_name' AS reason FROM usage_events WHERE event_name IS NULL
  UNION ALL SELECT id, 'null_app_name' FROM usage_events WHERE app_name IS NULL
  UNION ALL SELECT id, 'null_timestamp' FROM usage_events WHERE "timestamp" IS NULL
  UNION ALL SELECT id, 'null_event_data' FROM usage_events WHERE event_data IS NULL
  UNION ALL SELECT id, 'long_event_name' FROM usage_events WHERE length(event_name) > 255
  UNION ALL SELECT id, 'long_app_name' FROM usage_events WHERE length(app_name) > 255
  UNION ALL SELECT id, 'long_org' FROM usage_events WHERE length(org) > 255)
"""


def retried_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of event rows that repeat one content under several ids."""
    return quality.retried_duplicates(read_events(spark, root))


RETRIED_DUPLICATES_SQL = """
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, app_name, event_name, "timestamp",
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM usage_events
GROUP BY event_name, app_name, org, "timestamp", event_data
HAVING count(*) > 1
"""
