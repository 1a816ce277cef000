"""History repair jobs: preview, audit, repair and publish a new snapshot."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake import schema as S
from usagelake.functions import json as J
from usagelake.functions.time import ntz
from usagelake.operators import adoption, enrich, quality, repair, roster, sync
from usagelake.plans.defaults import AS_OF, EARLY_CUTOFF, PORTAL_APP, PORTAL_URL_PATTERN
from usagelake.session import scratch_path
from usagelake.sources.tables import read_events, read_table, write_snapshot

log = logging.getLogger(__name__)

PATCH_EVENT = "session_timeout"
TEST_APP = "test-harness"
KEPT_ORG = "NWR-01"


def patch_payload_job(spark: SparkSession, root: str, event_name: str = PATCH_EVENT) -> DataFrame:
    """Mark matching events reviewed and clear their payload org (set to JSON null)."""
    patch = {"reviewed": J.json_literal(True), "org": J.json_literal(None)}
    return repair.patch_payload(read_events(spark, root), F.col("event_name") == F.lit(event_name), patch)


def canonicalize_app_names_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rename alias spellings by the rename rules and publish the result as a snapshot."""
    fixed = repair.canonicalize_app_names(read_events(spark, root), read_table(spark, root, "rename_rules"))
    return write_snapshot(fixed, out, "canonical_names", S.EVENTS)


def preview_name_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows the name repair would change."""
    return repair.preview_name_repair(read_events(spark, root), read_table(spark, root, "rename_rules"))


def reattribute_portal_clicks_job(
    spark: SparkSession, root: str, emitter: str = PORTAL_APP, pattern: str = PORTAL_URL_PATTERN, out: str | None = None
) -> DataFrame:
    """File portal clicks under the portal again and publish the result as a snapshot."""
    fixed = repair.reattribute_clicks(read_events(spark, root), emitter, pattern)
    return write_snapshot(fixed, out, "portal_clicks", S.EVENTS)


def audited_timestamp_repair(
    ev: DataFrame, cutoff: dt.datetime, out: str | None = None, preview: str | None = None, audit_source: DataFrame | None = None
) -> tuple[DataFrame, list]:
    """Audit, preview, repair, publish and audit again.

    Returns the published table and the two audit rows. All affected rows are
    first written to the table ``preview`` (by default below the scratch root). ``audit_source`` may name a cheaper table with
    the same timestamps and payload times as ``ev`` (the input of repairs
    that leave both alone) for the audit and preview before the repair.
    """
    source = ev if audit_source is None else audit_source
    before = repair.audit_timestamps(source, cutoff, "before").first()
    preview = preview or scratch_path(ev.sparkSession, "timestamp_preview")
    repair.preview_timestamp_repair(source, cutoff).write.parquet(preview)
    log.info("timestamp repair: %s early rows before; preview in %s", before["records"], preview)
    published = write_snapshot(repair.repair_timestamps(ev, cutoff), out, "timestamps", S.EVENTS)
    after = repair.audit_timestamps(published, cutoff, "after").first()
    log.info("timestamp repair: %s early rows after", after["records"])
    return published, [before, after]


def repair_timestamps_job(spark: SparkSession, root: str, cutoff: dt.datetime = EARLY_CUTOFF, out: str | None = None) -> DataFrame:
    """Replace broken early times from the payload; audited and published as a snapshot."""
    published, _ = audited_timestamp_repair(read_events(spark, root), cutoff, out)
    return published


def preview_timestamp_repair_job(spark: SparkSession, root: str, cutoff: dt.datetime = EARLY_CUTOFF) -> DataFrame:
    """Rows the timestamp repair would touch."""
    return repair.preview_timestamp_repair(read_events(spark, root), cutoff)


def audit_early_timestamps_job(spark: SparkSession, root: str, cutoff: dt.datetime = EARLY_CUTOFF) -> DataFrame:
    """Early-time audit of the table before and after the timestamp repair."""
    ev = read_events(spark, root)
    before = repair.audit_timestamps(ev, cutoff, "before")
    after = repair.audit_timestamps(repair.repair_timestamps(ev, cutoff), cutoff, "after")
    return before.unionByName(after)


AUDIT_BEFORE_SQL = """
SELECT 'before' AS phase, count(*) AS records, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM usage_events WHERE "timestamp" < TIMESTAMP '1970-01-01 00:00:00'
"""


def delete_predicate(app: str = TEST_APP, kept_org: str = KEPT_ORG) -> Column:
    """A test app's rows, except those of one organisation (three-valued logic)."""
    return (F.col("app_name") == F.lit(app)) & (F.col("org") != F.lit(kept_org))


def delete_matching_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove the test app's rows and publish the rest as a snapshot."""
    kept = repair.delete_events(read_events(spark, root), delete_predicate())
    return write_snapshot(kept, out, "deleted", S.EVENTS)


DELETE_MATCHING_EVENTS_SQL = """
SELECT * FROM usage_events
WHERE NOT coalesce(app_name = 'test-harness' AND org <> 'NWR-01', false)
"""


def repair_history_job(
    spark: SparkSession,
    root: str,
    emitter: str = PORTAL_APP,
    pattern: str = PORTAL_URL_PATTERN,
    cutoff: dt.datetime = EARLY_CUTOFF,
    out: str | None = None,
) -> DataFrame:
    """App names, then portal clicks, then timestamps; audited and published once."""
    ev = read_events(spark, root)
    names = repair.canonicalize_app_names(ev, read_table(spark, root, "rename_rules"))
    clicks = repair.reattribute_clicks(names, emitter, pattern)
    published, _ = audited_timestamp_repair(clicks, cutoff, out, audit_source=ev)
    return published


def recover_misnamed_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Give events under ``unknown`` back to the app that their payload names, and publish the result as a snapshot."""
    return write_snapshot(repair.recover_misnamed_events(read_events(spark, root)), out, "recovered", S.EVENTS)


def publish_clean_events(ev: DataFrame, rules: DataFrame, apps: DataFrame, out: str) -> tuple[DataFrame, int]:
    """Write the table that analysts query to ``out``, partitioned by event date; returns it and the number of retries removed.

    Retries go first, then names, portal clicks and times are repaired, and every
    event gets its roster app, organisation and clicked app.
    """
    once, retries = quality.without_retries(ev)
    removed = retries.count()
    log.info("clean events: %s retries removed", removed)
    repaired = repair.repair_timestamps(repair.reattribute_clicks(repair.canonicalize_app_names(once, rules), PORTAL_APP, PORTAL_URL_PATTERN), EARLY_CUTOFF)
    clean = enrich.with_payload(roster.with_app_id(repaired, apps)).select(
        "id", "timestamp", "app_id", "app_name", "event_name", enrich.org_expr().alias("org"), enrich.clicked_app_expr().alias("clicked_app"), F.to_date("timestamp").alias("event_date")
    )
    # Ranges split a busy day over several tasks and still give each few dates.
    clean.repartitionByRange("event_date", "id").write.partitionBy("event_date").parquet(out)
    return ev.sparkSession.read.schema(clean.schema).parquet(out).select("id", "event_date", "timestamp", "app_id", "app_name", "event_name", "org", "clicked_app"), removed


def publish_clean_events_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The event table for analysts: without retries, repaired, with app, organisation and clicked app."""
    tables = [read_table(spark, root, name) for name in ("rename_rules", "app_roster")]
    return publish_clean_events(read_events(spark, root), *tables, out or scratch_path(spark, "clean_events"))[0]


def propose_rename_rules_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """App-name spellings that no rule repairs yet; those with one candidate are written to ``out`` as further rules."""
    apps, rules = (read_table(spark, root, name) for name in ("app_roster", "rename_rules"))
    proposals = write_snapshot(repair.propose_rename_rules(read_events(spark, root), apps, rules), name="name_proposals")
    repair.further_rules(proposals, rules).write.parquet(out or scratch_path(spark, "further_rules"))
    return proposals


# The backup store missed what arrived in this period.
OUTAGE = (dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 9))


def sync_stores(primary: DataFrame, backup: DataFrame, out: str) -> DataFrame:
    """Write the backup brought in line with ``primary`` to ``out``, check it by reading it back, and return the changes."""
    changes = write_snapshot(sync.store_changes(primary, backup), name="backup_changes")
    corrected = write_snapshot(sync.apply_changes(primary, backup, changes), out, schema=S.EVENTS)
    if sync.store_changes(primary, corrected).head(1):
        raise RuntimeError(f"the corrected backup at {out} still differs from the primary store")
    return changes


def sync_backup_store_job(spark: SparkSession, root: str, outage: tuple[dt.datetime, dt.datetime] = OUTAGE, out: str | None = None) -> DataFrame:
    """The changes that bring a backup with an outage in line with the repaired event table."""
    primary = write_snapshot(repair.delete_events(repair_history_job(spark, root), delete_predicate()), name="primary", schema=S.EVENTS)
    missed = (F.col("created_at") >= ntz(outage[0])) & (F.col("created_at") < ntz(outage[1]))
    return sync_stores(primary, repair.delete_events(read_events(spark, root), missed), out or scratch_path(spark, "backup"))


def organisation_retention_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """How many organisations that took up an app in a week still use it in later weeks."""
    return adoption.organisation_retention(publish_clean_events_job(spark, root), as_of)


def attribute_app_opens_job(spark: SparkSession, root: str, portal: str = PORTAL_APP) -> DataFrame:
    """The portal click that came before each app open."""
    return adoption.attribute_app_opens(publish_clean_events_job(spark, root), read_table(spark, root, "app_roster"), portal)
