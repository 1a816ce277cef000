"""Migration of the legacy three-table event log, and the legacy sensor queries.

The legacy log stores each event as ``(event_id, time_fired_ts,
event_type_id, data_id)`` with the payload text in a shared table keyed by
``data_id`` (equal payloads share a row, so one payload row may back many
events) and type names in a third table.

The load is idempotent: events whose ``event_id`` already appears in the event
table are skipped, so a second run inserts nothing. The join to payloads
shuffles on ``data_id``; adaptive execution splits a payload row shared by a
large share of events (skew join). The type and alias tables carry
no join hints: Spark broadcasts them while they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake.functions import json as J
from usagelake.functions import time as TM
from usagelake.operators import feeds
from usagelake.operators.ingest import MAX_TEXT, UNKNOWN, USAGE_EVENT_TYPE, assign_ids
from usagelake.operators.ordinal import rank_small
from usagelake.operators.stats import DAY, OPEN_EVENT

OK = "ok"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NULL_NAME = "null_name"
TOO_LONG = "too_long"
NULL_TIME = "null_time"
ALL_APPS = "all_apps"
JOINED_COLUMNS = ["event_id", "data_id", "time_fired_ts", "shared_data"]
DECODED_COLUMNS = ["event_id", "status", "event_name", "app_name", "org", "timestamp", "event_data"]


def typed_events(events: DataFrame, types: DataFrame, event_type: str = USAGE_EVENT_TYPE) -> DataFrame:
    """Legacy events of one type name (a broadcast semi join on the type id)."""
    wanted = types.filter(F.col("event_type") == F.lit(event_type)).select("event_type_id")
    return events.join(wanted, "event_type_id", "left_semi")


def join_recorder(events: DataFrame, data: DataFrame, types: DataFrame, event_type: str = USAGE_EVENT_TYPE) -> DataFrame:
    """Events of the type with their payload text; events without a payload row drop out."""
    typed = typed_events(events, types, event_type).select("event_id", "data_id", "time_fired_ts")
    return typed.join(data, "data_id", "inner").select(*JOINED_COLUMNS)


def browse_recorder(events: DataFrame, data: DataFrame, types: DataFrame, n: int = 10, event_type: str = USAGE_EVENT_TYPE) -> DataFrame:
    """The ``n`` newest events of the type with decoded time and names.

    The newest rows are picked first and only they (at most ``n``, broadcast)
    select rows of the payload table, which is never shuffled; events without
    a payload row stay.
    """
    order = [F.col("time_fired_ts").desc(), F.col("event_id").desc()]
    top = typed_events(events, types, event_type).orderBy(*order).limit(n).select("event_id", "data_id", "time_fired_ts")
    payloads = data.join(F.broadcast(top.select("data_id").distinct()), "data_id", "left_semi")
    joined = top.join(payloads, "data_id", "left")
    doc = J.strict_parse(F.col("shared_data"))
    decoded = joined.select(
        "event_id",
        "time_fired_ts",
        TM.epoch_seconds_micros(F.col("time_fired_ts")).alias("timestamp"),
        J.text(doc, "$.app_name").alias("app_name"),
        J.text(doc, "$.event_name").alias("event_name"),
    )
    return rank_small(decoded, order).select("rank", "event_id", "timestamp", "app_name", "event_name")


def new_events(joined: DataFrame, ev: DataFrame) -> DataFrame:
    """Source rows whose ``event_id`` is not yet in the event table (NULL ids match nothing)."""
    present = ev.select("event_id").filter(F.col("event_id").isNotNull())
    return joined.join(present, "event_id", "left_anti")


def decode_recorder(joined: DataFrame) -> DataFrame:
    """Turn joined legacy rows into event fields, or a reject ``status``.

    Empty or NULL payload text counts as ``{}``. Otherwise the text must be
    exactly one JSON value (``invalid_json``) and an object (``not_object``);
    names that are JSON null give ``null_name``; names or org over 255
    characters give ``too_long``; a NULL fire time gives ``null_time``.
    Accepted rows get names as text (``unknown`` when missing), org as text
    (NULL when missing or null), the fire time in UTC to the microsecond and
    the payload as JSON. ``time_fired_ts`` is kept for ordering.
    """
    sd = F.col("shared_data")
    empty = sd.isNull() | (sd == "")
    valid = F.col("_parsed").isNotNull()
    doc = F.when(empty, F.parse_json(F.lit("{}"))).when(valid & J.starts_object(sd), F.col("_parsed"))
    d = F.col("_doc")
    app = F.coalesce(J.text(d, "$.app_name"), F.lit(UNKNOWN))
    name = F.coalesce(J.text(d, "$.event_name"), F.lit(UNKNOWN))
    org = J.text(d, "$.org")
    long_text = (F.length(app) > MAX_TEXT) | (F.length(name) > MAX_TEXT) | F.coalesce(F.length(org) > MAX_TEXT, F.lit(False))
    status = (
        F.when(~empty & ~valid, F.lit(INVALID_JSON))
        .when(d.isNull(), F.lit(NOT_OBJECT))
        .when(J.is_json_null(d, "$.app_name") | J.is_json_null(d, "$.event_name"), F.lit(NULL_NAME))
        .when(long_text, F.lit(TOO_LONG))
        .when(F.col("time_fired_ts").isNull(), F.lit(NULL_TIME))
        .otherwise(F.lit(OK))
    )
    ok = F.col("status") == F.lit(OK)
    return (
        joined.withColumn("_parsed", J.strict_parse(sd))
        .withColumn("_doc", doc)
        .withColumn("status", status)
        .select(
            "event_id",
            "time_fired_ts",
            "status",
            F.when(ok, name).alias("event_name"),
            F.when(ok, app).alias("app_name"),
            F.when(ok, org).alias("org"),
            F.when(ok, TM.epoch_seconds_micros(F.col("time_fired_ts"))).alias("timestamp"),
            F.when(ok, J.to_text(d)).alias("event_data"),
        )
    )


def migration_rows(decoded: DataFrame, ev: DataFrame, base_id: int, run_at: dt.datetime) -> DataFrame:
    """New event rows: decoded ``ok``, not yet present, numbered above ``base_id`` oldest first."""
    fresh = new_events(decoded.filter(F.col("status") == F.lit(OK)), ev)
    numbered = assign_ids(fresh, base_id, [F.col("time_fired_ts").asc(), F.col("event_id").asc()])
    stamp = TM.ntz(run_at)
    return numbered.select(
        "id",
        "event_id",
        "event_name",
        "app_name",
        "org",
        "timestamp",
        "event_data",
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def migration_report(decoded: DataFrame, ev: DataFrame) -> DataFrame:
    """One row of outcome counts: inserted, skipped (already present), rejected,
    processed, and the table's size after the run. One pass over both inputs."""
    present = ev.select("event_id").filter(F.col("event_id").isNotNull()).distinct().withColumn("_present", F.lit(True))
    flagged = decoded.join(present, "event_id", "left")
    here = F.col("_present").isNotNull()
    ok = F.col("status") == F.lit(OK)
    source = flagged.select(
        F.lit(1).alias("processed"),
        F.when(ok & ~here, 1).otherwise(0).alias("inserted"),
        F.when(here, 1).otherwise(0).alias("skipped"),
        F.when(~ok & ~here, 1).otherwise(0).alias("rejected"),
        F.lit(0).alias("existing"),
    )
    target = ev.select(*[F.lit(0).alias(c) for c in ("processed", "inserted", "skipped", "rejected")], F.lit(1).alias("existing"))
    sums = source.unionByName(target).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("processed", "inserted", "skipped", "rejected", "existing")]
    )
    return sums.select(
        "processed", "inserted", "skipped", "rejected", (F.col("existing") + F.col("inserted")).alias("target_total")
    )


def reconcile(decoded: DataFrame, ev: DataFrame) -> DataFrame:
    """Compare the migration's source and the event table event by event.

    One row per ``event_id`` of either side (null ids are ignored), with the first
    status that applies: ``orphan`` (no source event), ``rejected`` (no target row,
    and the source cannot be decoded), ``missing`` (no target row), ``repeated``
    (several), ``undecodable`` (one, though the source cannot be decoded),
    ``changed`` (names, organisation or time to the second differ) or ``equal``.
    ``differences`` lists the columns of a changed event.

    Target rows are counted per id before they meet the source, so the join has one
    row per id on either side.
    """
    compared = ["event_name", "app_name", "org", "timestamp"]

    def narrow(df: DataFrame, *more: Column) -> DataFrame:
        fields = F.struct("event_name", "app_name", "org", TM.truncate_seconds(F.col("timestamp")).alias("timestamp"))
        return df.filter(F.col("event_id").isNotNull()).select("event_id", fields.alias("row"), *more)

    source = narrow(decoded, F.col("status").alias("decoded")).groupBy("event_id").agg(F.min(F.struct("decoded", "row")).alias("source"))
    target = narrow(ev).groupBy("event_id").agg(F.count(F.lit(1)).alias("target_rows"), F.min("row").alias("target"))
    both = source.join(target, "event_id", "full").withColumn("target_rows", F.coalesce("target_rows", F.lit(0).cast("long")))
    ok, rows = F.col("source.decoded") == F.lit(OK), F.col("target_rows")
    unlike = F.array_compact(F.array(*[F.when(~F.col(f"source.row.{c}").eqNullSafe(F.col(f"target.{c}")), F.lit(c)) for c in compared]))
    status = (
        F.when(F.col("source").isNull(), F.lit("orphan"))
        .when((rows == 0) & ~ok, F.lit("rejected"))
        .when(rows == 0, F.lit("missing"))
        .when(rows > 1, F.lit("repeated"))
        .when(~ok, F.lit("undecodable"))
        .when(F.size(unlike) > 0, F.lit("changed"))
        .otherwise(F.lit("equal"))
    )
    return both.select("event_id", status.alias("status"), "target_rows", F.when(status == "changed", unlike).alias("differences"))


def counts_by_app(decoded: DataFrame, migrated: DataFrame) -> DataFrame:
    """Per-app counts of the decoded source (ranked by name) and of the table
    after the load (ranked by count descending, then name)."""
    source = decoded.filter(F.col("status") == F.lit(OK)).groupBy("app_name").agg(F.count(F.lit(1)).alias("events"))
    target = migrated.groupBy("app_name").agg(F.count(F.lit(1)).alias("events"))
    src = source.withColumn("side", F.lit("source")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("side").orderBy(F.col("app_name").asc()))
    )
    tgt = target.withColumn("side", F.lit("target")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("side").orderBy(F.col("events").desc(), F.col("app_name").asc()))
    )
    return src.unionByName(tgt).select("side", "rank", "app_name", "events")


def _alias_groups(aliases: DataFrame) -> DataFrame:
    pairs = aliases.select("alias", "app_id").distinct()
    return pairs.groupBy("alias").agg(F.array_sort(F.collect_set("app_id")).alias("_app_ids"))


def _app_ids(aliases: DataFrame) -> DataFrame:
    return aliases.select("app_id").distinct()


def payload_statistics(data: DataFrame, aliases: DataFrame, as_of: dt.datetime, window: dt.timedelta = DAY, open_event: str = OPEN_EVENT) -> DataFrame:
    """The legacy sensor counters per app, straight from payload rows.

    A payload belongs to an app when its ``app_name`` (a JSON string) equals
    one of the app's aliases. The trailing window is strict (``>``) on the
    payload time parsed with offsets and cut to whole seconds; unparsable
    times never count. Apps without payloads get zeros.
    """
    doc = J.object_payload(F.col("shared_data"))
    rows = data.select(
        J.string_value(doc, "$.app_name").alias("_app"),
        (J.string_value(doc, "$.event_name") == F.lit(open_event)).alias("_opened"),
        TM.truncate_seconds(TM.iso_instant(J.string_value(doc, "$.timestamp"))).alias("_ts"),
    )
    groups = _alias_groups(aliases)
    matched = rows.join(groups, rows["_app"] == groups["alias"]).select(F.explode("_app_ids").alias("app_id"), "_opened", "_ts")
    since = TM.ntz(as_of - window)
    counts = matched.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("_ts") > since).alias("events_last_24h"),
        F.count_if(F.coalesce(F.col("_opened"), F.lit(False))).alias("total_opens"),
    )
    return _app_ids(aliases).join(counts, "app_id", "left").select(
        "app_id", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("total_events", "events_last_24h", "total_opens")]
    )


def _json_or_null(v: Column) -> Column:
    return F.coalesce(F.to_json(v), F.lit("null"))


def recent_payloads_json(data: DataFrame, aliases: DataFrame, n: int = 15) -> DataFrame:
    """The newest ``n`` payloads per app and overall, as one JSON array each.

    Payloads order by their ``timestamp`` value as the legacy store sorted
    it: text first in descending binary order, then numbers (booleans as 1
    and 0) descending, then missing or null; ties by greater ``data_id``. Each
    element holds ``event_name``, ``timestamp``, ``org`` and ``app_name`` in
    that order with their JSON values. The overall list (``all_apps``) takes
    every object payload, matched or not. Each payload row is read once and
    exploded to its app keys plus ``all_apps`` before a per-key top-n.
    """
    doc = J.object_payload(F.col("shared_data"))
    rows = data.withColumn("_doc", doc).filter(F.col("_doc").isNotNull())
    d = F.col("_doc")
    kind = J.type_name(d, "$.timestamp")
    is_text = (kind == "STRING") | kind.startswith("OBJECT") | kind.startswith("ARRAY")
    is_num = J.is_number(d, "$.timestamp") | (kind == "BOOLEAN")
    number = F.when(kind == "BOOLEAN", F.when(J.text(d, "$.timestamp") == "true", 1.0).otherwise(0.0)).otherwise(
        F.try_variant_get(d, "$.timestamp", "double")
    )
    element = F.concat(
        F.lit('{"event_name":'), _json_or_null(J.value(d, "$.event_name")),
        F.lit(',"timestamp":'), _json_or_null(J.value(d, "$.timestamp")),
        F.lit(',"org":'), _json_or_null(J.value(d, "$.org")),
        F.lit(',"app_name":'), _json_or_null(J.value(d, "$.app_name")),
        F.lit("}"),
    )
    prepared = rows.select(
        "data_id",
        J.string_value(d, "$.app_name").alias("_app"),
        F.when(is_text, F.lit(0)).when(is_num, F.lit(1)).otherwise(F.lit(2)).alias("_kind"),
        F.when(is_text, J.text(d, "$.timestamp")).alias("_ts_text"),
        F.when(is_num, number).alias("_ts_num"),
        element.alias("_element"),
    )
    groups = _alias_groups(aliases)
    keyed = prepared.join(groups, prepared["_app"] == groups["alias"], "left").select(
        "*", F.explode(F.concat(F.array(F.lit(ALL_APPS)), F.coalesce("_app_ids", F.array().cast("array<string>")))).alias("app_id")
    )
    order = [
        F.col("_kind").asc(),
        F.col("_ts_text").desc(),
        F.col("_ts_num").desc(),
        F.col("data_id").desc(),
    ]
    top = feeds.top_n_by(keyed, "app_id", n, ["app_id", "data_id", "_kind", "_ts_text", "_ts_num", "_element"], order)
    lists = top.groupBy("app_id").agg(
        F.concat(
            F.lit("["),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "_element"))), lambda x: x["_element"]), ","),
            F.lit("]"),
        ).alias("events")
    )
    keys = _app_ids(aliases).unionByName(data.sparkSession.range(1).select(F.lit(ALL_APPS).alias("app_id")))
    return keys.join(lists, "app_id", "left").select("app_id", F.coalesce("events", F.lit("[]")).alias("events"))
