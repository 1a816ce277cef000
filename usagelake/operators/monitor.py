"""Watching the feeds: apps that fell silent, operations that fail, fields that payloads really hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake.functions import json as J
from usagelake.functions.time import ntz
from usagelake.operators import roster as R
from usagelake.operators.stats import DAY
from usagelake.session import scratch_path

SUCCESS_ENDINGS = ("_completed", "_success")
FAILURE_ENDING = "_failed"


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def _seconds(micros: Column) -> Column:
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def arrival_gaps(arrivals: DataFrame) -> DataFrame:
    """Per ``app_name``: number of arrivals, the last one and the longest time between two successive ones.

    ``arrivals`` has ``app_name`` and ``created_at``. Gaps are first taken within
    each app and hour, so a busy app spreads over many tasks. An hour is then one
    row (first and last arrival, longest gap), and the gaps between hours come
    from these rows.
    """
    hour = F.date_trunc("hour", F.col("created_at"))
    timed = arrivals.select("app_name", hour.alias("_hour"), _micros(F.col("created_at")).alias("_at"))
    before = F.lag("_at").over(Window.partitionBy("app_name", "_hour").orderBy("_at"))
    hours = timed.withColumn("_gap", F.col("_at") - before).groupBy("app_name", "_hour").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.max("_gap").alias("_gap")
    )
    idle = F.col("_first") - F.lag("_last").over(Window.partitionBy("app_name").orderBy("_hour"))
    return hours.withColumn("_idle", idle).groupBy("app_name").agg(
        F.sum("_rows").alias("arrivals"), F.max("_last").alias("last_micros"), F.max(F.greatest("_gap", "_idle")).alias("gap_micros")
    )


def find_silent_apps(ev: DataFrame, roster: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per roster app: has it been silent for longer than ever before?

    Arrivals are live rows (no ``event_id``) by their ``created_at``, up to
    ``as_of``. ``status`` is ``never`` without arrivals, ``new`` with a single one,
    ``silent`` when the silence since the last arrival exceeds the longest earlier
    gap, else ``active``. Durations are whole seconds.
    """
    keys = R.roster_keys(roster).select("position", "app_key")
    arrived = ev.filter(F.col("event_id").isNull() & (F.col("created_at") <= ntz(as_of))).select("app_name", "created_at")
    names = keys.select(F.col("app_key").alias("app_name")).distinct()
    gaps = arrival_gaps(arrived.join(names, "app_name", "left_semi"))
    joined = keys.join(gaps, keys["app_key"] == gaps["app_name"], "left")
    silence, gap = _seconds(_micros(ntz(as_of)) - F.col("last_micros")), _seconds(F.col("gap_micros"))
    status = (
        F.when(F.col("arrivals").isNull(), F.lit("never"))
        .when(F.col("arrivals") == 1, F.lit("new"))
        .when(silence > gap, F.lit("silent"))
        .otherwise(F.lit("active"))
    )
    return joined.select(
        "position",
        "app_key",
        status.alias("status"),
        F.timestamp_micros("last_micros").cast("timestamp_ntz").alias("last_arrival"),
        silence.alias("silence_seconds"),
        gap.alias("longest_gap_seconds"),
    )


def operation_outcomes(ev: DataFrame, as_of: dt.datetime, window: dt.timedelta = DAY) -> DataFrame:
    """Successes and failures of every operation that an app reports.

    ``<operation>_completed`` and ``<operation>_success`` are successes,
    ``<operation>_failed`` failures. Some apps report a success under the bare
    name: where an app has failures of an operation but no success with an ending,
    its events named like the operation are successes. Whether a bare name counts
    depends on the app's other events, so the events are first counted per app and
    name, in one pass, and the rule works on these few rows.
    """
    name = F.col("event_name")
    counted = ev.groupBy("app_name", "event_name").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("timestamp") >= ntz(as_of - window)).alias("_recent"), F.max("timestamp").alias("_last")
    )
    endings = {e: name.endswith(e) for e in (*SUCCESS_ENDINGS, FAILURE_ENDING)}
    stem = name
    for ending, ends in endings.items():
        stem = F.when(ends, F.substring(name, F.lit(1), F.length(name) - len(ending))).otherwise(stem)
    succeeded = endings[SUCCESS_ENDINGS[0]] | endings[SUCCESS_ENDINGS[1]]
    failed = endings[FAILURE_ENDING]

    def total(where: Column, of: str = "_n") -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    totals = (
        counted.withColumn("operation", stem)
        .filter(F.col("operation") != "")
        .groupBy("app_name", "operation")
        .agg(
            total(succeeded).alias("_ended"),
            total(~succeeded & ~failed).alias("_bare"),
            total(failed).alias("failed"),
            total(failed, "_recent").alias("failed_last_24h"),
            F.max(F.when(failed, F.col("_last"))).alias("last_failure"),
        )
        .filter((F.col("_ended") > 0) | (F.col("failed") > 0))
        .withColumn("succeeded", F.when(F.col("_ended") > 0, F.col("_ended")).otherwise(F.col("_bare")))
    )
    rate = F.col("failed") / (F.col("succeeded") + F.col("failed"))
    return totals.select("app_name", "operation", "succeeded", "failed", rate.alias("failure_rate"), "failed_last_24h", "last_failure")


def _json_type(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def catalog_payload_fields(ev: DataFrame) -> DataFrame:
    """Every field that an app's payloads hold, with JSON type, number of events and period.

    ``path`` is the field's JSON Pointer (RFC 6901). Objects are entered to any
    depth, arrays are not. ``app_events`` counts all events of the app.

    The payloads are parsed once. Each level is counted per app, path and type
    before any shuffle; nested objects are counted by their content, and the next
    level opens each distinct content once, with the number of events it stands for.
    """
    spark = ev.sparkSession
    content = J.object_payload(F.col("event_data"))
    level = ev.select("app_name", F.lit("").alias("path"), content.alias("_object"), F.lit(1).cast("long").alias("events"), F.col("created_at").alias("first_seen"), F.col("created_at").alias("last_seen"))
    measures = [F.sum("events").alias("events"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    found = None
    while True:
        fields = level.select("app_name", "path", "events", "first_seen", "last_seen", F.explode(F.col("_object").cast("map<string,variant>")).alias("key", "value"))
        token = F.replace(F.replace(F.col("key"), F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        kind = _json_type(F.col("value"))
        named = fields.select("app_name", F.concat("path", F.lit("/"), token).alias("path"), kind.alias("type"), F.when(kind == "object", F.to_json("value")).alias("content"), "events", "first_seen", "last_seen")
        path = scratch_path(spark, "payload_fields")
        named.groupBy("app_name", "path", "type", "content").agg(*measures).write.parquet(path)
        counted = spark.read.parquet(path)
        found = counted if found is None else found.unionByName(counted)
        nested = counted.filter(F.col("content").isNotNull())
        if not nested.head(1):
            break
        level = nested.select("app_name", "path", F.parse_json("content").alias("_object"), "events", "first_seen", "last_seen")
    totals = ev.groupBy("app_name").agg(F.count(F.lit(1)).alias("app_events"))
    return found.groupBy("app_name", "path", "type").agg(*measures).join(totals, "app_name").select("app_name", "path", "type", "events", "app_events", "first_seen", "last_seen")
