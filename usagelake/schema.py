"""Fixed schemas of the event store, its raw feeds, the legacy log and the roster.

Readers apply these schemas instead of inferring them, so a job fails loudly
when an input drifts, and ``TIMESTAMP_NTZ`` values stay zone-free.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = [
    "id",
    "event_id",
    "event_name",
    "app_name",
    "org",
    "timestamp",
    "event_data",
    "created_at",
    "updated_at",
]

EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("org", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("event_data", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RAW_BODIES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

BUS_MESSAGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RECORDER_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("time_fired_ts", T.DoubleType()),
        T.StructField("event_type_id", T.LongType()),
        T.StructField("data_id", T.LongType()),
    ]
)

RECORDER_DATA = T.StructType(
    [
        T.StructField("data_id", T.LongType()),
        T.StructField("shared_data", T.StringType()),
    ]
)

RECORDER_TYPES = T.StructType(
    [
        T.StructField("event_type_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
    ]
)

APP_ROSTER = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("app_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("extra_aliases", T.ArrayType(T.StringType())),
    ]
)

SHORT_LABELS = T.StructType(
    [
        T.StructField("app_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
    ]
)

APP_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("app_id", T.StringType()),
    ]
)

RENAME_RULES = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("alias", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("label_from_payload", T.BooleanType()),
    ]
)

TABLES = {
    "usage_events": EVENTS,
    "raw_bodies": RAW_BODIES,
    "bus_messages": BUS_MESSAGES,
    "recorder_events": RECORDER_EVENTS,
    "recorder_data": RECORDER_DATA,
    "recorder_types": RECORDER_TYPES,
    "app_roster": APP_ROSTER,
    "short_labels": SHORT_LABELS,
    "app_aliases": APP_ALIASES,
    "rename_rules": RENAME_RULES,
}

RECENT_ITEM = "array<struct<id:bigint,event_name:string,org:string,timestamp:timestamp_ntz>>"
