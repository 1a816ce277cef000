"""Validation and normalisation of incoming events, shared by batch and stream.

Three feeds arrive in different dialects:

* live HTTP bodies (:func:`classify_bodies`, :func:`normalize_bodies`);
* legacy bus messages (:func:`normalize_bus_messages`);
* legacy webhook bodies, bare or in an ``{"event": ...}`` envelope
  (:func:`normalize_webhook_bodies`).

Everything here is a narrow, per-row transformation except the
de-duplication of bus redeliveries and id assignment (:func:`assign_ids`),
which numbers a batch through :func:`usagelake.operators.ordinal.global_ordinal`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelake.functions import json as J
from usagelake.functions import time as TM
from usagelake.operators.ordinal import global_ordinal, ordinal_by_key

MAX_TEXT = 255
UNKNOWN = "unknown"
USAGE_EVENT_TYPE = "app_usage_event"

# Reject reasons, in the order they are tested.
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
NULL_NAME = "null_name"
TOO_LONG = "too_long"

INGESTED_COLUMNS = ["seq", "id", "event_name", "app_name", "org", "timestamp", "event_data", "created_at", "updated_at"]
QUARANTINE_COLUMNS = ["seq", "reason", "body", "received_at"]


def _too_long(*texts: Column) -> Column:
    cond = F.lit(False)
    for t in texts:
        cond = cond | F.coalesce(F.length(t) > MAX_TEXT, F.lit(False))
    return cond


def _live_fields(doc: Column, received_at: Column) -> list[Column]:
    """The promoted fields of a live body (object or array)."""
    kind = J.type_name(doc, "$.timestamp")
    number = F.when(J.is_number(doc, "$.timestamp"), TM.epoch_millis(F.try_variant_get(doc, "$.timestamp", "double")))
    text = F.when(kind == "STRING", TM.iso_instant(J.text(doc, "$.timestamp")))
    return [
        F.coalesce(J.text(doc, "$.event_name"), F.lit(UNKNOWN)).alias("event_name"),
        F.coalesce(J.text(doc, "$.app_name"), F.lit(UNKNOWN)).alias("app_name"),
        J.text(doc, "$.org").alias("org"),
        F.coalesce(text, number, TM.truncate_millis(received_at)).alias("timestamp"),
        J.to_text(doc).alias("event_data"),
    ]


def classify_bodies(raw: DataFrame) -> DataFrame:
    """Parse raw bodies and attach the live rules' decision.

    Adds ``reason`` (NULL when accepted, else ``invalid_json``,
    ``not_object`` or ``too_long``) and the promoted fields. Validity is
    decided by the strict parser: surrounding white space is allowed, text
    after the value is not, and a repeated key keeps its last value. JSON
    arrays pass the object test and become ``unknown`` events.
    """
    body = F.col("body")
    parsed = raw.withColumn("_doc", J.strict_parse(body))
    valid = F.col("_doc").isNotNull()
    shaped = J.starts_object(body) | J.starts_array(body)
    parsed = parsed.select("*", *_live_fields(F.col("_doc"), F.col("received_at")))
    reason = (
        F.when(body.isNull(), F.lit(NOT_OBJECT))
        .when(~valid, F.lit(INVALID_JSON))
        .when(~shaped, F.lit(NOT_OBJECT))
        .when(_too_long(F.col("app_name"), F.col("event_name"), F.col("org")), F.lit(TOO_LONG))
    )
    return parsed.withColumn("reason", reason).drop("_doc")


def normalize_bodies(classified: DataFrame) -> DataFrame:
    """Accepted live bodies as event rows (without ids), ingest time as created and updated."""
    return classified.filter(F.col("reason").isNull()).select(
        "seq",
        "event_name",
        "app_name",
        "org",
        "timestamp",
        "event_data",
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
    )


def rejected_bodies(classified: DataFrame) -> DataFrame:
    """The quarantine side output: refused bodies with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def assign_ids(batch: DataFrame, base_id: int, order: list[Column]) -> DataFrame:
    """Number a batch ``base_id + 1, base_id + 2, ...`` in ``order``, without a single-task window."""
    numbered = global_ordinal(batch, order, "_ordinal")
    return numbered.withColumn("id", F.lit(base_id) + F.col("_ordinal").cast("long")).drop("_ordinal")


def assign_ids_by_key(batch: DataFrame, base_id: int, key: str) -> DataFrame:
    """Number a batch ``base_id + 1, ...`` in ascending order of a unique integer key."""
    numbered = ordinal_by_key(batch, key, "_ordinal")
    return numbered.withColumn("id", F.lit(base_id) + F.col("_ordinal")).drop("_ordinal")


def max_id(ev: DataFrame) -> int:
    """The table's largest id, 0 for an empty table."""
    value = ev.agg(F.max("id")).first()[0]
    return int(value or 0)


def _logger_timestamp(doc: Column, received_at: Column) -> Column:
    kind = J.type_name(doc, "$.timestamp")
    raw = J.text(doc, "$.timestamp")
    parsed = F.when((kind == "STRING") & (raw != ""), TM.logger_time(raw))
    return F.coalesce(parsed, TM.truncate_seconds(received_at))


def normalize_bus_messages(bus: DataFrame, event_type: str = USAGE_EVENT_TYPE) -> DataFrame:
    """Legacy bus messages of one type, normalised by the logger's rules.

    Redelivered copies (same ``seq``) are dropped. ``data`` that is not a
    JSON object counts as ``{}``. Names default to ``unknown`` when missing;
    a name that is JSON null sets ``reason`` to ``null_name``. An empty org
    becomes NULL. Times follow :func:`usagelake.functions.time.logger_time`,
    falling back to the delivery time in whole seconds.
    """
    doc = J.object_payload(F.col("data"))
    rows = bus.filter(F.col("event_type") == F.lit(event_type)).dropDuplicates(["seq"]).withColumn("_doc", doc)
    # A filter on ``reason`` stops above the generator; below it, it would parse the payload again for each test.
    return rows.withColumn("_doc", F.explode(F.array("_doc"))).select(
        "seq",
        F.coalesce(J.text(F.col("_doc"), "$.event_name"), F.lit(UNKNOWN)).alias("event_name"),
        F.coalesce(J.text(F.col("_doc"), "$.app_name"), F.lit(UNKNOWN)).alias("app_name"),
        F.when(J.text(F.col("_doc"), "$.org") != "", J.text(F.col("_doc"), "$.org")).alias("org"),
        _logger_timestamp(F.col("_doc"), F.col("received_at")).alias("timestamp"),
        F.coalesce(J.to_text(F.col("_doc")), F.lit("{}")).alias("event_data"),
        F.col("received_at").alias("created_at"),
        F.when(
            J.is_json_null(F.col("_doc"), "$.app_name") | J.is_json_null(F.col("_doc"), "$.event_name"),
            F.lit(NULL_NAME),
        ).alias("reason"),
        "data",
        "received_at",
    )


def refuse_long_texts(rows: DataFrame) -> DataFrame:
    """Set ``reason`` to ``too_long`` where a name or org does not fit the event table."""
    long = _too_long(F.col("app_name"), F.col("event_name"), F.col("org"))
    return rows.withColumn("reason", F.coalesce("reason", F.when(long, F.lit(TOO_LONG))))


def _falsy_to_null(doc: Column, path: str) -> Column:
    """Field text, NULL when missing, JSON null, "", false, 0, [] or {}."""
    kind = J.type_name(doc, path)
    raw = J.text(doc, path)
    numeric_zero = J.is_number(doc, path) & (F.try_variant_get(doc, path, "double") == 0)
    empty = (
        ((kind == "STRING") & (raw == ""))
        | ((kind == "BOOLEAN") & (raw == "false"))
        | numeric_zero
        | (kind.startswith("OBJECT") & (raw == "{}"))
        | (kind.startswith("ARRAY") & (raw == "[]"))
    )
    return F.when(~F.coalesce(empty, F.lit(False)), raw)


def normalize_webhook_bodies(raw: DataFrame) -> DataFrame:
    """Webhook bodies that are JSON objects, normalised by the webhook script's rules.

    The payload is the ``event`` member when that is an object, else the body
    itself. Missing or null names become empty strings; a falsy org becomes
    NULL; times follow the logger's rule with the receive time, in whole
    seconds, as fallback.
    """
    body = J.object_payload(F.col("body"))
    wrapped = J.type_name(body, "$.event").startswith("OBJECT")
    payload = F.when(wrapped, J.value(body, "$.event")).otherwise(body)
    rows = raw.withColumn("_doc", payload).filter(F.col("_doc").isNotNull())
    doc = F.col("_doc")
    return rows.select(
        "seq",
        F.coalesce(J.text(doc, "$.event_name"), F.lit("")).alias("event_name"),
        F.coalesce(J.text(doc, "$.app_name"), F.lit("")).alias("app_name"),
        _falsy_to_null(doc, "$.org").alias("org"),
        _logger_timestamp(doc, F.col("received_at")).alias("timestamp"),
        J.to_text(doc).alias("event_data"),
    )


def check_constraints(ev: DataFrame) -> DataFrame:
    """One row per (id, reason) for each broken constraint: required values
    missing, or names and org longer than 255 characters. Clean data gives no rows."""
    rules = [
        ("null_event_name", F.col("event_name").isNull()),
        ("null_app_name", F.col("app_name").isNull()),
        ("null_timestamp", F.col("timestamp").isNull()),
        ("null_event_data", F.col("event_data").isNull()),
        ("long_event_name", F.length("event_name") > MAX_TEXT),
        ("long_app_name", F.length("app_name") > MAX_TEXT),
        ("long_org", F.length("org") > MAX_TEXT),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return ev.select("id", F.explode(reasons).alias("reason"))
