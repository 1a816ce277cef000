"""Whole-table enrichment: columns derived from each event and its payload.

All of these are narrow transformations (no shuffle): the payload is parsed
once per row into a variant and every field is read from that. Lookups
against the roster or label tables carry no join hints: Spark broadcasts these tables while they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelake.functions import json as J
from usagelake.functions import text as X
from usagelake.functions.time import local_wall_clock, ntz
from usagelake.operators import roster as R
from usagelake.operators import stats

CLICK_EVENT = "app_clicked"
CONTEXT_SEPARATOR = " · "
LINE_SEPARATOR = " — "
NOT_AVAILABLE = "N/A"
STYLES = ("summary", "app")

# The payload paths exposed as columns by project_payload, with column names.
DEFAULT_PROJECTION = (
    ("$.app_name", "app_name"),
    ("$.event_name", "event_name"),
    ("$.org", "org"),
    ("$.timestamp", "timestamp"),
    ("$.Organization", "organization"),
    ("$.url_params.ORG", "url_org"),
    ("$.page_title", "page_title"),
    ("$.clicked_app_name", "clicked_app_name"),
    ("$.app_url", "app_url"),
    ("$.page_url", "page_url"),
)

_PAYLOAD = "_payload"


def with_payload(ev: DataFrame) -> DataFrame:
    """Add the parsed payload (NULL, i.e. ``{}``, unless it is a JSON object)."""
    return ev.withColumn(_PAYLOAD, J.object_payload(F.col("event_data")))


def _payload() -> Column:
    return F.col(_PAYLOAD)


def org_expr() -> Column:
    """The organisation: the first non-blank trimmed value of the column, payload
    ``org`` and ``Organization``; then the first non-null of
    ``url_params.Organization``, ``.ORG`` and ``.organization``, kept only if
    non-blank. Needs :func:`with_payload`."""
    p = _payload()
    nested = F.coalesce(
        J.text(p, "$.url_params.Organization"),
        J.text(p, "$.url_params.ORG"),
        J.text(p, "$.url_params.organization"),
    )
    return F.coalesce(
        X.blank_to_null(F.col("org")),
        X.blank_to_null(J.text(p, "$.org")),
        X.blank_to_null(J.text(p, "$.Organization")),
        X.blank_to_null(nested),
    )


def clicked_app_expr(suffixes=X.DEFAULT_HOST_SUFFIXES, dropped_word=X.DEFAULT_DROPPED_WORD) -> Column:
    """For ``app_clicked`` events: the trimmed first non-null of payload
    ``clicked_app_name`` and ``clicked_app`` when non-blank, else the label of
    payload ``app_url``. NULL for other events. Needs :func:`with_payload`."""
    p = _payload()
    named = X.trim(F.coalesce(J.text(p, "$.clicked_app_name"), J.text(p, "$.clicked_app")))
    from_url = X.url_label(J.string_value(p, "$.app_url"), suffixes, dropped_word)
    return F.when(F.col("event_name") == F.lit(CLICK_EVENT), F.when(named != "", named).otherwise(from_url))


def with_org(ev: DataFrame) -> DataFrame:
    """Replace ``org`` with the resolved organisation (see :func:`org_expr`)."""
    return with_payload(ev).withColumn("org", org_expr()).drop(_PAYLOAD)


def with_clicked_app(ev: DataFrame) -> DataFrame:
    """Add ``clicked_app`` (see :func:`clicked_app_expr`)."""
    return with_payload(ev).withColumn("clicked_app", clicked_app_expr()).drop(_PAYLOAD)


def url_labels(ev: DataFrame) -> DataFrame:
    """Rows whose payload ``app_url`` is text, with the label of its host."""
    p = _payload()
    url = J.string_value(p, "$.app_url")
    return (
        with_payload(ev)
        .withColumn("app_url", url)
        .filter(F.col("app_url").isNotNull())
        .withColumn("url_label", X.url_label(F.col("app_url")))
        .drop(_PAYLOAD)
    )


def with_event_title(ev: DataFrame) -> DataFrame:
    """Add ``title``, the display form of ``event_name``."""
    return ev.withColumn("title", X.title(F.col("event_name")))


def local_date_time(ts: Column, zone: str) -> tuple[Column, Column]:
    """``MM/dd`` and ``HH:mm`` of a UTC timestamp in ``zone``; ``??/??`` and ``??:??`` for NULL."""
    local = local_wall_clock(ts, zone)
    return (
        F.coalesce(F.date_format(local, "MM/dd"), F.lit("??/??")),
        F.coalesce(F.date_format(local, "HH:mm"), F.lit("??:??")),
    )


def with_local_time(ev: DataFrame, zone: str) -> DataFrame:
    """Add ``local_date`` (MM/dd) and ``local_time`` (HH:mm) in ``zone``."""
    day, clock = local_date_time(F.col("timestamp"), zone)
    return ev.withColumn("local_date", day).withColumn("local_time", clock)


def with_age(ev: DataFrame, as_of: dt.datetime, zone: str, days: int = 3) -> DataFrame:
    """Calendar days between the event's local date and ``as_of``'s local date."""
    today = F.to_date(local_wall_clock(ntz(as_of), zone))
    age = F.datediff(today, F.to_date(local_wall_clock(F.col("timestamp"), zone)))
    return ev.withColumn("age_days", age).withColumn("is_old", F.col("age_days") > F.lit(days))


def context_expr(org: Column, clicked: Column) -> Column:
    """Organisation and clicked app joined by a middle dot, ``N/A`` when both are missing."""
    return F.when(org.isNull() & clicked.isNull(), F.lit(NOT_AVAILABLE)).otherwise(
        F.concat_ws(CONTEXT_SEPARATOR, org, clicked)
    )


def with_context(ev: DataFrame) -> DataFrame:
    """``org · clicked app`` from the non-null of the two, ``N/A`` when both are missing."""
    return (
        with_payload(ev)
        .withColumn("context", context_expr(org_expr(), clicked_app_expr()))
        .drop(_PAYLOAD)
    )


def activity_feed(ev: DataFrame, labels: DataFrame, zone: str, styles=STYLES, escapes=(False, True)) -> DataFrame:
    """One report line per event, style and escape flag.

    Summary lines read ``short name — title — MM/dd HH:mm — context``; the
    app style omits the short name. With escaping, each part is HTML-escaped
    before the parts are joined.
    """
    day, clock = local_date_time(F.col("timestamp"), zone)
    parts = (
        with_payload(R.short_names(ev, labels))
        .select(
            "id",
            F.col("short_name").alias("_short"),
            X.title(F.col("event_name")).alias("_title"),
            F.concat_ws(" ", day, clock).alias("_when"),
            context_expr(org_expr(), clicked_app_expr()).alias("_context"),
        )
    )
    variants = F.array(*[F.struct(F.lit(s).alias("style"), F.lit(e).alias("escape")) for s in styles for e in escapes])
    exploded = parts.withColumn("_v", F.explode(variants)).select("*", "_v.style", "_v.escape")

    def part(name: str) -> Column:
        return F.when(F.col("escape"), X.html_escape(F.col(name))).otherwise(F.col(name))

    body = F.concat_ws(LINE_SEPARATOR, part("_title"), part("_when"), part("_context"))
    line = F.when(F.col("style") == "summary", F.concat_ws(LINE_SEPARATOR, part("_short"), body)).otherwise(body)
    return exploded.select("id", "style", "escape", line.alias("line"))


def detail_records(ev: DataFrame, roster: DataFrame) -> DataFrame:
    """An export record per event: display name, resolved org (``N/A`` when
    missing), clicked app, and the row as JSON with its payload nested (or
    kept as text when it does not parse)."""
    named = R.display_names(ev, roster)
    nested_payload = F.coalesce(J.strict_parse(F.col("event_data")), F.col("event_data").cast("variant"))
    record = F.to_json(
        F.struct(
            "id",
            "event_name",
            "app_name",
            "org",
            "timestamp",
            nested_payload.alias("event_data"),
            "created_at",
            "updated_at",
        ),
        {"ignoreNullFields": "false"},
    )
    return with_payload(named).select(
        "id",
        "display_name",
        F.coalesce(org_expr(), F.lit(NOT_AVAILABLE)).alias("org"),
        clicked_app_expr().alias("clicked_app"),
        record.alias("record"),
    )


def project_payload(ev: DataFrame, paths=DEFAULT_PROJECTION, keep=("id",)) -> DataFrame:
    """Schema-on-read: each JSON path becomes a text column (see :func:`usagelake.functions.json.exact_text`)."""
    p = _payload()
    return with_payload(ev).select(*keep, *[J.exact_text(p, F.col("event_data"), path).alias(name) for path, name in paths])


def filter_by_payload(ev: DataFrame, path: str, values: list[str]) -> DataFrame:
    """Rows whose payload holds a JSON string at ``path`` equal to one of ``values``."""
    p = _payload()
    return with_payload(ev).filter(J.string_value(p, path).isin(list(values))).drop(_PAYLOAD)


def org_statistics(ev: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The three usage counters per resolved organisation (NULL when none resolves).

    The organisation is resolved per row (a narrow step), then counted with a
    map-side partial aggregate, so a dominant organisation costs one partial
    row per task.
    """
    resolved = with_payload(ev).withColumn("org", org_expr()).drop(_PAYLOAD)
    return resolved.groupBy("org").agg(*stats.counter_aggs(as_of))


def session_summary(ev: DataFrame) -> DataFrame:
    """Per payload ``session_id`` (a JSON string) and app: first and last event
    time and the number of events. Rows without a session id are left out.

    A map-side partial aggregate per task keeps a long or busy session to one
    partial row per task before the shuffle.
    """
    session = J.string_value(_payload(), "$.session_id")
    rows = with_payload(ev).withColumn("session_id", session).filter(F.col("session_id").isNotNull())
    return rows.groupBy("session_id", "app_name").agg(
        F.min("timestamp").alias("first_event_at"),
        F.max("timestamp").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
    )


def hourly_activity(ev: DataFrame, zone: str) -> DataFrame:
    """Events per app and local hour of day (0-23) in ``zone``, for a usage heatmap."""
    hour = F.hour(local_wall_clock(F.col("timestamp"), zone))
    return ev.groupBy("app_name", hour.alias("local_hour")).agg(F.count(F.lit(1)).alias("events"))

