"""The timestamp dialects of the event feeds.

Each feed states time differently and must stay separate:

* live ingest: ISO 8601 text with offsets applied, or epoch milliseconds;
  millisecond precision (:func:`iso_instant`, :func:`epoch_millis`);
* the legacy logger and webhook script: text cleaned of ``Z`` and fraction,
  parsed strictly as ``yyyy-MM-dd HH:mm:ss`` (:func:`logger_time`);
* the history repair: text read as wall-clock time, fraction kept and any
  offset ignored (:func:`wall_clock_text`).

All results are ``TIMESTAMP_NTZ`` holding UTC. The session zone is UTC
(:func:`usagelake.session.configure`), so casts between zoned and zone-free
timestamps keep the wall-clock value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of a JavaScript Date, in milliseconds from the epoch.
MAX_DATE_MILLIS = 8.64e15

# A full date, then optionally a time to the minute or second and an offset.
_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
_MINUTES_ONLY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(?=\z|Z|[+-][0-9])"


def ntz(value: dt.datetime | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def to_ntz(zoned: Column) -> Column:
    """The wall-clock value of a zoned timestamp in the (UTC) session zone."""
    return zoned.cast("timestamp_ntz")


def truncate_millis(ts_ntz: Column) -> Column:
    """Drop digits below the millisecond (toward the past, also before 1970)."""
    zoned = ts_ntz.cast("timestamp")
    return to_ntz(F.timestamp_millis(F.unix_millis(zoned)))


def truncate_seconds(ts_ntz: Column) -> Column:
    """Drop the fraction of a second."""
    return to_ntz(F.date_trunc("second", ts_ntz))


def iso_instant(text: Column) -> Column:
    """ISO 8601 text starting with a full date; offsets applied, zone-less is UTC.

    Returns NULL for anything else, including bare times such as ``10:30:00``
    that a plain cast would place on today's date. Times given to the minute
    get ``:00`` seconds.
    """
    fixed = F.regexp_replace(text, _MINUTES_ONLY, "$1:00")
    zoned = F.when(text.rlike(_ISO_TEXT), fixed.try_cast("timestamp"))
    return truncate_millis(to_ntz(zoned))


def epoch_millis(number: Column) -> Column:
    """Epoch milliseconds (any JSON number) to a timestamp; NULL for 0 or out of range."""
    whole = number.cast("double")
    ok = (whole != 0) & (F.abs(whole) <= MAX_DATE_MILLIS)
    return F.when(ok, to_ntz(F.timestamp_millis(whole.cast("long"))))


def epoch_seconds_micros(seconds: Column) -> Column:
    """Epoch seconds with a fraction to a timestamp, rounded to the microsecond."""
    micros = F.round(seconds * F.lit(1_000_000)).cast("long")
    return to_ntz(F.timestamp_micros(micros))


def logger_time(text: Column) -> Column:
    """The legacy logger's rule: drop every ``Z``, cut at the first ``.``,
    ``T`` to a space, then parse exactly ``yyyy-MM-dd HH:mm:ss``.

    An offset after a fraction is thereby dropped; an offset without a
    fraction makes the parse fail (NULL).
    """
    cleaned = F.replace(F.substring_index(F.replace(text, F.lit("Z"), F.lit("")), ".", 1), F.lit("T"), F.lit(" "))
    strict = cleaned.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(strict, to_ntz(F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd HH:mm:ss"))))


def wall_clock_text(text: Column) -> Column:
    """Text with ``Z`` removed and ``T`` as a space, read as wall-clock time.

    The fraction is kept to the microsecond and an offset is ignored.
    Requires a full date first, so bare times do not land on today.
    """
    cleaned = F.replace(F.replace(text, F.lit("Z"), F.lit("")), F.lit("T"), F.lit(" "))
    return F.when(cleaned.rlike(_ISO_TEXT), cleaned.try_cast("timestamp_ntz"))


def local_wall_clock(ts_ntz: Column, zone: str) -> Column:
    """The UTC wall-clock value shown in ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_ntz)
