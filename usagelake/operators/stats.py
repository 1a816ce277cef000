"""Usage counters: all events, events in the trailing window, and app opens.

Every counter is a conditional count in one aggregation, so a single scan of
the narrow columns (``app_name``, ``event_name``, ``timestamp``) feeds all
three; the payload column is never read. Grouped counters aggregate on the map
side first, so a dominant application costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelake.functions import json as J
from usagelake.functions.time import ntz

OPEN_EVENT = "app_opened"
ALL_APPS = "all_apps"
DAY = dt.timedelta(hours=24)
COUNTERS = ["total_events", "events_last_24h", "total_opens"]


def counter_aggs(as_of: dt.datetime, window: dt.timedelta = DAY, open_event: str = OPEN_EVENT, opens: Column | None = None) -> list[Column]:
    """The three counters as aggregate expressions.

    The trailing window is ``timestamp >= as_of - window``: inclusive and
    without an upper bound, so events dated after ``as_of`` count.
    """
    since = ntz(as_of - window)
    opened = opens if opens is not None else F.col("event_name") == F.lit(open_event)
    return [
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("timestamp") >= since).alias("events_last_24h"),
        F.count_if(opened).alias("total_opens"),
    ]


def overall_statistics(ev: DataFrame, as_of: dt.datetime, window: dt.timedelta = DAY, open_event: str = OPEN_EVENT) -> DataFrame:
    """One row labelled ``all_apps`` over every event; zeros for an empty table."""
    return ev.agg(*counter_aggs(as_of, window, open_event)).select(F.lit(ALL_APPS).alias("app_name"), *COUNTERS)


def app_statistics(ev: DataFrame, app: str, as_of: dt.datetime, window: dt.timedelta = DAY, open_event: str = OPEN_EVENT) -> DataFrame:
    """The counters of one app (exact name match); one row of zeros when it has no rows."""
    rows = ev.filter(F.col("app_name") == F.lit(app))
    return rows.agg(*counter_aggs(as_of, window, open_event)).select(F.lit(app).alias("app_name"), *COUNTERS)


def statistics_by_app(ev: DataFrame, as_of: dt.datetime, window: dt.timedelta = DAY, open_event: str = OPEN_EVENT) -> DataFrame:
    """The counters for every distinct ``app_name`` in one pass."""
    return ev.groupBy("app_name").agg(*counter_aggs(as_of, window, open_event))


def folded_name(name: str) -> str:
    """Compatibility-normalised, without accents, lower-cased and without trailing spaces."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
    return plain.lower().rstrip(" ")


@F.pandas_udf(T.StringType())
def _folded_names(names: pd.Series) -> pd.Series:
    return names.map(folded_name, na_action="ignore")


def statistics_by_app_folded(ev: DataFrame, as_of: dt.datetime, window: dt.timedelta = DAY, open_event: str = OPEN_EVENT) -> DataFrame:
    """Counters where spellings differing in case, accents, width or trailing
    spaces are one app, labelled with the group's smallest spelling in binary
    order. Opens are read from the payload's ``event_name``.

    Rows are first counted per exact name (a hash aggregate with map-side
    combine); only the distinct names are folded, by :func:`folded_name`.
    """
    payload = J.object_payload(F.col("event_data"))
    opened = F.coalesce(J.string_value(payload, "$.event_name") == F.lit(open_event), F.lit(False))
    exact = ev.withColumn("_opened", opened).groupBy("app_name").agg(
        *counter_aggs(as_of, window, open_event, opens=F.col("_opened"))
    )
    return (
        exact.groupBy(_folded_names("app_name").alias("_group"))
        .agg(F.min("app_name").alias("app_name"), *[F.sum(c).cast("long").alias(c) for c in COUNTERS])
        .drop("_group")
    )


def subset_totals(ev: DataFrame, apps: list[str], as_of: dt.datetime, window: dt.timedelta = DAY, open_event: str = OPEN_EVENT) -> DataFrame:
    """Counters summed over the listed apps; a name without rows adds zero and
    a name listed twice counts once. The name filter reaches the scan."""
    rows = ev.filter(F.col("app_name").isin(sorted(set(apps))))
    return rows.agg(*counter_aggs(as_of, window, open_event))


def daily_activity(ev: DataFrame, open_event: str = OPEN_EVENT) -> DataFrame:
    """Events and opens per app and UTC calendar day, for usage trends.

    One partial aggregate per task on (app, day) before the shuffle, so the
    shuffled volume is bounded by apps x days x tasks.
    """
    return ev.groupBy("app_name", F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit(open_event)).alias("opens"),
    )
