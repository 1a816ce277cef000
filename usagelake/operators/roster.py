"""Dashboard cards and labels built from the application roster.

The roster, short labels and alias tables are small dimension tables without
join hints: Spark broadcasts them while they are small. Events are aggregated (or limited per
app) before they meet the roster, so the only shuffles carry partial
aggregates and at most n rows per app and task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake import schema as S
from usagelake.functions.time import ntz
from usagelake.operators import feeds, stats

EPOCH = dt.datetime(1970, 1, 1)
SORT_MODES = ("recent", "24h", "events", "opens", "alphabetical", "manual")
UNKNOWN_APP = "Unknown App"


def app_key(roster: DataFrame) -> Column:
    """The events' name for a roster app: its stored name, else the id with '-' for '_'."""
    return F.coalesce(roster["app_name"], F.replace(roster["app_id"], F.lit("_"), F.lit("-")))


def roster_keys(roster: DataFrame) -> DataFrame:
    """Roster fields plus ``app_key``, the name its events carry."""
    return roster.select("position", "app_id", "name", "icon", app_key(roster).alias("app_key"))


def _roster_events(ev: DataFrame, keys: DataFrame) -> DataFrame:
    """Only events whose name is some roster key."""
    names = keys.select(F.col("app_key").alias("app_name")).distinct()
    return ev.join(names, "app_name", "left_semi")


def app_cards(ev: DataFrame, roster: DataFrame, as_of: dt.datetime, n: int = 15) -> DataFrame:
    """One card per roster app: roster fields, counters and newest events.

    Idle apps get zeros and an empty list; apps missing from the roster get no
    card. Aliases are not merged.
    """
    keys = roster_keys(roster)
    rows = _roster_events(ev, keys)
    counters = stats.statistics_by_app(rows, as_of)
    recent = feeds.recent_lists_by_app(rows, n)
    return assemble_cards(keys, counters, recent)


def assemble_cards(keys: DataFrame, counters: DataFrame, recent: DataFrame) -> DataFrame:
    """Join roster keys to per-app counters and newest lists; idle apps get zeros and ``[]``."""
    empty = F.array().cast(S.RECENT_ITEM)
    joined = keys.join(counters.withColumnRenamed("app_name", "app_key"), "app_key", "left").join(
        recent.withColumnRenamed("app_name", "app_key"), "app_key", "left"
    )
    return joined.select(
        "position",
        "app_id",
        "name",
        "icon",
        "app_key",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in stats.COUNTERS],
        F.coalesce(F.col("recent"), empty).alias("recent"),
    )


def last_activity(ev: DataFrame, roster: DataFrame) -> DataFrame:
    """Newest event time of every roster app; the epoch when it has no rows."""
    keys = roster_keys(roster)
    newest = _roster_events(ev, keys).groupBy("app_name").agg(F.max("timestamp").alias("last_event_at"))
    return keys.join(newest.withColumnRenamed("app_name", "app_key"), "app_key", "left").select(
        "position", "app_id", "app_key", F.coalesce("last_event_at", ntz(EPOCH)).alias("last_event_at")
    )


def rank_cards(cards: DataFrame, modes: tuple[str, ...] = SORT_MODES, manual: list[str] | None = None) -> DataFrame:
    """Order roster-sized card rows under each sort mode; ``rank`` is 1.. per mode.

    ``cards`` needs ``position``, ``app_id``, ``name``, the counters and
    ``last_event_at``. Metric modes sort descending; ``alphabetical`` compares
    names ignoring case and accents (ICU root order, where a space sorts
    before letters); ``manual`` puts the saved app ids first in their saved
    order. Ties and unlisted apps keep roster order.
    """
    unknown = set(modes) - set(SORT_MODES)
    if unknown:
        raise ValueError(f"unknown sort modes: {sorted(unknown)}")
    saved = F.array(*[F.lit(a) for a in (manual or [])]).cast("array<string>")
    mode = F.col("mode")
    slot = F.array_position(saved, F.col("app_id"))
    per_mode = cards.withColumn("mode", F.explode(F.array(*[F.lit(m) for m in modes])))
    order = [
        F.when(mode == "recent", F.col("last_event_at")).desc(),
        F.when(mode == "24h", F.col("events_last_24h")).when(mode == "events", F.col("total_events")).when(
            mode == "opens", F.col("total_opens")
        ).desc(),
        F.when(mode == "alphabetical", F.collate(F.col("name"), "UNICODE_CI_AI")).asc(),
        F.when(mode == "manual", F.when(slot > 0, slot).otherwise(F.lit(1 << 30))).asc(),
        F.col("position").asc(),
    ]
    w = Window.partitionBy("mode").orderBy(*order)
    return per_mode.withColumn("rank", F.row_number().over(w))


def cards_with_activity(cards: DataFrame) -> DataFrame:
    """Cards plus ``last_event_at``: the first recent event's time, else the epoch."""
    newest = F.element_at(F.col("recent"), 1).getField("timestamp")
    return cards.withColumn("last_event_at", F.coalesce(F.when(F.size("recent") > 0, newest), ntz(EPOCH)))


def name_keys(roster: DataFrame) -> DataFrame:
    """Every name that a roster entry goes by (``key``) and the first ``entry`` (``app_id``, ``name``) with it."""
    names = F.concat(
        F.array(roster["app_name"]),
        F.coalesce(roster["extra_aliases"], F.array().cast("array<string>")),
        F.array(F.replace(roster["app_id"], F.lit("_"), F.lit("-")), roster["name"]),
    )
    keys = roster.select("position", F.struct("app_id", "name").alias("entry"), F.explode(names).alias("key"))
    return keys.filter(F.col("key").isNotNull()).groupBy("key").agg(F.min_by("entry", "position").alias("entry"))


def with_app_id(ev: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``app_id`` of the roster entry that :func:`display_names` picks; NULL when none matches or the name is empty."""
    keys = name_keys(roster).filter(F.col("key") != "").select("key", F.col("entry.app_id").alias("app_id"))
    return ev.join(keys, ev["app_name"] == keys["key"], "left").drop("key")


def display_names(ev: DataFrame, roster: DataFrame) -> DataFrame:
    """A display name per event from the first roster entry matching its app name.

    An entry matches when the name equals its stored name, one of its extra
    aliases, its id with '-' for '_', or its display name (all exact). The
    match keys are exploded from the roster, reduced to the smallest position
    per key and broadcast, so each event meets at most one entry.
    """
    keys = name_keys(roster).select("key", F.col("entry.name").alias("_display"))
    joined = ev.join(keys, ev["app_name"] == keys["key"], "left")
    name = F.col("app_name")
    display = F.when(name.isNull() | (name == ""), F.lit(UNKNOWN_APP)).otherwise(F.coalesce("_display", name))
    return joined.withColumn("display_name", display).drop("key", "_display")


def short_names(ev: DataFrame, labels: DataFrame) -> DataFrame:
    """The short label of the exact app name, else the app name itself."""
    small = labels.select(F.col("app_name").alias("_label_app"), F.col("short_name").alias("_short"))
    joined = ev.join(small, ev["app_name"] == small["_label_app"], "left")
    return joined.withColumn("short_name", F.coalesce("_short", "app_name")).drop("_label_app", "_short")
