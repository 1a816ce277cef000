"""Dashboard jobs: counters, feeds, navigation and roster cards.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views under their names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.operators import feeds, roster, stats
from usagelake.operators.ordinal import kth_smallest
from usagelake.plans.defaults import AS_OF, FOCUS_APP, RECENT_N
from usagelake.sources.tables import read_events, read_table, write_snapshot

SUBSET_APPS = ("pick-path", "yard-board", "bin-audit", "trailer-check", "no-such-app")
FEED_APPS = (None, "yard-board")
MANUAL_ORDER = ("sku_lookup", "pick_path", "yard_board")


def statistics_by_app_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Counters for every app name, compared exactly."""
    return stats.statistics_by_app(read_events(spark, root), as_of)


STATISTICS_BY_APP_SQL = """
SELECT app_name,
       count(*) AS total_events,
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-04-05 00:00:00') AS events_last_24h,
       count(*) FILTER (WHERE event_name = 'app_opened') AS total_opens
FROM usage_events GROUP BY app_name
"""


def overall_statistics_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Counters over the whole table, labelled ``all_apps``."""
    return stats.overall_statistics(read_events(spark, root), as_of)


OVERALL_STATISTICS_SQL = """
SELECT 'all_apps' AS app_name,
       count(*) AS total_events,
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-04-05 00:00:00') AS events_last_24h,
       count(*) FILTER (WHERE event_name = 'app_opened') AS total_opens
FROM usage_events
"""


def app_statistics_job(spark: SparkSession, root: str, app: str = FOCUS_APP, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Counters of one app."""
    return stats.app_statistics(read_events(spark, root), app, as_of)


APP_STATISTICS_SQL = """
SELECT 'pick-path' AS app_name,
       count(*) AS total_events,
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-04-05 00:00:00') AS events_last_24h,
       count(*) FILTER (WHERE event_name = 'app_opened') AS total_opens
FROM usage_events WHERE app_name = 'pick-path'
"""


def subset_totals_job(spark: SparkSession, root: str, apps: tuple[str, ...] = SUBSET_APPS, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Counters summed over a chosen set of apps."""
    return stats.subset_totals(read_events(spark, root), list(apps), as_of)


SUBSET_TOTALS_SQL = """
SELECT count(*) AS total_events,
       count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-04-05 00:00:00') AS events_last_24h,
       count(*) FILTER (WHERE event_name = 'app_opened') AS total_opens
FROM usage_events
WHERE app_name IN ('pick-path', 'yard-board', 'bin-audit', 'trailer-check', 'no-such-app')
"""


def statistics_by_app_folded_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Counters with case, accent, width and trailing-space variants merged."""
    return stats.statistics_by_app_folded(read_events(spark, root), as_of)


def recent_events_job(spark: SparkSession, root: str, apps: tuple[str | None, ...] = FEED_APPS, n: int = RECENT_N) -> DataFrame:
    """The newest-n feed, overall (scope ``all``) and for each named app."""
    if n < 0:
        raise ValueError(f"limit must not be negative, got {n}")
    scopes = {(app or "all"): (F.col("app_name") == F.lit(app) if app else None) for app in apps}
    return feeds.scoped_top_rows(read_events(spark, root), scopes, feeds.newest_first(), ["timestamp"], n, feeds.FEED_COLUMNS)


RECENT_EVENTS_SQL = """
SELECT * FROM (
  SELECT 'all' AS scope, id, event_name, app_name, org, "timestamp", event_data, created_at,
         CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank
  FROM usage_events) WHERE rank <= 15
UNION ALL
SELECT * FROM (
  SELECT 'yard-board' AS scope, id, event_name, app_name, org, "timestamp", event_data, created_at,
         CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank
  FROM usage_events WHERE app_name = 'yard-board') WHERE rank <= 15
"""


def recent_events_by_app_job(spark: SparkSession, root: str, n: int = RECENT_N) -> DataFrame:
    """The newest n events of every app."""
    return feeds.recent_events_by_app(read_events(spark, root), n)


RECENT_EVENTS_BY_APP_SQL = """
SELECT * FROM (
  SELECT id, event_name, app_name, org, "timestamp", event_data, created_at,
         CAST(row_number() OVER (PARTITION BY app_name ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank
  FROM usage_events) WHERE rank <= 15
"""


def recent_lists_by_app_job(spark: SparkSession, root: str, n: int = RECENT_N) -> DataFrame:
    """Each app's newest events nested as one ordered list."""
    return feeds.recent_lists_by_app(read_events(spark, root), n)


RECENT_LISTS_BY_APP_SQL = """
SELECT app_name,
       list(struct_pack(id := id, event_name := event_name, org := org, "timestamp" := "timestamp")
            ORDER BY "timestamp" DESC, id DESC) AS recent
FROM (SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY "timestamp" DESC, id DESC) AS rn
      FROM usage_events) WHERE rn <= 15
GROUP BY app_name
"""


def feed_page_job(spark: SparkSession, root: str, offset: int = 3, n: int = 5) -> DataFrame:
    """One page of the overall feed."""
    return feeds.feed_page(read_events(spark, root), offset, n)


FEED_PAGE_SQL = """
SELECT * FROM (
  SELECT id, event_name, app_name, org, "timestamp", event_data, created_at,
         CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank
  FROM usage_events) WHERE rank BETWEEN 4 AND 8
"""


def latest_ingested_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The most recently ingested rows."""
    return feeds.latest_ingested(read_events(spark, root), n)


LATEST_INGESTED_SQL = """
SELECT * FROM (
  SELECT id, event_name, app_name, org, "timestamp", event_data, created_at,
         CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER) AS rank
  FROM usage_events) WHERE rank <= 5
"""


def events_by_app_sorted_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole table ranked by app, then newest first."""
    return feeds.events_by_app_sorted(read_events(spark, root))


EVENTS_BY_APP_SORTED_SQL = """
SELECT id, event_name, app_name, org, "timestamp", event_data, created_at,
       row_number() OVER (ORDER BY app_name ASC, "timestamp" DESC, id DESC) AS rank
FROM usage_events
"""


def lower_median_id(ev: DataFrame) -> int | None:
    """The lower median of all ids: position ceil(N / 2) in id order."""
    return kth_smallest(ev, "id", lambda n: (n + 1) // 2)


def adjacent_event_job(spark: SparkSession, root: str, from_id: int | None = None, apps: tuple[str, ...] = ("", FOCUS_APP)) -> DataFrame:
    """Previous and next ids around ``from_id`` (default: the lower median id), overall and per app."""
    ev = read_events(spark, root)
    start = lower_median_id(ev) if from_id is None else from_id
    parts = [feeds.adjacent_event(ev, start, d, app) for app in apps for d in ("next", "previous")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


ADJACENT_EVENT_SQL = """
WITH m AS (SELECT id AS from_id FROM (
             SELECT id, row_number() OVER (ORDER BY id) AS rn, count(*) OVER () AS n FROM usage_events)
           WHERE rn = (n + 1) // 2)
SELECT from_id, 'next' AS direction, '' AS app, (SELECT min(id) FROM usage_events WHERE id > from_id) AS adjacent_id FROM m
UNION ALL
SELECT from_id, 'previous', '', (SELECT max(id) FROM usage_events WHERE id < from_id) FROM m
UNION ALL
SELECT from_id, 'next', 'pick-path', (SELECT min(id) FROM usage_events WHERE id > from_id AND app_name = 'pick-path') FROM m
UNION ALL
SELECT from_id, 'previous', 'pick-path', (SELECT max(id) FROM usage_events WHERE id < from_id AND app_name = 'pick-path') FROM m
"""


def event_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """Previous and next ids of every event, overall and within its app."""
    return feeds.event_neighbours(read_events(spark, root))


EVENT_NEIGHBOURS_SQL = """
SELECT id, app_name,
       lag(id) OVER (ORDER BY id) AS prev_id,
       lead(id) OVER (ORDER BY id) AS next_id,
       lag(id) OVER (PARTITION BY app_name ORDER BY id) AS app_prev_id,
       lead(id) OVER (PARTITION BY app_name ORDER BY id) AS app_next_id
FROM usage_events
"""


def event_details_job(spark: SparkSession, root: str, ids: tuple[int, ...] | None = None) -> DataFrame:
    """Details of chosen ids; by default the smallest, median and largest id and one absent id."""
    ev = read_events(spark, root)
    if ids is None:
        bounds = ev.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        if bounds["lo"] is None:
            return feeds.event_details(ev, [])
        ids = (bounds["lo"], lower_median_id(ev), bounds["hi"], bounds["hi"] + 1)
    return feeds.event_details(ev, list(ids))


EVENT_DETAILS_SQL = """
WITH b AS (SELECT min(id) AS lo, max(id) AS hi FROM usage_events),
     m AS (SELECT id FROM (SELECT id, row_number() OVER (ORDER BY id) AS rn, count(*) OVER () AS n FROM usage_events)
           WHERE rn = (n + 1) // 2)
SELECT id, event_name, app_name, org, "timestamp", event_data, created_at, updated_at
FROM usage_events
WHERE id IN (SELECT lo FROM b) OR id IN (SELECT hi FROM b) OR id IN (SELECT id FROM m) OR id IN (SELECT hi + 1 FROM b)
"""


def event_with_neighbours_job(spark: SparkSession, root: str, event_id: int | None = None) -> DataFrame:
    """One event with its previous and next events (default: the lower median id)."""
    ev = read_events(spark, root)
    target = lower_median_id(ev) if event_id is None else event_id
    return feeds.event_with_neighbours(ev, target)


EVENT_WITH_NEIGHBOURS_SQL = """
WITH m AS (SELECT id, app_name FROM (
             SELECT id, app_name, row_number() OVER (ORDER BY id) AS rn, count(*) OVER () AS n FROM usage_events)
           WHERE rn = (n + 1) // 2),
picks AS (
  SELECT 'all' AS scope, 'current' AS position, (SELECT id FROM m) AS id
  UNION ALL SELECT 'app', 'current', (SELECT id FROM m)
  UNION ALL SELECT 'all', 'previous', (SELECT max(id) FROM usage_events WHERE id < (SELECT id FROM m))
  UNION ALL SELECT 'all', 'next', (SELECT min(id) FROM usage_events WHERE id > (SELECT id FROM m))
  UNION ALL SELECT 'app', 'previous', (SELECT max(id) FROM usage_events WHERE id < (SELECT id FROM m) AND app_name = (SELECT app_name FROM m))
  UNION ALL SELECT 'app', 'next', (SELECT min(id) FROM usage_events WHERE id > (SELECT id FROM m) AND app_name = (SELECT app_name FROM m)))
SELECT p.scope, p.position, e.id, e.event_name, e.app_name, e.org, e."timestamp", e.event_data, e.created_at, e.updated_at
FROM picks p JOIN usage_events e ON e.id = p.id
"""


def filter_events_job(
    spark: SparkSession,
    root: str,
    app: str | None = FOCUS_APP,
    event: str | None = "app_opened",
    since: dt.datetime | None = dt.datetime(2026, 3, 1),
) -> DataFrame:
    """Events of one app and event name from a given time on."""
    return feeds.filter_events(read_events(spark, root), app, event, since)


FILTER_EVENTS_SQL = """
SELECT * FROM usage_events
WHERE app_name = 'pick-path' AND event_name = 'app_opened' AND "timestamp" >= TIMESTAMP '2026-03-01 00:00:00'
"""


def latest_of_active_apps_job(spark: SparkSession, root: str, pool: int = 1000, apps: int = 15) -> DataFrame:
    """Rows at the newest time of the apps active among the newest rows."""
    return feeds.latest_of_active_apps(read_events(spark, root), pool, apps)


LATEST_OF_ACTIVE_APPS_SQL = """
WITH pool AS (SELECT app_name, "timestamp" FROM usage_events ORDER BY "timestamp" DESC, id DESC LIMIT 1000),
latest AS (SELECT app_name, max("timestamp") AS ts FROM pool GROUP BY app_name),
kept AS (SELECT app_name, ts FROM latest ORDER BY ts DESC, app_name ASC LIMIT 15)
SELECT e.id, e.app_name, e.event_name, e.org, e."timestamp", e.event_data, e.created_at
FROM usage_events e JOIN kept k ON e.app_name = k.app_name AND e."timestamp" = k.ts
"""


def app_cards_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, n: int = RECENT_N) -> DataFrame:
    """One card per roster app."""
    return roster.app_cards(read_events(spark, root), read_table(spark, root, "app_roster"), as_of, n)


_CARDS_CTE = """
keys AS (SELECT position, app_id, name, icon, coalesce(app_name, replace(app_id, '_', '-')) AS app_key FROM app_roster),
st AS (SELECT app_name,
              count(*) AS total_events,
              count(*) FILTER (WHERE "timestamp" >= TIMESTAMP '2026-04-05 00:00:00') AS events_last_24h,
              count(*) FILTER (WHERE event_name = 'app_opened') AS total_opens
       FROM usage_events GROUP BY app_name),
rc AS (SELECT app_name,
              list(struct_pack(id := id, event_name := event_name, org := org, "timestamp" := "timestamp")
                   ORDER BY "timestamp" DESC, id DESC) AS recent,
              max("timestamp") AS last_ts
       FROM (SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY "timestamp" DESC, id DESC) AS rn
             FROM usage_events) WHERE rn <= 15 GROUP BY app_name),
cards AS (
  SELECT k.position, k.app_id, k.name, k.icon, k.app_key,
         coalesce(st.total_events, 0) AS total_events,
         coalesce(st.events_last_24h, 0) AS events_last_24h,
         coalesce(st.total_opens, 0) AS total_opens,
         coalesce(rc.recent, []) AS recent,
         coalesce(rc.last_ts, TIMESTAMP '1970-01-01 00:00:00') AS last_event_at
  FROM keys k LEFT JOIN st ON st.app_name = k.app_key LEFT JOIN rc ON rc.app_name = k.app_key)
"""

APP_CARDS_SQL = (
    "WITH "
    + _CARDS_CTE
    + """
SELECT position, app_id, name, icon, app_key, total_events, events_last_24h, total_opens, recent FROM cards
"""
)


def rank_app_cards_job(
    spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, manual: tuple[str, ...] = MANUAL_ORDER
) -> DataFrame:
    """App cards ordered under every sort mode."""
    cards = roster.cards_with_activity(roster.app_cards(read_events(spark, root), read_table(spark, root, "app_roster"), as_of))
    return roster.rank_cards(cards, manual=list(manual)).select("mode", "rank", "position", "app_id", "name")


def dashboard_snapshot_job(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, n: int = RECENT_N) -> DataFrame:
    """The whole dashboard refresh from one reading of the event table.

    The narrow columns the dashboard needs are read once and kept (memory,
    spilling to disk); per-app counters, the newest lists and the overall
    counters all come from that copy, and the overall counters are the sums
    of the per-app ones, so cards and totals agree by construction.
    """
    ev = read_events(spark, root).select("id", "event_name", "app_name", "org", "timestamp")
    ev = ev.persist(StorageLevel.MEMORY_AND_DISK)
    ros = read_table(spark, root, "app_roster")
    keys = roster.roster_keys(ros)
    try:
        return write_snapshot(snapshot_of(ev, keys, as_of, n), name="dashboard")
    finally:
        # Kept rows would answer later refreshes with old data.
        ev.unpersist()


def snapshot_of(ev: DataFrame, keys: DataFrame, as_of: dt.datetime, n: int) -> DataFrame:
    """Ranked cards with the overall counters beside them, all from the kept rows ``ev``."""
    per_app = stats.statistics_by_app(ev, as_of)
    totals = per_app.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"all_{c}") for c in stats.COUNTERS])
    on_roster = ev.join(keys.select(F.col("app_key").alias("app_name")).distinct(), "app_name", "left_semi")
    cards = roster.assemble_cards(keys, per_app, feeds.recent_lists_by_app(on_roster, n))
    ranked = roster.rank_cards(roster.cards_with_activity(cards), modes=("recent",)).drop("mode", "last_event_at")
    overall = totals.first()
    return ranked.select(
        "position", "app_id", "name", "icon", "app_key", *stats.COUNTERS, "recent", "rank",
        *[F.lit(overall[f"all_{c}"]).cast("long").alias(f"all_{c}") for c in stats.COUNTERS],
    )


def last_activity_by_app_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest event time of every roster app."""
    return roster.last_activity(read_events(spark, root), read_table(spark, root, "app_roster"))


LAST_ACTIVITY_BY_APP_SQL = """
SELECT r.position, r.app_id, coalesce(r.app_name, replace(r.app_id, '_', '-')) AS app_key,
       coalesce((SELECT max("timestamp") FROM usage_events e WHERE e.app_name = coalesce(r.app_name, replace(r.app_id, '_', '-'))),
                TIMESTAMP '1970-01-01 00:00:00') AS last_event_at
FROM app_roster r
"""


def display_names_job(spark: SparkSession, root: str) -> DataFrame:
    """A display name for every event."""
    out = roster.display_names(read_events(spark, root), read_table(spark, root, "app_roster"))
    return out.select("id", "app_name", "display_name")


DISPLAY_NAMES_SQL = """
WITH keys AS (
  SELECT position, name, app_name AS k FROM app_roster
  UNION ALL SELECT position, name, unnest(extra_aliases) FROM app_roster
  UNION ALL SELECT position, name, replace(app_id, '_', '-') FROM app_roster
  UNION ALL SELECT position, name, name FROM app_roster),
best AS (SELECT k, arg_min(name, position) AS display FROM keys WHERE k IS NOT NULL GROUP BY k)
SELECT e.id, e.app_name,
       CASE WHEN e.app_name IS NULL OR e.app_name = '' THEN 'Unknown App' ELSE coalesce(b.display, e.app_name) END AS display_name
FROM usage_events e LEFT JOIN best b ON b.k = e.app_name
"""


def short_names_job(spark: SparkSession, root: str) -> DataFrame:
    """A short label for every event."""
    out = roster.short_names(read_events(spark, root), read_table(spark, root, "short_labels"))
    return out.select("id", "app_name", "short_name")


SHORT_NAMES_SQL = """
SELECT e.id, e.app_name, coalesce(s.short_name, e.app_name) AS short_name
FROM usage_events e LEFT JOIN short_labels s ON s.app_name = e.app_name
"""


def daily_app_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Events and opens per app and UTC day."""
    return stats.daily_activity(read_events(spark, root))


DAILY_APP_ACTIVITY_SQL = """
SELECT app_name, CAST("timestamp" AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'app_opened') AS opens
FROM usage_events GROUP BY app_name, CAST("timestamp" AS DATE)
"""
