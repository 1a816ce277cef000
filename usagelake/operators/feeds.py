"""Recent-activity feeds, lookups and navigation over the event store.

Newest-first means ``timestamp`` descending with ``id`` descending breaking
ties. Overall top-n feeds run a ``TakeOrderedAndProject`` (each task keeps n
rows) over the narrow ordering columns and fetch the winners' full rows by id
afterwards; per-app top-n plans a ``WindowGroupLimit`` on both sides of the
shuffle, so a dominant app sends at most n rows per task across the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake import schema as S
from usagelake.functions.time import ntz
from usagelake.operators.ordinal import global_ordinal, id_neighbours, rank_small
from usagelake.sources.tables import write_snapshot

FEED_COLUMNS = ["id", "event_name", "app_name", "org", "timestamp", "event_data", "created_at"]
DETAIL_COLUMNS = ["id", "event_name", "app_name", "org", "timestamp", "event_data", "created_at", "updated_at"]
RECENT_STRUCT = ["id", "event_name", "org", "timestamp"]


def newest_first() -> list[Column]:
    """Event time descending, then id descending."""
    return [F.col("timestamp").desc(), F.col("id").desc()]


def _check_limit(n: int) -> None:
    if n < 0:
        raise ValueError(f"limit must not be negative, got {n}")


def filter_events(ev: DataFrame, app: str | None = None, event: str | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Exact, case-sensitive name matches and an inclusive lower time bound.

    ``None`` skips a condition and an empty ``app`` means every app. The
    conditions reach the Parquet scan as pushed filters.
    """
    out = ev
    if app:
        out = out.filter(F.col("app_name") == F.lit(app))
    if event is not None:
        out = out.filter(F.col("event_name") == F.lit(event))
    if since is not None:
        out = out.filter(F.col("timestamp") >= ntz(since))
    return out


def top_rows(ev: DataFrame, order: list[Column], order_columns: list[str], limit: int, columns: list[str]) -> DataFrame:
    """The first ``limit`` rows in ``order`` with ``rank``, fetched late (see :func:`scoped_top_rows`)."""
    return scoped_top_rows(ev, {"": None}, order, order_columns, limit, columns).drop("scope")


def scoped_top_rows(
    ev: DataFrame,
    scopes: dict[str, Column | None],
    order: list[Column],
    order_columns: list[str],
    limit: int,
    columns: list[str],
) -> DataFrame:
    """The first ``limit`` rows in ``order`` of each scope (a filter of ``ev``,
    ``None`` for all rows), with ``scope`` and ``rank``.

    The top-n runs over ``id`` and the ordering columns only, so the wide
    payload column is not read for every row. The winners are stored, and
    their full rows are fetched by id from the range of the first ordering
    column that they span, which lets the Parquet reader skip other row groups.
    """
    ranked = None
    for label, condition in scopes.items():
        rows = ev if condition is None else ev.filter(condition)
        narrow = rows.select("id", *[c for c in order_columns if c != "id"]).orderBy(*order).limit(limit)
        part = rank_small(narrow, order).select(F.lit(label).alias("scope"), "id", "rank", F.col(order_columns[0]).alias("_first"))
        ranked = part if ranked is None else ranked.unionByName(part)
    winners = write_snapshot(ranked, name="feed_winners")
    low, high, unset = winners.agg(F.min("_first"), F.max("_first"), F.count_if(F.col("_first").isNull())).first()
    first = F.col(order_columns[0])
    spanned = first.isNull() if low is None else first.between(F.lit(low), F.lit(high)) | (first.isNull() if unset else F.lit(False))
    return winners.drop("_first").join(ev.filter(spanned).select(*columns), "id").select("scope", *columns, "rank")


def recent_events(ev: DataFrame, app: str | None = None, n: int = 15) -> DataFrame:
    """The ``n`` newest events, overall or of one app, with ``rank`` 1 = newest."""
    _check_limit(n)
    return top_rows(filter_events(ev, app=app), newest_first(), ["timestamp"], n, FEED_COLUMNS)


def top_n_by(df: DataFrame, key: str, n: int, columns: list[str], order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows per ``key`` in ``order`` (default newest first), ranked.

    Plans as a ``WindowGroupLimit``: each task keeps at most ``n`` rows per
    key before the shuffle, so a dominant key does not flood one reducer.
    """
    _check_limit(n)
    w = Window.partitionBy(key).orderBy(*(order or newest_first()))
    return df.select(*columns).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def recent_events_by_app(ev: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` newest events of every app, ``rank`` counting within the app."""
    return top_n_by(ev, "app_name", n, FEED_COLUMNS)


def recent_lists_by_app(ev: DataFrame, n: int = 15) -> DataFrame:
    """Each app's newest events as one ordered array of (id, event_name, org, timestamp).

    Only the four listed columns and the app name travel through the shuffle.
    """
    top = top_n_by(ev, "app_name", n, ["app_name", *RECENT_STRUCT])
    return nest_recent(top, "app_name")


def nest_recent(top: DataFrame, key: str) -> DataFrame:
    """Group already-limited rows into newest-first arrays per ``key``."""
    ordered = F.sort_array(
        F.collect_list(F.struct("timestamp", "id", "event_name", "org")), asc=False
    )
    return top.groupBy(key).agg(
        F.transform(ordered, lambda x: F.struct(*(x[c].alias(c) for c in RECENT_STRUCT))).cast(S.RECENT_ITEM).alias("recent")
    )


def feed_page(ev: DataFrame, offset: int = 0, n: int = 15) -> DataFrame:
    """Positions ``offset+1 .. offset+n`` of the overall newest-first feed."""
    _check_limit(n)
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    return top_rows(ev, newest_first(), ["timestamp"], offset + n, FEED_COLUMNS).filter(F.col("rank") > offset)


def latest_ingested(ev: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently ingested rows; rows without ``created_at`` come last."""
    _check_limit(n)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    return top_rows(ev, order, ["created_at"], n, FEED_COLUMNS)


def events_by_app_sorted(ev: DataFrame) -> DataFrame:
    """The whole table by app (binary order), then newest first, ranked 1..N."""
    order = [F.col("app_name").asc(), F.col("timestamp").desc(), F.col("id").desc()]
    return global_ordinal(ev.select(*FEED_COLUMNS), order, "rank")


def adjacent_event(ev: DataFrame, from_id: int, direction: str, app: str = "") -> DataFrame:
    """The nearest id above (``next``) or below (``previous``) ``from_id``.

    Overall, or among rows of ``app`` when it is non-empty. Always one row;
    ``adjacent_id`` is NULL at either end. ``from_id`` need not exist.
    """
    if direction not in ("next", "previous"):
        raise ValueError(f"direction must be 'next' or 'previous', got {direction!r}")
    rows = filter_events(ev, app=app)
    if direction == "next":
        found = rows.filter(F.col("id") > F.lit(from_id)).agg(F.min("id").alias("adjacent_id"))
    else:
        found = rows.filter(F.col("id") < F.lit(from_id)).agg(F.max("id").alias("adjacent_id"))
    return found.select(
        F.lit(from_id).cast("long").alias("from_id"),
        F.lit(direction).alias("direction"),
        F.lit(app).alias("app"),
        "adjacent_id",
    )


def event_neighbours(ev: DataFrame, bucket_size: int | None = None) -> DataFrame:
    """Previous and next id of every event, overall and within its app."""
    kw = {} if bucket_size is None else {"bucket_size": bucket_size}
    base = ev.select("id", "app_name")
    overall = id_neighbours(base, None, "prev_id", "next_id", **kw)
    both = id_neighbours(overall, "app_name", "app_prev_id", "app_next_id", **kw)
    return both.select("id", "app_name", "prev_id", "next_id", "app_prev_id", "app_next_id")


def event_details(ev: DataFrame, ids: list[int]) -> DataFrame:
    """The eight detail columns of the requested ids; absent ids give no row."""
    return ev.filter(F.col("id").isin(list(ids))).select(*DETAIL_COLUMNS)


def event_with_neighbours(ev: DataFrame, event_id: int) -> DataFrame:
    """An event's details plus its previous and next events, overall and within its app.

    Two small lookups run first: the event's app, then the four neighbour ids
    in one aggregation. The rows themselves are then fetched by id.
    """
    current = ev.filter(F.col("id") == F.lit(event_id)).select("app_name").limit(1).collect()
    if not current:
        return ev.limit(0).select(F.lit("").alias("scope"), F.lit("").alias("position"), *DETAIL_COLUMNS)
    app = current[0]["app_name"]
    same_app = F.col("app_name") == F.lit(app)
    before, after = F.col("id") < F.lit(event_id), F.col("id") > F.lit(event_id)
    ids = ev.agg(
        F.max(F.when(before, F.col("id"))).alias("all_previous"),
        F.min(F.when(after, F.col("id"))).alias("all_next"),
        F.max(F.when(before & same_app, F.col("id"))).alias("app_previous"),
        F.min(F.when(after & same_app, F.col("id"))).alias("app_next"),
    ).first()
    wanted = [("all", "current", event_id), ("app", "current", event_id)]
    for scope in ("all", "app"):
        for position in ("previous", "next"):
            value = ids[f"{scope}_{position}"]
            if value is not None:
                wanted.append((scope, position, value))
    spark = ev.sparkSession
    keys = spark.createDataFrame(wanted, "scope string, position string, id long")
    rows = ev.filter(F.col("id").isin(sorted({w[2] for w in wanted}))).select(*DETAIL_COLUMNS)
    return F.broadcast(keys).join(rows, "id").select("scope", "position", *DETAIL_COLUMNS)


def latest_of_active_apps(ev: DataFrame, pool: int = 1000, apps: int = 15) -> DataFrame:
    """Rows at the newest time of up to ``apps`` apps active among the ``pool`` newest rows.

    The newest time per app is taken within the pool; apps are kept by that
    time descending, ties by name. Every row of the table matching a kept
    (app, time) pair is returned, ties and repeats included. The kept pairs
    (at most ``apps`` rows) first become a filter on their times, which the
    Parquet reader uses to skip row groups, then a broadcast semi join.
    """
    _check_limit(pool)
    _check_limit(apps)
    recent = ev.select("id", "app_name", "timestamp").orderBy(*newest_first()).limit(pool)
    latest = recent.groupBy("app_name").agg(F.max("timestamp").alias("timestamp"))
    kept = latest.orderBy(F.col("timestamp").desc(), F.col("app_name").asc()).limit(apps).collect()
    pairs = ev.sparkSession.createDataFrame([(r["app_name"], r["timestamp"]) for r in kept], "app_name string, timestamp timestamp_ntz")
    times = sorted({r["timestamp"] for r in kept})
    candidates = ev.filter(F.col("timestamp").isin(times)) if times else ev.limit(0)
    return candidates.join(F.broadcast(pairs), ["app_name", "timestamp"], "left_semi").select(
        "id", "app_name", "event_name", "org", "timestamp", "event_data", "created_at"
    )
