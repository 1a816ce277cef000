"""Schema evolution, physical layout and SQL views of the event table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelake import schema as S
from usagelake.operators import feeds, stats

DASHBOARD_VIEWS = ("recent_events_by_app", "app_statistics", "all_apps_statistics")


def add_columns(ev: DataFrame, columns: dict[str, tuple[str, object]]) -> DataFrame:
    """Add each ``name: (type, default)`` only when the column is missing.

    Existing columns keep their type and values, so running it twice gives
    the same table.
    """
    out = ev
    present = set(ev.columns)
    for name, (sql_type, default) in columns.items():
        if name not in present:
            out = out.withColumn(name, F.lit(default).cast(sql_type))
    return out


def drop_columns(ev: DataFrame, names: list[str]) -> DataFrame:
    """Drop each named column if present; unknown names are ignored."""
    return ev.drop(*[n for n in names if n in ev.columns])


def write_clustered(ev: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write the table partitioned by ``event_date`` (UTC date of ``timestamp``),
    rows ordered by app then time inside each date, and read it back.

    A range partitioning on (date, app, time, id) spreads a busy app, day or moment over
    several tasks and gives every file a narrow, non-overlapping key range, so
    Parquet row-group statistics let app and time filters skip data, and date
    filters prune whole folders. A bloom filter on ``app_name`` helps point
    lookups of rare apps.
    """
    spark = ev.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["event_date", "app_name", "timestamp", "id"]
    dated = ev.withColumn("event_date", F.to_date(F.col("timestamp")))
    (
        dated.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.partitionBy("event_date")
        .option("parquet.bloom.filter.enabled#app_name", "true")
        .parquet(path)
    )
    schema = T.StructType(ev.schema.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def with_month(ev: DataFrame) -> DataFrame:
    """Add ``event_time`` and the first day of its month.

    The event time is ``timestamp``, or ``created_at`` where a broken time lies before 1971.
    """
    broken = (F.col("timestamp") < F.lit("1971-01-01").cast("timestamp_ntz")) & F.col("created_at").isNotNull()
    timed = ev.withColumn("event_time", F.when(broken, F.col("created_at")).otherwise(F.col("timestamp")))
    return timed.withColumn("month", F.to_date(F.date_trunc("month", "event_time")))


def checksum(ev: DataFrame) -> tuple:
    """Number of rows and two sums over their hashes, whatever their order."""
    hashed = ev.select(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in S.EVENT_COLUMNS]).alias("h"))
    return tuple(hashed.agg(F.count("h"), F.bit_xor("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first())


def register_views(ev: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Register the dashboard's three views and return each view's row count.

    ``recent_events_by_app`` is the whole table ranked by app, then newest first (no
    limit), ``app_statistics`` the per-app counters and
    ``all_apps_statistics`` the overall row, all at ``as_of``.
    """
    spark = ev.sparkSession
    feeds.events_by_app_sorted(ev).createOrReplaceTempView(DASHBOARD_VIEWS[0])
    stats.statistics_by_app(ev, as_of).createOrReplaceTempView(DASHBOARD_VIEWS[1])
    stats.overall_statistics(ev, as_of).createOrReplaceTempView(DASHBOARD_VIEWS[2])
    counts = [spark.sql(f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}") for v in DASHBOARD_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
