"""Order-dependent building blocks that stay distributed.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers give the same answers without that bottleneck:

* :func:`global_ordinal` numbers rows 1..N in a total order through a range
  partitioning, per-partition positions and a small offset table;
* :func:`ordinal_by_key` does the same for a unique integer key from value
  buckets alone;
* :func:`id_neighbours` finds the previous and next id per row inside bounded
  id buckets and patches bucket edges from a per-bucket summary;
* :func:`kth_smallest` finds an exact order statistic by narrowing a range
  with bounded histograms instead of sorting everything;
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelake.session import scratch_path

# Ids per bucket for neighbour windows; a bucket never holds more rows.
DEFAULT_ID_BUCKET = 1 << 20


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Row numbers over a result already limited to a handful of rows.

    Only for inputs bounded by a limit (top-n, a page); the window runs in a
    single task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def global_ordinal(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1..N in the given total order, without a single-task window.

    The rows are range-partitioned on the order and sorted inside each
    partition; each row records its partition and position there. That
    tagged table is written to the shared scratch area, which fixes the
    numbering even if tasks are retried, and the per-partition row counts
    (one row per partition) become running offsets that are broadcast back.
    The order should be total (end with a unique key) for a stable result.
    Without an explicit ``partitions`` the range partitions follow
    ``spark.sql.shuffle.partitions`` and adaptive execution may merge
    neighbouring ones; merged partitions are still contiguous ranges.
    """
    spark = df.sparkSession
    part = F.spark_partition_id().cast("long")
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33))
    )
    path = scratch_path(spark, "ordinal")
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_base") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_base")
    )


def ordinal_by_key(df: DataFrame, key: str, name: str = "rank", bucket_size: int = DEFAULT_ID_BUCKET) -> DataFrame:
    """Number rows 1..N in ascending order of a unique integer ``key``.

    Rows fall into buckets of ``bucket_size`` consecutive key values, so no
    bucket holds more than ``bucket_size`` rows. A table of per-bucket row
    counts (one row per non-empty bucket) gives each bucket its offset, and a
    row number inside the bucket completes the ordinal. The result depends on
    the key values only, so retried tasks reproduce it without any
    intermediate table.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(key) / F.lit(bucket_size)).cast("long"))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_bucket").orderBy(F.col(key).asc())
    return (
        bucketed.join(offsets, "_bucket")
        .withColumn(name, (F.col("_base") + F.row_number().over(inside)).cast("long"))
        .drop("_bucket", "_base")
    )


def id_neighbours(
    df: DataFrame,
    within: str | None = None,
    prev_name: str = "prev_id",
    next_name: str = "next_id",
    bucket_size: int = DEFAULT_ID_BUCKET,
) -> DataFrame:
    """Add the greatest smaller and the smallest greater ``id``, overall or within a column.

    Windows run per id bucket (``id div bucket_size``), so no task holds more
    than ``bucket_size`` rows however skewed ``within`` is. The first and last
    row of a bucket take their missing neighbour from the previous or next
    non-empty bucket, found in a table with one row per bucket.
    """
    keys = [within] if within else []
    bucket = F.floor(F.col("id") / F.lit(bucket_size)).cast("long")
    with_bucket = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy("id")
    inner = with_bucket.withColumn(prev_name, F.lag("id").over(w)).withColumn(next_name, F.lead("id").over(w))
    edges = with_bucket.groupBy(*keys, "_bucket").agg(F.min("id").alias("_lo"), F.max("id").alias("_hi"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    edges = edges.select(
        *keys,
        "_bucket",
        F.lag("_hi").over(across).alias("_before"),
        F.lead("_lo").over(across).alias("_after"),
    )
    return (
        inner.join(edges, [*keys, "_bucket"], "left")
        .withColumn(prev_name, F.coalesce(F.col(prev_name), F.col("_before")))
        .withColumn(next_name, F.coalesce(F.col(next_name), F.col("_after")))
        .drop("_bucket", "_before", "_after")
    )


def kth_smallest(df: DataFrame, column: str, k, fanout: int = 4096):
    """The k-th smallest value (1-based) of an integer column, or None.

    ``k`` is a number, or a function of the number of non-null values (for
    medians). Each round counts rows per sub-range of the current range (at
    most ``fanout`` counts reach the driver) and keeps the sub-range holding
    the k-th value, until it is a single value.
    """
    c = F.col(column)
    stats = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi"), F.count(c).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return None
    if callable(k):
        k = k(stats["n"])
    if k < 1 or k > stats["n"]:
        return None
    lo, hi, below = stats["lo"], stats["hi"], 0
    while True:
        if lo == hi:
            return lo
        scope = df.filter(c.between(lo, hi))
        width = max(1, math.ceil((hi - lo + 1) / fanout))
        counts = (
            scope.groupBy(F.floor((c - F.lit(lo)) / F.lit(width)).cast("long").alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("b")
            .collect()
        )
        for row in counts:
            if below + row["n"] >= k:
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            below += row["n"]
