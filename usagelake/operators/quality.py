"""Data-quality checks of the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.session import scratch_path

CONTENT = ["event_name", "app_name", "org", "timestamp", "event_data"]


def retried_duplicates(ev: DataFrame) -> DataFrame:
    """Groups of rows repeating the same content under different ids.

    A retried post stores its content again under a new id with a later
    ingest time. Content is compared exactly over event name, app, org,
    event time and payload (NULL org equals NULL org). One row per group with
    at least two rows: the first and last id, the number of copies and the
    first and last ingest time.

    The first pass aggregates only the narrow columns (app, event, time) to
    find candidate keys; only rows under those keys are read again with
    their payload and grouped exactly, so the payload is shuffled for
    candidates alone.
    """
    narrow = ["event_name", "app_name", "timestamp"]
    candidates = ev.groupBy(*narrow).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    rows = ev.join(candidates, narrow, "left_semi")
    groups = rows.groupBy(*CONTENT).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "first_id", "last_id", "copies", "app_name", "event_name", "timestamp", "first_created_at", "last_created_at"
    )


def without_retries(ev: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events without retries, and the ids of the retries.

    Rows that agree in every column but ``id``, ``created_at`` and ``updated_at``
    are retries of one event; the smallest id stays. As above, the narrow columns
    name the candidates. Their payloads travel as a SHA-256 fingerprint of the row,
    and equal fingerprints are counted before the shuffle, so an event that was
    retried a million times is no hot key.
    """
    spark = ev.sparkSession
    narrow = ["event_name", "app_name", "timestamp"]
    candidates = ev.groupBy(*narrow).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")
    content = F.to_json(F.struct("event_id", "event_name", "app_name", "org", F.unix_micros(F.col("timestamp").cast("timestamp")).alias("at"), "event_data"))
    path = scratch_path(spark, "fingerprints")
    ev.select("id", *narrow, F.sha2(content, 256).alias("print")).join(candidates, narrow, "left_semi").select("id", "print").write.parquet(path)
    rows = spark.read.parquet(path)
    repeated = rows.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    retries = rows.join(repeated, "print").filter(F.col("id") != F.col("first")).select("id")
    return ev.join(retries, "id", "left_anti"), retries
