"""Streaming ingest, fan-out, running statistics and recent lists.

Every job reads a folder of Parquet files as a stream with a fixed schema and
keeps its progress in a checkpoint folder, so it can be stopped and started
again. Output goes through ``foreachBatch`` into per-batch folders written
with overwrite (idempotent on replay).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from usagelake import schema as S
from usagelake.functions.time import ntz
from usagelake.operators import feeds, ingest, stats
from usagelake.session import configure

BATCH = "batch_id"
IDS_FOLDER = "_ids"
# Messages whose delivery one bitmap records.
SEEN_BITS = 1 << 15
# Snapshots that stay readable behind the newest one while a stream runs.
KEPT_SNAPSHOTS = 24
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, oldest files first."""
    configure(spark)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch below ``root``."""
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def _batches(spark: SparkSession, root: str) -> list[int]:
    """The batches that are completely written below ``root``, oldest first. Only folder names are listed."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = files.Path(f"{root.rstrip('/')}/{BATCH}=*/_SUCCESS")
    listed = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in listed or [])


def _previous(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The output of the latest batch before ``batch_id`` under ``root``, or None."""
    earlier = [b for b in _batches(spark, root) if b < batch_id]
    return spark.read.parquet(batch_folder(root, earlier[-1])) if earlier else None


def _snapshot_writer(root: str, keep: int) -> Callable[[DataFrame, int], None]:
    """Writes each batch's full state to its own folder and expires older ones.

    A run removes only snapshots that it wrote itself, and only those with ``keep``
    newer ones, so whoever still reads a recent snapshot is not disturbed.
    """
    written: list[int] = []

    def write(state: DataFrame, batch_id: int) -> None:
        state.write.mode("overwrite").parquet(batch_folder(root, batch_id))
        written.append(batch_id)
        while len(written) > keep + 1:
            old = state.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_folder(root, written.pop(0)))
            old.getFileSystem(state.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    return write


def _start(
    frame: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    name: str | None,
    mode: str = "append",
    state_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query.

    A stateful query keeps the number of state partitions and the state
    store it was first started with (recorded in its checkpoint);
    ``state_partitions`` and ``rocksdb_state`` choose them for a new query
    without changing the session for other work. RocksDB keeps large state
    on local disk instead of the executor heap.
    """
    writer = frame.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if rocksdb_state:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    spark = frame.sparkSession
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    base_id: int,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate, normalise and append posted bodies as they arrive.

    Each micro-batch is classified once; refused bodies go to
    ``quarantine/batch_id=<n>`` with their reason, accepted ones are numbered
    above every id handed out before (``base_id`` and earlier batches) in
    ``seq`` order and written to ``target/batch_id=<n>``. Each batch also
    records its largest id in ``target/_ids``, so a restarted or replayed
    batch takes the same base and ids never change once given.
    """
    frame = read_stream(spark, source, S.RAW_BODIES, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        classified = ingest.classify_bodies(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ingest.rejected_bodies(classified).write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
            earlier = _previous(session, f"{target}/{IDS_FOLDER}", batch_id)
            given = earlier.agg(F.max("max_id")).first()[0] if earlier is not None else None
            base = max(base_id, int(given or 0))
            accepted = ingest.assign_ids_by_key(ingest.normalize_bodies(classified), base, "seq")
            accepted = accepted.select(*ingest.INGESTED_COLUMNS)
            accepted.write.mode("overwrite").parquet(batch_folder(target, batch_id))
            written = session.read.parquet(batch_folder(target, batch_id)).agg(F.max("id")).first()[0]
            session.createDataFrame([(int(written or base),)], "max_id long").write.mode("overwrite").parquet(
                batch_folder(f"{target}/{IDS_FOLDER}", batch_id)
            )
        finally:
            classified.unpersist()

    return _start(frame, handle, checkpoint, available_now, None)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The rows appended by :func:`ingest_stream`, without the batch column."""
    return spark.read.parquet(target).select(*ingest.INGESTED_COLUMNS)


BUS_COLUMNS = ["seq", "event_name", "app_name", "org", "timestamp", "event_data", "created_at"]


def bus_sink_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing normalised usage messages to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = ingest.normalize_bus_messages(batch).filter(F.col("reason").isNull()).select(*BUS_COLUMNS)
        rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return write


def _first_deliveries(slots: int):
    """Keeps rows whose ``seq`` was not seen before; the state of a group is a bitmap of its ``seq`` values."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(SEEN_BITS // 8, np.uint8)
        for frame in frames:
            place = (frame["seq"].to_numpy() // slots) % SEEN_BITS
            byte, bit = place >> 3, (1 << (place & 7)).astype(np.uint8)
            new = ((seen[byte] & bit) == 0) & ~frame["seq"].duplicated().to_numpy()
            np.bitwise_or.at(seen, byte[new], bit[new])
            yield frame.loc[new, S.BUS_MESSAGES.names]
        state.update((seen.tobytes(),))

    return run


def first_deliveries(messages: DataFrame, slots: int = 64) -> DataFrame:
    """The messages of a stream without redeliveries: each ``seq`` once, however late it comes again.

    What was seen is kept as one bit per ``seq``, in bitmaps of ``SEEN_BITS``
    numbers. Consecutive numbers go to ``slots`` different bitmaps, so that the
    messages of one batch spread over as many tasks.
    """
    slot, part = F.pmod("seq", F.lit(slots)), F.floor(F.col("seq") / F.lit(slots * SEEN_BITS))
    return messages.withColumn("_slot", slot).withColumn("_part", part).groupBy("_slot", "_part").applyInPandasWithState(
        _first_deliveries(slots), S.BUS_MESSAGES, "seen binary", "append", GroupStateTimeout.NoTimeout
    )


def fan_out_stream(
    spark: SparkSession,
    source: str,
    sinks: dict[str, tuple[Callable[[DataFrame, int], None], str]],
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
    rocksdb_state: bool = True,
) -> dict[str, StreamingQuery]:
    """Deliver every usage message of the bus to several sinks, each as its own query.

    ``sinks`` maps a name to ``(handler, checkpoint)``. Each sink has its own
    checkpoint and its own record of delivered messages (see
    :func:`first_deliveries`), so one failing sink neither stops the others nor
    loses rows: after a restart it resumes from its own checkpoint and catches
    up. Nothing is dropped for lateness. The record lives in RocksDB by default.
    """
    queries = {}
    for name, (handler, checkpoint) in sinks.items():
        messages = read_stream(spark, source, S.BUS_MESSAGES, files_per_batch)
        frame = first_deliveries(messages.filter(F.col("event_type") == F.lit(ingest.USAGE_EVENT_TYPE)))
        queries[name] = _start(
            frame, handler, checkpoint, available_now, None, state_partitions=state_partitions, rocksdb_state=rocksdb_state
        )
    return queries


def statistics_stream(
    spark: SparkSession,
    source: str,
    snapshots: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
    keep: int = KEPT_SNAPSHOTS,
) -> StreamingQuery:
    """Keep per-app running counters as events stream in.

    The state is one row per (app, event date) with the row count and the
    opens, updated in complete mode (no watermark, so no row is dropped for
    lateness) and kept in the checkpoint; replayed batches do not count twice.
    Each batch writes the full state to ``snapshots/batch_id=<n>``, and the last
    ``keep`` snapshots before it stay. The
    trailing 24-hour figure is evaluated at read time by
    :func:`read_statistics`.
    """
    frame = read_stream(spark, source, S.EVENTS, files_per_batch)
    state = frame.groupBy("app_name", F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit(stats.OPEN_EVENT)).alias("opens"),
    )

    return _start(state, _snapshot_writer(snapshots, keep), checkpoint, available_now, None, mode="complete", state_partitions=state_partitions)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot; no other snapshot's files are listed."""
    return spark.read.parquet(batch_folder(root, _batches(spark, root)[-1]))


def read_statistics(spark: SparkSession, snapshots: str, events: DataFrame, as_of: dt.datetime, window: dt.timedelta = stats.DAY) -> DataFrame:
    """Per-app rows (scope ``app``) and the overall row (scope ``all``) at ``as_of``.

    Totals and opens come from the latest state snapshot. Of the trailing
    window, days after the window's first day come from the snapshot too;
    only that first day is counted exactly from ``events`` (a one-day scan
    with the time filter pushed to the files).
    """
    since = as_of - window
    first_day = since.date()
    state = _latest(spark, snapshots)
    whole_days = state.groupBy("app_name").agg(
        F.sum("events").alias("total_events"),
        F.sum("opens").alias("total_opens"),
        F.sum(F.when(F.col("event_date") > F.lit(first_day), F.col("events")).otherwise(0)).alias("_later"),
    )
    next_day = dt.datetime.combine(first_day + dt.timedelta(days=1), dt.time())
    edge = (
        events.filter((F.col("timestamp") >= ntz(since)) & (F.col("timestamp") < ntz(next_day)))
        .groupBy("app_name")
        .agg(F.count(F.lit(1)).alias("_edge"))
    )
    per_app = whole_days.join(edge, "app_name", "left").select(
        F.lit("app").alias("scope"),
        "app_name",
        F.col("total_events").cast("long").alias("total_events"),
        (F.col("_later") + F.coalesce(F.col("_edge"), F.lit(0))).cast("long").alias("events_last_24h"),
        F.col("total_opens").cast("long").alias("total_opens"),
    )
    overall = per_app.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in stats.COUNTERS]
    ).select(F.lit("all").alias("scope"), F.lit(stats.ALL_APPS).alias("app_name"), *stats.COUNTERS)
    return per_app.unionByName(overall)


def recent_stream(
    spark: SparkSession,
    source: str,
    snapshots: str,
    checkpoint: str,
    n: int = 15,
    files_per_batch: int | None = None,
    available_now: bool = True,
    keep: int = KEPT_SNAPSHOTS,
) -> StreamingQuery:
    """Keep each app's newest ``n`` events current, whatever the arrival order.

    Each batch merges the previous snapshot (at most ``n`` rows per app) with
    the new rows, keeps the newest ``n`` per app and writes
    ``snapshots/batch_id=<n>``; the last ``keep`` ones before it stay. A replayed batch rebuilds the same snapshot
    from the same predecessor, so nothing is counted twice.
    """
    frame = read_stream(spark, source, S.EVENTS, files_per_batch)
    write = _snapshot_writer(snapshots, keep)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.select(*feeds.FEED_COLUMNS)
        previous = _previous(session, snapshots, batch_id)
        if previous is not None:
            kept = previous.select(*feeds.FEED_COLUMNS)
            rows = kept.unionByName(rows.join(kept.select("id"), "id", "left_anti"))
        top = feeds.top_n_by(rows, "app_name", n, feeds.FEED_COLUMNS)
        write(top, batch_id)

    return _start(frame, handle, checkpoint, available_now, None)


def read_recent(spark: SparkSession, snapshots: str) -> DataFrame:
    """The latest newest-n lists written by :func:`recent_stream`."""
    return _latest(spark, snapshots).select(*feeds.FEED_COLUMNS, "rank")
