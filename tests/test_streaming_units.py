"""Streaming jobs on small hand-built inputs (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_edges import RECEIVED, T0, events
from usagelake import schema as S
from usagelake.streaming import jobs


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_restarts_without_duplicates(spark, tmp_path):
    landing, target, quarantine, ck = (str(tmp_path / n) for n in ("landing", "target", "quarantine", "ck"))
    land(spark, [(1, '{"app_name": "a"}', RECEIVED), (2, "{bad", RECEIVED)], S.RAW_BODIES, landing)
    jobs.ingest_stream(spark, landing, target, quarantine, ck, base_id=10).awaitTermination()
    land(spark, [(3, '{"app_name": "b"}', RECEIVED), (4, '[1]', RECEIVED)], S.RAW_BODIES, landing)
    jobs.ingest_stream(spark, landing, target, quarantine, ck, base_id=10).awaitTermination()
    jobs.ingest_stream(spark, landing, target, quarantine, ck, base_id=10).awaitTermination()
    got = sorted((r.seq, r.id, r.app_name) for r in jobs.read_ingested(spark, target).collect())
    assert got == [(1, 11, "a"), (3, 12, "b"), (4, 13, "unknown")]
    assert [r.seq for r in spark.read.parquet(quarantine).collect()] == [2]


def test_late_event_enters_the_newest_list(spark, tmp_path):
    landing, snaps, ck = (str(tmp_path / n) for n in ("landing", "snaps", "ck"))
    first = events(spark, [{"id": i, "timestamp": T0 + dt.timedelta(hours=i)} for i in range(1, 5)])
    first.write.parquet(landing)
    jobs.recent_stream(spark, landing, snaps, ck, n=3).awaitTermination()
    assert [r.id for r in jobs.read_recent(spark, snaps).orderBy("rank").collect()] == [4, 3, 2]
    late = events(spark, [{"id": 9, "timestamp": T0 + dt.timedelta(hours=2, minutes=30)}, {"id": 8, "timestamp": T0}])
    late.write.mode("append").parquet(landing)
    jobs.recent_stream(spark, landing, snaps, ck, n=3).awaitTermination()
    assert [r.id for r in jobs.read_recent(spark, snaps).orderBy("rank").collect()] == [4, 3, 9]


def test_statistics_keep_totals_when_read_later(spark, tmp_path):
    landing, snaps, ck = (str(tmp_path / n) for n in ("landing", "snaps", "ck"))
    rows = [{"id": 1, "event_name": "app_opened", "timestamp": T0}, {"id": 2, "timestamp": T0 + dt.timedelta(hours=20)}]
    events(spark, rows).write.parquet(landing)
    jobs.statistics_stream(spark, landing, snaps, ck, state_partitions=2).awaitTermination()
    streamed = spark.read.schema(S.EVENTS).parquet(landing)
    now = {r.scope: tuple(r)[2:] for r in jobs.read_statistics(spark, snaps, streamed, T0 + dt.timedelta(hours=21)).collect()}
    later = {r.scope: tuple(r)[2:] for r in jobs.read_statistics(spark, snaps, streamed, T0 + dt.timedelta(days=3)).collect()}
    assert now["all"] == (2, 2, 1) and later["all"] == (2, 0, 1)
    assert streamed.filter(F.col("id") == 2).count() == 1


def forget_last_commit(checkpoint):
    """Make the next start replay the last batch, as after a crash before its commit."""
    import os

    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batches_change_nothing(spark, tmp_path):
    landing, target, quarantine, ck = (str(tmp_path / n) for n in ("landing", "target", "quarantine", "ck"))
    land(spark, [(1, '{"app_name": "a"}', RECEIVED)], S.RAW_BODIES, landing)
    land(spark, [(2, '{"app_name": "b"}', RECEIVED), (3, "42", RECEIVED)], S.RAW_BODIES, landing)
    jobs.ingest_stream(spark, landing, target, quarantine, ck, base_id=0).awaitTermination()
    before = sorted(tuple(r) for r in jobs.read_ingested(spark, target).collect())
    forget_last_commit(ck)
    jobs.ingest_stream(spark, landing, target, quarantine, ck, base_id=0).awaitTermination()
    assert sorted(tuple(r) for r in jobs.read_ingested(spark, target).collect()) == before
    assert [r.id for r in sorted(jobs.read_ingested(spark, target).collect())] == [1, 2]

    landing2, snaps, ck2 = (str(tmp_path / n) for n in ("landing2", "snaps", "ck2"))
    events(spark, [{"id": 1, "timestamp": T0}]).write.parquet(landing2)
    events(spark, [{"id": 2, "timestamp": T0 + dt.timedelta(hours=1)}]).write.mode("append").parquet(landing2)
    jobs.recent_stream(spark, landing2, snaps, ck2, n=5).awaitTermination()
    forget_last_commit(ck2)
    jobs.recent_stream(spark, landing2, snaps, ck2, n=5).awaitTermination()
    assert [r.id for r in jobs.read_recent(spark, snaps).orderBy("rank").collect()] == [2, 1]


def test_replayed_statistics_do_not_double_count(spark, tmp_path):
    landing, snaps, ck = (str(tmp_path / n) for n in ("landing", "snaps", "ck"))
    events(spark, [{"id": 1, "event_name": "app_opened"}]).write.parquet(landing)
    events(spark, [{"id": 2}, {"id": 3}]).write.mode("append").parquet(landing)
    jobs.statistics_stream(spark, landing, snaps, ck, state_partitions=2).awaitTermination()
    forget_last_commit(ck)
    jobs.statistics_stream(spark, landing, snaps, ck, state_partitions=2).awaitTermination()
    streamed = spark.read.schema(S.EVENTS).parquet(landing)
    overall = [tuple(r)[2:] for r in jobs.read_statistics(spark, snaps, streamed, T0).collect() if r.scope == "all"]
    assert overall == [(3, 3, 1)]


def test_each_message_is_delivered_once_and_remembered_as_a_bit(spark, tmp_path):
    landing, sink, ck = (str(tmp_path / n) for n in ("landing", "sink", "ck"))
    data = '{"app_name": "a", "event_name": "e"}'

    def deliver(seqs):
        land(spark, [(n, "app_usage_event", data, RECEIVED) for n in seqs], S.BUS_MESSAGES, landing)
        for query in jobs.fan_out_stream(spark, landing, {"one": (jobs.bus_sink_writer(sink), ck)}, state_partitions=2).values():
            query.awaitTermination()

    far = 64 * jobs.SEEN_BITS
    deliver([*range(2000), 5, 5, far, far + 1])
    deliver([*range(1000, 3000), 7, far, far + 64, 2 * far - 1])
    got = sorted(r.seq for r in spark.read.parquet(sink).collect())
    assert got == [*range(3000), far, far + 1, far + 64, 2 * far - 1]
    assert spark.read.format("statestore").load(ck).count() == 64 + 3


def test_old_snapshots_expire_and_reads_list_one(spark, tmp_path):
    landing, snaps, ck = (str(tmp_path / n) for n in ("landing", "snaps", "ck"))
    for i in range(5):
        events(spark, [{"id": i, "timestamp": T0 + dt.timedelta(hours=i)}]).coalesce(1).write.mode("append").parquet(landing)
    jobs.recent_stream(spark, landing, snaps, ck, n=9, files_per_batch=1, keep=1).awaitTermination()
    assert jobs._batches(spark, snaps) == sorted(jobs._batches(spark, snaps))[-2:]
    latest = jobs.read_recent(spark, snaps)
    assert {r.id for r in latest.collect()} == set(range(5)) and len({f.rsplit("/", 2)[1] for f in latest.inputFiles()}) == 1
