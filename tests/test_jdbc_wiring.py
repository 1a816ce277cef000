"""The JDBC helpers pass the right options to Spark (no database is opened)."""

from __future__ import annotations

from pyspark.sql import DataFrameReader, DataFrameWriter

from usagelake import schema as S
from usagelake.sources.tables import read_events, read_events_jdbc, write_events_jdbc


def test_write_appends_in_batches(spark, sf001, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode=None, properties=None: calls.append((url, table, mode, properties)))
    write_events_jdbc(read_events(spark, sf001), "jdbc:example://db/usage", "app_usage_events", properties={"user": "u"})
    assert calls == [("jdbc:example://db/usage", "app_usage_events", "append", {"user": "u", "batchsize": "100"})]


def test_read_slices_on_id_and_applies_the_schema(spark, sf001, monkeypatch):
    calls = []
    source = read_events(spark, sf001)
    loose = source.select(*[source[c].cast("string").alias(c) for c in S.EVENT_COLUMNS])

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None, **kw):
        calls.append((column, lowerBound, upperBound, numPartitions))
        return loose

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    out = read_events_jdbc(spark, "jdbc:example://db/usage", "app_usage_events", 1, 12687, 8)
    assert calls == [("id", 1, 12687, 8)]
    assert out.schema == S.EVENTS
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, source.collect()))
