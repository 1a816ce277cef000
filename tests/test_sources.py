"""Table readers, snapshot writes and the scratch area."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import AnalysisException

from usagelake import schema as S
from usagelake.session import scratch_path, scratch_root
from usagelake.sources.tables import read_events, read_table, table_path, write_snapshot


def test_readers_apply_fixed_schemas(spark, sf001):
    for name, schema in S.TABLES.items():
        assert read_table(spark, sf001, name).schema == schema
    assert table_path("/x/", "usage_events") == "/x/usage_events.parquet"


def test_snapshot_is_a_new_folder_read_back(spark, sf001):
    ev = read_events(spark, sf001)
    target = scratch_path(spark, "snapshot-test")
    back = write_snapshot(ev, target, schema=S.EVENTS)
    assert back.count() == ev.count() and back.schema == S.EVENTS
    with pytest.raises(AnalysisException):
        write_snapshot(ev, target)


def test_scratch_paths_are_unique_and_below_the_root(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(scratch_root(spark))
