"""Jobs that keep intermediate rows must see data that other programs add later."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from usagelake.plans import dashboard, migration


@pytest.fixture
def tables(tmp_path):
    """A copy of the tables in which the growing ones are folders of files."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in os.listdir(source):
        if name in ("usage_events.parquet", "recorder_events.parquet"):
            (tmp_path / name).mkdir()
            pq.write_table(pq.read_table(f"{source}/{name}"), tmp_path / name / "part-0.parquet")
        else:
            shutil.copyfile(f"{source}/{name}", tmp_path / name)
    return tmp_path


def _add_again(tables, name):
    shutil.copyfile(tables / name / "part-0.parquet", tables / name / "part-1.parquet")


def test_dashboard_counts_new_events(spark, tables):
    before = dashboard.dashboard_snapshot_job(spark, str(tables)).first().all_total_events
    _add_again(tables, "usage_events.parquet")
    assert dashboard.dashboard_snapshot_job(spark, str(tables)).first().all_total_events == 2 * before


def test_migration_counts_new_source_events(spark, tables):
    def source_events():
        return sum(r.events for r in migration.migration_counts_by_app_job(spark, str(tables)).where("side = 'source'").collect())

    before = source_events()
    _add_again(tables, "recorder_events.parquet")
    assert source_events() == 2 * before > 0
