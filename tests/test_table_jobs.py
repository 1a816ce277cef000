"""Recovery, clean publishing, reconciliation and archiving against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from tests import rules
from usagelake import schema as S
from usagelake.operators import migrate, repair
from usagelake.plans import history, migration

T0 = dt.datetime(2026, 4, 1, 12)
FOLDERS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def events(spark, rows):
    """Event rows from dictionaries, other columns at defaults."""
    base = {"id": 0, "event_id": None, "event_name": "e", "app_name": "a", "org": None, "timestamp": T0, "event_data": "{}", "created_at": T0, "updated_at": T0}
    return spark.createDataFrame([tuple((base | r)[c] for c in S.EVENT_COLUMNS) for r in rows], S.EVENTS)


def _recovered(row: dict) -> dict:
    data = rules.payload(row["event_data"])

    def short(key):
        return isinstance(data.get(key), str) and 0 < len(data[key]) <= 255

    if row["app_name"] != "unknown" or data.get("app_name") is not None or not short("app"):
        return row
    new = data | {"app_name": data["app"]}
    row = row | {"app_name": data["app"]}
    if row["event_name"] == "unknown" and data.get("event_name") is None and short("event"):
        new["event_name"] = row["event_name"] = data["event"]
    if "version" in data and "app_version" not in data:
        new["app_version"] = data["version"]
    return row | {"event_data": new}


def _same_recovery(df, rows: list[dict]) -> int:
    changed = 0
    want = {r["id"]: _recovered(r) for r in rows}
    for got in (r.asDict() for r in df.collect()):
        expected = want.pop(got["id"])
        if isinstance(expected["event_data"], dict):
            changed += 1
            got["event_data"] = json.loads(got["event_data"])
        assert got == expected
    assert not want
    return changed


def test_misnamed_events_are_recovered_once(spark):
    data = [
        {"app": "scan", "event": "go", "version": 1.5, "x": [1, {"y": None}]},
        {"app": "scan", "app_name": None, "event": "go", "event_name": "kept", "version": None},
        {"app": "scan", "version": "2", "app_version": None},
        {"app": "scan", "app_name": ""},
        {"app": ""}, {"app": 7}, {"app": "x" * 255}, {"app": "x" * 256}, {"App": "scan"}, {"app": "scan", "event": 5}, [1],
    ]
    rows = [{"id": i, "app_name": "unknown", "event_name": "unknown", "event_data": json.dumps(d)} for i, d in enumerate(data)]
    rows += [{"id": 50, "app_name": "unknown", "event_data": '{"app": "scan", "event": "go"}'}, {"id": 51, "event_data": '{"app": "scan"}'}, {"id": 52, "app_name": "unknown", "event_data": "{broken"}]
    ev = events(spark, rows)
    once = repair.recover_misnamed_events(ev)
    assert _same_recovery(once, [r.asDict() for r in ev.collect()]) == 6
    assert sorted(repair.recover_misnamed_events(once).collect()) == sorted(once.collect())


@pytest.mark.parametrize("name", FOLDERS)
def test_misnamed_events_of_the_history(spark, name):
    _same_recovery(history.recover_misnamed_events_job(spark, folder(name)), rules.rows(folder(name), "usage_events"))


def test_every_status_of_a_migrated_event(spark):
    source = [(1, "ok", "e", "a", None, T0), (2, "invalid_json", None, None, None, None), (3, "ok", "e", "a", None, T0), (4, "ok", "e", "a", "o", T0), (5, "null_name", None, None, None, None), (6, "ok", "e", "a", None, T0), (7, "ok", "e", "a", "o", T0.replace(microsecond=9)), (None, "ok", "e", "a", None, T0)]
    decoded = spark.createDataFrame(source, "event_id bigint, status string, event_name string, app_name string, org string, timestamp timestamp_ntz")
    rows = [(3, {}), (3, {}), (4, {"app_name": "A", "org": None, "timestamp": T0 + dt.timedelta(seconds=1)}), (5, {}), (7, {"org": "o", "timestamp": T0.replace(microsecond=999_999)}), (8, {}), (8, {}), (None, {}), (6, {"org": ""})]
    ev = events(spark, [{"id": i, "event_id": e} | r for i, (e, r) in enumerate(rows)])
    assert {r[0]: tuple(r[1:]) for r in migrate.reconcile(decoded, ev).collect()} == {
        1: ("missing", 0, None), 2: ("rejected", 0, None), 3: ("repeated", 2, None), 4: ("changed", 1, ["app_name", "org", "timestamp"]),
        5: ("undecodable", 1, None), 6: ("changed", 1, ["org"]), 7: ("equal", 1, None), 8: ("orphan", 2, None),
    }


@pytest.mark.parametrize("name", FOLDERS)
def test_reconciled_totals_match_both_tables(spark, name):
    root = folder(name)
    got = {r.event_id: r for r in migration.reconcile_migration_job(spark, root).collect()}
    target = Counter(r["event_id"] for r in rules.rows(root, "usage_events") if r["event_id"] is not None)
    source = {r.event_id: r.status for r in migration.decode_recorder_job(spark, root).collect()}
    assert set(got) == set(target) | set(source) and all(got[i].target_rows == target[i] for i in got)
    assert {i for i, r in got.items() if r.status == "missing"} == {i for i, s in source.items() if s == "ok" and not target[i]}
