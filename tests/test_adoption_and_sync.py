"""Retention, attributed opens, proposed rules and store synchronisation against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import unicodedata
from collections import defaultdict

import pytest

from tests import rules
from tests.test_table_jobs import events
from usagelake import schema as S
from usagelake.operators import repair, sync
from usagelake.plans import history
from usagelake.session import scratch_path

GOOD = dt.datetime(1971, 1, 1)
AS_OF = dt.datetime(2026, 4, 6)
FOLDERS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _monday(time: dt.datetime) -> dt.date:
    return time.date() - dt.timedelta(days=time.weekday())


@pytest.mark.parametrize("name", FOLDERS)
def test_retention_and_opens(spark, name):
    root = folder(name)
    clean = [r for r in history.publish_clean_events_job(spark, root).collect() if r.timestamp >= GOOD]
    active = defaultdict(set)
    for r in clean:
        if r.app_id is not None and r.org is not None and r.timestamp < AS_OF:
            active[r.app_id, r.org].add(_monday(r.timestamp))
    want, last = defaultdict(int), _monday(AS_OF - dt.timedelta(microseconds=1))
    for (app, _), weeks in active.items():
        first = min(weeks)
        for week in range((last - first).days // 7 + 1):
            want[app, first, week] += first + dt.timedelta(weeks=week) in weeks
    got = {tuple(r[:3]): tuple(r[3:]) for r in history.organisation_retention_job(spark, root).collect()}
    assert got == {k: (want[k[0], k[1], 0], n) for k, n in want.items()} and len(got) > 100

    def bare(text):
        return "".join(c for c in (text or "").lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")

    apps = {}
    for a in sorted(rules.rows(root, "app_roster"), key=lambda a: a["position"]):
        for form in filter(None, map(bare, (a["app_name"], a["app_id"], a["name"]))):
            apps.setdefault(form, a["app_id"])
    clicks = defaultdict(list)
    for r in clean:
        if r.app_name == "wms-portal" and r.clicked_app and r.org is not None and bare(r.clicked_app) in apps:
            clicks[apps[bare(r.clicked_app)], r.org].append((r.timestamp, r.id))
    want = {}
    for r in clean:
        if r.event_name == "app_opened" and r.app_id is not None:
            click = max((c for c in clicks[r.app_id, r.org] if c[0] <= r.timestamp), default=None)
            want[r.id] = (r.timestamp, r.app_id, r.org, click and click[1], click and (r.timestamp - click[0]) // dt.timedelta(milliseconds=1))
    got = {r[0]: tuple(r[1:]) for r in history.attribute_app_opens_job(spark, root).collect()}
    assert got == want and any(r[3] for r in got.values())


@pytest.mark.parametrize("name", FOLDERS)
def test_proposed_rules(spark, name):
    root = folder(name)

    def bare(text):
        return "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd").lower()

    apps, known = defaultdict(dict), {r["alias"] for r in rules.rows(root, "rename_rules")}
    for a in sorted(rules.rows(root, "app_roster"), key=lambda a: a["position"]):
        key = a["app_name"] if a["app_name"] is not None else a["app_id"].replace("_", "-")
        known.add(key)
        for form in (key, a["app_id"], a["name"], *(a["extra_aliases"] or [])):
            apps[bare(form)].setdefault(key)
    seen = defaultdict(list)
    for r in rules.rows(root, "usage_events"):
        for alias in {r["app_name"], rules.jtext(rules.payload(r["event_data"]).get("app_name"))} - known - {None}:
            seen[alias].append(r["created_at"])
    out = scratch_path(spark, "rules")
    got = {r[0]: tuple(r[1:]) for r in history.propose_rename_rules_job(spark, root, out).collect()}
    assert got == {a: (list(apps[bare(a)]) if bare(a) else [], len(t), max(filter(None, t), default=None)) for a, t in seen.items()}
    new = spark.read.schema(S.RENAME_RULES).parquet(out)
    old = spark.read.schema(S.RENAME_RULES).parquet(f"{root}/rename_rules.parquet")
    assert {(r.alias, r.canonical) for r in new.collect()} == {(a, r[0][0]) for a, r in got.items() if len(r[0]) == 1}
    repaired = repair.canonicalize_app_names(spark.read.schema(S.EVENTS).parquet(f"{root}/usage_events.parquet"), old.union(new))
    assert not {r.app_name for r in repaired.select("app_name").distinct().collect()} & {r.alias for r in new.collect()}


def test_stores_are_compared_by_value_and_json(spark):
    rows = [{"id": i, "event_data": d} for i, d in enumerate(['{"a": 1e3, "b": [1, 2]}', '{"a": 7.0}', "{broken", "[1,2]", '{"x":null}', '{"k":"1"}'])]
    other = [{"id": i, "event_data": d} for i, d in enumerate(['{"b":[1,2],"a":1000}', '{"a":7}', "{ broken", "[2,1]", "{}", '{"k":1}'])]
    primary = events(spark, [*rows, {"id": 10, "org": ""}, {"id": 11}, {"id": 12, "org": "x", "event_id": 5, "event_data": '{"a": 1}'}])
    backup = events(spark, [*other, {"id": 10}, {"id": 12, "event_data": '{"a":1}'}, {"id": 13}])
    got = {r[0]: tuple(r[1:]) for r in history.sync_stores(primary, backup, scratch_path(spark, "backup")).collect()}
    data = ("update", ["event_data"])
    assert got == {2: data, 3: data, 4: data, 5: data, 10: ("update", ["org"]), 11: ("insert", None), 12: ("update", ["event_id", "org"]), 13: ("delete", None)}


@pytest.mark.parametrize("name", FOLDERS)
def test_backup_store(spark, name):
    root = folder(name)
    out = scratch_path(spark, "backup")
    got = {r.id: (r.change, r.changed_columns) for r in history.sync_backup_store_job(spark, root, out=out).collect()}
    primary = {r.id: r for r in repair.delete_events(history.repair_history_job(spark, root), history.delete_predicate()).collect()}
    backup = {r["id"]: r for r in rules.rows(root, "usage_events") if r["created_at"] is None or not dt.datetime(2026, 3, 2) <= r["created_at"] < dt.datetime(2026, 3, 9)}

    def value(text):
        ok, data = rules.strict_json(text)
        return json.dumps(data, sort_keys=True) if ok else text

    want = {i: ("insert", None) for i in primary.keys() - backup.keys()} | {i: ("delete", None) for i in backup.keys() - primary.keys()}
    for i in primary.keys() & backup.keys():
        unlike = [c for c in S.EVENT_COLUMNS if (value(primary[i][c]) != value(backup[i][c]) if c == "event_data" else primary[i][c] != backup[i][c])]
        if unlike:
            want[i] = ("update", unlike)
    assert got == want and {c for c, _ in got.values()} == {"insert", "delete", "update"}
    assert not sync.store_changes(spark.read.schema(S.EVENTS).parquet(out), spark.createDataFrame(list(primary.values()), S.EVENTS)).head(1)
