"""Per-row jobs against plain-Python statements of their rules, on whole tables.

Runs on sf0.01 and on the odd copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests import rules as R
from usagelake.plans import dashboard, history, ingestion, migration
from usagelake.plans.defaults import AS_OF

FOLDERS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def same(got: dict, want: dict) -> None:
    assert set(got) == set(want), f"keys differ: only spark {sorted(set(got) - set(want))[:5]}, only expected {sorted(set(want) - set(got))[:5]}"
    diffs = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diffs, f"{len(diffs)} differ, e.g. {diffs[:3]}"


@pytest.mark.parametrize("name", FOLDERS)
def test_http_ingest_and_quarantine(spark, name):
    root = folder(name)
    raw = R.rows(root, "raw_bodies")
    ingested = {r.seq: r for r in ingestion.ingest_http_bodies_job(spark, root).collect()}
    rejected = {r.seq: r.reason for r in ingestion.reject_invalid_bodies_job(spark, root).collect()}
    base = max(e["id"] for e in R.rows(root, "usage_events"))
    accepted = []
    for b in raw:
        reason, fields = R.classify_body(b["body"])
        if reason:
            assert rejected.get(b["seq"]) == reason, (b, rejected.get(b["seq"]))
            assert b["seq"] not in ingested
            continue
        accepted.append(b["seq"])
        r = ingested[b["seq"]]
        assert (r.app_name, r.event_name, r.org) == (fields["app_name"], fields["event_name"], fields["org"]), b
        assert r.timestamp == R.live_time(fields["ts"], b["received_at"]), b
        assert json.loads(r.event_data) == fields["doc"]
        assert r.created_at == r.updated_at == b["received_at"]
    assert len(ingested) == len(accepted) and len(rejected) + len(accepted) == len(raw)
    ids = [ingested[s].id for s in sorted(accepted)]
    assert ids == list(range(base + 1, base + 1 + len(ids)))


@pytest.mark.parametrize("name", FOLDERS)
def test_bus_messages(spark, name):
    root = folder(name)
    got = {r.seq: r for r in ingestion.ingest_bus_messages_job(spark, root).collect()}
    want = {}
    for m in R.rows(root, "bus_messages"):
        if m["event_type"] != "app_usage_event" or m["seq"] in want:
            continue
        d = R.payload(m["data"])
        if ("app_name" in d and d["app_name"] is None) or ("event_name" in d and d["event_name"] is None):
            want[m["seq"]] = None
            continue
        ts = d.get("timestamp")
        parsed = R.logger_time(ts) if isinstance(ts, str) and ts else None
        org = R.jtext(d.get("org"))
        want[m["seq"]] = (
            R.jtext(d["event_name"]) if "event_name" in d else "unknown",
            R.jtext(d["app_name"]) if "app_name" in d else "unknown",
            org if org else None,
            parsed or R.whole_seconds(m["received_at"]),
            d,
            m["received_at"],
        )
    want = {k: v for k, v in want.items() if v is not None}
    got = {k: (r.event_name, r.app_name, r.org, r.timestamp, json.loads(r.event_data), r.created_at) for k, r in got.items()}
    same(got, want)


@pytest.mark.parametrize("name", FOLDERS)
def test_webhook_bodies(spark, name):
    root = folder(name)
    got = {r.seq: (r.event_name, r.app_name, r.org, r.timestamp, json.loads(r.event_data))
           for r in ingestion.ingest_webhook_bodies_job(spark, root).collect()}
    want = {}
    for b in R.rows(root, "raw_bodies"):
        ok, body = R.strict_json(b["body"])
        if not ok or not isinstance(body, dict):
            continue
        d = body["event"] if isinstance(body.get("event"), dict) else body
        org = d.get("org")
        ts = d.get("timestamp")
        parsed = R.logger_time(ts) if isinstance(ts, str) and ts else None
        want[b["seq"]] = (
            R.jtext(d.get("event_name")) or "",
            R.jtext(d.get("app_name")) or "",
            R.jtext(org) if org else None,
            parsed or R.whole_seconds(b["received_at"]),
            d,
        )
    same(got, want)


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_and_migrate(spark, name):
    root = folder(name)
    types = {t["event_type_id"] for t in R.rows(root, "recorder_types") if t["event_type"] == "app_usage_event"}
    data = {d["data_id"]: d["shared_data"] for d in R.rows(root, "recorder_data")}
    source = [e for e in R.rows(root, "recorder_events") if e["event_type_id"] in types and e["data_id"] in data]
    decoded = {r.event_id: r for r in migration.decode_recorder_job(spark, root).collect()}
    assert set(decoded) == {e["event_id"] for e in source}
    statuses = {}
    for e in source:
        text = data[e["data_id"]]
        if text is None or text == "":
            ok, d = True, {}
        else:
            ok, d = R.strict_json(text)
        if not ok:
            status = "invalid_json"
        elif not isinstance(d, dict):
            status = "not_object"
        elif ("app_name" in d and d["app_name"] is None) or ("event_name" in d and d["event_name"] is None):
            status = "null_name"
        else:
            app = R.jtext(d["app_name"]) if "app_name" in d else "unknown"
            ev = R.jtext(d["event_name"]) if "event_name" in d else "unknown"
            org = R.jtext(d.get("org"))
            status = "too_long" if max(len(app), len(ev), len(org or "")) > 255 else "ok"
        statuses[e["event_id"]] = status
        r = decoded[e["event_id"]]
        assert r.status == status, (e, text, r)
        if status == "ok":
            assert (r.app_name, r.event_name, r.org) == (app, ev, org)
            assert json.loads(r.event_data) == d
            micros = round(e["time_fired_ts"] * 1_000_000)
            assert r.timestamp == R.EPOCH + dt.timedelta(microseconds=micros)
    existing = R.rows(root, "usage_events")
    present = {e["event_id"] for e in existing if e["event_id"] is not None}
    after = migration.migrate_recorder_job(spark, root).collect()
    top = max(e["id"] for e in existing)
    new = sorted((r for r in after if r.id > top), key=lambda r: r.id)
    expect = sorted((e for e in source if statuses[e["event_id"]] == "ok" and e["event_id"] not in present),
                    key=lambda e: (e["time_fired_ts"], e["event_id"]))
    assert [r.event_id for r in new] == [e["event_id"] for e in expect]
    assert len(after) == len(existing) + len(expect)
    report = migration.migration_report_job(spark, root).first()
    inserted = len(expect)
    skipped = sum(1 for e in source if e["event_id"] in present)
    assert tuple(report) == (len(source), inserted, skipped, len(source) - inserted - skipped, len(existing) + inserted)


@pytest.mark.parametrize("name", FOLDERS)
def test_payload_statistics(spark, name):
    root = folder(name)
    pairs = {(a["alias"], a["app_id"]) for a in R.rows(root, "app_aliases")}
    apps = {app for _, app in pairs}
    since = AS_OF - dt.timedelta(hours=24)
    want = {a: [0, 0, 0] for a in apps}
    for d in R.rows(root, "recorder_data"):
        p = R.payload(d["shared_data"])
        name_ = p.get("app_name")
        if not isinstance(name_, str):
            continue
        for alias, app in pairs:
            if alias == name_:
                want[app][0] += 1
                ts = p.get("timestamp")
                parsed = R.iso_instant(ts) if isinstance(ts, str) else None
                if parsed is not None and parsed.replace(microsecond=0) > since:
                    want[app][1] += 1
                if p.get("event_name") == "app_opened":
                    want[app][2] += 1
    got = {r.app_id: [r.total_events, r.events_last_24h, r.total_opens] for r in migration.payload_statistics_job(spark, root).collect()}
    same(got, want)


@pytest.mark.parametrize("name", FOLDERS)
def test_name_and_click_repairs(spark, name):
    root = folder(name)
    rules = sorted(R.rows(root, "rename_rules"), key=lambda r: r["priority"])
    events = R.rows(root, "usage_events")
    got = {r.id: r for r in history.canonicalize_app_names_job(spark, root).collect()}
    for e in events:
        d = R.payload(e["event_data"])
        json_app = R.jtext(d.get("app_name"))
        hit = next((r for r in rules if r["alias"] == e["app_name"] or r["alias"] == json_app), None)
        r = got[e["id"]]
        if hit is None:
            assert r.event_data == e["event_data"] and r.app_name == e["app_name"]
            continue
        canonical = hit["canonical"]
        assert r.app_name == canonical
        if not R.strict_json(e["event_data"])[0] or not isinstance(json.loads(e["event_data"]), dict):
            assert r.event_data == e["event_data"]
            continue
        label = None
        for candidate, use in (
            (R.jtext(d.get("legacy_app_name_label")), True),
            (R.jtext(d.get("page_title")), True),
            (e["app_name"] if e["app_name"] != canonical else None, True),
            (json_app if json_app != canonical else None, hit["label_from_payload"]),
        ):
            if use and candidate:
                label = candidate
                break
        expected = dict(d, app_name=canonical, legacy_app_name_label=label)
        assert json.loads(r.event_data) == expected, (e, r)
    got = {r.id: r for r in history.reattribute_portal_clicks_job(spark, root).collect()}
    for e in events:
        d = R.payload(e["event_data"])
        page = R.jtext(d.get("page_url"))
        hit = e["event_name"] == "app_clicked" and e["app_name"] != "wms-portal" and page is not None and "wms-portal.example" in page.lower()
        r = got[e["id"]]
        if not hit:
            assert (r.app_name, r.event_data) == (e["app_name"], e["event_data"])
            continue
        assert r.app_name == "wms-portal"
        clicked = R.jtext(d.get("clicked_app_name")) or R.jtext(d.get("app_name")) or None
        assert json.loads(r.event_data) == dict(d, app_name="wms-portal", clicked_app_name=clicked)


@pytest.mark.parametrize("name", FOLDERS)
def test_timestamp_repair(spark, name):
    root = folder(name)
    got = {r.id: r.timestamp for r in history.repair_timestamps_job(spark, root).collect()}
    for e in R.rows(root, "usage_events"):
        ts = R.payload(e["event_data"]).get("timestamp")
        want = e["timestamp"]
        if e["timestamp"] < R.EPOCH and isinstance(ts, str) and ts:
            cleaned = ts.replace("Z", "").replace("T", " ")
            try:
                fixed = dt.datetime.fromisoformat(cleaned) if __import__("re").match(r"^\d{4}-\d{2}-\d{2}", cleaned) else None
            except ValueError:
                fixed = None
            if fixed is not None:
                want = fixed.replace(tzinfo=None)
        assert got[e["id"]] == want, (e, got[e["id"]])
    preview = {r.id: (r.json_timestamp, r.new_timestamp, r.current_timestamp) for r in history.preview_timestamp_repair_job(spark, root).collect()}
    expected = {}
    for e in R.rows(root, "usage_events"):
        ts = R.payload(e["event_data"]).get("timestamp")
        if e["timestamp"] < R.EPOCH and isinstance(ts, str) and ts:
            cleaned = ts.replace("Z", "").replace("T", " ")
            try:
                fixed = dt.datetime.fromisoformat(cleaned) if __import__("re").match(r"^\d{4}-\d{2}-\d{2}", cleaned) else None
            except ValueError:
                fixed = None
            expected[e["id"]] = (ts, fixed.replace(tzinfo=None) if fixed else None, e["timestamp"])
    same(preview, expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_dashboard_snapshot_agrees(spark, name):
    root = folder(name)
    snap = dashboard.dashboard_snapshot_job(spark, root).collect()
    cards = {r.position: r for r in dashboard.app_cards_job(spark, root).collect()}
    overall = dashboard.overall_statistics_job(spark, root).first()
    ranks = {r.position: r.rank for r in dashboard.rank_app_cards_job(spark, root).collect() if r.mode == "recent"}
    assert len(snap) == len(cards)
    for r in snap:
        c = cards[r.position]
        assert tuple(r)[:9] == tuple(c)
        assert r.rank == ranks[r.position]
        assert (r.all_total_events, r.all_events_last_24h, r.all_total_opens) == tuple(overall)[1:]
