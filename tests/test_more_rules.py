"""Brute-force checks of ranking, folding, legacy feeds, previews and patches."""

from __future__ import annotations

import datetime as dt
import json
import os
import unicodedata

import pytest

from tests import rules as R
from tests.oracle import assert_same
from usagelake.operators import feeds
from usagelake.operators.stats import folded_name
from usagelake.plans import dashboard, history, migration
from usagelake.plans.defaults import AS_OF
from usagelake.sources.tables import read_events

FOLDERS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def fold(name: str) -> str:
    plain = unicodedata.normalize("NFKC", name)
    bare = "".join(c for c in unicodedata.normalize("NFD", plain) if unicodedata.category(c) != "Mn")
    return bare.lower().rstrip(" ")


@pytest.mark.parametrize("name", FOLDERS)
def test_folded_statistics(spark, name):
    root = folder(name)
    since = AS_OF - dt.timedelta(hours=24)
    groups: dict[str, list] = {}
    for e in R.rows(root, "usage_events"):
        g = groups.setdefault(fold(e["app_name"]), [None, 0, 0, 0])
        g[0] = e["app_name"] if g[0] is None or e["app_name"].encode() < g[0].encode() else g[0]
        g[1] += 1
        g[2] += e["timestamp"] >= since
        g[3] += R.payload(e["event_data"]).get("event_name") == "app_opened"
    want = {g[0]: tuple(g[1:]) for g in groups.values()}
    got = {r.app_name: (r.total_events, r.events_last_24h, r.total_opens) for r in dashboard.statistics_by_app_folded_job(spark, root).collect()}
    assert got == want


def test_folded_names():
    names = ["QC-Ínspect ", "ｙａｒｄ\u3000", "yard\u00a0", "Straße", "strasse", "Ærø"]
    assert [folded_name(n) for n in names] == ["qc-inspect", "yard", "yard", "straße", "strasse", "ærø"]


@pytest.mark.parametrize("name", FOLDERS)
def test_rank_modes(spark, name):
    root = folder(name)
    cards = {r.position: r for r in dashboard.app_cards_job(spark, root).collect()}
    last = {r.position: r.last_event_at for r in dashboard.last_activity_by_app_job(spark, root).collect()}
    ranked = {}
    for r in dashboard.rank_app_cards_job(spark, root).collect():
        ranked.setdefault(r.mode, {})[r.rank] = r.position
    positions = sorted(cards)
    keys = {
        "recent": lambda p: (-last[p].timestamp() if last[p] else 0, p),
        "24h": lambda p: (-cards[p].events_last_24h, p),
        "events": lambda p: (-cards[p].total_events, p),
        "opens": lambda p: (-cards[p].total_opens, p),
        "alphabetical": lambda p: (fold(cards[p].name), p),
        "manual": lambda p: (["sku_lookup", "pick_path", "yard_board"].index(cards[p].app_id)
                             if cards[p].app_id in ("sku_lookup", "pick_path", "yard_board") else 99, p),
    }
    for mode, key in keys.items():
        want = sorted(positions, key=key)
        assert [ranked[mode][i + 1] for i in range(len(positions))] == want, mode


def _sqlite_order(p: dict, data_id: int):
    ts = p.get("timestamp")
    if isinstance(ts, bool):
        return (1, None, -float(ts), -data_id)
    if isinstance(ts, (int, float)):
        return (1, None, -float(ts), -data_id)
    if isinstance(ts, str):
        return (0, _Desc(ts.encode()), 0, -data_id)
    if isinstance(ts, (dict, list)):
        return (0, _Desc(R.jtext(ts).encode()), 0, -data_id)
    return (2, None, 0, -data_id)


class _Desc:
    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


@pytest.mark.parametrize("name", FOLDERS)
def test_recent_payloads_json(spark, name):
    root = folder(name)
    pairs = {(a["alias"], a["app_id"]) for a in R.rows(root, "app_aliases")}
    lists: dict[str, list] = {a: [] for _, a in pairs}
    lists["all_apps"] = []
    for d in R.rows(root, "recorder_data"):
        ok, p = R.strict_json(d["shared_data"])
        if not ok or not isinstance(p, dict):
            continue
        item = (_sqlite_order(p, d["data_id"]), {k: p.get(k) for k in ("event_name", "timestamp", "org", "app_name")})
        lists["all_apps"].append(item)
        for alias, app in pairs:
            if isinstance(p.get("app_name"), str) and p["app_name"] == alias:
                lists[app].append(item)
    got = {r.app_id: json.loads(r.events) for r in migration.recent_payloads_json_job(spark, root).collect()}
    assert set(got) == set(lists)
    for app, items in lists.items():
        items.sort(key=lambda x: x[0])
        assert got[app] == [x[1] for x in items[:15]], app
    for r in migration.recent_payloads_json_job(spark, root).collect():
        for obj in json.loads(r.events):
            assert list(obj) == ["event_name", "timestamp", "org", "app_name"]


@pytest.mark.parametrize("name", FOLDERS)
def test_browse_and_counts_by_app(spark, name):
    root = folder(name)
    types = {t["event_type_id"] for t in R.rows(root, "recorder_types") if t["event_type"] == "app_usage_event"}
    data = {d["data_id"]: d["shared_data"] for d in R.rows(root, "recorder_data")}
    typed = sorted((e for e in R.rows(root, "recorder_events") if e["event_type_id"] in types),
                   key=lambda e: (-e["time_fired_ts"], -e["event_id"]))[:10]
    got = [tuple(r) for r in migration.browse_recorder_job(spark, root).collect()]
    got.sort()
    want = []
    for i, e in enumerate(typed):
        ok, p = R.strict_json(data.get(e["data_id"]))
        p = p if ok and isinstance(p, dict) else {}
        ts = R.EPOCH + dt.timedelta(microseconds=round(e["time_fired_ts"] * 1_000_000))
        want.append((i + 1, e["event_id"], ts, R.jtext(p.get("app_name")), R.jtext(p.get("event_name"))))
    assert got == want
    counts = migration.migration_counts_by_app_job(spark, root).collect()
    decoded = migration.decode_recorder_job(spark, root).filter("status = 'ok'").collect()
    source: dict[str, int] = {}
    for r in decoded:
        source[r.app_name] = source.get(r.app_name, 0) + 1
    src = sorted(source.items(), key=lambda kv: kv[0].encode())
    got_src = sorted((r.rank, r.app_name, r.events) for r in counts if r.side == "source")
    assert got_src == [(i + 1, a, n) for i, (a, n) in enumerate(src)]
    after = migration.migrate_recorder_job(spark, root).groupBy("app_name").count().collect()
    tgt = sorted(((r["app_name"], r["count"]) for r in after), key=lambda kv: (-kv[1], kv[0].encode()))
    got_tgt = sorted((r.rank, r.app_name, r.events) for r in counts if r.side == "target")
    assert got_tgt == [(i + 1, a, n) for i, (a, n) in enumerate(tgt)]


@pytest.mark.parametrize("name", FOLDERS)
def test_previews_audit_and_patch(spark, name):
    root = folder(name)
    events = R.rows(root, "usage_events")
    preview = {r.id: r for r in history.preview_name_repair_job(spark, root).collect()}
    repaired = {r.id: r for r in history.canonicalize_app_names_job(spark, root).collect()}
    changed = {e["id"] for e in events if repaired[e["id"]].app_name != e["app_name"] or repaired[e["id"]].event_data != e["event_data"]}
    assert set(preview) >= changed
    for i, r in preview.items():
        assert repaired[i].app_name == r.new_app_name
        label = json.loads(repaired[i].event_data).get("legacy_app_name_label") if R.strict_json(repaired[i].event_data)[0] else None
        if R.payload(repaired[i].event_data):
            assert label == r.new_label
    early = [e for e in events if e["timestamp"] < R.EPOCH]
    audit = {r.phase: r for r in history.audit_early_timestamps_job(spark, root).collect()}
    assert audit["before"].records == len(early)
    fixed = history.repair_timestamps_job(spark, root).collect()
    still = [r.timestamp for r in fixed if r.timestamp < R.EPOCH]
    assert audit["after"].records == len(still)
    assert audit["after"].min_timestamp == (min(still) if still else None)
    got = {r.id: r.event_data for r in history.patch_payload_job(spark, root).collect()}
    for e in events:
        ok, p = R.strict_json(e["event_data"])
        if e["event_name"] == "session_timeout" and ok and isinstance(p, dict):
            assert json.loads(got[e["id"]]) == dict(p, reviewed=True, org=None)
        else:
            assert got[e["id"]] == e["event_data"]


def test_neighbours_across_small_buckets(spark, sf001):
    ev = read_events(spark, sf001)
    small = feeds.event_neighbours(ev, bucket_size=97)
    assert_same(small, dashboard.EVENT_NEIGHBOURS_SQL, sf001)


def test_repairs_are_idempotent(spark, sf001):
    from usagelake.operators import repair
    from usagelake.sources.tables import read_table

    first = history.repair_history_job(spark, sf001)
    rules = read_table(spark, sf001, "rename_rules")
    names = repair.canonicalize_app_names(first, rules)
    second = repair.repair_timestamps(repair.reattribute_clicks(names, "wms-portal", "wms-portal.example"))
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in second.collect())
