"""Edge cases on small rows built here (all names, orgs and payloads are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from usagelake import schema as S
from usagelake.functions import json as J
from usagelake.operators import enrich, feeds, ingest, migrate, repair, roster, stats

T0 = dt.datetime(2024, 1, 31)
RECEIVED = dt.datetime(2024, 2, 1, 12, 0, 0, 123456)


def events(spark, rows):
    """Event rows from partial dicts; unspecified columns get plain defaults."""
    full = []
    for i, r in enumerate(rows, start=1):
        base = {
            "id": i,
            "event_id": None,
            "event_name": "page_view",
            "app_name": "a",
            "org": None,
            "timestamp": T0,
            "event_data": "{}",
            "created_at": T0,
            "updated_at": T0,
        }
        base.update(r)
        full.append(tuple(base[c] for c in S.EVENT_COLUMNS))
    return spark.createDataFrame(full, S.EVENTS)


def bodies(spark, texts):
    return spark.createDataFrame([(i, t, RECEIVED) for i, t in enumerate(texts, start=1)], S.RAW_BODIES)


def test_body_classification(spark):
    texts = ["{bad", "null", "42", '"x"', "{}", "[1]", None, "", "  ", '{"a":1}}', '{"a":1} x', ' {"a": 1} ',
             '{"app_name": "' + "n" * 255 + '"}', '{"app_name": "' + "n" * 256 + '"}', '{"a":1,"a":2}']
    out = {r.seq: r for r in ingest.classify_bodies(bodies(spark, texts)).collect()}
    reasons = [out[i + 1].reason for i in range(len(texts))]
    assert reasons == ["invalid_json", "not_object", "not_object", "not_object", None, None, "not_object",
                       "invalid_json", "invalid_json", "invalid_json", "invalid_json", None, None, "too_long", None]
    assert (out[5].app_name, out[5].event_name, out[5].timestamp) == ("unknown", "unknown", RECEIVED.replace(microsecond=123000))
    assert (out[6].app_name, out[6].event_name) == ("unknown", "unknown")
    assert json.loads(out[15].event_data) == {"a": 2}


def test_live_fields(spark):
    texts = [
        '{"app_name": "", "org": 7}',
        '{"timestamp": 1704067200000}',
        '{"timestamp": 0}', '{"timestamp": ""}', '{"timestamp": "junk"}', '{"timestamp": "10:30:00"}', '{"timestamp": 9e18}',
        '{"timestamp": "2024-01-05T10:00:00.500+02:00"}',
        '{"timestamp": false}', '{"timestamp": null}', '{"timestamp": "2024-01-05T10:00:00"}', '{"timestamp": "2024-01-05T10:00:00.1234Z"}',
    ]
    out = {r.seq: r for r in ingest.classify_bodies(bodies(spark, texts)).collect()}
    assert (out[1].app_name, out[1].org) == ("", "7")
    assert out[2].timestamp == dt.datetime(2024, 1, 1)
    for seq in (3, 4, 5, 6, 7, 9, 10):
        assert out[seq].timestamp == RECEIVED.replace(microsecond=123000), texts[seq - 1]
    assert out[8].timestamp == dt.datetime(2024, 1, 5, 8, 0, 0, 500000)
    assert out[11].timestamp == dt.datetime(2024, 1, 5, 10)
    assert out[12].timestamp == dt.datetime(2024, 1, 5, 10, 0, 0, 123000)


def test_logger_and_webhook_times(spark):
    bus = spark.createDataFrame(
        [
            (1, "app_usage_event", '{"timestamp": "2024-01-05T10:00:00.500+02:00"}', RECEIVED),
            (2, "app_usage_event", '{"timestamp": "2024-01-05T10:00:00+02:00"}', RECEIVED),
            (3, "app_usage_event", '{"app_name": null}', RECEIVED),
            (3, "app_usage_event", '{"app_name": null}', RECEIVED),
            (4, "app_usage_event", '{"org": "", "timestamp": 1704067200}', RECEIVED),
            (5, "state_changed", "{}", RECEIVED),
        ],
        S.BUS_MESSAGES,
    )
    out = {r.seq: r for r in ingest.normalize_bus_messages(bus).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1].timestamp == dt.datetime(2024, 1, 5, 10)
    assert out[2].timestamp == RECEIVED.replace(microsecond=0)
    assert out[3].reason == "null_name"
    assert (out[4].org, out[4].app_name, out[4].timestamp) == (None, "unknown", RECEIVED.replace(microsecond=0))
    hooks = bodies(spark, ['{"event": {"org": ""}}', '{"org": 0, "app_name": 5}', "[1]", '{"event": "x", "org": "B"}'])
    out = {r.seq: r for r in ingest.normalize_webhook_bodies(hooks).collect()}
    assert set(out) == {1, 2, 4}
    assert (out[1].app_name, out[1].event_name, out[1].org) == ("", "", None)
    assert (out[2].org, out[2].app_name) == (None, "5")
    assert out[4].org == "B" and json.loads(out[4].event_data) == {"event": "x", "org": "B"}


def test_counters_edges(spark):
    as_of = dt.datetime(2024, 1, 31)
    rows = [
        {"timestamp": as_of - dt.timedelta(hours=24), "event_name": "app_opened"},
        {"timestamp": as_of - dt.timedelta(hours=24, microseconds=1), "event_name": "App_Opened"},
        {"timestamp": as_of + dt.timedelta(hours=1), "event_name": "app_opened "},
    ]
    ev = events(spark, rows)
    assert tuple(stats.statistics_by_app(ev, as_of).first()) == ("a", 3, 2, 1)
    empty = ev.limit(0)
    assert tuple(stats.overall_statistics(empty, as_of).first()) == ("all_apps", 0, 0, 0)
    assert tuple(stats.app_statistics(ev, "nope", as_of).first()) == ("nope", 0, 0, 0)


def test_feeds_and_navigation(spark):
    ev = events(spark, [{"id": 1, "app_name": "a"}, {"id": 5, "app_name": "b"}, {"id": 9, "app_name": "a"}])
    assert feeds.recent_events(ev, None, 1).first().id == 9
    assert [r.id for r in feeds.recent_events_by_app(ev, 1).orderBy("app_name").collect()] == [9, 5]
    assert feeds.adjacent_event(ev, 1, "next").first().adjacent_id == 5
    assert feeds.adjacent_event(ev, 1, "next", "a").first().adjacent_id == 9
    assert feeds.adjacent_event(ev, 9, "next", "a").first().adjacent_id is None
    assert feeds.adjacent_event(ev, 3, "previous").first().adjacent_id == 1
    n = {r.id: tuple(r)[2:] for r in feeds.event_neighbours(ev, bucket_size=4).collect()}
    assert n == {1: (None, 5, None, 9), 5: (1, 9, None, None), 9: (5, None, 1, None)}
    try:
        feeds.adjacent_event(ev, 1, "up")
        raise AssertionError("unknown direction accepted")
    except ValueError:
        pass
    try:
        feeds.recent_events(ev, None, -1)
        raise AssertionError("negative limit accepted")
    except ValueError:
        pass


def test_latest_of_active_apps_ties(spark):
    t = dt.datetime(2024, 1, 2)
    ev = events(spark, [{"timestamp": t}, {"timestamp": t}, {"timestamp": t - dt.timedelta(days=1)}])
    assert sorted(r.id for r in feeds.latest_of_active_apps(ev).collect()) == [1, 2]


def test_cards_and_names(spark):
    ros = spark.createDataFrame(
        [
            (1, "first_app", "First App", "x", None, ["dup"]),
            (2, "second_app", "Second App", "y", "second", ["dup"]),
            (3, "idle_app", "Idle App", "z", "idle", None),
        ],
        S.APP_ROSTER,
    )
    ev = events(spark, [{"app_name": "first-app"}, {"app_name": "second"}, {"app_name": "dup"}, {"app_name": "elsewhere"}, {"app_name": ""}])
    cards = {r.app_id: r for r in roster.app_cards(ev, ros, T0).collect()}
    assert set(cards) == {"first_app", "second_app", "idle_app"}
    assert (cards["idle_app"].total_events, cards["idle_app"].recent) == (0, [])
    assert cards["first_app"].app_key == "first-app" and cards["first_app"].total_events == 1
    names = {r.id: r.display_name for r in roster.display_names(ev, ros).collect()}
    assert names == {1: "First App", 2: "Second App", 3: "First App", 4: "elsewhere", 5: "Unknown App"}
    alpha = spark.createDataFrame([(1, "s", "SKU Lookup", 0, 0, 0, T0), (2, "c", "Scanner", 0, 0, 0, T0)],
                                  "position int, app_id string, name string, total_events long, events_last_24h long, total_opens long, last_event_at timestamp_ntz")
    ranked = roster.rank_cards(alpha, modes=("alphabetical",)).orderBy("rank").collect()
    assert [r.name for r in ranked] == ["Scanner", "SKU Lookup"]


def test_titles_and_local_time(spark):
    ev = events(spark, [{"event_name": "load_ASN_re-try", "timestamp": dt.datetime(2025, 12, 8, 2, 40, 26)}])
    assert enrich.with_event_title(ev).first().title == "Load ASN Re-Try"
    r = enrich.with_local_time(ev, "America/New_York").first()
    assert (r.local_date, r.local_time) == ("12/07", "21:40")
    as_of = dt.datetime(2024, 1, 10, 12)
    aged = events(spark, [{"timestamp": as_of - dt.timedelta(days=3)}, {"timestamp": as_of - dt.timedelta(days=4)}])
    assert [(r.age_days, r.is_old) for r in enrich.with_age(aged, as_of, "America/New_York").orderBy("id").collect()] == [(3, False), (4, True)]


def test_repairs(spark):
    ev = events(spark, [{"event_data": '{"a": {"n": 1}}'}])
    patched = repair.patch_payload(ev, F.lit(True), {"b": J.json_literal(None)}).first().event_data
    assert json.loads(patched) == {"a": {"n": 1}, "b": None}
    rules = spark.createDataFrame([(1, "old_name", "new-name", True), (2, "Old-Name", "new-name", False)], S.RENAME_RULES)
    ev = events(
        spark,
        [
            {"app_name": "new-name", "event_data": '{"app_name": "old_name"}'},
            {"app_name": "new-name", "event_data": '{"app_name": "Old-Name"}'},
            {"app_name": "untouched", "event_data": '{"app_name":"x",  "n": 1.50}'},
        ],
    )
    out = {r.id: r for r in repair.canonicalize_app_names(ev, rules).collect()}
    assert json.loads(out[1].event_data) == {"app_name": "new-name", "legacy_app_name_label": "old_name"}
    assert json.loads(out[2].event_data) == {"app_name": "new-name", "legacy_app_name_label": None}
    assert out[3].event_data == '{"app_name":"x",  "n": 1.50}'
    clicks = events(spark, [{"event_name": "app_clicked", "app_name": "x", "event_data": '{"app_name": "Y", "page_url": "https://PORTAL.example/"}'}])
    r = repair.reattribute_clicks(clicks, "portal", "portal.example").first()
    assert r.app_name == "portal" and json.loads(r.event_data) == {"app_name": "portal", "page_url": "https://PORTAL.example/", "clicked_app_name": "Y"}
    early = dt.datetime(1969, 12, 31, 19, 29, 25)
    times = events(
        spark,
        [
            {"timestamp": early, "event_data": '{"timestamp": "2024-01-05T10:00:00.500+02:00"}'},
            {"timestamp": early, "event_data": "{}"},
            {"timestamp": early, "event_data": '{"timestamp": ""}'},
            {"timestamp": early, "event_data": '{"timestamp": "junk"}'},
        ],
    )
    fixed = [r.timestamp for r in repair.repair_timestamps(times).orderBy("id").collect()]
    assert fixed == [dt.datetime(2024, 1, 5, 10, 0, 0, 500000), early, early, early]
    kept = repair.delete_events(events(spark, [{"app_name": "t", "org": None}, {"app_name": "t", "org": "X"}]), (F.col("app_name") == "t") & (F.col("org") != "K"))
    assert [r.id for r in kept.collect()] == [1]


def test_recorder_edges(spark):
    rec = spark.createDataFrame([(1, 100.5, 3, 10), (2, 101.0, 3, None), (3, 102.0, 3, 99), (4, 103.0, 3, 11), (5, 104.0, 3, 12)], S.RECORDER_EVENTS)
    data = spark.createDataFrame([(10, ""), (11, "{bad"), (12, "42")], S.RECORDER_DATA)
    types = spark.createDataFrame([(3, "app_usage_event")], S.RECORDER_TYPES)
    joined = migrate.join_recorder(rec, data, types)
    assert sorted(r.event_id for r in joined.collect()) == [1, 4, 5]
    browsed = {r.event_id: r for r in migrate.browse_recorder(rec, data, types, 10).collect()}
    assert set(browsed) == {1, 2, 3, 4, 5} and browsed[2].app_name is None
    decoded = {r.event_id: r for r in migrate.decode_recorder(joined).collect()}
    assert (decoded[1].status, decoded[1].app_name, decoded[1].event_data) == ("ok", "unknown", "{}")
    assert (decoded[4].status, decoded[5].status) == ("invalid_json", "not_object")
    ev = events(spark, [{"id": 7}])
    first = migrate.migration_rows(migrate.decode_recorder(joined), ev, 7, T0)
    assert [(r.id, r.event_id) for r in first.collect()] == [(8, 1)]
    after = ev.unionByName(first)
    assert migrate.migration_rows(migrate.decode_recorder(joined), after, 8, T0).count() == 0


def test_legacy_sensor_edges(spark):
    as_of = dt.datetime(2024, 1, 31)
    data = spark.createDataFrame(
        [(1, '{"app_name": "a1", "timestamp": "2024-01-30T00:00:00Z", "event_name": "app_opened"}'),
         (2, '{"app_name": "a1", "timestamp": "2024-01-30T00:00:01"}')],
        S.RECORDER_DATA,
    )
    aliases = spark.createDataFrame([("a1", "app_a"), ("a1", "app_a"), ("b1", "app_b")], S.APP_ALIASES)
    got = {r.app_id: tuple(r)[1:] for r in migrate.payload_statistics(data, aliases, as_of).collect()}
    assert got == {"app_a": (2, 1, 1), "app_b": (0, 0, 0)}
    lists = {r.app_id: json.loads(r.events) for r in migrate.recent_payloads_json(data, aliases, 15).collect()}
    assert lists["app_b"] == []
    assert [x["timestamp"] for x in lists["app_a"]] == ["2024-01-30T00:00:01", "2024-01-30T00:00:00Z"]
    assert lists["app_a"][1] == {"event_name": "app_opened", "timestamp": "2024-01-30T00:00:00Z", "org": None, "app_name": "a1"}


def test_constraints(spark):
    ev = events(spark, [{"app_name": "x" * 256, "org": "o" * 300}, {"app_name": "ok", "org": " "}])
    assert sorted((r.id, r.reason) for r in ingest.check_constraints(ev).collect()) == [(1, "long_app_name"), (1, "long_org")]


def test_batch_ingest_runs_once(spark, tmp_path):
    from usagelake.plans.ingestion import ingest_bodies

    raw = bodies(spark, ['{"app_name": "a"}', "{bad", '{"app_name": "b"}'])
    target, quarantine = str(tmp_path / "target"), str(tmp_path / "quarantine")
    first, bad = ingest_bodies(raw, 100, target, quarantine)
    again, bad_again = ingest_bodies(raw, 100, target, quarantine)
    assert sorted((r.seq, r.id) for r in again.collect()) == [(1, 101), (3, 102)]
    assert bad_again.count() == 1


def test_of_rules_with_one_alias_the_lower_priority_applies(spark):
    ev = events(spark, [{"id": 1, "app_name": "old", "event_data": "{}"}, {"id": 2, "app_name": "other", "event_data": "{}"}])
    rules = spark.createDataFrame([(2, "old", "late", False), (1, "old", "early", False)], "priority int, alias string, canonical string, label_from_payload boolean")
    assert sorted((r.id, r.app_name) for r in repair.canonicalize_app_names(ev, rules).collect()) == [(1, "early"), (2, "other")]


def test_loading_both_feeds_twice_adds_each_row_once(spark, tmp_path):
    from usagelake.plans.ingestion import load_feeds

    table, ledger, quarantine = (str(tmp_path / n) for n in ("table", "ledger", "quarantine"))
    events(spark, [{"id": 7}]).write.parquet(table)
    raw = bodies(spark, ['{"app_name": "a"}', "{bad", '{"app_name": "b"}'])
    bus = spark.createDataFrame([(5, "app_usage_event", '{"app_name": "c"}', T0), (6, "app_usage_event", '{"app_name": null}', T0)], S.BUS_MESSAGES)
    for _ in range(2):
        loaded = load_feeds(table, raw, bus, ledger, quarantine)
        assert loaded.schema == S.EVENTS
        assert sorted((r.id, r.app_name) for r in loaded.filter("id > 7").collect()) == [(8, "a"), (9, "b"), (10, "c")]
        assert loaded.count() == 4 and spark.read.parquet(quarantine).count() == 2


def test_projected_numbers_keep_their_spelling(spark):
    data = [('{"org": 7.0}', "7.0"), ('{"org":1e3,"ORG":2}', "1e3"), ('{"org":1.50, "org":-0.10}', "-0.10"), ('{"org":12345678901234567890123}', "12345678901234567890123"), ('{"org":true}', "true"), ('{"org":{"b":1,"a":2}}', '{"a":2,"b":1}')]
    rows = events(spark, [{"id": i, "event_data": d} for i, (d, _) in enumerate(data)] + [{"id": 50, "event_data": '{"url_params":{"ORG":2.00}}'}])
    got = {r.id: r for r in enrich.project_payload(rows).collect()}
    assert [got[i].org for i in range(len(data))] == [want for _, want in data] and got[50].url_org == "2.00"
