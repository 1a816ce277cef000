"""The command-line runner lists jobs and runs one."""

from __future__ import annotations

from usagelake.__main__ import jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out
    for name in ("statistics_by_app", "ingest_http_bodies", "migrate_recorder", "repair_history"):
        assert name in listed
    assert len(jobs()) >= 60


def test_runs_a_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "stats")
    main(["statistics_by_app", sf001, "--out", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/usage_events.parquet").select("app_name").distinct().count()


def test_parameters_take_the_type_of_their_default(spark, sf001, capsys):
    import datetime as dt

    from usagelake.plans import dashboard
    from usagelake.__main__ import convert

    assert convert(dashboard.app_statistics_job, "as_of", "2026-04-07T00:00:00") == dt.datetime(2026, 4, 7)
    assert convert(dashboard.recent_events_by_app_job, "n", "3") == 3
    assert convert(dashboard.subset_totals_job, "apps", "a,b") == ("a", "b")
    main(["app_statistics", sf001, "--param", "app=no-such-app"])
    assert "no-such-app" in capsys.readouterr().out
