"""Properties of the distributed ordering helpers on generated inputs.

Inputs are small generated tables, including heavy repeats of one key and
tiny bucket sizes so that bucket edges and multi-partition offsets are hit.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from usagelake.operators.ordinal import global_ordinal, id_neighbours, kth_smallest, ordinal_by_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids_strategy = st.lists(st.integers(min_value=-50, max_value=400), min_size=0, max_size=60, unique=True)
apps_strategy = st.sampled_from(["hot", "hot", "hot", "a", "b", ""])


@SETTINGS
@given(ids=ids_strategy, data=st.data())
def test_neighbours_match_sorted_order(spark, ids, data):
    apps = [data.draw(apps_strategy) for _ in ids]
    size = data.draw(st.sampled_from([1, 3, 7, 1000]))
    df = spark.createDataFrame(list(zip(ids, apps)), "id long, app_name string").repartition(3)
    got = {r.id: (r.prev_id, r.next_id) for r in id_neighbours(df, None, bucket_size=size).collect()}
    ordered = sorted(ids)
    want = {v: (ordered[i - 1] if i else None, ordered[i + 1] if i + 1 < len(ordered) else None) for i, v in enumerate(ordered)}
    assert got == want
    got = {r.id: (r.p, r.n) for r in id_neighbours(df, "app_name", "p", "n", bucket_size=size).collect()}
    want = {}
    for app in set(apps):
        mine = sorted(i for i, a in zip(ids, apps) if a == app)
        for k, v in enumerate(mine):
            want[v] = (mine[k - 1] if k else None, mine[k + 1] if k + 1 < len(mine) else None)
    assert got == want


@SETTINGS
@given(ids=ids_strategy, size=st.sampled_from([1, 4, 16, 1 << 20]))
def test_ordinal_by_key_is_rank(spark, ids, size):
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(4)
    got = {r.k: r.rank for r in ordinal_by_key(df, "k", "rank", bucket_size=size).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}


@SETTINGS
@given(rows=st.lists(st.tuples(apps_strategy, st.integers(0, 5)), min_size=0, max_size=50))
def test_global_ordinal_is_a_total_ranking(spark, rows):
    data = [(i, a, t) for i, (a, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, app string, t long")
    order = [F.col("app").asc(), F.col("t").desc(), F.col("id").desc()]
    got = {r.id: r.rank for r in global_ordinal(df, order, "rank", partitions=3).collect()}
    ranked = sorted(data, key=lambda r: (r[1], -r[2], -r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ranked)}


@SETTINGS
@given(values=st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=40), data=st.data())
def test_kth_smallest(spark, values, data):
    k = data.draw(st.integers(1, len(values)))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert kth_smallest(df, "v", k, fanout=4) == sorted(values)[k - 1]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from usagelake.plans import dashboard, ingestion, migration

    jobs = [
        dashboard.statistics_by_app_job,
        dashboard.events_by_app_sorted_job,
        dashboard.event_neighbours_job,
        dashboard.recent_events_by_app_job,
        ingestion.ingest_http_bodies_job,
        migration.migrate_recorder_job,
    ]
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        results = []
        for n in ("1", "3", "13"):
            spark.conf.set(key, n)
            results.append([sorted(map(tuple, job(spark, sf001).collect())) for job in jobs])
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1] == results[2]
