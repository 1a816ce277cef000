"""Classifiers by held-out accuracy, archives by round trip, URL rules and neighbours by brute force."""

import base64
import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from usagelake.llm.grouping import stored
from usagelake.llm.languages import train_language_model
from usagelake.llm.nearest_vectors import DEPTH, _nearest, nearest_vectors, posting_lists
from usagelake.llm.toxicity import best_cut, train_severity_model
from usagelake.llm.url_rules import judge_urls
from usagelake.llm.web_archives import archive_pages, normalise_archives, read_archives, write_archives
from usagelake.session import scratch_path

SYLLABLES = {"aa": ["ka", "lo", "mi", "te"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["éa", "oux", "ier", "què"]}


def _invented(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, _invented(rng, lang := rng.choice(list(SYLLABLES))), lang, None) for i in range(300)]
    rows += [(1000, None, "aa", None), (1001, "", None, None), (1002, "12 34 !?", "bb", None), (1003, "ж", None, None)]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in train_language_model(docs, F.col("doc_id") % 3 != 0, per_language=50, landmarks=10).predict(docs).collect()}
    unseen = [r for r in rows[:300] if r[0] % 3 == 0]
    assert np.mean([got[r[0]].lang_pred == r[2] for r in unseen]) > 0.97
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and got[1003].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in train_language_model(docs.where("lang = 'zz'")).predict(docs).collect()} == {"und"}


def test_severity_rises_with_insults(spark):
    # The insults are made up for this test.
    rng = random.Random(5)
    insults = ["grobnik", "flurpel", "zankwit"]
    rows = []
    for i in range(400):
        words = _invented(rng, "aa").split()
        count = rng.choice([0, 0, 0, 1, 3])
        rows.append((i, " ".join(words + rng.sample(insults, count)), count))
    graded = spark.createDataFrame([(i, t, int(n > 0)) for i, t, n in rows], "doc_id bigint, text string, toxic int")
    model = train_severity_model(graded.where("doc_id % 2 = 0"))
    docs = documents(spark, [(i, t, None, None) for i, t, _ in rows] + [(900, None, None, None), (901, "", None, None)])
    got = {r.doc_id: r for r in model.predict(docs).collect()}
    assert all(got[i].toxic == (n > 0) for i, _, n in rows if i % 2) and not got[900].toxic and not got[901].toxic
    mean = [np.mean([got[i].severity for i, _, n in rows if n == k]) for k in (0, 1, 3)]
    assert mean[0] < mean[1] < mean[2]
    grades = spark.createDataFrame([(i, t, min(n, 2)) for i, t, n in rows], "doc_id bigint, text string, toxic int")
    finer = train_severity_model(grades.where("doc_id % 2 = 0"))
    got = {r.doc_id: r.severity for r in finer.predict(docs).collect()}
    assert len(finer.thresholds) == 2 and np.mean([round(got[i]) == min(n, 2) for i, _, n in rows if i % 2]) > 0.95
    assert not train_severity_model(graded.where("toxic = 0")).predict(docs).where("toxic").count()


def test_the_cut_leaves_the_fewest_texts_on_the_wrong_side():
    rng = np.random.default_rng(3)
    for _ in range(200):
        score, toxic = rng.integers(0, 6, 9).astype(float), rng.random(9) < 0.5
        wrong = [((score > c) != toxic).sum() for c in np.arange(-0.5, 6)]
        assert ((score > best_cut(score, toxic)) != toxic).sum() == min(wrong)


def test_every_archive_has_a_task_of_its_own(spark):
    records = spark.range(24).select("id", F.lit("http://a/").alias("url"), F.lit(b"x").alias("payload"), F.lit(None).cast("long").alias("refers_to")).repartition(6)
    whole = write_archives(records, scratch_path(spark, "whole"))
    ranges = normalise_archives(whole, scratch_path(spark, "members"))
    assert ranges.count() == whole.count() == 6
    assert read_archives(ranges).groupBy(F.spark_partition_id()).count().count() == 6


def test_languages_with_many_texts_without_letters(spark):
    """Letterless labelled texts do not take the places of the ones that teach."""
    rng = random.Random(7)
    rows = [(i, _invented(rng, ["aa", "bb"][i % 2]) if i % 100 < 2 else "12 34", ["aa", "bb"][i % 2], None) for i in range(4000)]
    model = train_language_model(documents(spark, rows), per_language=20, landmarks=5)
    got = {r.doc_id: r.lang_pred for r in model.predict(documents(spark, [r for r in rows if r[0] % 100 < 2])).collect()}
    assert model.languages == ["aa", "bb"] and np.mean([got[i] == ["aa", "bb"][i % 2] for i in got]) > 0.95


def test_archives_round_trip(spark):
    rows = [(1, "http://a/ö x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/", None), (4, "http://b/\r\n", ""), (5, "http://c/", "\r\n\r\nWARC/1.1\r\n" * 5000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("id", F.lit(0))
    got = {r.id: r for r in archive_pages(pages).collect()}
    first = {}
    for key, _, html in rows:
        payload = (html or "").encode()
        original = first.setdefault(payload, key)
        r = got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == key else ("revisit", original))
    assert archive_pages(pages.limit(0)).count() == 0


def test_records_become_members_that_inflate_alone(spark):
    records = spark.createDataFrame([(i, "http://a/", bytearray(b"x" * i), None) for i in range(1, 40)], "id bigint, url string, payload binary, refers_to bigint").coalesce(1)
    whole = write_archives(records, scratch_path(spark, "whole"))
    path = whole.first().archive
    data = open(path, "rb").read()
    one = zlib.decompressobj(31)
    assert one.decompress(data).count(b"WARC/1.1\r\n") == 39 and one.eof and not one.unused_data
    ranges = normalise_archives(whole, scratch_path(spark, "members"))
    archive = ranges.first().archive
    data = open(archive, "rb").read()
    for line in open(archive + ".idx"):
        offset, length, kind, _ = line.split()
        assert zlib.decompress(data[int(offset) : int(offset) + int(length)], 31).startswith(b"WARC/1.1\r\nWARC-Type: " + kind.encode())
    assert {r.id: bytes(r.payload) for r in read_archives(ranges).collect()} == {i: b"x" * i for i in range(1, 40)}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"), ("Org", "/fr/", "block"), ("org", "/fr/x", "allow"), ("x-net", "/", "block")]
    hosts = ["net", "example.net", "WWW.a.example.net", "b.example.net", "x-net", "xnet", "org", "a.b.c.org", "", "example.net:80"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/a?q=/fr/", "/fr/xy#z", "?a", "/fr/")] + [None, "", "net/", "://", "a://b://net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("rule", F.lit(1))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.partition("://")[2] if url else ""
        host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
        path = rest[len(host) :].partition("#")[0].partition("?")[0]
        fits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in rules if ("." + host.lower()).endswith("." + h.lower()) and path.startswith(p)]
        best = max(fits) if fits else (0, 0, None, "allow")
        assert got[i] == (host.lower(), path, best[2], best[3]), url


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 8)) + 4 * rng.normal(size=(12, 8))[rng.integers(0, 12, 1500)]
    points[100:130] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 8), (5003, [1.0, None] + [1.0] * 6), (5004, [float("nan")] * 8), (5005, [float("inf")] * 8), (5006, [1.0] * 7), (None, [1.0] * 8)]
    frame = stored(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("list", F.lit(1)), "test-vectors")
    got = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        assert r.score == np.sum(points[r.vec_id] * points[r.query_id]) or abs(r.score - points[r.vec_id] @ points[r.query_id]) < 1e-9
        got.setdefault(r.query_id, []).append(r.vec_id)
    found = 0
    for q in range(0, 1500, 20):
        scores = np.round(points @ points[q], 9)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        found += len(set(best) & set(got[q]))
    assert len(got) == 75 and found >= 0.9 * 750
    assert nearest_vectors(frame.limit(0), F.col("vec_id") > 0).count() == 0


@pytest.mark.parametrize("count, shortest, longest", [(50_000, 0.5, 2), (300_000, 1, 1)])
def test_nearest_vectors_in_many_lists(spark, tmp_path, count, shortest, longest):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(count, 64))
    points *= (rng.uniform(shortest, longest, count) / np.linalg.norm(points, axis=1))[:, None]
    pq.write_table(pa.table({"vec_id": np.arange(count), "embedding": pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * 64, points.ravel())}), f"{tmp_path}/vectors.parquet", row_group_size=20_000)
    step = count // 100
    got = nearest_vectors(spark.read.parquet(f"{tmp_path}/vectors.parquet"), F.col("vec_id") % step == 0).groupBy("query_id").agg(F.collect_list("vec_id").alias("found")).collect()
    scores = points[::step] @ points.T
    scores[np.arange(100), np.arange(100) * step] = -np.inf
    best = np.argpartition(-scores, 20, axis=1)[:, :20]
    recall = sum(len(set(best[r.query_id // step]) & set(r.found)) for r in got) / best.size
    assert recall >= 0.95, recall


def test_queries_meet_a_part_of_all_vectors(spark):
    """Whole lists read, with vectors that stand in several of them counted each time."""
    rng = np.random.default_rng(9)
    shares = []
    for count in (4_000, 40_000):
        points = rng.normal(size=(count, 64))
        frame = stored(spark.createDataFrame(pa.table({"vec_id": np.arange(count), "embedding": pa.ListArray.from_arrays(np.arange(count + 1, dtype=np.int32) * 64, points.ravel())})), "shared-vectors")
        held, asked = posting_lists(frame, F.col("vec_id") % (count // 100) == 0, **DEPTH)
        met = held.groupBy("list").count().join(asked.groupBy("list").agg(F.count("*").alias("queries")), "list").agg(F.sum(F.col("count") * F.col("queries"))).first()[0]
        shares.append(met / count / 100)
    assert shares[1] < 0.75 and shares[1] < shares[0], shares


def test_a_task_passes_on_only_the_best_of_all_its_lists():
    rng = np.random.default_rng(10)
    points = rng.integers(-3, 4, (400, 4)).astype(float)
    rows = [(i // 40, 0, 0, i, points[i]) for i in range(400)] + [(n, 0, 1, q, points[q]) for n in range(10) for q in (0, 7, 7, 399)]
    columns = zip(*sorted(rows, key=lambda r: r[0]))
    batch = pa.RecordBatch.from_arrays([pa.array(list(c)) for c in columns], ["list", "part", "asks", "vec_id", "embedding"])
    got = [r for b in _nearest(5)(iter([batch.slice(0, 101), batch.slice(101)])) for r in b.to_pylist()]
    want = []
    for q in (0, 7, 399):
        best = sorted((-points[i] @ points[q], i) for i in range(400) if i != q)[:5]
        want += [{"query_id": q, "vec_id": i, "score": -s} for s, i in best]
    assert got == want
