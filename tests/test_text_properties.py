"""Generated strings through the column functions versus plain-Python rules.

Each example is a batch of generated strings evaluated in one Spark job.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import rules as R
from usagelake.functions import json as J

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**12, 10**12) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=8,
)
trailers = st.sampled_from(["", " ", "\n", "}", "]", ",0]", ", 1", "x", "{}", "]]", " // c", "\t,\t[1]"])
leaders = st.sampled_from(["", " ", "\n\t", " "])


def evaluate(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in df.select("i", expr(F.col("t"))).orderBy("i").collect()]


@SETTINGS
@given(docs=st.lists(st.tuples(leaders, json_values, trailers, st.booleans()), min_size=1, max_size=40))
def test_strict_document_matches_json_loads(spark, docs):
    texts = [lead + json.dumps(v, separators=(",", ":") if compact else (", ", ": ")) + tail for lead, v, tail, compact in docs]
    got = evaluate(spark, texts, J.is_strict_document)
    want = [R.strict_json(t)[0] for t in texts]
    assert got == want, [(t, g, w) for t, g, w in zip(texts, got, want) if g != w][:3]


names = st.text(alphabet=st.sampled_from(list("abcXYZ019_- .éß/") + ["é", "ı"]), max_size=12)


spaced = st.text(alphabet=st.sampled_from([" ", "\t", "\n", " ", "　", "﻿", " ", "a", "b", "\u0085"]), max_size=10)


hosts = st.lists(st.sampled_from(["www", "WWW", "my", "app", "wm", "WM", "x", "a1"]), min_size=1, max_size=3)
joiners = st.sampled_from(["-", "_", "--", "."])
suffixes = st.sampled_from(["", ".vercel.app", ".netlify.app", ".github.io", ".example.com"])
paths = st.sampled_from(["", "/", "/x", "?q=1", "#f", ":8080/p"])


stamps = st.tuples(
    st.integers(1900, 2100), st.integers(1, 13), st.integers(1, 31), st.sampled_from(["T", " "]),
    st.integers(0, 24), st.integers(0, 59), st.integers(0, 59),
    st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+02:00", "-05:00", "+0530", "-08"]),
)


@SETTINGS
@given(parts=st.lists(stamps, min_size=1, max_size=40))
def test_iso_instant_matches_rule(spark, parts):
    from usagelake.functions.time import iso_instant

    texts = [f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}" for y, mo, d, sep, h, mi, s, frac, zone in parts]
    got = evaluate(spark, texts, iso_instant)
    want = [R.iso_instant(t) for t in texts]
    assert got == want, [(t, g, w) for t, g, w in zip(texts, got, want) if g != w][:3]


@SETTINGS
@given(parts=st.lists(stamps, min_size=1, max_size=40))
def test_logger_time_matches_rule(spark, parts):
    from usagelake.functions.time import logger_time

    texts = [f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{zone}" for y, mo, d, sep, h, mi, s, frac, zone in parts]
    assert evaluate(spark, texts, logger_time) == [R.logger_time(t) for t in texts]


objects = st.dictionaries(st.sampled_from(["org", "reviewed", "a", "b", "A", "app_name"]), json_values, max_size=5)


@SETTINGS
@given(docs=st.lists(objects, min_size=1, max_size=30))
def test_payload_patch_matches_dict_merge(spark, docs):
    from usagelake.operators.repair import merged_payload

    patch = {"reviewed": J.json_literal(True), "org": J.json_literal(None)}
    texts = [json.dumps(d) for d in docs]
    got = evaluate(spark, texts, lambda c: merged_payload(J.object_payload(c), patch))
    assert [json.loads(g) for g in got] == [dict(d, reviewed=True, org=None) for d in docs]
