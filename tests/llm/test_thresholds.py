"""Similarities below the default and unwanted languages."""

import random

import corpus_pipeline
from tests.llm.rows import documents
from usagelake.llm.near_documents import near_document_groups

SYLLABLES = {"aa": ["ka", "lo", "mi", "te"], "bb": ["sch", "ung", "ver", "ein"]}


def test_pairs_just_above_any_percentage_are_linked(spark):
    rows = []
    for i, shared in enumerate(range(40, 200, 2)):
        words = [f"p{i}w{k}" for k in range(shared)]
        rows += [(2 * i, " ".join(words + [f"a{i}x{k}" for k in range(shared // 4)])), (2 * i + 1, " ".join(words + [f"b{i}y{k}" for k in range(shared // 4)]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for percent in (60, 50, 30):
        got = {r.doc_id: r.component_id for r in near_document_groups(docs, words=1, percent=percent).collect()}
        assert all(got[2 * i + 1] == 2 * i for i in range(80))
    assert near_document_groups(docs, words=1, percent=70).where("not kept").count() == 0


def test_texts_in_unwanted_languages_go(spark):
    rng = random.Random(4)

    def text(lang):
        return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(20))

    rows = [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb", "s") for i in range(80)] + [(90, "12 34", "aa", "s"), (91, None, None, "s")]
    docs = documents(spark, rows)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(80))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "", wanted=("aa",)).collect()} == set(range(1, 80, 2))
