"""Rows without an id and rows that repeat, in every operator and stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, texts
from usagelake.llm.near_documents import near_document_groups
from usagelake.llm.near_lines import remove_repeated_lines
from usagelake.llm.nearest_vectors import nearest_vectors
from usagelake.llm.repeated_passages import remove_repeated_passages
from usagelake.llm.web_archives import archive_pages

ROWS = texts(count=8)[:-1]
ODD = [(None, ROWS[0][1], "en", "s1"), (None, None, None, None), ROWS[3], ROWS[3], ROWS[8]]


def test_texts_without_id_and_copies_of_rows_come_back(spark):
    plain, odd = documents(spark, ROWS), documents(spark, ROWS + ODD)
    for operator in (remove_repeated_lines, remove_repeated_passages, near_document_groups):
        expected = {r.doc_id: tuple(r) for r in operator(plain).collect()}
        got = operator(odd).collect()
        assert len(got) == len(ROWS + ODD)
        assert {r.doc_id: tuple(r) for r in got if r.doc_id is not None} == expected
    assert {r.text for r in remove_repeated_lines(odd).where("doc_id is null").collect()} == {ROWS[0][1], None}


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(10)] + [(9, [9.0, 1.0])] * 5 + [(None, [99.0, 1.0])]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0, 3)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, i + 1, i + 1, 1.0) for i in range(3)]


def test_pages_without_id_or_twice(spark):
    pages = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, None, "a"), (None, None, "b")], "page_id bigint, url string, html string")
    got = sorted((str(r.id), r.record_type, r.refers_to) for r in archive_pages(pages).collect())
    assert got == [("1", "response", None), ("1", "response", None), ("None", "response", None), ("None", "revisit", 1)]


def test_stages_keep_columns_and_odd_rows(spark, tmp_path):
    docs = documents(spark, ROWS + ODD).withColumns({"n_chars": F.length("text").cast("long"), "n_removed": F.lit(1), "others": F.lit(2)})
    spark.createDataFrame([(1, ROWS[8][1]), (None, "word"), (2, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, docs, str(tmp_path))
        last = name == "mixed_sources"
        assert got.columns == docs.columns + ["copy"] * last
        rows = got.collect()
        assert ROWS[0][1] in {r.text for r in rows if r.doc_id is None}
        if name == "without_near_duplicates":
            ids = [r.doc_id for r in rows if r.doc_id is not None]
            assert len(ids) == len(set(ids))


def test_texts_without_any_language_label_stay(spark):
    docs = documents(spark, ROWS).withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.known_language(spark, docs, "")
    assert {r.doc_id for r in got.collect()} == {key for key, text, *_ in ROWS if text and text.strip()}
