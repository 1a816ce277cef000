"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the previous one kept and returns those it
keeps, with the same columns. :func:`run` writes every stage's result to the
shared folder, so a lost executor costs at most one stage's work.

1. Documents go whose text is in no known language.
2. Lines that an earlier document already has go, and documents left empty.
3. Of near-duplicate documents, one stays.
4. Documents with benchmark passages go.
5. Documents are left out or repeated so that the sources meet their weights;
   ``copy`` numbers the repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.benchmark_leaks import find_leaks
from usagelake.llm.grouping import stored
from usagelake.llm.jobs import SOURCE_WEIGHTS
from usagelake.llm.languages import train_language_model
from usagelake.llm.near_documents import near_document_groups
from usagelake.llm.near_lines import remove_repeated_lines
from usagelake.llm.source_mixing import mix_sources
from usagelake.session import configure
from usagelake.sources.tables import table_path


#: A text's score for its best language, as a multiple of an even share, from which on it counts as told.
CLEAR = 1.05


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Documents whose id is not in ``unwanted``; stored first, so that Spark sees how few these are."""
    return docs.join(stored(unwanted.select("doc_id"), "unwanted-documents"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, root: str, wanted: tuple[str, ...] | None = None) -> DataFrame:
    """Drop documents in which no language can be told, and those in other languages than ``wanted`` (default: all that ``lang`` names).

    No language can be told in null texts, in texts without a letter, and in those
    that fit the best language hardly more than the average one. Without labels to
    learn from, every text with a letter stays.
    """
    model = train_language_model(docs)
    known = len(model.languages)
    rejected = F.col("score") < (CLEAR / known if known > 1 else 0.0)
    if wanted is not None and known:
        rejected |= ~F.col("lang_pred").isin(*wanted)
    return _without(docs, model.predict(docs).where((F.col("score") == 0) | rejected))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that stand in an earlier place, and documents that this leaves without text."""
    packed = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))
    rest = remove_repeated_lines(packed, carried=("others",)).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rest.select(*[(new[c] if c in new else F.col("others")[c]).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles, and of repeated rows one."""
    groups = near_document_groups(docs)
    repeated = stored(groups.groupBy("doc_id").agg(F.count("*").alias("times")).where("times > 1 and doc_id is not null").select("doc_id"), "repeated-rows")
    once, more = docs.join(repeated, "doc_id", "left_anti"), docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(once.select(*docs.columns).union(more.select(*docs.columns)), groups.where("not kept"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(table_path(root, "benchmark"))).where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words.

    Rows with an equal doc_id are taken equally often, those without one once.
    """
    copies = mix_sources(docs, SOURCE_WEIGHTS).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    times = F.coalesce(copies["copies"], F.lit(1).cast("long"))
    return docs.join(copies, "doc_id", "left").where(times > 0).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("copy"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_leaks", without_benchmark_leaks),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    configure(spark)
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
