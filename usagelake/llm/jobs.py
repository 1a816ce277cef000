"""Jobs on a folder of tables: documents, benchmark, labels, pages and embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelake.llm.benchmark_leaks import find_leaks
from usagelake.llm.languages import train_language_model
from usagelake.llm.near_documents import near_document_groups
from usagelake.llm.near_lines import remove_repeated_lines
from usagelake.llm.near_vectors import near_vector_groups
from usagelake.llm.nearest_vectors import nearest_vectors
from usagelake.llm.repeated_passages import remove_repeated_passages
from usagelake.llm.source_mixing import mix_sources
from usagelake.llm.spelling_variants import spelling_variants
from usagelake.llm.token_alignment import align_tokens
from usagelake.llm.toxicity import train_severity_model
from usagelake.llm.url_rules import judge_urls
from usagelake.llm.web_archives import archive_pages
from usagelake.session import configure
from usagelake.sources.tables import table_path

#: (host, path, verdict)
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SOURCE_WEIGHTS = [5, 2, 1]
#: One in so many of a document's words gets a typing error in the study of spelling variants.
SLIP = 97


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def held_out() -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def web_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, normalise the archives, and list the records read back."""
    records = archive_pages(_table(spark, root, "pages"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Words and items of the benchmark that each document repeats."""
    found = find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 %."""
    return near_document_groups(_table(spark, root, "documents"), words=3, percent=85)


def repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier place already holds."""
    return remove_repeated_lines(_table(spark, root, "documents"))


def url_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, root, "pages"), rules)


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity severity of every document, learnt from the labelled ones."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").select("doc_id", "toxic")
    return train_severity_model(docs.select("doc_id", "text").join(labels, "doc_id")).predict(docs)


def source_mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with the sources' target weights takes."""
    return mix_sources(_table(spark, root, "documents"), SOURCE_WEIGHTS)


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier place already holds."""
    return remove_repeated_passages(_table(spark, root, "documents"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def languages_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = _table(spark, root, "documents")
    found = train_language_model(docs, usable=~held_out()).predict(docs)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return near_vector_groups(_table(spark, root, "embeddings"), cosine=0.95)


def spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Every common word with its near spellings and the form that it stands for, some typing errors put in."""
    return spelling_variants(_table(spark, root, "documents"), least_letters=5, least_count=3, slip=SLIP)


def token_alignment_job(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with corpus-wide counts of their pairs."""
    return align_tokens(_table(spark, root, "documents"))[0]
