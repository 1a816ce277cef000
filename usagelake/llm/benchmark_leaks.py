"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is a set of windows of consecutive words, and a window is a
set of short shingles. A document holds a window only if it holds all of its
shingles, so looking for one of them is enough: the one that is rarest in the
documents. Each occurrence of that shingle fixes where the window would start;
if the text leaves room for it there, the words are compared.

Everything is expressed with DataFrame operations. The documents' words are
never shuffled: the windows come to them, in broadcast blocks of at most about
``BLOCK`` rows, however long the benchmark is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored

#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Rows of 40 bytes that are broadcast at once.
BLOCK = 1_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything in ASCII but letters and digits separates words.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    lowered = F.translate(text, _CAPITALS, _CAPITALS.lower())
    return F.coalesce(F.array_remove(F.split(lowered, _SEPARATORS), ""), F.array().cast("array<string>"))


def _shingle(words: Column, place: Column, first: Column, size: int) -> Column:
    """Hash of ``size`` words from ``place`` on; null where the words end before."""
    rest = [F.get(words, place + i) for i in range(1, size)]
    hashed = F.xxhash64(F.lit(size), first, *rest)
    return F.when(rest[-1].isNotNull(), hashed) if rest else hashed


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id`` and ``words`` of every window of every item that has words."""
    items = benchmark.select(benchmark["item_id"], _words(benchmark["text"]).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return items.select("item_id", "all", F.explode(starts).alias("start")).select("item_id", F.slice("all", F.col("start"), F.lit(window)).alias("words"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. Words are runs of
    ASCII letters, digits and any non-ASCII characters, A-Z lower-cased. An
    item occurs in a document where ``window`` of its consecutive words do; an
    item with fewer words must occur whole, one without words never does.

    Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence), ``n_items`` and ``item_ids`` (items that occur, as strings, in
    string order) and ``contaminated``. Null and empty texts have no words.
    """
    tokens = stored(docs.select(docs["doc_id"], _words(docs["text"]).alias("words")), "document-words")
    items = stored(benchmark_windows(benchmark, window).withColumn("window", F.array_join("words", " ")), "benchmark-windows")
    windows = items.groupBy("window").agg(F.any_value("words").alias("words")).withColumn("size", F.least(F.size("words"), F.lit(SHINGLE)))
    sizes = [r[0] for r in windows.select("size").distinct().orderBy("size").collect()]

    placed = tokens.select("doc_id", "words", F.posexplode_outer("words").alias("place", "word"))
    hits = []
    for size in sizes:
        shingles = stored(
            windows.where(F.col("size") == size)
            .select("window", "words", F.posexplode("words").alias("offset", "word"))
            .select("window", F.size("words").alias("length"), "offset", _shingle(F.col("words"), F.col("offset"), F.col("word"), size).alias("shingle"))
            .where("shingle is not null"),
            "window-shingles",
        )
        here = placed.select("doc_id", "words", "place", _shingle(F.col("words"), F.col("place"), F.col("word"), size).alias("shingle"))
        counted = []
        for block in _blocks(shingles.select("shingle").distinct(), "shingle"):
            counted.append(here.select("shingle").join(F.broadcast(block), "shingle").groupBy("shingle").agg(F.count("*").alias("times")))
        counts = stored(_union(counted), "shingle-counts")
        # A window with a shingle that no document holds cannot occur.
        rarest = (
            shingles.join(counts, "shingle", "left")
            .groupBy("window", "length")
            .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "offset", "shingle")).alias("best"))
            .where("best.times > 0")
            .select("best.shingle", "best.offset", "length", F.xxhash64("window").alias("print"))
        )
        for block in _blocks(stored(rarest, "rarest-shingles"), "print"):
            start = F.col("place") - F.col("offset")
            found = here.join(F.broadcast(block), "shingle").where((start >= 0) & (start + F.col("length") <= F.size("words")))
            # Spark may compute the content before it drops the places below 0.
            content = F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
            hits.append(found.select("doc_id", start.alias("start"), "length", "print", content.alias("window")).where(F.xxhash64("window") == F.col("print")).drop("print"))

    summary = tokens.select("doc_id", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    if not hits:
        return summary.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"), none.alias("item_ids"), F.lit(False).alias("contaminated"))
    # The printed windows are compared word by word in this join on their text.
    hit = stored(_union(hits).join(items.select("window").distinct(), "window", "left_semi"), "window-hits")
    ended = F.max(F.col("start") + F.col("length")).over(_before())
    covered = hit.select("doc_id", "start", "length").distinct().withColumn("fresh", F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest("start", F.coalesce(ended, F.lit(0)))))
    words_hit = covered.groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    held = hit.select("doc_id", "window").distinct().join(items.select("window", "item_id").distinct(), "window")
    items_hit = held.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (
        summary.join(words_hit.join(items_hit, "doc_id"), "doc_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
        .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids", (F.col("n_hit") > 0).alias("contaminated"))
    )


def _before() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)


def _blocks(rows: DataFrame, key: str) -> list[DataFrame]:
    """Rows dealt by the hash of ``key`` into as many blocks as keep each near ``BLOCK`` rows at most."""
    count = max(1, -(-rows.count() // BLOCK))
    return [rows] if count == 1 else [rows.where(F.pmod(F.xxhash64(key), F.lit(count)) == i) for i in range(count)]
