"""Full-text search over events with an inverted index.

An event's text is its names, organisation and every string value in its payload.
Words are compared without case, accents and character width. The index has one row
per event and distinct word; a search reads only the rows of its own words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelake.functions import json as J
from usagelake.operators.ordinal import global_ordinal
from usagelake.session import scratch_path

# A JSON string, either a key (with its colon) or, in group 1, a value.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+'
_VALUES = rf'{_STRING}":|({_STRING}")'
# JSON writes control characters, quotes and backslashes with a backslash; none of them is part of a word.
_ESCAPE = r"\\(?:u[0-9A-Fa-f]{4}|.)"
_BEYOND_ASCII = r"[^\x00-\x7F]|\\u"


class _Letters(dict):
    """Maps a character to itself if it can be part of a word, to nothing if it is a combining mark, else to a space."""

    def __missing__(self, code: int) -> str | None:
        kind = unicodedata.category(chr(code))
        self[code] = None if kind[0] == "M" else chr(code) if kind[0] == "L" or kind == "Nd" else " "
        return self[code]


_letters = _Letters()


def folded_words(text: str) -> list[str]:
    """The words of a text: runs of letters and decimal digits after compatibility decomposition, without marks, lower-cased."""
    return unicodedata.normalize("NFKD", text).translate(_letters).lower().split()


@F.pandas_udf(T.ArrayType(T.StringType()))
def _folded_words(texts: pd.Series) -> pd.Series:
    return texts.map(folded_words)


def event_text(ev: DataFrame) -> Column:
    """The searched text of an event; parts stand on lines of their own."""
    values = F.regexp_extract_all(F.to_json(J.strict_parse(F.col("event_data"))), F.lit(_VALUES), F.lit(1))
    inside = F.regexp_replace(F.array_join(values, "\n"), _ESCAPE, " ")
    return F.concat_ws("\n", ev["event_name"], ev["app_name"], ev["org"], inside)


def event_words(ev: DataFrame) -> DataFrame:
    """The index rows of the events: ``word`` and ``id``, each pair once.

    Only texts with characters beyond ASCII need Python for folding.
    """
    beyond = F.concat_ws(" ", "event_name", "app_name", "org", "event_data").rlike(_BEYOND_ASCII)
    plain, other = ev.filter(~beyond), ev.filter(beyond)
    words = plain.select("id", F.regexp_extract_all(F.lower(event_text(plain)), F.lit("[a-z0-9]+"), F.lit(0)).alias("words"))
    words = words.unionByName(other.select("id", _folded_words(event_text(other)).alias("words")))
    return words.select(F.explode(F.array_distinct("words")).alias("word"), "id")


def write_index(ev: DataFrame, path: str) -> DataFrame:
    """Write the index of all words, ordered by word so that a search skips other words' row groups.

    The ranges also split on ``id``: a word that most events hold spreads over many files.
    """
    event_words(ev).repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(path)
    return ev.sparkSession.read.parquet(path)


def search_events(ev: DataFrame, queries: Iterable[str], index: DataFrame | None = None) -> DataFrame:
    """Every event that contains all words of a query, newest first, without a limit.

    ``index`` comes from :func:`write_index`; without one, the events are read
    once and only the words asked for are kept. The words of a query are
    intersected from the rarest on. ``rank`` numbers each query's matches over
    all tasks. A query without a word finds nothing.
    """
    spark = ev.sparkSession
    asked = {q: sorted(set(folded_words(q))) for q in queries}
    wanted = sorted({w for words in asked.values() for w in words})
    path = scratch_path(spark, "search_hits")
    (event_words(ev) if index is None else index).filter(F.col("word").isin(wanted)).write.partitionBy("word").parquet(path)
    hits = spark.read.schema("id bigint, word string").parquet(path)
    often = {r["word"]: r["count"] for r in hits.groupBy("word").count().collect()}
    matches = spark.createDataFrame([], "query string, id bigint")
    for query, words in asked.items():
        if words and all(w in often for w in words):
            rarest, *others = sorted(words, key=lambda w: (often[w], w))
            found = hits.filter(F.col("word") == rarest).select("id")
            for word in others:
                found = found.join(hits.filter(F.col("word") == word).select("id"), "id", "left_semi")
            matches = matches.unionByName(found.select(F.lit(query).alias("query"), "id"))
    rows = matches.join(ev.select("id", "app_name", "event_name", "timestamp"), "id")
    numbered = global_ordinal(rows, [F.col("query").asc(), F.col("timestamp").desc(), F.col("id").desc()], "_place")
    firsts = numbered.groupBy("query").agg(F.min("_place").alias("_first"))
    rank = F.col("_place") - F.col("_first") + 1
    return numbered.join(firsts, "query").select("query", rank.alias("rank"), "id", "app_name", "event_name", "timestamp")
