"""Spelling variants of words: pairs that differ by one letter, and the form that each rare one stands for.

Comparing every word with every other does not scale, so words meet over their
letter pairs. The pairs of a word are ordered from rare to common in the whole
vocabulary. One edit destroys at most one of two pairs that do not overlap;
hence, of two words one edit apart, one has a *pivot* (one of two disjoint rare
pairs, chosen by dynamic programming for the smallest number of words that hold
them) that the other has among its three rarest pairs, its *prefix*, at nearly
the same place. A join of pivots with prefixes on letter pair, place and word
length finds all such words, and an exact comparison keeps the right ones.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored

#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000

#: (change of length, change of place) that one edit can bring about for a letter pair that it leaves whole.
_SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]

_LETTERS = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, slip: int | None = None) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over the whole texts of ``docs`` (``doc_id``, ``text``).

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z is
    lower-cased. With ``slip``, typing errors are put in to study variants: where it
    divides the CRC-32 of ``<doc_id>:<word>``, the letter at that number modulo
    the word's length is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not text.is_valid:
                    continue
                # Lower-casing bytes changes A-Z alone.
                found = Counter(_LETTERS.findall(text.as_buffer().to_pybytes().lower().decode()))
                if slip:
                    start = zlib.crc32(f"{doc_id}:".encode())
                    for word in list(found):
                        h = zlib.crc32(word.encode(), start)
                        if h % slip == 0:
                            at, times = h % len(word), found.pop(word)
                            counts[word[:at] + word[at + 1 :]] += times
                counts.update(found)
                if len(counts) > COUNTED:
                    yield flush()
        if counts:
            yield flush()

    found = docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _letter_pairs(word: Column) -> Column:
    """Every two adjacent letters of a word with their place."""
    return F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda at: F.struct(F.substring(word, at, F.lit(2)).alias("gram"), at.alias("place")))


def choose_pivots(weights: list[int], count: int = 2) -> list[int]:
    """``count`` places that are at least 2 apart and have the smallest total weight.

    ``weights`` are the weights of places 0, 1, ...; None bars a place. There must be enough places.
    """
    # best[k] is the cheapest choice of k places among those so far, the row before it among those up to two before.
    before = best = [(0, [])] + [None] * count
    for at, weight in enumerate(weights):
        new = list(best)
        if weight is not None:
            for k in range(count):
                if before[k] and (not best[k + 1] or before[k][0] + weight < best[k + 1][0]):
                    new[k + 1] = (before[k][0] + weight, [*before[k][1], at])
        before, best = best, new
    return best[count][1]


def _signatures(frequency: dict[str, int]):
    """Per word, its prefix and pivots: letter pair, place, whether it is a pivot, and the rank of the prefix's end."""
    rank = {gram: i for i, gram in enumerate(sorted(frequency, key=lambda g: (frequency[g], g)))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                grams = [word[i : i + 2] for i in range(len(word) - 1)]
                last = sorted(rank[g] for g in grams)[2]
                pivots = choose_pivots([frequency[g] if rank[g] <= last else None for g in grams])
                rows += [(word, len(word), g, i, i in pivots, last) for i, g in enumerate(grams) if rank[g] <= last]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "size", "gram", "place", "pivot", "last"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of ``words`` that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words of at least 4 letters in the column ``word``.
    """
    # At most the square of the alphabet's size, about 9,000 letter pairs.
    grams = words.select(F.explode(F.array_distinct(F.transform(_letter_pairs(F.col("word")), lambda g: g["gram"]))).alias("gram"))
    frequency = {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}
    signs = stored(words.select("word").mapInArrow(_signatures(frequency), "word string, size bigint, gram string, place bigint, pivot boolean, last bigint"), "word-signatures")
    shifts = F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("later")) for a, b in _SHIFTS])
    probes = signs.where("pivot").select("gram", F.col("word").alias("near"), F.col("last").alias("near_last"), "size", "place", F.explode(shifts).alias("shift"))
    probes = probes.select("gram", "near", "near_last", (F.col("size") + F.col("shift.longer")).alias("size"), (F.col("place") + F.col("shift.later")).alias("place"))
    met = signs.join(probes, ["gram", "size", "place"]).where((F.col("near_last") <= F.col("last")) & (F.levenshtein("word", "near", 1) == 1))
    found = met.select(F.least("word", "near").alias("word"), F.greatest("word", "near").alias("near")).distinct()
    return found.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words with a form; ``forms`` has ``word`` and ``form``.

    Every step doubles the length of chain that is covered. A form occurs at least
    twice as often as its word, so chains are short and have no circles.
    """
    chain = stored(forms.select("word", F.col("form").alias("root")), "form-chains")
    while True:
        onward = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(chain.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form-chains")
        if not steps.where("moved").head(1):
            return steps.select("word", "root")
        chain = steps.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Group words with their near spellings.

    ``words`` has distinct words of at least 4 letters (``word``) and their
    numbers of occurrences (``n``), both without nulls. Two words are near if one
    inserted, deleted or replaced letter turns the one into the other. A word's
    form is its most frequent near word (ties: the first in code-point order),
    if that occurs at least ``ratio`` (more than 1) times as often.

    Returns ``word``, ``form`` or null, ``root`` (where the chain of forms ends;
    the word itself without a form), ``n``, ``n_near`` (its number of near
    words) and ``form_n``. An empty table gives an empty result.
    """
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    order = F.struct((-F.col("near_n")).alias("less"), "near")
    near = near_words(words).join(known, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(order).alias("top"))
    rows = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.col("top.near").alias("near"), (-F.col("top.less")).alias("near_n"))
    fits = F.col("near_n") >= ratio * F.col("n")
    rows = stored(rows.select("word", F.when(fits, F.col("near")).alias("form"), "n", "n_near", F.when(fits, F.col("near_n")).alias("form_n")), "word-forms")
    roots = follow_forms(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, slip: int | None = None) -> DataFrame:
    """:func:`group_variants` for the words of ``docs`` with enough letters and occurrences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no words, repeated rows count like others, and a missing
    ``doc_id`` only matters for ``slip`` (see :func:`count_words`), where it reads ``None``.
    """
    if least_letters < 4:
        raise ValueError("words need at least 4 letters to have three letter pairs")
    counted = count_words(docs, slip).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    return group_variants(stored(counted, "vocabulary"))
