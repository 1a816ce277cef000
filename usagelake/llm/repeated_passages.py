"""Removing passages that repeat across documents, by sliding sentence spans.

Text is cut into sentences at punctuation and line ends. The shortest runs of
sentences with at least ``min_words`` words that start or end at each sentence
are hashed; together they cover every sentence of a longer run, to its end.
All hashes are sorted globally; whatever is not the first of equal spans (by
doc_id, then position) marks its sentences for removal. Commas end a sentence too, so that a copied passage that starts
or stops in the middle of a full sentence still holds whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.grouping import stored
from usagelake.llm.textblock import WHITE_SPACE, TextBlock, byte_class, mix, text_blocks

_BREAKS = byte_class(*((b, b) for b in b".?!,;:\n"))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Sentences:
    """Words, sentences and spans of a block of texts."""

    def __init__(self, block: TextBlock, min_words: int):
        starts, ends = block.runs(~WHITE_SPACE)
        owner = block.owner(starts)
        # A sentence ends with a word that ends in punctuation or stands before a line end, or with the text.
        last = _BREAKS[block.data[ends - 1]]
        breaks = np.concatenate([[0], np.cumsum(block.data == 10)])
        following = np.append(starts[1:], len(block.data))
        last |= breaks[following] > breaks[ends]
        last |= np.append(owner[1:], -1) != owner
        self.word_starts = starts
        self.first = np.flatnonzero(np.append(True, last[:-1])) if len(starts) else np.zeros(0, np.int64)
        self.owner = owner[self.first]
        # Every span is a range of words, so it is hashed like a substring, one word hash per place.
        count = len(self.first)
        edges = np.append(self.first, len(starts))
        text_start, text_end = np.searchsorted(self.owner, self.owner), np.searchsorted(self.owner, self.owner, side="right")
        stop = np.searchsorted(edges, self.first + min_words)
        begin = np.searchsorted(edges, edges[1:] - min_words, side="right") - 1
        onward = np.flatnonzero(stop <= text_end)
        # Many runs are the shortest from both ends; these count once.
        back = np.flatnonzero((begin >= text_start) & (stop[begin] != np.arange(count) + 1))
        self.begin, self.stop = np.concatenate([onward, begin[back]]), np.concatenate([stop[onward], back + 1])
        words = block.hashes(starts, ends)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.append(np.uint64(1), np.full(len(words), _MULTIPLIER)), dtype=np.uint64)
            inverses = np.cumprod(np.append(np.uint64(1), np.full(len(words), np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64)))), dtype=np.uint64)
            sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64))
            self.hashes = mix((sums[edges[self.stop]] - sums[edges[self.begin]]) * inverses[edges[self.begin]])
        self.number = np.arange(count) - text_start


def _spans(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, block in text_blocks(batch.column("text"), lower=True):
                s = _Sentences(block, min_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.hashes.view(np.int64)), pa.array(ids[first + s.owner[s.begin]]), pa.array(s.number[s.begin].astype(np.int32)), pa.array((s.stop - s.begin).astype(np.int32))],
                    ["span", "doc_id", "sentence", "sentences"],
                )

    return run


def _later_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From spans in global order: those that follow an equal one elsewhere, and each partition's first (place < 0) and last span."""
    before = None
    group = (0, 0)
    last = None
    part = TaskContext.get().partitionId()
    for batch in batches:
        if not batch.num_rows:
            continue
        spans = batch.column("span").to_numpy()
        new = np.append(before is None or spans[0] != before, spans[1:] != spans[:-1])
        # A repeated row is the same place as the first of its group, not a later one.
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        places = [batch.column(c).to_numpy() for c in ("doc_id", "sentence")]
        firsts = [np.where(first >= 0, place[first], start) for place, start in zip(places, group)]
        later = (places[0] != firsts[0]) | (places[1] != firsts[1])
        group = (firsts[0][-1], firsts[1][-1])
        found = batch.filter(pa.array(later))
        yield found.append_column("place", pa.array(np.zeros(found.num_rows, np.int32)))
        if before is None:
            yield batch.slice(0, 1).append_column("place", pa.array([-1 - part], pa.int32()))
        before, last = spans[-1], batch.slice(batch.num_rows - 1)
    if last is not None:
        yield last.append_column("place", pa.array([1 + part], pa.int32()))


def repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Spans that repeat an earlier one: ``doc_id``, ``sentence`` (the first, from 0) and ``sentences`` (how many)."""
    shape = "span bigint, doc_id bigint, sentence int, sentences int"
    spans = stored(docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"], docs["text"]).mapInArrow(_spans(min_words), shape), "sentence-spans")
    # A range partitioning on the full order also splits a passage that very many documents share.
    order = ["span", "doc_id", "sentence"]
    marked = stored(spans.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_spans, shape + ", place int"), "repeated-spans")
    heads, tails = marked.where("place < 0"), marked.where("place > 0").select(F.col("span").alias("tail"), F.col("place").alias("from"))
    continued = heads.join(tails, (F.col("span") == F.col("tail")) & (F.col("from") < -F.col("place")), "left_semi")
    return marked.where("place = 0").union(continued).select("doc_id", "sentence", "sentences")


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Documents without the passages that already stand in an earlier place.

    ``docs`` needs ``doc_id`` (BIGINT, unique) and ``text``; other columns are
    ignored. A passage is a run of sentences of at least ``min_words`` words,
    compared without regard to white space and the case of A-Z. Its first
    occurrence, in the document with the smallest doc_id, stays. Only whole
    sentences go, so ``min_words`` is well below the length of the passages
    sought: their first and last sentence may be copied in part.

    Returns ``doc_id``, ``text`` (null stays null; a text that is repeated
    throughout becomes empty), ``n_sentences`` and ``n_removed``. Texts with
    nothing to remove come back unchanged, as do those without a doc_id. A row
    that is repeated whole counts as one document, and all its copies come back.
    """
    first, count = F.col("sentence"), F.col("sentences")
    removed = repeated_spans(docs, min_words).groupBy("doc_id").agg(F.collect_list(first).alias("first"), F.collect_list(count).alias("count"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = batch.column("text").to_pylist(), [], []
            marks = zip(batch.column("first"), batch.column("count"))
            for begin, block in text_blocks(batch.column("text"), lower=True):
                s = _Sentences(block, min_words)
                edges = np.searchsorted(s.owner, np.arange(len(block) + 1))
                for i in range(len(block)):
                    low, high = edges[i], edges[i + 1]
                    drop = np.zeros(high - low + 1, np.int64)
                    starts, counts = next(marks)
                    if starts.is_valid:
                        starts, counts = starts.values.to_numpy(), counts.values.to_numpy()
                        np.add.at(drop, starts, 1)
                        np.add.at(drop, starts + counts, -1)
                        keep = np.cumsum(drop)[:-1] == 0
                        cuts = np.append(s.word_starts[s.first[low:high]], block.bounds[i + 1]) - block.bounds[i]
                        raw = texts[begin + i].encode()
                        texts[begin + i] = b"".join(raw[a:b] for a, b, k in zip(cuts[:-1], cuts[1:], keep) if k).decode()
                        gone.append(int((~keep).sum()))
                    else:
                        gone.append(0)
                    totals.append(high - low)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])

    return docs.select(docs["doc_id"], docs["text"]).join(removed, "doc_id", "left").mapInArrow(run, "doc_id bigint, text string, n_sentences bigint, n_removed bigint")
