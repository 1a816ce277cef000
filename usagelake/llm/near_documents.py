"""Near-duplicate documents by bottom-k sketches.

Every document is a set of word shingles. Its sketch holds the ``SKETCH``
smallest hashes of the set under one hash function, so two similar documents
retain mostly the same values. The search runs in four steps:

1. Documents with equal shingle sets are folded into one representative.
2. Inverted lists of retained values bring representatives together. A pair
   that is similar enough shares a known part of its retained values, hence one
   of the rarest of either sketch; only so many of these are listed.
3. Within a list, the sketch of the union estimates the similarity. Documents
   that may be similar are joined into families.
4. Members of a family are compared on their full shingle sets, and the
   confirmed links form the groups.

Lists and families that exceed a block are dealt into parts in which all their
rows still meet; the copies that this takes grow with the square of their size.

The estimate must reach :func:`least_estimate` of the union sketch. A pair at
the wanted similarity falls short of it with a probability of about 1e-5.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.components import connected_components
from usagelake.llm.grouping import list_parts, map_groups, matching_texts, stored
from usagelake.llm.textblock import WHITE_SPACE, mix, shingle_hashes, text_blocks

SKETCH = 48
#: Rows of one list, and documents of one family, that a task compares with as many others at once.
LIST_BLOCK, FAMILY_BLOCK = 1024, 512

_PAD = np.uint64(0xFFFFFFFFFFFFFFFF)


def least_estimate(percent: int) -> float:
    """The estimate from which on a pair is compared in full: 4.3 standard deviations of a sketch below ``percent``, 0.55 at most."""
    wanted = percent / 100
    return min(0.55, max(1 / SKETCH, wanted - 4.3 * (wanted * (1 - wanted) / SKETCH) ** 0.5))


def _sets(column: pa.ChunkedArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, block in text_blocks(column, lower=True):
        starts, ends = block.runs(~WHITE_SPACE)
        hashes, bounds = shingle_hashes(block.hashes(starts, ends), block.owner(starts), words, len(block))
        for i in range(len(block)):
            yield np.unique(hashes[bounds[i] : bounds[i + 1]])


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, a 128-bit fingerprint of the set (``f1``, ``f2``) and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts, prints, sketches = [], [], []
            for values in _sets(batch.column("text"), words):
                counts.append(len(values))
                with np.errstate(over="ignore"):
                    prints.append((values.sum(dtype=np.uint64), mix(values ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                sketches.append(values[:SKETCH])
            prints = np.array(prints, np.uint64).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.ListArray.from_arrays(offsets, np.concatenate(sketches).view(np.int64))],
                ["doc_id", "n_shingles", "f1", "f2", "sketch"],
            )

    return docs.select(docs["doc_id"], docs["text"]).mapInArrow(run, "doc_id bigint, n_shingles bigint, f1 bigint, f2 bigint, sketch array<bigint>")


def union_estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of pairs of padded sketches: the share of the union's sketch that both retain."""
    both = np.sort(np.concatenate([left, right], axis=1), axis=1)
    same = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _PAD)
    rank = np.arange(same.shape[1]) - np.cumsum(same, axis=1) + same
    size = np.minimum(SKETCH, (both != _PAD).sum(axis=1) - same.sum(axis=1))
    return (same & (rank < SKETCH)).sum(axis=1) / np.maximum(size, 1)


def _stars(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node of a dense graph to the first node of its component."""
    left, root = np.ones(len(ids), bool), np.arange(len(ids))
    for i in range(len(ids)):
        if not left[i]:
            continue
        reached = front = np.arange(len(ids)) == i
        while front.any():
            left &= ~front
            front = linked[front].any(axis=0) & left
            reached = reached | front
        root[reached] = i
    away = np.flatnonzero(root != np.arange(len(ids)))
    return ids[away], ids[root[away]]


def _overlaps(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Sizes of all intersections of ``count`` sets given as (value, owner) rows without repeats."""
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    total = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(column, [low, low + 4096]))
        present = np.zeros((count, 4096), np.float32)
        present[owner[here], column[here] - low] = 1
        total += present @ present.T
    return total


def _list_links(table: pa.Table, edges: np.ndarray, estimate: float) -> Iterator[pa.RecordBatch]:
    """Links between documents of the same list whose sketches suggest a similarity."""
    ids = table.column("rep").to_numpy()
    column = table.column("sketch").combine_chunks()
    lengths = column.value_lengths().to_numpy()
    sketch = np.full((len(ids), SKETCH), _PAD, np.uint64)
    sketch[np.arange(SKETCH) < lengths[:, None]] = column.flatten().to_numpy().view(np.uint64)
    sizes = np.diff(edges)
    found = []
    few = sizes <= 24
    for size in np.unique(sizes[few & (sizes > 1)]):
        a, b = np.triu_indices(size, 1)
        begins = edges[:-1][sizes == size][:, None]
        a, b = (begins + a).ravel(), (begins + b).ravel()
        for i in range(0, len(a), 8192):
            x, y = a[i : i + 8192], b[i : i + 8192]
            near = union_estimate(sketch[x], sketch[y]) >= estimate
            found.append((ids[x[near]], ids[y[near]]))
    for low, high in zip(edges[:-1][~few], edges[1:][~few]):
        own, rows = lengths[low:high], sketch[low:high]
        kept = rows != _PAD
        both = _overlaps(rows[kept], np.nonzero(kept)[0], high - low)
        found.append(_stars(both >= estimate * np.minimum(SKETCH, own[:, None] + own - both), ids[low:high]))
    if found:
        yield _pairs(found)


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[i] for f in found]), pa.int64()) for i in (0, 1)], ["a", "b"])


def _confirm(words: int, percent: int):
    def run(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = table.column("doc_id").to_numpy()
        found = []
        for low, high in zip(edges[:-1], edges[1:]):
            sets = list(_sets(table.column("text").slice(low, high - low), words))
            own = np.array([len(s) for s in sets])
            both = _overlaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), own), len(sets)).astype(np.int64)
            found.append(_stars(100 * both >= percent * (own[:, None] + own - both), ids[low:high]))
        yield _pairs(found)

    return run


def near_document_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group of near-duplicates.

    ``docs`` needs ``doc_id`` (BIGINT, unique) and ``text``; other columns are
    ignored. Words are runs of non-white-space, A-Z lower-cased. Two documents
    are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a document with fewer words has
    its whole word sequence as its only shingle.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (whether the document is that one).
    Null, empty and blank texts have no shingles and stay alone. An empty
    table gives an empty result.
    """
    estimate = least_estimate(percent)
    sets = stored(shingle_sets(docs, words), "shingle-sets")
    equal = ["n_shingles", "f1", "f2"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("rep"), F.min_by("sketch", "doc_id").alias("sketch")), "equal-sets")

    values = classes.select("rep", F.explode("sketch").alias("value"))
    repeated = stored(values.groupBy("value").agg(F.count("*").alias("length")).where("length > 1"), "retained-values")
    # Values that only one sketch retains are the rarest: they take up places without leading anywhere.
    size = F.size("sketch")
    places = size - F.ceil(size * estimate).cast("int") + 1 - (size - F.size("shared"))
    listed = (
        values.join(repeated, "value")
        .groupBy("rep")
        .agg(F.array_sort(F.collect_list(F.struct("length", "value"))).alias("shared"))
        .join(classes.select("rep", "sketch"), "rep")
        .select("rep", "sketch", F.explode(F.slice("shared", F.lit(1), F.greatest(places, F.lit(0)))).alias("item"))
        .select("rep", "sketch", "item.value", F.explode(list_parts(F.col("item.length"), F.col("rep"), LIST_BLOCK)).alias("part"))
    )
    families = connected_components(map_groups(listed, ["value", "part"], partial(_list_links, estimate=estimate), "a bigint, b bigint"))

    sizes = families.groupBy("component").agg(F.count("*").alias("length"))
    members = families.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", F.explode(list_parts(F.col("length"), F.col("node"), FAMILY_BLOCK)).alias("part"))
    texts = matching_texts(docs, stored(members, "family-members").where("part >= 0"))
    groups = connected_components(map_groups(texts, ["component", "part"], _confirm(words, percent), "a bigint, b bigint"))

    labelled = stored(classes.join(groups, classes["rep"] == groups["node"], "left").select(*equal, F.coalesce("component", "rep").alias("component_id")), "document-groups")
    return (
        sets.join(labelled, equal, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
