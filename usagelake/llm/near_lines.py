"""Removing lines that repeat, exactly or within a few edits.

The near matches come from a segment-partition edit join. A line is cut into
``max_edits + 1`` segments; at most ``max_edits`` edits leave one of them
intact, so a similar line holds that segment near the same place. Each line is
therefore listed under its own segments, and looks for the segments of lines
of each possible length among its own substrings. Character counts discard
most pairs, and a banded bit-parallel edit distance decides the rest.

Edits count characters; the length that a line needs for near matches counts
UTF-8 bytes, so that short lines of Chinese or Japanese take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelake.llm.components import connected_components
from usagelake.llm.grouping import list_parts, map_groups, stored
from usagelake.llm.textblock import TextBlock, byte_class, mix, text_blocks

LIST_BLOCK = 2048

_LINE = ~byte_class((10, 10))
_BLANK = byte_class((32, 32), (9, 13))
#: Adds one to one of eight byte-sized counters, packed into a 64-bit value.
_COUNTERS = np.uint64(1) << (np.uint64(8) * (np.arange(256, dtype=np.uint64) * np.uint64(37) % np.uint64(8)))


def _lines(block: TextBlock, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number within the text, start and end of each line, without white space at its ends, that is long enough."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.concatenate([block.bounds[:-1], breaks + 1])
    ends = np.concatenate([breaks, block.bounds[1:]])
    starts, ends = np.sort(starts), np.sort(ends)
    owner = np.repeat(np.arange(len(block)), np.diff(np.searchsorted(breaks, block.bounds)) + 1)
    number = np.arange(len(starts)) - np.searchsorted(owner, owner)
    solid = np.append(np.flatnonzero(~_BLANK[block.data]), len(block.data))
    first = np.searchsorted(solid, starts)
    last = np.searchsorted(solid, ends) - 1
    starts, ends = np.where(first <= last, solid[first], starts), np.where(first <= last, solid[last] + 1, starts)
    fit = ends - starts >= min_length
    return owner[fit], number[fit], starts[fit], ends[fit]


def _segment_keys(block: TextBlock, starts: np.ndarray, ends: np.ndarray, edits: int) -> np.ndarray:
    """Hashes of each line's own segments, then of the substrings that may be segments of lines that are as long or shorter."""
    lengths, keys = ends - starts, []
    for shorter in range(edits + 1):
        partner = lengths - shorter
        for i in range(edits + 1):
            place, stop = partner * i // (edits + 1), partner * (i + 1) // (edits + 1)
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                begin = np.clip(starts + place + shift, starts, ends)
                tag = mix((partner * (edits + 1) + i).astype(np.uint64))
                key = mix(block.hashes(begin, np.clip(starts + stop + shift, begin, ends)) ^ tag).view(np.int64)
                keys.insert(i, key) if shift == shorter == 0 else keys.append(key)
    return np.stack(keys, axis=1)


def _listed_lines(min_length: int, edits: int):
    """All lines that are not blank; those too short for near matches have no segment keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, block in text_blocks(batch.column("text")):
                owner, number, starts, ends = _lines(block, 1)
                letters, place = block.characters()
                begin, stop = place[starts], place[ends]
                near = (ends - starts >= min_length) & (stop - begin > edits)
                sums = np.append(np.uint64(0), np.cumsum(_COUNTERS[letters.data & 255], dtype=np.uint64))
                keys = _segment_keys(letters, begin[near], stop[near], edits)
                columns = [block.hashes(starts, ends).view(np.int64), (stop - begin).astype(np.int32), (sums[stop] - sums[begin]).view(np.int64), ids[first + owner], number.astype(np.int32)]
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(near) * keys.shape[1]).astype(np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["line", "length", "counts", "doc_id", "number", "keys"])

    return run


def _counts_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum of the differences between packed character counts."""
    rest = left - right
    total = np.zeros(len(rest), np.int64)
    for _ in range(8):
        digit = (rest + 128 & 255) - 128
        total += np.abs(digit)
        rest = rest - digit >> 8
    return total + np.abs(rest)


def _candidates(edits: int, own: int):
    """Pairs of a line listed under its own segment and a line that holds this segment, unless their character counts rule them out."""

    def run(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        line, length, counts, place = (table.column(c).to_numpy() for c in ("line", "length", "counts", "place"))
        sizes = np.diff(edges)
        found = []
        # Each row meets the rows after it in its list, at rising distances.
        rest = np.repeat(edges[1:], sizes) - np.arange(len(line)) - 1
        rows = np.flatnonzero(rest > 0)
        for step in range(1, int(sizes.max())):
            rows = rows[rest[rows] >= step]
            a, b = rows, rows + step
            near = ((place[a] < own) | (place[b] < own)) & (line[a] != line[b]) & (np.abs(length[a] - length[b]) <= edits)
            a, b = a[near], b[near]
            near = _counts_differ(counts[a], counts[b]) <= 2 * edits
            if near.any():
                a, b = line[a[near]], line[b[near]]
                found.append(np.stack([np.minimum(a, b), np.maximum(a, b)]))
        if found:
            pairs = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def within_edits(left: list[bytes], right: list[bytes], edits: int) -> np.ndarray:
    """Whether each pair of UTF-8 strings is at most ``edits`` insertions, deletions and replacements of characters apart.

    For every number of errors, a bit vector holds the diagonals of the
    alignment table within ``edits`` of the main one that can be reached; one
    step per character moves all diagonals of all pairs.
    """
    left, right = ([np.frombuffer(x.decode().encode("utf-32-le"), np.uint32) for x in side] for side in (left, right))
    a_length, b_length = np.array([*map(len, left)], np.int64), np.array([*map(len, right)], np.int64)
    longest = int(max(a_length.max(initial=0), b_length.max(initial=0)))
    a, b = np.zeros((longest + 1, len(left)), np.uint32), np.zeros((longest + 1 + 2 * edits, len(left)), np.uint32)
    for i, (x, y) in enumerate(zip(left, right)):
        a[: len(x), i] = x
        b[edits : edits + len(y), i] = y
    band = np.int64((1 << 2 * edits + 1) - 1)
    reached = [np.full(len(left), (1 << edits + 1 + e) - (1 << edits), np.int64) for e in range(edits + 1)]
    last = b_length - a_length + edits
    near = np.abs(b_length - a_length) <= edits
    result = np.zeros(len(left), bool)
    for i in range(longest + 1):
        done = near & (a_length == i)
        result[done] = reached[edits][done] >> last[done] & 1
        match = sum((b[i + d] == a[i]).astype(np.int64) << d for d in range(2 * edits + 1))
        moved = [reached[0] & match]
        for e in range(1, edits + 1):
            moved.append((reached[e] & match | reached[e - 1] | reached[e - 1] >> 1 | moved[e - 1] << 1) & band)
        reached = moved
    return result


def line_classes(lines: DataFrame, docs: DataFrame, min_length: int, edits: int) -> DataFrame:
    """``line`` and ``class`` of the distinct lines that have near matches."""
    own = edits + 1
    distinct = stored(lines.where(F.size("keys") > 0).groupBy("line", "length", "counts").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.any_value("keys").alias("keys")), "distinct-lines")
    postings = distinct.select("line", "length", "counts", F.posexplode("keys").alias("place", "key"))
    # A key leads somewhere only if it is some line's own segment and stands in another line too.
    shared = postings.groupBy("key").agg(F.count("*").alias("rows"), F.min("place").alias("least")).where(f"rows > 1 and least < {own}").select("key", "rows")
    listed = postings.join(stored(shared, "shared-segments"), "key").withColumn("part", F.explode(list_parts(F.col("rows"), F.col("line"), LIST_BLOCK)))
    pairs = stored(map_groups(listed.drop("rows"), ["key", "part"], _candidates(edits, own), "a bigint, b bigint").distinct(), "line-pairs")

    wanted = distinct.join(pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "line", "left_semi").groupBy("first.doc_id").agg(F.collect_set("line").alias("lines"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in text_blocks(batch.column("text")):
                owner, _, starts, ends = _lines(block, min_length)
                hashes = block.hashes(starts, ends).view(np.int64)
                asked = batch.column("lines").slice(first, len(block))
                hit = np.isin(hashes, asked.flatten().to_numpy())
                hashes, place = np.unique(hashes[hit], return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array([block.data[a:b].tobytes() for a, b in zip(starts[hit][place], ends[hit][place])], pa.binary())], ["line", "content"])

    found = docs.select(docs["doc_id"], docs["text"]).join(wanted, "doc_id").select("text", "lines").mapInArrow(texts, "line bigint, content binary")
    found = stored(found.groupBy("line").agg(F.any_value("content").alias("content")), "line-texts")

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch.column("size").to_numpy(), kind="stable")
            for i in range(0, len(order), 1024):
                some = batch.take(pa.array(order[i : i + 1024]))
                near = within_edits(some.column("left").to_pylist(), some.column("right").to_pylist(), edits)
                yield some.select(["a", "b"]).filter(pa.array(near))

    sides = pairs.join(found.select(F.col("line").alias("a"), F.col("content").alias("left")), "a").join(found.select(F.col("line").alias("b"), F.col("content").alias("right")), "b")
    links = sides.select("a", "b", "left", "right", F.length("left").alias("size")).mapInArrow(confirmed, "a bigint, b bigint")
    return connected_components(links).select(F.col("node").alias("line"), F.col("component").alias("class"))


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1, min_length: int = 20, carried: tuple[str, ...] = ()) -> DataFrame:
    """Documents without the lines that already stand in an earlier place.

    ``docs`` needs ``doc_id`` (BIGINT, unique) and ``text``; of the other
    columns, those named in ``carried`` come back too. Lines are compared without white space at their ends; blank
    ones always stay. Equal lines belong to one class, and so do lines of at
    least ``min_length`` bytes that are at most ``max_edits`` characters apart or
    linked through others. The first line of a class (by doc_id, then place)
    stays; the others go.

    Returns ``doc_id``, ``text``, ``n_lines`` and ``n_removed``. Null texts
    stay null and have no lines; a text whose lines all go becomes empty. Texts
    without a doc_id come back unchanged. A row that is repeated whole counts as
    one document, and all its copies come back.
    """
    shape = "line bigint, length int, counts bigint, doc_id bigint, number int, keys array<bigint>"
    lines = stored(docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"], docs["text"]).mapInArrow(_listed_lines(min_length, max_edits), shape), "lines")
    classes = stored(line_classes(lines, docs, min_length, max_edits), "line-classes")
    places = lines.select("line", "doc_id", "number").join(classes, "line", "left").select(F.coalesce("class", "line").alias("class"), "doc_id", "number")
    firsts = places.groupBy("class").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("times")).where("times > 1").select("class", "first")
    later = places.join(stored(firsts, "first-lines"), "class").where(F.struct("doc_id", "number") != F.col("first"))
    removed = later.groupBy("doc_id").agg(F.collect_set("number").alias("numbers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = batch.column("text").to_pylist(), [], []
            for i, (text, numbers) in enumerate(zip(texts, batch.column("numbers"))):
                totals.append(0 if text is None else text.count("\n") + 1)
                gone.append(len(numbers) if numbers.is_valid else 0)
                if gone[-1]:
                    drop = set(numbers.as_py())
                    texts[i] = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in drop)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), *map(batch.column, carried)], result.names)

    result = T.StructType([*T.StructType.fromDDL("doc_id bigint, text string, n_lines bigint, n_removed bigint"), *docs.select(*carried).schema])
    return docs.select(docs["doc_id"], docs["text"], *carried).join(removed, "doc_id", "left").mapInArrow(run, result)
