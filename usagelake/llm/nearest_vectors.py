"""Approximate nearest neighbours with balanced posting lists.

Vectors are gathered in small posting lists around centroids. A vector near the
border between clusters goes to several lists, so that a query finds it in
whichever it looks. A query walks a graph that joins every centroid to its
neighbours, prunes the lists found by their distance relative to the nearest
one, and compares the query exactly with every vector in the others. A task
passes on only the best of all lists that it reads, not of each.

Similarity is the inner product. One more dimension, which brings all stored
vectors to the same length, turns the largest inner product into the smallest
distance, so that the clusters suit the measure. A query's own length does not
change which vectors are its nearest, so queries are brought to that length too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelake.llm.grouping import stored, whole_groups

#: Vectors that the centroids are fitted on, and centroids, at most.
SAMPLE, MAX_LISTS = 20_000, 4096
#: Vectors of a list that a task holds at once.
LIST_BLOCK = 8192
#: Queries compared with a list at once, vectors found that a task sorts at least at once, and that it keeps before it passes them on.
QUERY_BLOCK, MERGED, MOST_HELD = 512, 200_000, 2_000_000
#: Nearest and random neighbours of a centroid in the graph, and centroids that a step of a walk leaves from.
NEAR_LINKS, FAR_LINKS, FRONT = 24, 8, 16

#: How many lists hold a vector and how many a query reads; see :func:`nearest_vectors`.
DEPTH = {"copies": 6, "copy_ratio": 1.3, "lists": 48, "list_share": 1 / 8, "list_ratio": 1.5}


@dataclass
class Centroids:
    """Cluster centres; ``length`` is the common length of stored vectors and queries."""

    points: np.ndarray
    length: float
    links: np.ndarray | None = None

    def lift(self, vectors: np.ndarray, stored_side: bool) -> np.ndarray:
        squares = (vectors**2).sum(axis=1)
        if not stored_side:
            return np.column_stack([vectors * (self.length / np.sqrt(squares))[:, None], np.zeros(len(vectors))]).astype(np.float32)
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        return np.column_stack([vectors, rest]).astype(np.float32)

    def join(self) -> None:
        """Link each centroid to its nearest ones, and to random ones that lead out of a cluster."""
        count, squares = len(self.points), (self.points**2).sum(axis=1)
        near = min(NEAR_LINKS, count)
        nearest = [np.argpartition(squares - 2 * self.points[i : i + 1024] @ self.points.T, near - 1, axis=1)[:, :near] for i in range(0, count, 1024)]
        self.links = np.hstack([np.concatenate(nearest), np.random.default_rng(11).integers(0, count, (count, FAR_LINKS))])

    def rank(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids of each vector, nearest first, and their squared distances."""
        width = min(width, len(self.points))
        distance = (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ self.points.T + (self.points**2).sum(axis=1)
        near = np.argpartition(distance, width - 1, axis=1)[:, :width]
        distance = np.take_along_axis(distance, near, axis=1)
        order = np.argsort(distance, axis=1, kind="stable")
        return np.take_along_axis(near, order, axis=1), np.maximum(np.take_along_axis(distance, order, axis=1), 0)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each vector, nearest first, and their squared distances.

        Walks start from a few centroids spread over all and go on from the
        nearest ones found until these have no unseen neighbours.
        """
        count, rows = len(self.points), np.arange(len(vectors))[:, None]
        width = min(width, count)
        pool = min(count, max(width, 32))
        squares = (self.points**2).sum(axis=1)
        seen = np.zeros((len(vectors), count), bool)
        starts = np.unique(np.linspace(0, count - 1, pool).astype(int))
        seen[:, starts] = True
        found = np.broadcast_to(starts, (len(vectors), len(starts)))
        distance = squares[starts] - 2 * vectors @ self.points[starts].T
        fresh = np.ones(found.shape, bool)
        while True:
            if found.shape[1] > pool:
                best = np.argpartition(distance, pool - 1, axis=1)[:, :pool]
                found, distance, fresh = found[rows, best], distance[rows, best], fresh[rows, best]
            front = np.argsort(np.where(fresh, distance, np.inf), axis=1)[:, :FRONT]
            leaving = fresh[rows, front] & np.isfinite(distance[rows, front])
            if not leaving.any():
                break
            fresh[rows, front] = False
            row, place = np.nonzero(leaving)
            keys = np.unique(row[:, None] * count + self.links[found[row, front[row, place]]])
            keys = keys[~seen.ravel()[keys]]
            seen.ravel()[keys] = True
            row, node = np.divmod(keys, count)
            sizes = np.bincount(row, minlength=len(vectors))
            slot = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            more, far = np.zeros((len(vectors), sizes.max()), int), np.full((len(vectors), sizes.max()), np.inf, np.float32)
            more[row, slot] = node
            far[row, slot] = squares[node] - 2 * np.einsum("ij,ij->i", vectors[row], self.points[node])
            found, distance, fresh = np.hstack([found, more]), np.hstack([distance, far]), np.hstack([fresh, np.isfinite(far)])
        order = np.argsort(distance, axis=1, kind="stable")[:, :width]
        return found[rows, order], np.maximum(distance[rows, order] + (vectors**2).sum(axis=1)[:, None], 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that have an id, are not null, empty or zero and have only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(vectors["vec_id"], vectors["embedding"].cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def fit_centroids(vectors: DataFrame, list_rows: int = 32, steps: int = 12) -> Centroids | None:
    """Balanced clusters of a sample of at most about ``SAMPLE`` vectors, for lists of about ``list_rows`` vectors; None without vectors."""
    longest = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, length = vectors.agg(F.count("*"), F.max(longest)).first()
    if not count:
        return None
    rows = vectors if count <= SAMPLE else vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * SAMPLE / count))
    sample = np.array([r["embedding"] for r in rows.orderBy("vec_id").select("embedding").toLocalIterator()], np.float32)
    lists = int(min(MAX_LISTS, max(1, count // list_rows), max(1, len(sample) // 4)))
    found = Centroids(np.zeros((0, 0)), float(length))
    points = found.lift(sample, True)
    centres = points[np.random.default_rng(7).permutation(len(points))[:lists]].copy()
    weight = np.zeros(lists, np.float32)
    for _ in range(steps):
        # Clusters above their share of the sample seem farther away in the next step.
        nearest = np.concatenate([((centres**2).sum(axis=1) - 2 * points[i : i + 2048] @ centres.T + weight).argmin(axis=1) for i in range(0, len(points), 2048)])
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.stack([np.bincount(nearest, points[:, d], lists) for d in range(points.shape[1])], axis=1)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres).astype(np.float32)
        # Centres as long as the vectors: shorter ones would be near every query.
        centres *= (found.length / np.sqrt(np.maximum((centres**2).sum(axis=1), 1e-30)))[:, None].astype(np.float32)
        spread = ((points - centres[nearest]) ** 2).sum(axis=1).mean()
        weight += (0.1 * spread * (sizes * lists / len(points) - 1)).clip(-spread, spread).astype(np.float32)
    found.points = centres
    found.join()
    return found


def _posted(centroids: Centroids, stored_side: bool, width: int, ratio: float, least: int = 1):
    """Send vectors to their ``least`` nearest lists and to more within ``ratio`` of the nearest one's distance, ``width`` at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                near = centroids.rank if stored_side else centroids.search
                lists, distance = near(centroids.lift(_matrix(part.column("embedding")), stored_side), width)
                row, rank = np.nonzero((distance <= distance[:, :1] * ratio**2 + 1e-9) | (np.arange(distance.shape[1]) < least))
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, rank].astype(np.int64)), part.column("vec_id").take(pa.array(row)), part.column("embedding").take(pa.array(row))], ["list", "vec_id", "embedding"])

    return run


class _Best:
    """The best ``count`` vectors found so far for each query, over all lists that a task reads."""

    def __init__(self, count: int):
        self.count = count
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self.sorted = self.waiting = 0
        self.queries, self.least = np.zeros(0, np.int64), np.zeros(0)

    def floor(self, queries: np.ndarray) -> np.ndarray:
        """The score that a vector needs at least to be among a query's best."""
        if not len(self.queries):
            return np.full(len(queries), -np.inf)
        at = np.minimum(np.searchsorted(self.queries, queries), len(self.queries) - 1)
        return np.where(self.queries[at] == queries, self.least[at], -np.inf)

    def add(self, query: np.ndarray, own: np.ndarray, score: np.ndarray) -> None:
        self.found.append((query, own, score))
        self.waiting += len(query)
        if self.waiting > max(self.sorted, MERGED):
            self.merge()

    def merge(self) -> None:
        query, own, score = (np.concatenate(c) for c in zip(*self.found))
        order = np.lexsort((own, -score, query))
        query, own, score = query[order], own[order], score[order]
        # A vector found in several lists, or in repeated rows, takes one place only.
        new = np.append(True, (query[1:] != query[:-1]) | (own[1:] != own[:-1]) | (score[1:] != score[:-1]))[: len(query)]
        query, own, score = query[new], own[new], score[new]
        self.queries, first, sizes = np.unique(query, return_index=True, return_counts=True)
        best = np.arange(len(query)) - np.repeat(first, sizes) < self.count
        self.least = np.where(sizes >= self.count, score[first + np.minimum(sizes, self.count) - 1], -np.inf) if len(query) else score
        self.found, self.sorted, self.waiting = [(query[best], own[best], score[best])], int(best.sum()), 0

    def rows(self) -> pa.RecordBatch:
        self.merge()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in self.found[0]], ["query_id", "vec_id", "score"])


def _nearest(count: int):
    """The best ``count`` vectors for each query among the lists that a task reads; queries have ``asks`` 1."""

    def meet(best: _Best, ids: np.ndarray, values: np.ndarray, ask: np.ndarray) -> None:
        # A repeated row takes one place only.
        own, once = np.unique(ids[~ask], return_index=True)
        held = values[~ask][once]
        longest = np.sqrt((held**2).sum(axis=1).max())
        for first in range(0, int(ask.sum()), QUERY_BLOCK):
            queries, keys = values[ask][first : first + QUERY_BLOCK], ids[ask][first : first + QUERY_BLOCK]
            rough = queries @ held.T
            rough[keys[:, None] == own] = -np.inf
            least = best.floor(keys)
            if len(own) > count:
                least = np.maximum(least, np.partition(rough, -count, axis=1)[:, -count])
            least = np.maximum(least - 1e-12 * longest * np.sqrt((queries**2).sum(axis=1)), -np.finfo(float).max)
            query, at = np.nonzero(rough >= least[:, None])
            # Summed in one fixed order, so that equal vectors tie.
            best.add(keys[query], own[at], (held[at] * queries[query]).sum(axis=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(count)
        for table, edges in whole_groups(batches, ["list", "part"]):
            ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy() == 1
            for low, high in zip(edges[:-1], edges[1:]):
                ask = asks[low:high]
                if ask.any() and not ask.all():
                    meet(best, ids[low:high], _matrix(table.column("embedding").slice(low, high - low).combine_chunks()), ask)
            if best.sorted > MOST_HELD:
                yield best.rows()
                best = _Best(count)
        yield best.rows()

    return run


def posting_lists(vectors: DataFrame, queries: Column, copies: int, copy_ratio: float, lists: int, list_share: float, list_ratio: float) -> tuple[DataFrame, DataFrame] | None:
    """The rows ``list``, ``vec_id``, ``embedding`` of all vectors, and those of the lists that each query reads; None without vectors."""
    centroids = fit_centroids(vectors)
    if centroids is None:
        return None
    shape = f"list bigint, vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    width = max(lists, int(np.ceil(len(centroids.points) * list_share)))
    held = stored(vectors.mapInArrow(_posted(centroids, True, copies, copy_ratio), shape), "posting-lists")
    return held, vectors.where(queries).mapInArrow(_posted(centroids, False, width, list_ratio, lists), shape)


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20, **depth: float) -> DataFrame:
    """The ``count`` nearest other vectors found for each query.

    ``vectors`` needs ``vec_id`` (BIGINT, unique) and ``embedding`` (arrays of
    numbers); other columns are ignored. ``queries`` is a condition on
    ``vec_id``. ``depth`` may change the values of :data:`DEPTH`: a vector is stored in up to ``copies`` lists within
    ``copy_ratio`` of the nearest centroid's distance. A query reads its
    ``lists`` nearest lists and, of a larger number, up to ``list_share`` of all
    lists as far as they are within ``list_ratio``. With ``list_share=1`` and an
    infinite ``list_ratio`` it reads all lists, and the result is exact. Null, empty
    and zero vectors, those with null or non-finite components or without an id, and
    those that are not as long as most take no part. Repeated rows count once.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    inner product), nearest first, ties to the smaller id.
    """
    usable = usable_vectors(vectors)
    if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()):
        # Half the bytes to move; tasks compute in double precision all the same.
        usable = usable.withColumn("embedding", F.col("embedding").cast("array<float>"))
    usable = stored(usable, "vectors")
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    posted = posting_lists(usable.where(F.size("embedding") == lengths["length"]), queries, **DEPTH | depth) if lengths else None
    if posted is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    held, asked = posted
    parts = held.groupBy("list").agg(F.ceil(F.count("*") / LIST_BLOCK).alias("parts"))
    held = held.join(F.broadcast(parts), "list").select("list", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), F.lit(0).alias("asks"), "vec_id", "embedding")
    asked = asked.join(F.broadcast(parts), "list").select("list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), "vec_id", "embedding")
    met = held.union(asked).repartition("list", "part").sortWithinPartitions("list", "part")
    found = met.mapInArrow(_nearest(count), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
