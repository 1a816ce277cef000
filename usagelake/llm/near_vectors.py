"""Near-duplicate vectors by cover trees: every pair above a cosine, exactly.

The vectors are dealt into trees of bounded size, those near the same sampled
vector together. A tree has nested levels. The nodes of a level are centres that
are at least its radius apart, each next radius is half as large, and a node
holds the vectors around its centre. Two nodes whose centres are farther apart than
the reach of a link and both nodes' covering radii hold no linked vectors, so a
traversal of two trees goes down level by level with the nodes that still have a
partner, and compares vectors only at the bottom.

Where vectors hardly cluster, the upper levels keep one centre per vector and
prune only there: the work is then a matrix product for every two trees, which
grows with the square of the number of distinct vectors. The rows that are
shuffled stay few, because a tree travels as one row and a group of copies is
linked through one of its members in each tree.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelake.llm.components import connected_components
from usagelake.llm.grouping import map_groups, stored

#: Covering radii of the levels, on vectors of length 1.
RADII = (1.0, 0.5, 0.25)
#: Trees that one task compares with another tree, and vectors compared at once.
PARTNERS, STRIP = 16, 1024
_SAFE = 1e-5


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit`` (length 1, doubles), one row per id, of vectors with an id and finite, not only zero components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(vectors["vec_id"], vectors["embedding"].cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    # Scaled by the largest component first, so that no square overflows or vanishes.
    scaled = rows.groupBy("vec_id").agg(F.min("embedding").alias("v")).withColumn("top", F.array_max(F.transform("v", F.abs)))
    scaled = scaled.select("vec_id", F.transform("v", lambda x: x / F.col("top")).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.withColumn("length", length).select("vec_id", F.transform("v", lambda x: x / F.col("length")).alias("unit"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of ``width`` numbers; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.zeros((len(column), width))
    values[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return values


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def _cover(points: np.ndarray, radius: float, centres: np.ndarray) -> np.ndarray:
    """The centre of every point, within ``radius``; ``centres`` stay centres, and uncovered points become new ones."""
    near = 1 - radius**2 / 2
    owner = np.full(len(points), -1)
    owner[centres] = centres
    for low in range(0, len(points), STRIP):
        part = np.arange(low, min(low + STRIP, len(points)))
        part = part[owner[part] < 0]
        if len(centres) and len(part):
            likeness = points[part] @ points[centres].T
            best = likeness.argmax(axis=1)
            covered = likeness[np.arange(len(part)), best] >= near
            owner[part[covered]] = centres[best[covered]]
            part = part[~covered]
        new = []
        while len(part):
            new.append(part[0])
            covered = points[part] @ points[part[0]] >= near
            covered[0] = True
            owner[part[covered]] = part[0]
            part = part[~covered]
        centres = np.append(centres, np.array(new, int))
    return owner


def build_tree(ids: np.ndarray, units: np.ndarray) -> dict:
    """A cover tree: vectors in an order that keeps every node's together, and each level's nodes (start, centre, radius)."""
    points, centres, owners = units.astype(np.float32), np.zeros(0, int), []
    for radius in RADII:
        owners.append(_cover(points, radius, centres))
        centres = np.flatnonzero(owners[-1] == np.arange(len(ids)))
    # A centre keeps its own node on finer levels, so nodes nest along the owners' owners.
    for level in range(len(RADII) - 2, -1, -1):
        owners[level] = owners[level][owners[level + 1]]
    order = np.lexsort(owners[::-1])
    units, levels = units[order], []
    place = np.argsort(order)
    for owner in owners:
        owner = owner[order]
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        away = np.sqrt(np.maximum(2 - 2 * (units * units[place[owner]]).sum(axis=1), 0))
        levels.append((starts, place[owner[starts]], np.maximum.reduceat(away, starts)))
    return {"ids": ids[order], "units": units, "levels": levels}


def _partners(a: dict, b: dict, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of two trees (as places) whose nodes keep a partner down to the last level."""
    alive = [np.ones(len(t["ids"]), bool) for t in (a, b)]
    for (starts_a, centre_a, radius_a), (starts_b, centre_b, radius_b) in zip(a["levels"], b["levels"]):
        nodes = [np.flatnonzero(alive[0][starts_a]), np.flatnonzero(alive[1][starts_b])]
        x, y = (t["units"][c[n]].astype(np.float32) for t, c, n in ((a, centre_a, nodes[0]), (b, centre_b, nodes[1])))
        kept = [np.zeros(len(starts_a), bool), np.zeros(len(starts_b), bool)]
        for low in range(0, len(x), STRIP):
            here = nodes[0][low : low + STRIP]
            # Distance at most reach + both radii, stated for the inner product.
            most = reach + _SAFE + radius_a[here][:, None] + radius_b[nodes[1]]
            close = x[low : low + STRIP] @ y.T >= 1 - most.astype(np.float32) ** 2 / 2 - _SAFE
            kept[0][here] = close.any(axis=1)
            kept[1][nodes[1]] |= close.any(axis=0)
        alive = [np.repeat(k, np.diff(np.append(s, len(t["ids"])))) for k, s, t in ((kept[0], starts_a, a), (kept[1], starts_b, b))]
    return np.flatnonzero(alive[0]), np.flatnonzero(alive[1])


def compare_trees(a: dict, b: dict, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors of ``b`` each vector of ``a`` is linked with, and the linked pairs of labels."""
    links, pairs = np.zeros(len(a["ids"]), np.int64), []
    left, right = _partners(a, b, np.sqrt(2 - 2 * cosine))
    if not len(left) or not len(right):
        return links, np.zeros((0, 2), np.int64)
    left, right = left[np.argsort(a["labels"][left], kind="stable")], right[np.argsort(b["labels"][right], kind="stable")]
    names = b["labels"][right]
    columns = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    for low in range(0, len(left), STRIP):
        here = left[low : low + STRIP]
        linked = a["units"][here] @ b["units"][right].T >= cosine
        links[here] = linked.sum(axis=1)
        own = a["labels"][here]
        rows = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        x, y = np.nonzero(np.logical_or.reduceat(np.logical_or.reduceat(linked, columns, axis=1), rows, axis=0))
        pairs.append(np.column_stack([own[rows[x]], names[columns[y]]]))
    return links, np.concatenate(pairs)


def _label(tree: dict, cosine: float) -> None:
    """Add the links within a tree: ``own`` (their number per vector) and ``labels`` (the smallest id reachable over them)."""
    tree["own"], tree["labels"] = np.zeros(len(tree["ids"]), np.int64), tree["ids"].copy()
    left, right = _partners(tree, tree, np.sqrt(2 - 2 * cosine))
    linked = np.zeros((len(left), len(left)), bool)
    for low in range(0, len(left), STRIP):
        linked[low : low + STRIP] = tree["units"][left[low : low + STRIP]] @ tree["units"][right].T >= cosine
    np.fill_diagonal(linked, False)
    linked |= linked.T
    tree["own"][left] = linked.sum(axis=1)
    busy = np.flatnonzero(linked.any(axis=1))
    linked, waiting = linked[np.ix_(busy, busy)], np.ones(len(busy), bool)
    for first in np.argsort(tree["ids"][left[busy]]):
        if waiting[first]:
            reached = front = np.arange(len(busy)) == first
            while front.any():
                waiting &= ~front
                front = linked[front].any(axis=0) & waiting
                reached = reached | front
            tree["labels"][left[busy[reached]]] = tree["ids"][left[busy[first]]]


def _plant(cosine: float, width: int):
    """One row per tree from the vectors of whole trees."""

    def run(table: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        for low, high in zip(edges[:-1], edges[1:]):
            rows = table.slice(low, high - low)
            tree = build_tree(rows.column("vec_id").to_numpy(), _matrix(rows.column("unit"), width))
            _label(tree, cosine)
            centre = tree["units"].mean(axis=0)
            radius = np.sqrt(((tree["units"] - centre) ** 2).sum(axis=1).max())
            key = rows.column("cell")[0].as_py() << 32 | rows.column("part")[0].as_py()
            yield pa.RecordBatch.from_pylist([{"tree": key, "centre": centre.tolist(), "radius": float(radius), "vec_id": tree["ids"].tolist(), "label": tree["labels"].tolist(), "links": tree["own"].tolist(), "packed": pickle.dumps({k: tree[k] for k in ("ids", "units", "levels", "labels")})}])

    return run


def _send(trees: np.ndarray, centres: np.ndarray, radii: np.ndarray, reach: float):
    """Copy every tree to those within reach; ``chunk`` numbers the tasks that share one target's partners."""
    chunk = np.arange(len(trees)) // PARTNERS

    def near(at: int) -> np.ndarray:
        away = np.sqrt(((centres - centres[at]) ** 2).sum(axis=1))
        found = np.flatnonzero(away <= reach + radii + radii[at] + _SAFE)
        return found[found != at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed in zip(batch.column("tree").to_pylist(), batch.column("packed").to_pylist()):
                at = int(np.searchsorted(trees, key))
                others = near(at)
                for low in range(0, len(others), PARTNERS):
                    part = others[low : low + PARTNERS]
                    yield pa.RecordBatch.from_pydict({"target": trees[part], "chunk": np.full(len(part), chunk[at]), "place": np.full(len(part), 1), "packed": [packed] * len(part)})
                for c in np.unique(chunk[others]):
                    yield pa.RecordBatch.from_pydict({"target": [key], "chunk": [c], "place": [0], "packed": [packed]})

    return run


def _meet(cosine: float):
    """Compare each target tree, which comes first, with the partners behind it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, links = None, np.zeros(0, np.int64)

        def close() -> pa.RecordBatch:
            at = np.flatnonzero(links)
            return pa.RecordBatch.from_arrays([pa.array(own["ids"][at]), pa.array(links[at]), pa.nulls(len(at), pa.int64())], ["node", "links", "other"])

        for batch in batches:
            for place, packed in zip(batch.column("place").to_pylist(), batch.column("packed")):
                tree = pickle.loads(packed.as_buffer())
                if place == 0:
                    if own is not None:
                        yield close()
                    own, links = tree, np.zeros(len(tree["ids"]), np.int64)
                    continue
                more, pairs = compare_trees(own, tree, cosine)
                links += more
                pairs = np.unique(pairs[pairs[:, 0] < pairs[:, 1]], axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.nulls(len(pairs), pa.int64()), pa.array(pairs[:, 1])], ["node", "links", "other"])
        if own is not None:
            yield close()

    return run


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95, tree_rows: int | None = None) -> DataFrame:
    """One row per vector with its links and its group of near-duplicates.

    ``vectors`` needs ``vec_id`` (BIGINT) and ``embedding`` (an array of numbers);
    other columns are ignored. Two vectors are linked when their cosine, in
    double precision, is at least ``cosine`` (between 0 and 1). A shorter vector
    counts as if zeros followed. ``tree_rows`` bounds the vectors of a tree; by
    default it grows with the square root of their number, from 4096 to 65536.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable over links) and ``kept``
    (whether the vector is that one). Null, empty and zero vectors, and those
    with null or non-finite components, are alone. Rows that repeat an id give the
    same result each and are no links of each other; if their vectors differ, the
    smallest counts. Rows without an id have no links, no component and are not kept.
    """
    units = stored(unit_vectors(vectors), "unit-vectors")
    count, width = units.agg(F.count("*"), F.max(F.size("unit"))).first()
    everyone = vectors.select(vectors["vec_id"])
    if not count:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    rows = tree_rows or int(min(65536, max(4096, 16 * count**0.5)))
    roots = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(-(-count // rows)).select("unit").toArrow()
    roots = _matrix(roots.column("unit"), width).astype(np.float32)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = (_matrix(batch.column("unit"), width).astype(np.float32) @ roots.T).argmax(axis=1)
            yield batch.append_column("cell", pa.array(cell.astype(np.int64)))

    cells = stored(units.mapInArrow(nearest, "vec_id bigint, unit array<double>, cell bigint"), "vector-cells")
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / rows).alias("parts"))
    dealt = cells.join(F.broadcast(parts), "cell").select("cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), "vec_id", "unit")
    shape = "tree bigint, centre array<double>, radius double, vec_id array<bigint>, label array<bigint>, links array<bigint>, packed binary"
    trees = stored(map_groups(dealt, ["cell", "part"], _plant(cosine, width), shape), "cover-trees")

    tops = trees.select("tree", "centre", "radius").orderBy("tree").toArrow()
    send = _send(tops.column("tree").to_numpy(), _matrix(tops.column("centre"), width), tops.column("radius").to_numpy(), float(np.sqrt(2 - 2 * cosine)))
    sent = trees.select("tree", "packed").mapInArrow(send, "target bigint, chunk bigint, place bigint, packed binary")
    tasks = min(20_000, len(tops) * -(-len(tops) // PARTNERS))
    met = sent.repartition(tasks, "target", "chunk").sortWithinPartitions("target", "chunk", "place")
    found = stored(met.mapInArrow(_meet(cosine), "node bigint, links bigint, other bigint"), "vector-links")

    groups = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    own = trees.select(F.explode(F.arrays_zip("vec_id", "label", "links")).alias("v")).select("v.*")
    across = found.where("links is not null").select(F.col("node").alias("vec_id"), "links")
    totals = own.select("vec_id", "links").union(across).groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    named = own.join(groups, own["label"] == groups["node"], "left").select("vec_id", F.coalesce("component", "label").alias("component_id"))
    return (
        everyone.join(totals, "vec_id", "left")
        .join(named, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
