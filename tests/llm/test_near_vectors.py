"""Groups of near-duplicate vectors against the full matrix of cosines."""

import math

import numpy as np
import pytest

from usagelake.llm.near_vectors import _partners, build_tree, near_vector_groups


def _plain(ids, vectors, cosine):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    group = {}
    for start in np.argsort(ids):
        if ids[start] in group:
            continue
        todo = [start]
        while todo:
            at = todo.pop()
            if ids[at] not in group:
                group[ids[at]] = ids[start]
                todo += np.flatnonzero(linked[at]).tolist()
    return {int(i): (int(n), int(group[i]), bool(group[i] == i)) for i, n in zip(ids, linked.sum(axis=1))}


def _vectors(rng, count, copies, size=12):
    """Scattered vectors of different lengths, a large group of near copies, chains of links and small groups."""
    far = rng.normal(size=(count, size))
    big = far[0] + 0.12 * rng.normal(size=(copies, size))
    turn = np.linspace(0, 2.5, 12)[:, None]
    chain = np.cos(turn) * np.eye(size)[0] + np.sin(turn) * np.eye(size)[1]
    small = np.repeat(far[: count // 4], 2, axis=0) + 0.05 * rng.normal(size=(count // 4 * 2, size))
    rows = np.concatenate([far, big, chain, small])
    return rows[rng.permutation(len(rows))] * rng.uniform(0.01, 50, size=(len(rows), 1))


@pytest.mark.parametrize("cosine, tree_rows", [(0.95, 60), (0.8, 250), (0.95, None)])
def test_links_and_groups_equal_the_full_matrix(spark, cosine, tree_rows):
    vectors = _vectors(np.random.default_rng(5), 300, 200)
    ids = np.random.default_rng(6).permutation(len(vectors) * 3)[: len(vectors)]
    rows = [(int(i), v.tolist(), 1, "x") for i, v in zip(ids, vectors)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cell int, unit string")
    got = {r[0]: tuple(r[1:]) for r in near_vector_groups(frame, cosine, tree_rows).collect()}
    assert got == _plain(ids, vectors, cosine)


def test_nodes_nest_and_pruning_keeps_all_partners():
    rng = np.random.default_rng(1)
    units = _vectors(rng, 200, 100)
    units /= np.linalg.norm(units, axis=1)[:, None]
    a, b = build_tree(np.arange(300), units[:300]), build_tree(np.arange(300, len(units)), units[300:])
    starts = [set(level[0].tolist()) for level in a["levels"]]
    assert starts[0] <= starts[1] <= starts[2]
    left, right = _partners(a, b, math.sqrt(0.1))
    i, j = np.nonzero(a["units"] @ b["units"].T >= 0.95)
    assert set(i) <= set(left) and set(j) <= set(right) and len(left) < 250


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [1.0, 0.0]), (9, [1e-200, 0.0]), (10, [1e300, 0.0, 0.0]), (11, [0.0, -1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = near_vector_groups(frame).collect()
    assert len(got) == len(rows)
    found = {r.vec_id: tuple(r[1:]) for r in got}
    assert found[None] == (0, None, False)
    assert found[1] == (3, 1, True) and {found[i] for i in (2, 9, 10)} == {(3, 1, False)}
    assert all(found[i] == (0, i, True) for i in (3, 4, 5, 6, 7, 8, 11))
    assert near_vector_groups(frame.limit(0)).count() == 0
    assert near_vector_groups(frame.where("vec_id = 3")).count() == 1
