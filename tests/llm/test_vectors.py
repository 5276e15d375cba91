"""Hard negatives and near-duplicate vectors against plain searches; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tildeflow.llm import hard_negatives, near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, shard string, bounds string"


def made_up(n, copies=True, seed=3):
    draw = np.random.default_rng(seed)
    vectors = draw.normal(size=(n, 16)).astype(np.float32)
    for i in range(5, n, 3):
        # Close to an earlier vector, or equal to it.
        vectors[i] = vectors[i // 4 * 2] + draw.normal(size=16) * (0.06 if i % 2 or not copies else 0)
    return [(i, int(i % 3), v.tolist(), "x", "y") for i, v in enumerate(vectors)]


ODD = [
    (9001, None, [1.0] * 16, "x", "y"), (9002, 1, None, "x", "y"), (9003, 1, [0.0] * 16, None, None), (9004, 1, [], "x", "y"),
    (9005, 2, [float("nan")] + [1.0] * 15, "x", "y"), (9006, 2, [None] + [1.0] * 15, "x", "y"), (9050, 7, [1.0] * 16, "x", "y"),
    (9100, 2, [float("inf")] * 16, "x", "y"),
]


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 130), (33, 200, 65), (128, 128, 128), (5, 0, 4)])
def test_strassen_is_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-(2**40), 2**40, shape[:2]), draw.integers(-(2**15), 2**15, shape[1:])
    assert (hard_negatives.strassen(a, b, leaf=8) == a @ b).all()


@pytest.mark.parametrize("tile", [(7, 50), (1024, 4096)])
def test_hard_negatives(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rows = made_up(400)
    table = spark.createDataFrame([*rows, *ODD, rows[10], rows[10]], SCHEMA).repartition(3)
    known = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v, *_ in [*rows, ODD[2], ODD[6]]]
    expected = []
    for anchor, label, vector in known:
        if anchor % 10:
            continue
        scores = sorted((-int(vector @ other), i, own == label) for i, own, other in known if i != anchor)
        for score, positive, _ in [s for s in scores if s[2]][:5]:
            inside = [s for s in scores if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            expected += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(inside, 1)]
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def links_by_hand(rows, threshold):
    known = [(i, label, np.array(v, np.float32).astype(float)) for i, label, v, *_ in rows]
    links = {i: set() for i, *_ in known}
    for i, label, v in known:
        for j, other, w in known:
            if i != j and label == other and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold:
                links[i].add(j)
    reach = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            at = todo.pop()
            if at not in reach:
                reach[at] = i
                todo += links[at]
    return {i: (len(links[i]), reach[i], reach[i] == i) for i in links}


@pytest.mark.parametrize("shard_rows, least_recall", [(4096, 0.99), (60, 0.99), (60, 1.1)])
def test_near_vectors(spark, monkeypatch, shard_rows, least_recall):
    """In one shard, in many with parts of their own, and with every shard compared in full."""
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", shard_rows)
    # A large group of near copies with one label.
    draw = np.random.default_rng(5)
    group = [(2000 + i, 1, (np.ones(16) + draw.normal(size=16) * 0.05).tolist(), "x", "y") for i in range(150)]
    rows = made_up(400) + group
    table = spark.createDataFrame([*rows, *ODD, rows[10], rows[10]], SCHEMA).repartition(3)
    expected = links_by_hand(rows, 0.98) | {r[0]: (0, r[0], True) for r in ODD}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(table, 0.98, least_recall).collect()}
    assert got == expected and sum(e[0] for e in expected.values()) > 1000
    assert near_vectors.near_vectors(table.limit(0)).count() == 0
