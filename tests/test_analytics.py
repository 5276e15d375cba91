"""Graph, similarity, sketch and sampling jobs against brute force on a landed data folder."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir
from tildeflow.jobs.conformed import Conformed
from tildeflow.operators import similarity


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def _grams(name):
    return {name[i:i + 3] for i in range(len(name) - 2)}


def test_components_on_long_path_and_star(spark):
    from tildeflow.operators import graph

    # A 500-node path (0-1-2-...), a 300-leaf star centred on 10000, and separate pairs.
    path = [(i, i + 1) for i in range(499)]
    star = [(10000, 10001 + i) for i in range(300)]
    pairs = [(20000 + 2 * i, 20001 + 2 * i) for i in range(50)]
    edges = spark.createDataFrame(path + star + pairs, "a bigint, b bigint")
    got = {r.node: r.label for r in graph.components(edges).collect()}
    expected = {i: 0 for i in range(500)}
    expected.update({10000 + i: 10000 for i in range(301)})
    expected.update({20000 + 2 * i + j: 20000 + 2 * i for i in range(50) for j in (0, 1)})
    assert got == expected
