"""Triangles and core numbers against brute force on random graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tweetscope.operators import graph as g


def random_edges(seed):
    """A hub, a dense group, a chain and some noise, with loops and repeated edges."""
    rng = random.Random(seed)
    edges = [(0, i) for i in range(1, 40)] + [(a, b) for a, b in combinations(range(40, 48), 2)]
    edges += [(i + 1, i) for i in range(60, 75)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(60)]
    return [*edges, (3, 3), (99, 99), edges[0], edges[0][::-1]]


def neighbourhoods(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    return near


def peeled(near):
    """Core numbers by taking away the node with the fewest neighbours, again and again."""
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for other in left.pop(v):
            left[other].discard(v)
    return core


@pytest.mark.parametrize("seed", [1, 2])
def test_triangles_and_cores_match_brute_force(spark, seed):
    edges = random_edges(seed)
    near = neighbourhoods(edges)
    df = spark.createDataFrame(edges, "src long, dst long")
    found = {r.node: r for r in g.triangles(spark, df).collect()}
    assert set(found) == set(near)
    for v, others in near.items():
        closed = sum(b in near[a] for a, b in combinations(others, 2))
        pairs = len(others) * (len(others) - 1) // 2
        assert (found[v].neighbours, found[v].triangles) == (len(others), closed)
        assert found[v].clustering == (pytest.approx(closed / pairs) if pairs else None)
    cores = {r.node: (r.neighbours, r.core) for r in g.core_numbers(spark, df).collect()}
    assert cores == {v: (len(near[v]), core) for v, core in peeled(near).items()}


def test_no_edges(spark):
    df = spark.createDataFrame([(5, 5)], "src long, dst long")
    assert g.triangles(spark, df).count() == 0
    assert g.core_numbers(spark, df).count() == 0


def test_a_hub_adds_no_pairs_of_its_own(spark):
    hub = spark.createDataFrame([(0, i) for i in range(1, 2001)], "src long, dst long")
    assert {(r.neighbours, r.triangles) for r in g.triangles(spark, hub).collect()} == {(2000, 0), (1, 0)}


def test_core_numbers_send_no_table_of_nodes_to_every_task(spark, monkeypatch):
    plans, store = [], g._checkpoint

    def watched(session, df):
        stored = store(session, df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored

    monkeypatch.setattr(g, "_checkpoint", watched)
    path = spark.createDataFrame([(i, i + 1) for i in range(6)], "src long, dst long")
    assert {(r.node, r.core) for r in g.core_numbers(spark, path).collect()} == {(i, 1) for i in range(7)}
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)
