"""Graph algorithms against brute-force answers on small hand-made graphs."""

from __future__ import annotations

import numpy as np

from tweetscope.operators import graph as g

# (src, dst, weight); node 5 has no out-edges, 1 -> 1 is a self-loop, and
# 7 - 8 is a separate component.
EDGES = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 1, 2), (4, 3, 5), (1, 5, 1), (1, 1, 4), (7, 8, 2)]


def edges_df(spark, rows=EDGES):
    return spark.createDataFrame(rows, "src long, dst long, weight long")


def brute_pagerank(rows, d=0.85, rounds=5000):
    rows = [(a, b, w) for a, b, w in rows if a != b]
    nodes = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in rows:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    for j in range(n):
        if out[j]:
            m[:, j] /= out[j]
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        r = (1 - d) / n + d * (m @ r + r[out == 0].sum() / n)
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    got = {r.node: r.rank for r in g.pagerank(spark, edges_df(spark)).collect()}
    want = brute_pagerank(EDGES)
    assert set(got) == set(want)
    for v, rank in want.items():
        assert abs(got[v] - rank) / rank < 1e-4
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_of_no_edges_is_empty(spark):
    assert g.pagerank(spark, edges_df(spark, [(1, 1, 2)])).collect() == []


def test_components(spark):
    got = {r.node: r.component for r in g.connected_components(spark, edges_df(spark)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7}


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i, 1) for i in range(1, 12)]
    got = {r.component for r in g.connected_components(spark, edges_df(spark, chain)).collect()}
    assert got == {1}


def test_label_propagation_splits_two_cliques(spark):
    def clique(base):
        return [(base + i, base + j, 1) for i in range(4) for j in range(4) if i != j]

    rows = clique(10) + clique(20) + [(13, 20, 1)]
    got = {r.node: r.community for r in g.label_propagation(spark, edges_df(spark, rows)).collect()}
    assert len({got[n] for n in range(10, 14)}) == 1
    assert len({got[n] for n in range(20, 24)}) == 1
    assert got[10] != got[21]


def test_components_of_a_long_path_in_shuffled_order(spark):
    import random

    ids = list(range(1, 60))
    random.Random(5).shuffle(ids)
    path = [(ids[i], ids[i + 1], 1) for i in range(len(ids) - 1)] + [(100, 101, 1), (101, 101, 1), (200, 200, 1)]
    got = {r.node: r.component for r in g.connected_components(spark, edges_df(spark, path)).collect()}
    assert {got[i] for i in ids} == {1}
    assert got[100] == got[101] == 100
    assert got[200] == 200
