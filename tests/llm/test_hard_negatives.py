"""Hard negatives against brute force, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tweetscope.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, row int"  # two columns whose names the operator uses inside


def mined_by_hand(rows, anchor_every):
    """Every anchor against every row, in plain Python."""
    usable = {}
    for number, vector, label, *_ in rows:
        if None in (number, vector, label) or any(v is None or not math.isfinite(v) for v in vector):
            continue
        if number not in usable or (label, vector) < usable[number][:2]:
            usable[number] = (label, vector, [math.floor(256 * v) for v in vector])
    result = set()
    for anchor, (label, _, own) in usable.items():
        if anchor % anchor_every:
            continue
        score = {i: sum(a * b for a, b in zip(own, v)) for i, (_, _, v) in usable.items() if i != anchor}
        first = lambda ids, most: sorted(ids, key=lambda i: (-score[i], i))[:most]
        for positive in first([i for i in score if usable[i][0] == label], 5):
            fits = [i for i in score if usable[i][0] != label and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            result |= {(anchor, positive, k + 1, i, score[positive], score[i]) for k, i in enumerate(first(fits, 3))}
    return result


def made_up_vectors(spread, size=400, width=6):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, width))
    vectors = centres[rng.integers(0, 8, size)] + spread * rng.normal(size=(size, width))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 3)), "clash", 1) for i, v in enumerate(vectors)]
    rows += [(i, rows[5][1], i % 2, None, None) for i in range(1000, 1080)]  # one vector many times
    odd = [None, [], [0.0] * width, [None] * width, [math.nan] * width, [math.inf] * width, [1.5, -2.0], [3e5] * width]
    rows += [(2000 + 10 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return [*rows, (None, rows[0][1], 1, None, None), (3000, rows[0][1], None, None, None), rows[0], (10, rows[1][1], 0, None, None)]


@pytest.mark.parametrize("spread, tree, together", [(0.02, 1024, 16_384), (0.02, 7, 50), (1.0, 16, 200)])
def test_negatives_match_brute_force(spark, monkeypatch, spread, tree, together):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree)
    monkeypatch.setattr(hard_negatives, "TOGETHER", together)
    rows = made_up_vectors(spread)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert found and len(found) == len(set(found))
    assert {tuple(r) for r in found} == mined_by_hand(rows, 10)


def test_no_rows_give_no_negatives(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(df, F.lit(True)).count() == 0


def test_bounds_leave_most_rows_of_other_clusters_out():
    rng = np.random.default_rng(1)
    centres = np.floor(256 * np.eye(8))
    rows = np.repeat(centres, 50, axis=0) + rng.integers(-3, 4, (400, 8))
    order, parent, edge = hard_negatives.spanning_tree(rows[::50])
    assert sorted(order) == list(range(8)) and parent[0] == -1
    assert all(parent[i] < i for i in range(8))
    anchors = rows[:50]
    order, parent, edge = hard_negatives.spanning_tree(anchors)
    assert np.allclose(edge[1:], np.linalg.norm(anchors[order[1:]] - anchors[order[parent[1:]]], axis=1))
    assert edge.max() < 30  # points of one cluster hang together by short edges
