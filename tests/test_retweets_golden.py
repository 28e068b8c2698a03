"""Hand-worked most-retweeted results: shared names, renames, ties and k."""

from __future__ import annotations

import pytest

from tweetscope.operators.retweets import most_retweeted

# [copies, retweeted user id, name, retweeted tweet id, text]
INPUT = [
    [2, 1, "Ana", 10, "x"],
    [2, 1, "Ana", 11, "y"],
    [1, 1, "Ana", 12, "z"],
    [2, 2, "Bo", 20, "p"],
    [2, 3, "Bo", 30, "p"],
    [1, 4, "Cy", 40, "q"],
    [1, 1, "ana", 10, "x"],
]

EXPECTED = {
    10: [(4, "Bo", "p"), (2, "Ana", "x"), (2, "Ana", "y"), (1, "Cy", "q"), (1, "ana", "x")],
    3: [(4, "Bo", "p"), (2, "Ana", "x"), (2, "Ana", "y"), (1, "Cy", "q")],
    1: [(2, "Ana", "x"), (2, "Ana", "y")],
}


@pytest.fixture
def retweets(spark):
    rows = []
    for copies, uid, name, tid, text in INPUT:
        rows += [(uid, name, tid, text, True)] * copies
    return spark.createDataFrame(
        rows,
        "retweeted_user_id long, retweeted_user_name string, retweeted_tweet_id long, "
        "retweeted_text string, is_retweet boolean",
    )


@pytest.mark.parametrize("k", [10, 3, 1])
def test_most_retweeted(retweets, k):
    got = [tuple(r) for r in most_retweeted(retweets, k).collect()]
    assert got == EXPECTED[k]


def test_no_retweets(spark):
    empty = spark.createDataFrame([], "retweeted_user_name string, retweeted_text string")
    assert most_retweeted(empty).collect() == []


def test_partitioning_does_not_change_result(retweets):
    base = [tuple(r) for r in most_retweeted(retweets, 3).collect()]
    for n in (1, 5, 13):
        assert [tuple(r) for r in most_retweeted(retweets.repartition(n), 3).collect()] == base
