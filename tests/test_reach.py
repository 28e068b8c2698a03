"""Mentions resolved to accounts, and joint audiences, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from helpers import rows_of
from tweetscope.operators import reach

TWEETS = "user_id bigint, text string, timestamp_ms bigint, is_retweet boolean, value string"
SNAPSHOTS = "user_id bigint, screen_name string, taken_at timestamp"


def tweet(user_id, text, ms, screen_name=None, is_retweet=False):
    return user_id, text, ms, is_retweet, json.dumps({"user": {"screen_name": screen_name}})


def test_mentions_lead_to_the_account_last_seen_under_the_handle(spark):
    tweets = [
        tweet(1, "hi @Ana, @ana! and @nobody", 1_000, "Ana"),
        tweet(2, "I am @ANA now", 2_000, " ana "),
        tweet(3, "RT @ana: @bob", 3_000, "bob", is_retweet=True),
        tweet(1, "@bob @99 @88 @true @{x} @", 2**63 - 1, 99),
        tweet(4, None, 5, "88"),
        tweet(5, "@late", 5, True),
        tweet(6, "", 5, "{x}"),
    ]
    at = lambda ms: dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    snapshots = [(7, "bob", at(3_000)), (8, "late", at(9)), (9, "late", at(9)), (5, None, at(9))]
    found = reach.mention_graph(spark.createDataFrame(tweets, TWEETS), spark.createDataFrame(snapshots, SNAPSHOTS))
    assert set(rows_of(found)) == {
        (1, "@ana", 2, 2),
        (1, "@nobody", None, 1),
        (2, "@ana", 2, 1),
        (1, "@bob", 7, 1),
        (1, "@99", None, 1),
        (1, "@88", 4, 1),
        (1, "@true", None, 1),
        (1, "@{x}", 6, 1),
        (5, "@late", 9, 1),
    }


def test_joint_reach_chooses_as_a_plain_loop_does(spark):
    rng = random.Random(5)
    pairs = {(rng.randrange(12), int(rng.expovariate(0.05))) for _ in range(150)}
    table = spark.createDataFrame([*pairs, (None, 1), (3, None)], "author bigint, user_id bigint")
    groups = {a: {u for b, u in pairs if a == b} for a, _ in pairs}
    expected, covered = [], set()
    while len(expected) < 10:
        best = min(groups, key=lambda a: (-len(groups[a] - covered), a))
        added = len(groups[best] - covered)
        if not added:
            break
        covered |= groups[best]
        expected.append((len(expected) + 1, best, len(groups[best]), added, len(covered)))
    assert [tuple(r) for r in reach.joint_reach_authors(table).collect()] == expected
    assert [tuple(r) for r in reach.joint_reach_authors(table, k=2).collect()] == expected[:2]
    assert reach.joint_reach_authors(table.where("false")).count() == 0
