"""Accounts and the links between them, on small made-up captures worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

from helpers import rows_of, tweet_table
from tweetscope.operators import accounts as acc
from tweetscope.operators import retweets as rt
from tweetscope.operators.privacy import pseudonymise

HOUR = 3_600_000


def at(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def lookups(spark, *rows):
    """(snapshot_id, user_id, display_name, followers_count, taken at ms)."""
    full = [(i, u, f"handle{u}", name, followers, at(ms)) for i, u, name, followers, ms in rows]
    return spark.createDataFrame(
        full,
        "snapshot_id long, user_id long, screen_name string, display_name string, followers_count long, taken_at timestamp",
    )


def retweet(user_id, tweet_id, ms=0, author=50, **more):
    return {"user_id": user_id, "retweeted_tweet_id": tweet_id, "retweeted_user_id": author, "timestamp_ms": ms} | more


def test_names_seen_on_authors_and_retweeted_authors(spark):
    tweets = tweet_table(
        spark,
        {"user_id": 1, "user_name": "Ana"},
        {"user_id": 2, "user_name": "Bo", "retweeted_user_id": 1, "retweeted_user_name": "Ana B"},
        {"user_id": 3, "user_name": "Bo", "retweeted_user_id": 4},
    )
    assert rows_of(acc.renamed_accounts(tweets)) == [(1, ["Ana", "Ana B"], 2)]
    assert rows_of(acc.shared_display_names(tweets)) == [("Bo", 2, 2)]


def test_name_history_growth_and_latest_profile(spark):
    seen = lookups(spark, (1, 1, "A", 5, 0), (2, 1, "A", None, 10), (3, 1, None, 9, 20), (4, 1, "A", 7, 20))
    assert rows_of(acc.account_name_history(seen)) == [
        (1, "A", at(0), at(20)),
        (1, "A", at(20), None),
        (1, None, at(20), at(20)),
    ]
    assert rows_of(acc.follower_growth(seen)) == [(1, 5, 7, 2, 3, at(0), at(20))]
    assert rows_of(acc.latest_profiles(seen)) == [(1, 4, "handle1", "A", 7, at(20))]


def test_profile_in_force_at_the_time_of_each_tweet(spark):
    seen = lookups(
        spark, (1, 1, "A", 10, 5), (2, 1, "A", 20, HOUR), (3, 1, "A", 30, HOUR), (4, 1, "A", 40, 9 * HOUR + 1), (5, 2, "B", 1, 0)
    )
    times = [0, 5, HOUR - 1, HOUR, 8 * HOUR, 9 * HOUR, 9 * HOUR + 1, 99 * HOUR]
    tweets = tweet_table(spark, *[{"timestamp_ms": t} for t in times], {"user_id": 3, "timestamp_ms": 9})
    got = {r.line_id: (r.snapshot_id, r.snapshot_followers) for r in acc.profile_asof(tweets, seen).collect()}
    expected = [(None, None), (1, 10), (1, 10), (3, 30), (3, 30), (3, 30), (4, 40), (4, 40), (None, None)]
    assert got == dict(enumerate(expected, 1))


def test_cascades_count_the_first_hour(spark):
    retweets = tweet_table(spark, retweet(1, 7), retweet(1, 7), retweet(2, 7, HOUR - 1), retweet(3, 7, HOUR))
    stats = rt.retweet_cascade_stats(rt.retweets_by_time(retweets))
    assert rows_of(stats) == [(7, 50, 4, 3, 0, HOUR, 3)]


def test_reach_and_top_retweeters(spark):
    retweets = tweet_table(
        spark,
        retweet(1, 7, followers_count=5),
        retweet(1, 8, 1, followers_count=9, user_name="Ana B"),
        retweet(2, 7, followers_count=1, user_name="Bo"),
    )
    assert rows_of(rt.author_reach(retweets)) == [(50, 3, 2, 10)]
    assert [tuple(r) for r in rt.top_retweeters(retweets, 1).collect()] == [(1, 2, 1, "Ana B")]


def test_originals_found_only_inside_retweets(spark):
    inside = {"retweeted_text": "late", "retweeted_user_name": "Eve"}
    tweets = tweet_table(
        spark,
        {"tweet_id": 7, "text": "second", "arrived_at": at(9)},
        {"tweet_id": 7, "text": "first", "arrived_at": at(3)},
        retweet(2, 7, 5, retweeted_text="cut", retweeted_user_name="Ana"),
        retweet(2, 8, 5, retweeted_text="early", retweeted_user_name="Eve"),
        retweet(3, 8, 6, **inside),
    )
    assert rows_of(rt.original_tweets(tweets)) == [(7, True, "first", 1, "Ana", 1), (8, False, "late", 50, "Eve", 2)]


def test_pairs_meet_within_the_window_on_enough_tweets(spark):
    minute = 60_000
    retweets = tweet_table(
        spark,
        retweet(1, 7, minute - 1), retweet(2, 7, minute), retweet(2, 7, minute), retweet(3, 7, 3 * minute),
        retweet(2, 8, 0), retweet(1, 8, minute), retweet(3, 8, minute + 1),
        retweet(3, 9, 0), retweet(1, 9, 0),
    )
    found = rt.coordinated_retweeters(rt.retweets_by_time(retweets), minute, 2)
    assert rows_of(found) == [(1, 2, 2, 1), (1, 3, 2, 0)]
    assert rows_of(rt.coordinated_retweeters(rt.retweets_by_time(retweets), 0, 1)) == [(1, 3, 1, 0)]


def test_shared_audience(spark):
    retweets = tweet_table(
        spark, retweet(1, 7, author=50), retweet(1, 7, author=50), retweet(2, 7, author=50),
        retweet(1, 8, author=60), retweet(3, 8, author=60), retweet(4, 9, author=70),
    )
    assert rows_of(rt.audience_overlap(rt.audiences(retweets))) == [(50, 60, 1, 1 / 3)]


def test_pseudonyms_are_keyed_hashes_and_handles_are_masked(spark):
    tweets = tweet_table(
        spark, {"tweet_id": 7, "user_id": 7, "text": "RT @Ana_1: hola @ñu @@b"}, retweet(9, 7, author=7)
    )
    first, second = pseudonymise(tweets, "made-up secret").orderBy("line_id").collect()
    assert first.tweet_key == hmac.new(b"made-up secret", b"tweet:7", hashlib.sha256).hexdigest()
    assert first.tweet_key == second.retweeted_tweet_key != first.user_key == second.retweeted_user_key
    assert first.text == "RT @user: hola @ñu @@user" and first.retweeted_tweet_key is None
    assert pseudonymise(tweets, "another").first().tweet_key != first.tweet_key
