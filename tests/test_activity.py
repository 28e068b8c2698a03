"""Activity over time on small made-up captures with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from helpers import rows_of, tweet_table
from tweetscope.operators import activity as act

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def at(second: float) -> dt.datetime:
    return dt.datetime(2026, 5, 10) + dt.timedelta(seconds=second)


def test_sessions_split_only_beyond_the_gap(spark):
    times = [0, 0, 30 * MINUTE, 60 * MINUTE + 1, 5 * HOUR]
    tweets = tweet_table(spark, *[{"timestamp_ms": t} for t in times], {"user_id": 2, "timestamp_ms": 7})
    assert rows_of(act.user_sessions(tweets)) == [
        (1, 0, 30 * MINUTE, 3),
        (1, 5 * HOUR, 5 * HOUR, 1),
        (1, 60 * MINUTE + 1, 60 * MINUTE + 1, 1),
        (2, 7, 7, 1),
    ]


def test_gaps_are_per_collector_and_longer_than_the_limit(spark):
    arrivals = [("a/1", 10), ("a/1", 310), ("a/2", 610.5), ("b/1", 0), ("b/1", 299), ("a/2", 5000)]
    lines = spark.createDataFrame([(f, at(s)) for f, s in arrivals], "file_name string, arrived_at timestamp")
    assert [tuple(r) for r in act.capture_gaps(lines).orderBy("gap_start").collect()] == [
        ("a", at(310), at(610.5), 300.5),
        ("a", at(610.5), at(5000), 4389.5),
    ]


def test_hours_and_days_are_cut_in_utc(spark):
    tweets = tweet_table(
        spark,
        {"timestamp_ms": HOUR - 1},
        {"timestamp_ms": HOUR, "user_id": 2, "retweeted_tweet_id": 9},
        {"timestamp_ms": HOUR, "user_id": 2},
        {"timestamp_ms": DAY, "user_id": 2},
        {"timestamp_ms": DAY, "user_id": 3},
    )
    hours = sorted(tuple(r)[1:] for r in act.hourly_tweet_counts(tweets).collect())
    assert hours == [(1, 0, 1), (2, 0, 2), (2, 1, 1)]
    assert rows_of(act.daily_active_accounts(tweets)) == [
        (dt.date(1970, 1, 1), 2, 2),
        (dt.date(1970, 1, 2), 2, 1),
    ]


def test_summary_takes_the_latest_name_by_time_then_line(spark):
    tweets = tweet_table(
        spark,
        {"timestamp_ms": 5, "user_name": "Old"},
        {"timestamp_ms": DAY, "user_name": "Tied"},
        {"timestamp_ms": DAY, "user_name": "Latest", "retweeted_tweet_id": 4},
    )
    assert rows_of(act.user_activity_summary(tweets)) == [(1, 3, 1, 2, 5, DAY, 2, "Latest")]


def test_late_and_repeated_captures(spark):
    posted = int(dt.datetime(2026, 5, 10, tzinfo=dt.UTC).timestamp() * 1000)
    tweets = tweet_table(
        spark,
        {"tweet_id": 7, "arrived_at": at(600), "timestamp_ms": posted},
        {"tweet_id": 7, "arrived_at": at(601), "timestamp_ms": posted},
        {"tweet_id": 8, "arrived_at": at(0), "timestamp_ms": posted},
    )
    assert [(r.line_id, r.lag_ms) for r in act.late_arrivals(tweets).collect()] == [(2, 601_000)]
    repeated = act.duplicate_captures(tweets.withColumnRenamed("text", "value"))
    assert rows_of(repeated) == [(7, 2, True, at(600), at(601))]


def test_campaigns_count_accounts_not_tweets(spark):
    tweets = tweet_table(
        spark,
        *[{"text": t, "user_id": u, "timestamp_ms": u} for t, u in [(" Vota YA", 1), ("vota ya", 2), ("vota ya ", 3)]],
        *[{"text": "hola", "user_id": 1} for _ in range(3)],
        *[{"text": "", "user_id": u} for u in range(4)],
    )
    assert rows_of(act.identical_text_campaigns(tweets)) == [("vota ya", 3, 3, 1)]


def test_languages_lengths_and_shares(spark):
    tweets = tweet_table(
        spark,
        {"text": "a b"},
        {"text": "abcd", "retweeted_tweet_id": 3},
        {"text": "x", "language": "in"},
    )
    codes = spark.createDataFrame([("es", "Spanish", "Latin")], "code string, name string, script string")
    assert rows_of(act.language_report(tweets, codes)) == [("es", 2, "Spanish", "Latin", True), ("in", 1, None, None, False)]
    assert rows_of(act.retweet_share_by_language(tweets)) == [("es", 2, 1, 0.5), ("in", 1, 0, 0.0)]
    assert rows_of(act.tweet_length_stats(tweets)) == [("es", 2, 3.5, 4, 1.5, 2), ("in", 1, 1.0, 1, 1.0, 1)]


def test_terms_that_bring_in_tweets(spark):
    files = spark.createDataFrame(
        [("f", ["FestiVoz", "voz", "voz ", None, ""]), ("g", ["voz", "mar"]), ("h", None)],
        "file_name string, track_terms array<string>",
    )
    tweets = tweet_table(
        spark,
        {"file_name": "f", "text": "#FESTIVOZ2026"},
        {"file_name": "f", "text": "una Voz"},
        {"file_name": "g", "text": "nada"},
        {"file_name": "unknown", "text": "mar"},
    )
    assert rows_of(act.track_term_yield(tweets, files)) == [
        ("festivoz", 1, 2, 1, 0),
        ("mar", 1, 1, 0, 0),
        ("voz", 2, 3, 2, 1),
    ]
