"""Times far outside any calendar, as a damaged line can hold, must not stop a job."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import rows_of, tweet_table
from tweetscope.operators import accounts, activity, words

ARRIVED = dt.datetime(2026, 5, 10, 12)
ODD = [2**63 - 1, -(2**63), 253_402_300_800_000, -62_135_596_800_001]


@pytest.fixture
def tweets(spark):
    times = [1778414400000, *ODD]
    return tweet_table(spark, *({"timestamp_ms": ms, "arrived_at": ARRIVED, "text": "a", "file_name": "f"} for ms in times))


def test_hours_and_days(tweets):
    found = {r.hour: r.tweets for r in activity.hourly_tweet_counts(tweets).collect()}
    assert found == {None: 4, dt.datetime.fromtimestamp(1778414400): 1}
    assert rows_of(activity.daily_active_accounts(tweets).select("day", "accounts")) == [(None, 1), (dt.date(2026, 5, 10), 1)]
    assert sum(r.n for r in words.word_frequency_by_day(tweets).collect()) == 5


def test_arrivals_and_profiles(spark, tweets):
    late = {r.line_id for r in activity.late_arrivals(tweets).collect()}
    assert {5} <= late <= {3, 5}  # the lag of the earliest time there is doesn't fit 64 bits
    lookups = spark.createDataFrame([(1, 1, 10, ARRIVED - dt.timedelta(days=30))], "snapshot_id long, user_id long, followers_count long, taken_at timestamp")
    found = {r.line_id: r.snapshot_id for r in accounts.profile_asof(tweets, lookups).collect()}
    assert found == {1: 1, 2: 1, 3: None, 4: 1, 5: None}
