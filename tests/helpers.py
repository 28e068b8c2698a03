"""Comparison helpers for tests: results as multisets of normalised rows."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows, columns=None):
    if columns is not None:
        rows = [tuple(r[c] for c in columns) for r in rows]
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def same_rows(df, con, sql) -> tuple[bool, str]:
    """Compare a Spark DataFrame with DuckDB SQL, ignoring row order."""
    got = df.collect()
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, r)) for r in res.fetchall()]
    if sorted(names) != sorted(df.columns):
        return False, f"columns {df.columns} vs {names}"
    a = as_multiset([r.asDict() for r in got], df.columns)
    b = as_multiset(want, df.columns)
    if a == b:
        return True, ""
    extra, missing = a - b, b - a
    return False, f"extra {list(extra)[:3]} missing {list(missing)[:3]}"


TWEET_TYPES = (
    "line_id long, tweet_id long, text string, user_id long, user_name string, language string, "
    "followers_count long, is_retweet boolean, retweeted_user_id long, retweeted_tweet_id long, "
    "retweeted_user_name string, timestamp_ms long, retweeted_text string, arrived_at timestamp, file_name string"
)


def tweet_table(spark, *tweets):
    """A made-up tweet table: each tweet is a dict of the columns that matter to the test."""
    names = [column.split()[0] for column in TWEET_TYPES.split(", ")]
    rows = []
    for number, tweet in enumerate(tweets, 1):
        unknown = set(tweet) - set(names)
        assert not unknown, unknown
        usual = {
            "line_id": number, "tweet_id": number, "text": "", "user_id": 1, "user_name": "Ana", "language": "es",
            "followers_count": 0, "is_retweet": "retweeted_tweet_id" in tweet, "timestamp_ms": 0,
        }
        rows.append(tuple((usual | tweet).get(name) for name in names))
    return spark.createDataFrame(rows, TWEET_TYPES)


def rows_of(df):
    """A result's rows as a sorted list of tuples."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
