"""Approximate aggregates and sampling against exact answers and their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.functions.time import utc_day
from tweetscope.plans import analytics as jobs
from tweetscope.plans.common import tweets


def exact_tokens(spark, tables_dir):
    t = tweets(spark, tables_dir).select(
        "language", "user_id", utc_day(F.col("timestamp_ms")).alias("day"), tx.tokens(F.col("text")).alias("toks")
    )
    return t.collect()


def test_distinct_accounts_within_bound(spark, tables_dir):
    exact = defaultdict(set)
    for r in exact_tokens(spark, tables_dir):
        exact[(r.language, r.day)].add(r.user_id)
    got = {(r.language, r.day): r.accounts for r in jobs.approx_distinct_accounts_by_language(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        n = len(ids)
        assert abs(got[key] - n) <= (2 if n < 40 else 0.05 * n)


def test_distinct_words_within_bound(spark, tables_dir):
    exact = defaultdict(set)
    for r in exact_tokens(spark, tables_dir):
        exact[r.day].update(w for w in r.toks if w)
    got = {r.day: r.words for r in jobs.approx_distinct_words_per_day(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, words in exact.items():
        assert abs(got[day] - len(words)) <= 0.05 * len(words)


def test_length_quantiles_within_rank_error(spark, tables_dir):
    sizes = defaultdict(list)
    for r in exact_tokens(spark, tables_dir):
        sizes[r.language].append(len(r.toks))
    rows = jobs.approx_tweet_length_quantiles(spark, tables_dir).collect()
    assert {r.language for r in rows} == set(sizes)
    for r in rows:
        values = sizes[r.language]
        n = len(values)
        assert r.tweets == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_heavy_hitters_meet_thresholds(spark, tables_dir):
    counts = Counter(w for r in exact_tokens(spark, tables_dir) for w in r.toks)
    total = sum(counts.values())
    got = {r.word: r.n for r in jobs.approx_heavy_hitter_words(spark, tables_dir).collect()}
    assert {w for w, c in counts.items() if c >= 0.005 * total} <= set(got)
    for w, n in got.items():
        assert counts[w] >= 0.004 * total
        assert abs(n - counts[w]) <= 0.001 * total


def test_sample_share_per_language_and_repeatable(spark, tables_dir):
    per_language = Counter(r.language for r in exact_tokens(spark, tables_dir))
    sample = jobs.sample_tweets_by_language(spark, tables_dir, seed=3)
    kept = Counter(r.language for r in sample.collect())
    for lang, n in per_language.items():
        assert abs(kept[lang] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    again = jobs.sample_tweets_by_language(spark, tables_dir, seed=3)
    assert sorted(r.line_id for r in again.collect()) == sorted(r.line_id for r in sample.collect())
    assert sample.columns[0] == "line_id" and "retweeted_text" in sample.columns
