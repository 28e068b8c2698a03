"""Search, bursts and ranges of days against plain Python, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import uuid
from collections import Counter
from itertools import product

import pytest

from tweetscope.operators import active_accounts, bursts, search
from tweetscope.plans import analytics

DAY_MS = 86_400_000
START = dt.date(2026, 5, 10)
START_MS = 1778371200000


def ranked(texts, query, k):
    """BM25 in plain Python: (tweet_id, score), best first."""
    words = {i: [w for w in (t or "").lower().split(" ") if w] for i, t in texts.items()}
    mean = sum(map(len, words.values())) / len(words)
    score = Counter()
    for asked in {w for w in query.lower().split(" ") if w}:
        holding = sum(asked in w for w in words.values())
        for i, own in words.items():
            if times := own.count(asked):
                rarity = math.log(1 + (len(words) - holding + 0.5) / (holding + 0.5))
                score[i] += rarity * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * len(own) / mean))
    return sorted(score.items(), key=lambda r: (-r[1], r[0]))[:k]


def test_search_ranks_as_plain_python(spark, scratch):
    rng = random.Random(3)
    words = ["gran", "final", "#fest", "voz", "la", "noche", "é"]
    texts = {i: " ".join(rng.choices(words, weights=[1, 1, 2, 3, 20, 5, 1], k=rng.randint(1, 12))) for i in range(200)}
    texts |= {500: None, 501: "", 502: texts[0], 503: texts[0].upper()}
    folder = os.path.join(scratch, f"index-{uuid.uuid4().hex}")
    search.build_search_index(spark.createDataFrame(list(texts.items()), "tweet_id long, text string"), folder)
    for query in ("gran FINAL", "#fest #Fest  voz", "é unknown", "la"):
        found = search.search_tweets(spark, folder, query, 15).collect()
        expected = ranked(texts, query, 15)
        assert [r.position for r in found] == list(range(1, len(expected) + 1))
        assert [r.score for r in found] == pytest.approx([s for _, s in expected])
        assert [(r.tweet_id, r.text) for r in found] == [(i, texts[i]) for i, _ in expected]
    assert search.search_tweets(spark, folder, "nobody wrote this").count() == 0


def cheapest(series, total, tweets):
    """The cheapest states of all hours, by trying every sequence: [(first hour, last hour)]."""
    p, best = total / tweets, None
    for states in product((0, 1), repeat=len(series)):
        cost = 0.0
        for i, ((held, every), s) in enumerate(zip(series, states)):
            x = 2 * p if s else p
            cost -= held * math.log(x) + (every - held) * math.log(1 - x)
            cost += math.log(len(series)) * (s and not (i and states[i - 1]))
        if best is None or (cost, sum(states)) < best[:2]:
            best = (cost, sum(states), states)
    runs, states = [], best[2]
    for i, s in enumerate(states):
        if s and not (i and states[i - 1]):
            runs.append([i, i])
        elif s:
            runs[-1][1] = i
    return [tuple(r) for r in runs]


def test_bursts_match_every_sequence_of_states():
    rng, bursting = random.Random(7), 0
    for _ in range(150):
        series = []
        for _ in range(rng.randint(1, 9)):
            every = rng.randint(1, 60)
            series.append((min(every, rng.choice([0, 0, 1, 3, every // 2, every])), every))
        total, tweets = sum(h for h, _ in series), sum(e for _, e in series)
        if not total or 2 * total >= tweets:
            continue
        before, hours = 0, []
        for i, (held, every) in enumerate(series):
            if held:
                hours.append((i * 3_600_000, held, every, before))
            before += every
        found = bursts.cheapest_bursts(hours, total, tweets, math.log(len(series)))
        expected = cheapest(series, total, tweets)
        assert [(a // 3_600_000, b // 3_600_000 - 1) for a, b, _, _ in found] == expected
        for (_, _, held, weight), (a, b) in zip(found, expected):
            p, inside = total / tweets, series[a : b + 1]
            assert held == sum(h for h, _ in inside)
            assert weight == pytest.approx(sum(h * math.log(2) + (e - h) * math.log((1 - 2 * p) / (1 - p)) for h, e in inside))
        bursting += bool(expected)
    assert bursting > 20


def test_bursts_of_tweets(spark):
    rows = [(START_MS + h * 3_600_000 + i, "#Now #now" if h == 5 and i < 30 else "#now" if i == 0 else "text") for h in range(12) for i in range(60)]
    tweets = spark.createDataFrame([*rows, (START_MS, None)], "timestamp_ms long, text string")
    found = bursts.hashtag_bursts(bursts.tweets_per_hour(tweets), bursts.hashtags_per_hour(tweets)).collect()
    assert [tuple(r)[:4] for r in found] == [("#now", START_MS + 5 * 3_600_000, START_MS + 6 * 3_600_000, 30)]


def test_ranges_of_days_from_summaries(spark, scratch):
    root = os.path.join(scratch, f"accounts-{uuid.uuid4().hex}")
    rng = random.Random(1)
    active = {0: set(range(5000)), 1: {1, 2, 3}, 3: set(rng.sample(range(20_000), 8000))}
    frame = lambda rows: spark.createDataFrame(rows, "user_id long, timestamp_ms long")
    before = None
    for days in ([0, 1], [3, 1]):  # the second day arrives in two parts
        active_accounts.add_active_accounts(spark, root, frame([(u, START_MS + d * DAY_MS + u) for d in days for u in active[d]]))
        found = {(r.first_day, r.last_day): r.accounts for r in active_accounts.active_accounts_between(spark, root).collect()}
        if before:
            assert {k: v for k, v in found.items() if k in before} == before
        before = found
    assert len(found) == 6
    for (first, last), accounts in found.items():
        exact = len(set().union(*(u for d, u in active.items() if first <= START + dt.timedelta(d) <= last)))
        assert abs(accounts - exact) <= max(2 if exact < 40 else 0, 0.05 * exact)
        one = active_accounts.active_accounts_between(spark, root, first, last).collect()
        assert [tuple(r) for r in one] == [(first, last, accounts)]
    assert active_accounts.active_accounts_between(spark, root, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).count() == 0


def test_ranges_of_the_capture_are_close_to_exact(spark, small_tables_dir):
    tweets = analytics.tweets(spark, small_tables_dir).select("user_id", "timestamp_ms").collect()
    day = lambda ms: START + dt.timedelta((ms - START_MS) // DAY_MS)
    for r in analytics.active_accounts_between(spark, small_tables_dir).collect():
        exact = len({t.user_id for t in tweets if r.first_day <= day(t.timestamp_ms) <= r.last_day})
        assert abs(r.accounts - exact) <= max(2 if exact < 40 else 0, 0.05 * exact)
