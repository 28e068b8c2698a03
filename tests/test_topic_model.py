"""The topic model's inference: many texts at once find what each finds alone, step by step."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tweetscope.operators import topic_model as t


def made_up_model(topics=4, slots=60):
    rng = np.random.default_rng(3)
    return t.TopicModel(rng.gamma(0.3, 10, (topics, slots)) + 0.01, rng.uniform(0.1, 0.5, topics))


def by_plain_steps(words, shares, prior):
    now = prior + len(words) / len(prior)
    for _ in range(1_000):
        part = np.exp(t._digamma(now))[:, None] * shares[:, words]
        now = prior + (part / part.sum(axis=0)).sum(axis=1)
    return now


def test_derivatives_of_the_gamma_function():
    x = np.array([0.1, 1, 5])
    assert t._digamma(x) == pytest.approx([-10.4237549404, -0.5772156649, 1.5061176684], abs=1e-7)
    assert t._trigamma(x) == pytest.approx([101.4332991508, 1.6449340668, 0.2213229557], abs=1e-6)


def test_texts_of_any_length_side_by_side():
    model, rng = made_up_model(), np.random.default_rng(4)
    lengths = np.array([0, 1, 40, 3, 0, *rng.integers(1, 12, 300), 40_000])
    words = rng.integers(0, 60, lengths.sum())
    shares = model.slot_shares()
    weights, parts = t.infer(words, lengths, shares, model.prior)
    assert weights.sum(axis=0) == pytest.approx(lengths + model.prior.sum(), rel=1e-3)
    assert parts.sum(axis=0) == pytest.approx(np.ones(len(words)), abs=1e-4)
    near, ends = 0, np.cumsum(lengths)
    for i in range(40):
        own = words[ends[i] - lengths[i] : ends[i]]
        alone, _ = t.infer(own, lengths[i : i + 1], shares, model.prior)
        assert alone[:, 0] == pytest.approx(weights[:, i], abs=1e-3)
        near += np.abs(by_plain_steps(own, shares, model.prior) - weights[:, i]).max() < 0.1
    assert near >= 37  # a text between two topics may settle on the other


def test_a_round_adds_up_all_texts(spark, monkeypatch):
    monkeypatch.setattr(t, "ROUNDS", 1)
    texts = spark.range(3000).select(F.array(F.lit(1), (F.col("id") % 3 + 2).cast("int")).alias("slots")).repartition(5)
    model = t.fit(texts, 2, 8, seed=1)
    first = texts.distinct().orderBy(F.xxhash64("slots")).limit(2).collect()
    before = t._start([row["slots"] for row in first], 2, 8, seed=1).weights
    rate = (t._DELAY + 1) ** -t._DECAY
    counts = (model.weights - (1 - rate) * before) / rate - 0.5
    assert counts.sum(axis=0) == pytest.approx([0, 3000, 1000, 1000, 1000, 0, 0, 0], abs=0.1)
    assert t.fit(texts.limit(0), 2, 8, seed=1) is None
