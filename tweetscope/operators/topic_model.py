"""Latent Dirichlet allocation: topics of short texts by variational Bayes.

Texts are arrays of word slots.  Every round, tasks infer the topics of all
texts under the same model, many texts in one array operation, and only sums
per slot leave them, which Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 20
# How much a round counts against those before it: (_DELAY + round) ** -_DECAY.
_DELAY, _DECAY = 1024, 0.51
# A text's topics are found once their weights move by less than this on average.
_SETTLED = 1e-3
# Leaps ahead, after which a text takes plain steps, and how many steps one can stand for.
_LEAPS, _FARTHEST = 50, 32
# Pairs of steps after which a text is taken as it is.
_MOST = 2_000
# Longer texts need double precision to settle.
_LONG = 1_000
# Words of texts inferred together, few enough to stay in the processor's cache.
_TOGETHER = 1 << 15
# Stands in for a chance of zero.
_LEAST = np.float32(1e-30)
# Stands for all slots, in the row of the texts' own sums.
_TEXTS = -1


def _digamma(x: np.ndarray) -> np.ndarray:
    # The sum of 1 / (x + n) for n from 0 to 5, as one fraction.
    pair = x * (x + 5)
    below = (2 * x + 5) * (pair * (3 * pair + 20) + 24) / (pair * (pair * (pair + 10) + 24))
    inverse = 1 / (x + 6)
    square = inverse * inverse
    return -np.log(inverse) - inverse / 2 - square * (1 / 12 - square * (1 / 120 - square / 252)) - below


def _trigamma(x: np.ndarray) -> np.ndarray:
    below = sum(1 / (x + n) ** 2 for n in range(6))
    x = x + 6
    square = 1 / (x * x)
    return 1 / x + square / 2 + square / x * (1 / 6 - square * (1 / 30 - square / 42)) + below


def _mean_log(weights: np.ndarray, axis: int) -> np.ndarray:
    """Expected logarithms of shares that follow a Dirichlet distribution."""
    return _digamma(weights) - _digamma(weights.sum(axis=axis, keepdims=True))


@dataclass
class TopicModel:
    """`weights` of every slot in each topic, and the `prior` weight of each topic in a text."""

    weights: np.ndarray
    prior: np.ndarray

    def slot_shares(self) -> np.ndarray:
        """Each topic's shares of the slots, as texts are measured by."""
        return np.exp(_mean_log(self.weights, axis=1))


def _settle(found: np.ndarray, lengths: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights of texts, given their words' shares by topic, word and text; missing words have none.

    After every two steps, texts leap as far ahead as those steps suggest.
    """
    topics, _, texts = found.shape
    result = np.empty((topics, texts), found.dtype)
    left, now = np.arange(texts), prior[:, None] + (lengths / topics).astype(found.dtype)
    done, pairs = np.zeros(texts, bool), 0

    def step(weights: np.ndarray) -> np.ndarray:
        # Without the shares' common factor, which cancels out.
        share = np.exp(_digamma(weights))
        chance = np.einsum("kld,kd->ld", found, share)
        after = np.einsum("kld,ld->kd", found, 1 / np.maximum(chance, _LEAST))
        after *= share
        after += prior[:, None]
        return after

    while len(left):
        first = step(now)
        after = step(first)
        moved = after - first
        pairs += 1
        ended = ~done & ((np.abs(moved).sum(axis=0) < _SETTLED * topics) | (pairs == _MOST))
        result[:, left[ended]] = after[:, ended]
        done |= ended
        if pairs <= _LEAPS:
            first -= now
            moved -= first
            far = np.sqrt((first * first).sum(axis=0) / np.maximum((moved * moved).sum(axis=0), _LEAST))
            far = np.clip(far, 1, _FARTHEST)
            after = np.maximum(now + 2 * far * first + far * far * moved, prior[:, None])
        now = after
        if np.count_nonzero(done) * 4 >= len(done):
            left, now, found, done = left[~done], now[:, ~done], found[:, :, ~done], done[~done]
    return result


def infer(words: np.ndarray, lengths: np.ndarray, shares: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(topic weights of every text, part of each word that falls to each topic), topics first.

    `words` are the slots of all texts, one text after the other.
    """
    weights = np.empty((len(prior), len(lengths)))
    parts = np.empty((len(prior), len(words)), np.float32)
    # One more slot, without a share, fills texts up to the length of the longest beside them.
    shares = np.append(shares, np.zeros((len(prior), 1)), axis=1)
    exact = {kind: (shares.astype(kind), prior.astype(kind)) for kind in (np.float32, np.float64)}
    words = np.append(words, shares.shape[1] - 1)
    starts = np.cumsum(lengths) - lengths
    order, at = np.argsort(-lengths, kind="stable"), 0
    while at < len(order):
        longest = int(lengths[order[at]])
        texts = order[at : at + max(1, _TOGETHER // max(1, longest))]
        at += len(texts)
        row = np.arange(longest)[:, None]
        filled = row < lengths[texts]
        places = np.where(filled, starts[texts] + row, len(words) - 1)
        fine_shares, fine_prior = exact[np.float64 if longest > _LONG else np.float32]
        found = fine_shares[:, words[places]]
        settled = _settle(found, lengths[texts], fine_prior)
        weights[:, texts] = settled
        found *= np.exp(_digamma(settled))[:, None]
        found /= np.maximum(found.sum(axis=0), _LEAST)
        parts[:, places[filled]] = found[:, filled]
    return weights, parts


def _unpacked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(all slots, number of slots of each text); a null text has none."""
    return texts.flatten().to_numpy(), texts.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _next_model(model: TopicModel, sums: pa.Table, texts: int, turn: int) -> TopicModel:
    """The model after a round, from the words' parts by slot and the texts' mean logarithms."""
    topics = len(model.prior)
    slot = sums.column("slot").to_numpy()
    values = np.stack([sums.column(f"t{i}").to_numpy() for i in range(topics)])
    counts = np.zeros_like(model.weights)
    counts[:, slot[slot != _TEXTS]] = values[:, slot != _TEXTS]
    rate = (_DELAY + turn + 1) ** -_DECAY
    weights = (1 - rate) * model.weights + rate * (counts + 1 / topics)
    # One Newton step for the prior.
    prior = model.prior
    slope = texts * (values[:, slot == _TEXTS].sum(axis=1) / texts - _mean_log(prior, axis=0))
    own, common = -texts * _trigamma(prior), texts * _trigamma(prior.sum())
    step = -(slope - (slope / own).sum() / (1 / common + (1 / own).sum())) / own
    moved = prior + rate * step
    return TopicModel(weights, moved if (moved > 0).all() else prior)


def _start(texts: list[list[int]], k: int, slots: int, seed: int) -> TopicModel:
    weights = np.random.default_rng(seed).gamma(100, 0.01, (k, slots))
    for topic, words in enumerate(texts):
        weights[topic, words] += 1
    return TopicModel(weights, np.full(k, 1 / k))


def fit(texts: DataFrame, k: int, slots: int, seed: int) -> TopicModel | None:
    """`k` topics over all texts, a table of one column of slot arrays; None if it is empty.

    The table is read in every round, so pass a stored one.
    """
    count = texts.count()
    if not count:
        return None
    # Each topic starts out near a text of its own; from chance alone, two subjects can share one for good.
    different = texts.toDF("slots").dropDuplicates().orderBy(F.xxhash64("slots"), "slots").limit(k)
    model = _start([row["slots"] for row in different.collect()], k, slots, seed)
    names = [f"t{i}" for i in range(k)]
    for turn in range(ROUNDS):

        def sums(batches: Iterator[pa.RecordBatch], shares: np.ndarray = model.slot_shares(), prior: np.ndarray = model.prior) -> Iterator[pa.RecordBatch]:
            total, logs = np.zeros_like(shares), np.zeros(k)
            for batch in batches:
                words, lengths = _unpacked(batch.column(0))
                weights, parts = infer(words, lengths, shares, prior)
                logs += _mean_log(weights, axis=0).sum(axis=1)
                for topic in range(k):
                    total[topic] += np.bincount(words, parts[topic], minlength=slots)
            used = np.flatnonzero(total.any(axis=0))
            columns = [np.append(total[topic, used], logs[topic]) for topic in range(k)]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(used, _TEXTS), pa.int32()), *map(pa.array, columns)], ["slot", *names])

        found = texts.mapInArrow(sums, ", ".join(["slot int", *(f"{name} double" for name in names)]))
        model = _next_model(model, found.groupBy("slot").agg(*(F.sum(name).alias(name) for name in names)).toArrow(), count, turn)
    return model


def most_probable(model: TopicModel):
    """A function of a column of slot arrays: (topic, probability), null for texts without words.

    Ties go to the smaller number.
    """
    shares, prior = model.slot_shares(), model.prior

    def choose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words, lengths = _unpacked(texts)
            weights, _ = infer(words, lengths, shares, prior)
            weights /= weights.sum(axis=0)
            empty = lengths == 0
            topic = pa.array(weights.argmax(axis=0).astype(np.int32), mask=empty)
            yield pa.StructArray.from_arrays([topic, pa.array(weights.max(axis=0), mask=empty)], ["topic", "probability"])

    return F.arrow_udf(choose, "topic int, probability double")
