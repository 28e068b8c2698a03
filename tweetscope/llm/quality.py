"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over a text's bytes, in chunks that overlap by a
filter's width so that every place is seen.  Each chunk keeps every filter's
largest answer; a text keeps their maximum and their mean, which a last layer
combines into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.shingles import slices, text_bytes

# Labelled texts used to fit the network, at most about.
SAMPLE_ROWS = 6_000

CHANNELS, FILTERS, WIDTH, STRIDE = 6, 24, 12, 2
# Filter places in a chunk, and the bytes that they cover.
PLACES = 128
CHUNK = PLACES * STRIDE + WIDTH - STRIDE
# Chunks convolved at once, to stay within the processor's cache.
_TOGETHER = 64
# Chunks whose gradients are held at once: some 100 MB.
_LEARNED_TOGETHER = 4096

EPOCHS, BATCH, RATE = 8, 32, 0.01


def chunks(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of every chunk, text index of each); a text has one at least, padded with zeros."""
    sizes = np.diff(ends)
    step = PLACES * STRIDE
    count = np.maximum(1, -(-(sizes - WIDTH + STRIDE) // step))
    owner = np.repeat(np.arange(len(sizes)), count)
    first = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * step
    place = first[:, None] + np.arange(CHUNK)
    inside = place < sizes[owner][:, None]
    padded = raw if len(raw) else np.zeros(1, np.uint8)
    return np.where(inside, padded[np.where(inside, place + ends[:-1][owner][:, None], 0)], 0).astype(np.uint8), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """`bytes_` embeds bytes, `filters` and `floor` answer to windows, `top` and `bias` combine."""

    bytes_: np.ndarray
    filters: np.ndarray
    floor: np.ndarray
    top: np.ndarray
    bias: np.ndarray

    def answers(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(largest answer of each filter in each chunk, the place that gave it)."""
        best = np.empty((len(pieces), FILTERS), np.float32)
        place = np.empty((len(pieces), FILTERS), np.int64)
        for at in range(0, len(pieces), _TOGETHER):
            embedded = self.bytes_[pieces[at : at + _TOGETHER]].reshape(-1, CHUNK * CHANNELS)
            windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * CHANNELS, axis=1)[:, :: STRIDE * CHANNELS]
            found = windows.reshape(-1, WIDTH * CHANNELS) @ self.filters
            found = found.reshape(len(embedded), PLACES, FILTERS)
            place[at : at + _TOGETHER] = found.argmax(axis=1)
            best[at : at + _TOGETHER] = found.max(axis=1)
        return np.maximum(best + self.floor, 0), place

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        raw, ends = text_bytes(texts)
        result = np.empty(len(texts))
        for at, to in slices(ends, most=4096):
            pieces, owner = chunks(raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
            result[at:to] = _sigmoid(_pooled(self.answers(pieces)[0], owner) @ self.top + self.bias[0])
        return result


def _pooled(answers: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Maximum and mean of each filter over a text's chunks."""
    starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    count = np.diff(np.append(starts, len(owner)))[:, None]
    return np.concatenate([np.maximum.reduceat(answers, starts), np.add.reduceat(answers, starts) / count], axis=1)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the network by stochastic gradient descent (Adam) on log loss."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = QualityModel(
        rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
        rng.normal(0, (WIDTH * CHANNELS) ** -0.5, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.zeros(2 * FILTERS, np.float32),
        np.array([np.log(share / (1 - share))], np.float32),
    )
    values = [model.bytes_, model.filters, model.floor, model.top, model.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    raw, ends = text_bytes(texts)
    parts = [(at, *chunks(raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])) for at, to in slices(ends)]
    pieces, owner = np.concatenate([p for _, p, _ in parts]), np.concatenate([o + at for at, _, o in parts])
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    steps, last = 0, EPOCHS * -(-len(texts) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            count = np.diff(bounds)[chosen]
            text = np.repeat(np.arange(len(chosen)), count)
            rows = np.repeat(bounds[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
            answers, place = model.answers(pieces[rows])
            pooled = _pooled(answers, text)
            error = ((_sigmoid(pooled @ model.top + model.bias[0]) - labels[chosen]) / len(chosen)).astype(np.float32)
            down = error[:, None] * model.top
            # The maximum passes its gradient to the chunk that gave it, the mean to all.
            leads = answers == pooled[:, :FILTERS][text]
            grad = (leads * down[:, :FILTERS][text] + (down[:, FILTERS:] / count[:, None])[text]) * (answers > 0)
            to_filters, to_bytes = np.zeros_like(model.filters), np.zeros((256, CHANNELS))
            for first in range(0, len(rows), _LEARNED_TOGETHER):
                some = slice(first, first + _LEARNED_TOGETHER)
                held = pieces[rows[some]]
                window = held[np.arange(len(held))[:, None, None], (place[some] * STRIDE)[:, :, None] + np.arange(WIDTH)]
                embedded = model.bytes_[window]
                to_filters += np.einsum("cf,cfwe->wef", grad[some], embedded, optimize=True).reshape(-1, FILTERS)
                spread = grad[some][:, :, None, None] * model.filters.T.reshape(FILTERS, WIDTH, CHANNELS)
                to_bytes += np.stack([np.bincount(window.ravel(), spread[..., e].ravel(), minlength=256) for e in range(CHANNELS)], axis=1)
            gradients = [to_bytes, to_filters, grad.sum(axis=0), pooled.T @ error + 1e-4 * model.top, np.array([error.sum()])]
            steps += 1
            rate = RATE * min(1, 2 * (1 - steps / (last + 1)))
            for value, gradient, (m, v) in zip(values, gradients, moments):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                value -= (rate * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(sample: DataFrame) -> QualityModel | float:
    """Fit on (text, label) rows; `sample` must be bounded, see `SAMPLE_ROWS`.

    A sample without rows of both labels gives their constant share, 0 if empty.
    """
    rows = sample.select("text", "label").toArrow()
    labels = rows.column("label").to_numpy().astype(np.float32) if rows.num_rows else np.zeros(0, np.float32)
    if not len(labels) or labels.min() == labels.max():
        return float(labels.mean()) if len(labels) else 0.0
    return train(rows.column("text").combine_chunks(), labels)


def score_quality(docs: DataFrame, model: QualityModel | float, text_column: str = "text", score_column: str = "quality_score") -> DataFrame:
    """Add `score_column`, the probability from 0 to 1 that a text is of good quality.

    The whole text counts; null and empty texts are scored as a chunk of
    zeros.  All rows and columns stay; a column that has the name of the score
    is replaced.
    """
    if isinstance(model, float):
        return docs.withColumn(score_column, F.lit(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return docs.withColumn(score_column, score(F.col(text_column).cast("string")))
