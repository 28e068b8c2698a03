"""Toxicity scores from weak supervision.

Many voters look at a sample of texts: lexicons of insults, lexicons mined
from labelled texts, and patterns.  A generative label model estimates how
often each voter fires on toxic and on clean texts, and which voters only
repeat each other, from how they agree.  Its posterior labels train a linear
classifier on words and word beginnings, which scores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.shingles import WordMemo, hashed_runs, slices, text_bytes

# Labelled texts used to fit the model, at most.
SAMPLE_ROWS = 10_000

# Common insults, by language.
INSULTS = {
    "en": "idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown imbecile filth vermin",
    "de": "idiot trottel dumm dummkopf abschaum arschloch widerlich wertlos versager depp",
    "fr": "idiot imbécile connard débile ordure minable pourriture crétin abruti salaud",
    "es": "idiota imbécil estúpido basura escoria inútil payaso asqueroso cabrón patético",
}

PATTERNS = {
    "masked": re.compile(r"\b[a-zA-Z]\*{2,}[a-zA-Z]?\b"),
    "told to leave or die": re.compile(r"\b(?:shut up|go to hell|get lost|kill yourself|drop dead)\b", re.IGNORECASE),
    "addressed": re.compile(r"\byou(?: are|'re) (?:a |an |such |so )", re.IGNORECASE),
}

# Lexicons mined from labelled texts, and how many words each of them takes.
_MINED_LEXICONS, _MINED_WORDS = 16, 12
# Weight of the ridge penalty against one text's loss.
_RIDGE = 0.3
# Word beginnings that count as features of their own.
_BEGINNINGS = (3, 4, 5, 6, 7)
_PER_WORD = 1 + len(_BEGINNINGS)

# Letters: A-Z, a-z and every byte of a non-ASCII character.
_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = _LETTER[0x80:] = True


def _feature(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=4).digest(), "little")


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings; 0 where it is too short for one."""
    word = word.lower()
    return [_feature(word), *(_feature(word[:n] + "*") if len(word) > n else 0 for n in _BEGINNINGS)]


class TextFeatures:
    """The distinct features of every text, each distinct word hashed once."""

    def __init__(self, known: np.ndarray | None = None):
        self._known = known
        self._clear()
        self._memo = WordMemo(self._add, self._clear)

    def _clear(self) -> None:
        self._table = np.zeros((0, _PER_WORD), np.uint32)

    def _add(self, words: list[bytes]) -> None:
        # A run is followed by the bytes up to the next one.
        runs = [re.match(rb"[A-Za-z\x80-\xff]*", w).group().decode(errors="replace") for w in words]
        rows = np.array([word_features(w) for w in runs], np.uint32)
        if self._known is not None:
            rows[~np.isin(rows, self._known)] = 0
        self._table = np.concatenate([self._table, rows])

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first text, text index, feature) for slices of texts, without repeats in a text."""
        raw, ends = text_bytes(texts)
        for at, to in slices(ends):
            part, bounds = raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            inside = _LETTER[part]
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            hashes, starts = hashed_runs(part, bounds, first, inside)
            numbers = self._memo.numbers(hashes, part, starts)
            features = self._table[numbers]
            owner = np.searchsorted(bounds, starts, side="right") - 1
            owner, features = np.repeat(owner, _PER_WORD), features.ravel()
            owner, features = owner[features != 0], features[features != 0]
            order = np.lexsort((features, owner))
            owner, features = owner[order], features[order]
            fresh = np.ones(len(owner), bool)
            fresh[1:] = (owner[1:] != owner[:-1]) | (features[1:] != features[:-1])
            yield at, owner[fresh], features[fresh]


@dataclass
class ToxicityModel:
    """A linear classifier over hashed features, in ascending order of hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array, found: TextFeatures) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        for at, owner, features in found.of(texts):
            weights = self.weights[np.searchsorted(self.features, features)]
            total += np.bincount(owner + at, weights, minlength=len(texts))
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability that each row is positive, from 0/1 votes alone.

    A latent-class model fitted by expectation maximisation: each voter fires
    at one rate on positive and at another on negative rows.  Voters whose
    votes stay correlated within the classes share their weight, so several
    copies of one voter count about once.
    """
    start = votes.sum(axis=1)
    cut = np.quantile(start, 1 - prior)
    posterior = np.where(start > max(cut, 0), 0.9, np.where(start > 0, 0.5, 0.02))
    for _ in range(rounds):
        on = (posterior @ votes + 1) / (posterior.sum() + 2)
        off = ((1 - posterior) @ votes + 1) / ((1 - posterior).sum() + 2)
        off = np.minimum(off, on)  # no voter speaks for the clean side by firing
        left = votes - np.outer(posterior, on) - np.outer(1 - posterior, off)
        scale = np.sqrt((left**2).mean(axis=0)) + 1e-6
        alike = np.clip((left.T @ left) / len(left) / np.outer(scale, scale), 0, 1)
        share = 1 / (1 + alike.sum(axis=1) - alike.diagonal())
        evidence = votes * np.log(on / off) + (1 - votes) * np.log((1 - on) / (1 - off))
        rate = np.clip(posterior.mean(), prior / 2, min(2 * prior, 0.9))
        new = _sigmoid(evidence @ share + np.log(rate / (1 - rate)))
        done = np.abs(new - posterior).max() < 1e-4
        posterior = new
        if done:
            break
    return posterior


def _fit_linear(row: np.ndarray, column: np.ndarray, target: np.ndarray, width: int, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 features with a small ridge penalty, by Adam."""
    theta = np.zeros(width + 1)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        score = theta[-1] + np.bincount(row, theta[column], minlength=len(target))
        error = (_sigmoid(score) - target) / len(target)
        gradient = np.append(np.bincount(column, error[row], minlength=width), error.sum())
        gradient[:-1] += theta[:-1] * (_RIDGE / len(target))
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit on (text, label) rows; `sample` must be bounded, see `SAMPLE_ROWS`.

    Without any toxic or any clean row the model gives the share of toxic
    rows, or 0 for an empty sample.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = TextFeatures()
        for batch in batches:
            texts = batch.column(0).to_pylist()
            features: list[np.ndarray] = [np.zeros(0, np.int32)] * len(texts)
            for at, owner, values in found.of(batch.column(0)):
                for i in np.unique(owner).tolist():
                    a, b = np.searchsorted(owner, [i, i + 1])
                    features[at + i] = values[a:b].view(np.int32)
            patterns = [[bool(p.search(t)) for p in PATTERNS.values()] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(features, pa.list_(pa.int32())), pa.array(patterns, pa.list_(pa.bool_()))],
                ["label", "features", "patterns"],
            )

    rows = sample.select("text", "label").mapInArrow(reduce, "label int, features array<int>, patterns array<boolean>").toArrow()
    nothing = np.zeros(0)
    if not rows.num_rows:
        return ToxicityModel(nothing.astype(np.uint32), nothing, -30.0)
    label = rows.column("label").to_numpy().astype(float)
    prior = float(label.mean())
    if prior in (0.0, 1.0):
        return ToxicityModel(nothing.astype(np.uint32), nothing, 60 * prior - 30)
    patterns = np.array(rows.column("patterns").to_pylist(), bool)
    rows_features = rows.column("features").combine_chunks()
    del rows  # the driver holds one copy of the sample at a time
    row = np.repeat(np.arange(len(label), dtype=np.int32), np.diff(rows_features.offsets.to_numpy()))
    column = rows_features.flatten().to_numpy().view(np.uint32)
    distinct = np.unique(column)
    column = np.concatenate([np.searchsorted(distinct, c).astype(np.int32) for c in np.array_split(column, 64)])

    del rows_features
    in_toxic = np.bincount(column[(label > 0)[row]], minlength=len(distinct))
    in_all = np.bincount(column, minlength=len(distinct))
    # Voters: mined lexicons take the features that speak most clearly for the label, in turn.
    rate = (in_toxic + prior) / (in_all + 1)
    clear = np.flatnonzero((rate > 0.5) & (in_toxic >= 3))
    clear = clear[np.argsort(-in_toxic[clear] * rate[clear], kind="stable")][: _MINED_LEXICONS * _MINED_WORDS]
    lexicons = [clear[k::_MINED_LEXICONS] for k in range(_MINED_LEXICONS)]
    for words in INSULTS.values():
        lexicons.append(np.flatnonzero(np.isin(distinct, np.array([_feature(w) for w in words.split()], np.uint32))))
    votes = []
    for lexicon in lexicons:
        listed = np.zeros(len(distinct), bool)
        listed[lexicon] = True
        votes.append(np.bincount(row[listed[column]], minlength=len(label)) > 0)
    posterior = label_posteriors(np.column_stack([*votes, patterns]).astype(float), prior)

    # Classifier features: those in enough texts whose posteriors stray from the mean
    # by more than twice what chance explains, the furthest first.
    above = posterior - posterior.mean()
    parts = zip(np.array_split(column, 64), np.array_split(row, 64))
    lift = sum(np.bincount(c, above[r], minlength=len(distinct)) for c, r in parts) / np.sqrt(in_all + 5)
    chance = np.sqrt(posterior.var())
    chosen = np.flatnonzero((in_all >= 3) & (np.abs(lift) > 2 * chance))
    chosen = np.sort(chosen[np.argsort(-np.abs(lift[chosen]), kind="stable")][:4096])
    place = np.full(len(distinct), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    weights, bias = _fit_linear(row[used], place[column[used]], posterior, len(chosen))
    return ToxicityModel(distinct[chosen], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add `score_column`, from 0 to 1; higher means more likely toxic.

    The whole text counts.  Null, empty and wordless texts get the score of a
    text without features.  All rows and columns stay; a column that has the
    name of the score is replaced.
    """
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = TextFeatures(model.features)
        for texts in batches:
            yield pa.array(model.scores(texts, found))

    return docs.withColumn(score_column, score(F.col(text_column).cast("string")))
