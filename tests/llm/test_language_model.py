"""Language model scores: counts against plain Python, the network's probabilities and what it learns."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tweetscope.llm import language_model, queries
from tweetscope.llm.recurrent_model import NUMBERED, OTHER, START, RecurrentModel

SCHEMA = "doc_id bigint, text string, score string, found int"  # two columns whose names the operator uses


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def made_up_texts():
    """Two made-up languages whose words follow each other in order, with odd rows among them."""
    rng = random.Random(5)
    texts = []
    for _ in range(300):
        start, kind = rng.randrange(50), rng.choice("ab")
        texts.append(" ".join(f"{kind}{(start + i) % 50}" for i in range(rng.randint(1, 80))))
    return [*texts, None, "", " \n\t", "Été ÉTÉ été", "once\x1conly", " ".join(["a1"] * 20_000), *["copy of a text"] * 30]


@pytest.mark.parametrize("shared", [language_model.SHARED_WORDS, 20])
def test_scores_by_counts_match_plain_python(spark, monkeypatch, shared):
    monkeypatch.setattr(language_model, "SHARED_WORDS", shared)
    texts = made_up_texts()
    learned, held_out = texts[40:], [*texts[:40], "never seen words a1", None]
    frame = lambda some: spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(some)], SCHEMA).repartition(3)
    model = language_model.fit_language_model(frame(learned))
    counts = Counter(w for t in learned for w in words_of(t))
    total = sum(counts.values())
    for some in (learned, held_out):
        scored = language_model.score_language(frame(some), model)
        assert scored.columns == ["doc_id", "text", "found", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        rows = scored.collect()
        assert len(rows) == len(some)
        for r in rows:
            words = words_of(some[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
            expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert r.base_score == pytest.approx(expected, rel=1e-9)
            assert r.score <= 1e-6
    if shared > 20:  # the order of words tells more than their counts
        assert sum(r.score - r.base_score for r in rows) > 0.2 * sum(r.n_tokens for r in rows)


def test_probabilities_of_all_next_words_add_up_to_one():
    rng = np.random.default_rng(0)
    model = RecurrentModel.start(rng.integers(1, 50, NUMBERED), 100)
    model = model.like(model.flat() + rng.normal(0, 0.1, len(model.flat())))
    first = [3, OTHER, 700]
    texts = [[*first, w] for w in range(NUMBERED + 1)]
    ends = np.arange(len(texts) + 1) * 4
    whole = model.log_probabilities(np.concatenate(texts), ends)
    begun = model.log_probabilities(np.array(first), np.array([0, 3]))
    assert np.exp(whole - begun).sum() == pytest.approx(1, abs=1e-3)


def test_texts_side_by_side_score_as_alone():
    rng = np.random.default_rng(1)
    model = RecurrentModel.start(rng.integers(1, 50, NUMBERED), 100)
    model = model.like(model.flat() + rng.normal(0, 0.1, len(model.flat())))
    texts = [rng.integers(0, NUMBERED + 1, n) for n in [0, 1, 900, 5, *rng.integers(1, 40, 1200)]]
    ends = np.append(0, np.cumsum([len(t) for t in texts]))
    together = model.log_probabilities(np.concatenate(texts), ends)
    for i in (0, 1, 2, 3, 500, 1203):
        state, total = np.zeros((1, len(model.over)), np.float32), 0.0
        for before, word in zip([START, *texts[i][:-1]], texts[i]):
            state = model._step((model.words[before] @ model.into + model.floor)[None], state)[0]
            total += float(model._next_words(state, np.array([word]))[0])
        assert together[i] == pytest.approx(total, rel=1e-4, abs=1e-4)


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    model = RecurrentModel.start(rng.integers(1, 100, NUMBERED), 500)
    for name in model.__dataclass_fields__:
        value = getattr(model, name).astype(np.float64)
        setattr(model, name, value + rng.normal(0, 0.1, value.shape))
    before, target = rng.integers(0, NUMBERED + 2, (5, 3)), rng.integers(0, NUMBERED + 1, (5, 3))
    begin = rng.normal(size=(3, len(model.over)))

    def loss():
        state, total = begin, 0.0
        for step in range(5):
            state = model._step(model.words[before[step]] @ model.into + model.floor, state)[0]
            total -= model._next_words(state, target[step]).sum()
        return total / 15

    for weight, gradient in zip(model.weights(), model._gradients(before, target, begin)[0]):
        at = int(np.argmax(np.abs(gradient)))
        value, losses = weight.flat[at], []
        for change in (1e-5, -1e-5):
            weight.flat[at] = value + change
            losses.append(loss())
        weight.flat[at] = value
        assert gradient.flat[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4)


def test_frequent_words_are_told_from_others_with_the_same_last_bits():
    words = np.sort(np.array([-5, 0, 3, 3 + (1 << 20), 3 + (1 << 40), 9], np.int64))
    shared = language_model.SharedWords.of(words, np.array([4, 1, 2, 8, 6, 5]))
    asked = np.append(words, [3 + (1 << 30), 7, -(1 << 62), 1 << 62])
    count, number = shared.look_up(asked)
    assert count.tolist() == [4, 1, 2, 8, 6, 5, -1, -1, -1, -1]
    assert number.tolist() == [3, 5, 4, 0, 1, 2, *[OTHER] * 4]


def test_learning_from_very_sure_and_very_unlikely_words():
    rng = np.random.default_rng(3)
    model = RecurrentModel.start(rng.integers(1, 50, NUMBERED), 100)
    model.class_floor[:3] = [500, -500, 90]  # exponentials beyond single precision
    before, target = rng.integers(0, NUMBERED, (4, 2)), np.array([[1, 70], [130, OTHER]] * 2)
    gradients, state = model._gradients(before, target, np.zeros((2, len(model.over)), np.float32))
    assert all(np.isfinite(g).all() for g in [*gradients, state])


def test_tasks_weigh_by_the_words_they_learned_from():
    rows = [(0, [1.0, 2.0], 1), (2, [5.0], 1), (0, [4.0, 8.0], 2), (2, [5.0], 2)]
    packed = [(at, np.array(w, np.float32).tobytes(), n) for at, w, n in rows]
    batches = (pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], ["at", "weights", "words"]) for some in (packed[:3], packed[3:]))
    found = next(language_model._mean_weights(batches)).to_pydict()
    means = {at: np.frombuffer(w, np.float32).tolist() for at, w in zip(found["at"], found["weights"])}
    assert means == {0: [3.0, 6.0], 2: [5.0]}


def test_no_training_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_model.fit_language_model(empty)
    rows = language_model.score_language(spark.createDataFrame([(1, "some words", "", 0)], SCHEMA), model).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(3, 0, 0, 0.0)]
    assert rows[0].score == pytest.approx(0, abs=1e-4)
    assert language_model.score_language(empty, model).count() == 0


def test_held_out_documents_are_likelier_than_by_counts(spark, tables_dir):
    rows = queries.language_scores(spark, tables_dir).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.2  # decimal orders of magnitude per word


def test_the_rounds_of_a_large_input_share_out_all_texts(spark):
    share = language_model._share(10**12)
    places = spark.range(1 << 12).selectExpr("id / 4096 as place")
    rounds = [{r.place for r in places.where(language_model._in_round(turn, share)).collect()} for turn in range(language_model.ROUNDS)]
    assert sum(map(len, rounds)) == len(set().union(*rounds)) == 1 << 12
