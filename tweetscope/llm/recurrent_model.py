"""A gated recurrent language model over numbered words, in numpy.

The network reads one word at a time.  Its state gives the probability of the
next word's class, and of the word within its class, so that no softmax spans
the whole vocabulary.  Words without a number share one class of their own.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, fields

import numpy as np

# Words with a number: classes times the words in each.  The class after the last
# one, and the number after the last one, stand for all other words.
CLASSES, PER_CLASS = 64, 64
NUMBERED = CLASSES * PER_CLASS
OTHER, START = NUMBERED, NUMBERED + 1

STATE = 32
# The sizes of what a step gives, in states.
_ROOM = 1, 2, 1, 3
# Texts read side by side, and states whose next words are scored at once.
LANES, TOGETHER = 512, 1 << 13

# Learning: texts side by side, and steps that an error is passed back.
_LEARNING_LANES, _STEPS = 64, 32
_RATE, _CLIP = 0.01, 1.0
# Beyond this, an exponential comes near the limits of single precision.
_SAFE = 60.0
# Weights updated at once, few enough to stay in the processor's cache.
_BLOCK = 1 << 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class RecurrentModel:
    """Weights: `words` embeds, `into` and `floor` feed the gates, `over` carries the state."""

    words: np.ndarray
    into: np.ndarray
    floor: np.ndarray
    over: np.ndarray
    classes: np.ndarray
    class_floor: np.ndarray
    within: np.ndarray
    within_floor: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, others: int) -> RecurrentModel:
        """A model that gives every word its share of `counts`; they have `NUMBERED` entries."""
        rng = np.random.default_rng(11)
        draw = lambda *shape: rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
        by_class = np.append(counts.reshape(CLASSES, PER_CLASS).sum(axis=1), others)
        share = lambda n: np.log(np.maximum(n, 1e-9) / np.maximum(n.sum(axis=-1, keepdims=True), 1e-9)).astype(np.float32)
        return cls(
            rng.normal(0, 0.3, (NUMBERED + 2, STATE)).astype(np.float32),
            draw(STATE, 3 * STATE),
            np.zeros(3 * STATE, np.float32),
            draw(STATE, 3 * STATE),
            np.zeros((STATE, CLASSES + 1), np.float32),
            share(by_class.astype(float)),
            np.zeros((CLASSES, STATE, PER_CLASS), np.float32),
            share(counts.reshape(CLASSES, PER_CLASS).astype(float)),
        )

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Views of `flat` in the form of the weights."""
        cuts = np.cumsum([w.size for w in self.weights()])[:-1]
        return [part.reshape(w.shape) for part, w in zip(np.split(flat, cuts), self.weights())]

    def like(self, flat: np.ndarray) -> RecurrentModel:
        """A model of the same form with other weights."""
        return RecurrentModel(*(part.astype(np.float32) for part in self._parts(flat)))

    def _next_words(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each state's next word."""
        logits = states @ self.classes
        logits += self.class_floor
        result = _log_share(logits, target // PER_CLASS)
        numbered, spans = _by_class(target)
        result[numbered] += _log_share(self._within_class(states[numbered], spans), target[numbered] % PER_CLASS)
        return result

    def _within_class(self, states: np.ndarray, spans: list[tuple[int, slice]]) -> np.ndarray:
        """Logits of the words of each state's class; the states are in order of class."""
        logits = np.empty((len(states), PER_CLASS), states.dtype)
        for own, span in spans:
            np.matmul(states[span], self.within[own], out=logits[span])
            logits[span] += self.within_floor[own]
        return logits

    def log_probabilities(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of each whole text's probability, its state carried from start to end.

        `words` are the numbers of all texts' words, and text i's lie from
        `ends[i]` to `ends[i + 1]`.
        """
        lengths = np.diff(ends)
        lanes = max(1, min(LANES, len(lengths)))
        # The longest texts first, each to the lane with the least words so far.
        lane, begins = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        free = [(0, k) for k in range(lanes)]
        for text in np.argsort(-lengths, kind="stable").tolist():
            used, k = free[0]
            lane[text], begins[text] = k, used
            heapq.heapreplace(free, (used + int(lengths[text]), k))
        used = np.zeros(lanes, np.int64)
        used[[k for _, k in free]] = [n for n, _ in free]
        order = np.argsort(-used, kind="stable")
        column = np.empty(lanes, np.int64)
        column[order] = np.arange(lanes)
        lane = column[lane]
        # Words in the order in which they are read: all lanes' first ones, and so on.
        steps = int(used.max())
        active = lanes - np.searchsorted(np.sort(used), np.arange(steps), side="right")
        firsts = np.append(0, np.cumsum(active))
        text = np.repeat(np.arange(len(lengths)), lengths)
        place = firsts[np.arange(len(words)) - ends[text] + begins[text]] + lane[text]
        target, before = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        target[place] = words
        previous = np.append(START, words[:-1]) if len(words) else words
        previous[ends[:-1][lengths > 0]] = START
        before[place] = previous
        owner = np.empty(len(words), np.int64)
        owner[place] = text
        starting = np.zeros(steps + 1, bool)
        starting[begins[lengths > 0]] = True

        fed = self.words @ self.into + self.floor
        state = np.zeros((lanes, STATE), np.float32)
        total = np.zeros(len(lengths))
        held, since = [], 0
        for step in range(steps):
            a, b = int(firsts[step]), int(firsts[step + 1])
            state = state[: b - a]
            if starting[step]:
                state = np.where((before[a:b] == START)[:, None], np.float32(0), state)
            state = self._step(fed[before[a:b]], state)[0]
            held.append(state)
            if b - since >= TOGETHER or step == steps - 1:
                found = self._next_words(np.concatenate(held), target[since:b])
                total += np.bincount(owner[since:b], found, minlength=len(total))
                held, since = [], b
        return total

    def _step(self, fed: np.ndarray, state: np.ndarray, room: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, ...]:
        """(state after a word, keep and reset gates, fresh state, what the old one carries), in `room` if given."""
        after, gates, fresh, carried = room = room or tuple(np.empty((*state.shape[:-1], k * STATE), state.dtype) for k in _ROOM)
        np.matmul(state, self.over, out=carried)
        _sigmoid(np.add(fed[..., : 2 * STATE], carried[..., : 2 * STATE], out=gates))
        np.multiply(gates[..., STATE:], carried[..., 2 * STATE :], out=fresh)
        fresh += fed[..., 2 * STATE :]
        np.tanh(fresh, out=fresh)
        np.subtract(state, fresh, out=after)
        after *= gates[..., :STATE]
        after += fresh
        return room

    def learn(self, words: np.ndarray, rate: float = _RATE) -> None:
        """One pass over the words of joined texts, each of which ends with its own end mark.

        Backpropagation is cut after `_STEPS` words; the state goes on.
        """
        length = -(-len(words) // _LEARNING_LANES)
        length = max(1, -(-length // _STEPS)) * _STEPS
        target = np.resize(words, (_LEARNING_LANES, length))
        before = np.concatenate([np.full((_LEARNING_LANES, 1), START), target[:, :-1]], axis=1)
        state = np.zeros((_LEARNING_LANES, STATE), np.float32)
        # All weights lie in one array, so that an update is a few operations on it.
        flat = self.flat()
        for field, part in zip(fields(self), self._parts(flat)):
            setattr(self, field.name, part)
        moments = np.zeros_like(flat), np.zeros_like(flat)
        updates = length // _STEPS
        for update in range(updates):
            window = slice(update * _STEPS, (update + 1) * _STEPS)
            gradients, state = self._gradients(before[:, window].T, target[:, window].T, state)
            gradient = np.concatenate([g.ravel() for g in gradients])
            scale = min(1.0, _CLIP / (float(np.sqrt(gradient @ gradient)) + 1e-9))
            now = rate * (1 - 0.9 * update / updates) / (1 - 0.9 ** (update + 1))
            for at in range(0, len(flat), _BLOCK):
                # Running means of the gradient (m) and of its square (v).
                w, g, m, v = (a[at : at + _BLOCK] for a in (flat, gradient, *moments))
                g *= scale
                m *= 0.9
                m += g * 0.1
                g *= g
                g *= 0.01
                v *= 0.99
                v += g
                np.sqrt(v, out=g)
                g *= (1 - 0.99 ** (update + 1)) ** -0.5
                g += 1e-6
                np.divide(m, g, out=g)
                g *= now
                w -= g

    def _gradients(self, before: np.ndarray, target: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Gradients of the mean loss over a window of (step, lane) words, and the state after it."""
        steps, lanes = before.shape
        flat, target = before.ravel(), target.ravel()
        # Words that occur more than once are fed as one.
        order = np.argsort(flat.astype(np.int16), kind="stable")
        starts = np.flatnonzero(np.append(True, flat[order][1:] != flat[order][:-1]))
        distinct, place = flat[order][starts], np.empty(len(flat), np.int64)
        place[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(flat))))
        fed = (self.words[distinct] @ self.into + self.floor)[place].reshape(steps, lanes, 3 * STATE)
        after, gates, fresh, carried = room = tuple(np.empty((steps, lanes, k * STATE), fed.dtype) for k in _ROOM)
        old = np.empty_like(after)
        for step in range(steps):
            old[step] = state
            state = self._step(fed[step], state, tuple(r[step] for r in room))[0]
        keep, reset, carried = gates[..., :STATE], gates[..., STATE:], carried[..., 2 * STATE :]
        hidden = after.reshape(-1, STATE)

        error = _error(hidden @ self.classes + self.class_floor, target // PER_CLASS, len(target))
        to_classes, to_class_floor, down = hidden.T @ error, _summed(error), error @ self.classes.T
        to_within, to_within_floor = np.zeros_like(self.within), np.zeros_like(self.within_floor)
        numbered, spans = _by_class(target)
        own_hidden = hidden[numbered]
        error = _error(self._within_class(own_hidden, spans), target[numbered] % PER_CLASS, len(target))
        own_down = np.empty_like(own_hidden)
        for own, span in spans:
            np.matmul(own_hidden[span].T, error[span], out=to_within[own])
            np.matmul(error[span], self.within[own].T, out=own_down[span])
        if spans:
            to_within_floor[[own for own, _ in spans]] = np.add.reduceat(error, [span.start for _, span in spans])
        down[numbered] += own_down
        down = down.reshape(steps, lanes, STATE)

        # What an error of the state after a step gives for each gate, by what it is multiplied.
        to_fresh = (1 - keep) * (1 - fresh**2)
        factors = np.empty((steps, lanes, 3, STATE), fed.dtype)
        np.multiply((old - fresh) * keep, 1 - keep, out=factors[:, :, 0])
        np.multiply(to_fresh, reset, out=factors[:, :, 2])
        np.multiply(factors[:, :, 2] * carried, 1 - reset, out=factors[:, :, 1])
        to_carried, errors = np.empty_like(factors), np.empty_like(old)
        later, back = np.zeros_like(state), np.ascontiguousarray(self.over.T)
        for step in range(steps - 1, -1, -1):
            now = np.add(later, down[step], out=errors[step])
            np.multiply(factors[step], now[:, None], out=to_carried[step])
            later = to_carried[step].reshape(lanes, -1) @ back
            later += now * keep[step]
        to_over = old.reshape(-1, STATE).T @ to_carried.reshape(-1, 3 * STATE)
        to_fed = to_carried
        np.multiply(errors, to_fresh, out=to_fed[:, :, 2])
        to_fed = to_fed.reshape(-1, 3 * STATE)
        to_words = np.zeros_like(self.words)
        to_words[distinct] = np.add.reduceat((to_fed @ self.into.T)[order], starts)
        to_into = self.words[flat].T @ to_fed
        return [to_words, to_into, _summed(to_fed), to_over, to_classes, to_class_floor, to_within, to_within_floor], state


def _summed(rows: np.ndarray) -> np.ndarray:
    return np.ones(len(rows), rows.dtype) @ rows


def _log_share(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of the wanted column in each row; `logits` are used up."""
    chosen = logits[np.arange(len(wanted)), wanted]
    return chosen - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))


def _error(logits: np.ndarray, wanted: np.ndarray, count: int) -> np.ndarray:
    """Gradients of the mean loss of `count` words for the logits, which are used up."""
    if max(logits.max(), -logits.min()) > _SAFE:
        logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / (count * (logits @ np.ones((logits.shape[1], 1), logits.dtype)))
    logits[np.arange(len(wanted)), wanted] -= 1 / count
    return logits


def _by_class(target: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Places of the numbered words in order of class, and (class, its part of them) for all that occur."""
    of = (target // PER_CLASS).astype(np.int16)
    order = np.argsort(of, kind="stable")
    bounds = np.searchsorted(of[order], np.arange(CLASSES + 1)).tolist()
    return order[: bounds[-1]], [(own, slice(a, b)) for own, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
