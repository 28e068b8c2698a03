"""Exact counts of terms per group of texts, in numpy.

A term is a run of letters: A-Z, lower-cased, a-z and every character that
isn't ASCII.  Terms of up to 8 and 16 bytes are packed into one and two 64-bit
words, sorted by radix and counted as runs; longer ones lie in buckets by
length and are sorted as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tweetscope.llm.shingles import SLICE_BYTES, slices, text_bytes

# Counts that a task holds before it passes them on.
_HELD_COUNTS = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1] = _LETTER[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _radix_order(order: np.ndarray, words: np.ndarray) -> np.ndarray:
    """`order`, sorted by the words it points to; equal ones keep their order."""
    for shift in range(0, 64, 16):
        digits = (words >> np.uint64(shift)).astype(np.uint16)
        if len(digits) and (digits != digits[0]).any():
            order = order[np.argsort(digits[order], kind="stable")]  # a radix sort for this type
    return order


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before; the first one does."""
    differs = values[1:] != values[:-1]
    return np.append(True, differs.any(axis=1) if values.ndim == 2 else differs)[: len(values)]


@dataclass
class Counts:
    """Per term and group: its occurrences `n` and the number of texts, `docs`.

    `terms` has one row of 64-bit words per entry, or for long terms byte strings.
    """

    terms: np.ndarray
    group: np.ndarray
    n: np.ndarray
    docs: np.ndarray

    def in_order(self) -> np.ndarray:
        order = np.arange(len(self.terms))
        if self.terms.dtype.kind == "S":
            return np.argsort(self.terms, kind="stable")
        for word in self.terms.T[::-1]:
            order = _radix_order(order, word)
        return order

    def strings(self) -> pa.Array:
        flat = self.terms if self.terms.dtype.kind == "S" else np.ascontiguousarray(self.terms.astype(">u8"))
        letters = flat.view(np.uint8).reshape(len(flat), -1)
        inside = letters != 0  # no letter is a zero byte
        ends = np.append(0, np.cumsum(inside.sum(axis=1)))
        data = letters[inside]
        return pa.Array.from_buffers(pa.large_string(), len(flat), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def merged(parts: list[Counts]) -> Counts:
    """One entry per term and group, with the sums of its counts."""
    parts = [Counts(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("terms", "group", "n", "docs")))]
    # Groups first: the order by term keeps theirs.
    by_group = _radix_order(np.arange(len(parts[0].group)), parts[0].group.astype(np.uint64))
    held = Counts(*(getattr(parts[0], f)[by_group] for f in ("terms", "group", "n", "docs")))
    order = held.in_order()
    terms, group = held.terms[order], held.group[order]
    starts = np.flatnonzero(_changes(terms) | _changes(group))
    return Counts(terms[starts], group[starts], np.add.reduceat(held.n[order], starts), np.add.reduceat(held.docs[order], starts))


def _count(raw: np.ndarray, ends: np.ndarray, group: np.ndarray) -> Iterator[tuple[int, Counts]]:
    """(bytes a term may have, counts) of texts that are in order of their group."""
    inside = _LETTER[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = ends[:-1][ends[:-1] < ends[1:]]
    first[begins] |= inside[begins]
    last[begins[1:] - 1] |= inside[begins[1:] - 1]
    starts, sizes = np.flatnonzero(first), np.flatnonzero(last) + 1
    sizes = sizes - starts
    text = np.searchsorted(ends, starts, side="right") - 1
    padded = np.concatenate([_LOWER[raw], np.zeros(16, np.uint8)])
    eights = np.ndarray(len(raw) + 8, ">u8", padded, strides=(1,))
    width = np.where(sizes <= 8, 8, np.where(sizes <= 16, 16, 0))
    long = np.flatnonzero(width == 0)
    width[long] = 1 << np.ceil(np.log2(sizes[long])).astype(np.int64)
    for wide in np.unique(width).tolist():
        chosen = np.flatnonzero(width == wide)
        at, size = starts[chosen], sizes[chosen]
        if wide <= 16:
            words = []
            for k in range(0, wide, 8):
                spare = np.clip(8 - (size - k), 0, 7).astype(np.uint64) * np.uint64(8)
                words.append(eights[at + k].astype(np.uint64) >> spare << spare)
            terms = np.stack(words, axis=1)
        else:
            terms = np.zeros((len(at), wide), np.uint8)
            row = np.repeat(np.arange(len(at)), size)
            column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            terms[row, column] = padded[at[row] + column]
            terms = terms.reshape(-1).view(f"S{wide}")
        found = Counts(terms, group, text[chosen], text[chosen])
        order = found.in_order()
        terms, text_of = terms[order], text[chosen][order]
        new_term = _changes(terms)
        begins = np.flatnonzero(new_term | _changes(group[text_of]))
        new_text = (new_term | _changes(text_of)).astype(np.int64)
        yield wide, Counts(terms[begins], group[text_of[begins]], np.diff(np.append(begins, len(terms))), np.add.reduceat(new_text, begins))


def _pieces(raw: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts of about `SLICE_BYTES`, cut between terms."""
    while len(raw) > SLICE_BYTES:
        gaps = np.flatnonzero(~_LETTER[raw[SLICE_BYTES : 2 * SLICE_BYTES]])
        cut = SLICE_BYTES
        while not len(gaps):  # within a very long term
            cut += SLICE_BYTES
            if cut >= len(raw):
                break
            gaps = np.flatnonzero(~_LETTER[raw[cut : cut + SLICE_BYTES]])
        cut = cut + int(gaps[0]) if len(gaps) else len(raw)
        yield raw[:cut]
        raw = raw[cut:]
    yield raw


class TermCounter:
    """Adds up the terms of many texts, and passes counts on when it holds many."""

    def __init__(self) -> None:
        self._held: dict[int, list[Counts]] = {}
        self._size = 0

    def add(self, texts: pa.Array, group: np.ndarray) -> Iterator[Counts]:
        """Count texts that belong to numbered groups."""
        order = np.argsort(group, kind="stable")
        group = group[order]
        raw, ends = text_bytes(texts.take(pa.array(order)))
        for at, to in slices(ends):
            own = raw[ends[at] : ends[to]]
            if to == at + 1 and len(own) > SLICE_BYTES:  # in parts, but as one text
                found: dict[int, list[Counts]] = {}
                for piece in _pieces(own):
                    for wide, counts in _count(piece, np.array([0, len(piece)]), group[at:to]):
                        found.setdefault(wide, []).append(counts)
                for wide, parts in found.items():
                    whole = merged(parts)
                    self._keep(wide, Counts(whole.terms, whole.group, whole.n, np.ones_like(whole.docs)))
            else:
                for wide, counts in _count(own, ends[at : to + 1] - ends[at], group[at:to]):
                    self._keep(wide, counts)
            if self._size > 2 * _HELD_COUNTS:
                self._held = {wide: [merged(parts)] for wide, parts in self._held.items()}
                self._size = sum(len(parts[0].n) for parts in self._held.values())
                if self._size > _HELD_COUNTS:
                    yield from self.rest()

    def _keep(self, wide: int, counts: Counts) -> None:
        self._held.setdefault(wide, []).append(counts)
        self._size += len(counts.n)

    def rest(self) -> Iterator[Counts]:
        """What is still held."""
        for parts in self._held.values():
            yield merged(parts)
        self._held, self._size = {}, 0
