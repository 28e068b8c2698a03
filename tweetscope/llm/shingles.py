"""Word shingles of whole batches of texts, hashed with array operations.

A word is a run of bytes other than space and U+0009-U+000D, with A-Z
lower-cased; a shingle is `SHINGLE_WORDS` consecutive words.  A text with
fewer words has one shingle, its whole word sequence; a text without words has
none.  Every word and shingle is a 64-bit hash, computed for a whole Arrow
batch at once, so no Python runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# An odd base for polynomial hashes modulo 2**64, and the finaliser's factors.
_BASE = 0x9E3779B97F4A7C15
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

# Bytes hashed at once; bounds the working arrays to some tens of megabytes.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * _MIX_A
    h = h ^ (h >> np.uint64(27))
    h = h * _MIX_B
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def hashed_runs(
    raw: np.ndarray, ends: np.ndarray, first: np.ndarray, inside: np.ndarray, lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of every run: `first` marks where runs begin, `inside` their bytes.

    Within one run the base's powers count from its first byte, so equal runs
    have equal hashes wherever they stand.  A run never crosses two texts.
    """
    first = first.copy()
    starts_at = ends[:-1][ends[:-1] < ends[1:]]
    first[starts_at] |= inside[starts_at]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    run = np.cumsum(first, dtype=np.int32) - 1
    place = np.arange(len(raw), dtype=np.int32) - starts.astype(np.int32)[np.maximum(run, 0)]
    place[~inside] = 0
    values = (_LOWER[raw] if lower else raw).astype(np.uint64) + np.uint64(1)
    values *= _powers(int(place.max()) + 1)[place]
    values[~inside] = 0
    return mix(np.add.reduceat(values, starts)), starts


def word_runs(raw: np.ndarray, ends: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first byte) of every word."""
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    return hashed_runs(raw, ends, first, inside, lower)


def word_hashes(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of each text's first word).

    The second array has one more entry than there are texts.
    """
    hashes, starts = word_runs(raw, ends)
    return hashes, np.searchsorted(starts, ends)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every shingle in order, text index of each), repeats included."""
    counts = np.diff(firsts)
    n = len(words)
    owner = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(n, np.uint64)
    left = firsts[1:][owner] - np.arange(n)  # words from here to the text's end
    factor = 1
    for k in range(size):
        part = np.zeros(n, np.uint64)
        part[: n - k] = words[k:] if k else words
        part[left <= k] = 0
        total += part * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    keep = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    keep[firsts[:-1][short]] = True
    return mix(total[keep]), owner[keep]


def slices(ends: np.ndarray, most: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Ranges of up to `most` whole texts of `SLICE_BYTES` together, or of one longer text."""
    at, n = 0, len(ends) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        to = min(to, n, at + most)
        yield at, to
        at = to


def batch_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text's index, shingle hashes, their text index) for slices of a batch."""
    raw, ends = text_bytes(texts)
    for at, to in slices(ends):
        words, firsts = word_hashes(raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        hashes, owner = shingle_hashes(words, firsts, size)
        yield at, hashes, owner


def batch_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, np.ndarray]]:
    """(text index, its distinct shingle hashes in ascending order) for every text."""
    raw, ends = text_bytes(texts)
    for at, to in slices(ends):
        words, firsts = word_hashes(raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        hashes, owner = shingle_hashes(words, firsts, size)
        bounds = np.searchsorted(owner, np.arange(to - at + 1)).tolist()
        for i in range(to - at):
            yield at + i, np.unique(hashes[bounds[i] : bounds[i + 1]])


def batch_word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words of every text."""
    raw, ends = text_bytes(texts)
    counts = [
        np.diff(word_hashes(raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])[1]) for at, to in slices(ends)
    ]
    return np.concatenate([*counts, np.zeros(0, np.int64)])


class WordMemo:
    """Number of every distinct word seen, so that costly work runs once a word.

    `add` is called with the bytes of words not seen before, in the order of
    their numbers.  Beyond `most` words the memo starts afresh, after calling
    `clear`; results don't depend on it, and memory stays bounded.
    """

    def __init__(self, add, clear, most: int = 1 << 20):
        self._add, self._clear, self._most = add, clear, most
        self._keys, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def numbers(self, hashes: np.ndarray, raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of each run that `hashed_runs` found in `raw`."""
        if len(self._keys) > self._most:
            self._keys, self._numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            self._clear()
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self._keys, distinct)
        known = place < len(self._keys)
        known[known] = self._keys[place[known]] == distinct[known]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            stops = np.append(starts[1:], len(raw))
            data = raw.tobytes()
            self._add([data[a:b] for a, b in zip(starts[at[fresh]].tolist(), stops[at[fresh]].tolist())])
            count = len(self._keys)
            keys = np.concatenate([self._keys, distinct[fresh]])
            numbers = np.concatenate([self._numbers, np.arange(count, count + len(fresh))])
            order = np.argsort(keys)
            self._keys, self._numbers = keys[order], numbers[order]
            place = np.searchsorted(self._keys, distinct)
        return self._numbers[place][back]
