"""Token counts of texts by greedy longest match, in time linear in their length.

The vocabulary is a trie over bytes.  Where a path can't go on, its node's
failure link names the node for what is left after the longest pieces have
been taken off, and a number says how many pieces that were.  So a word's
pieces are counted in one pass without building any.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.shingles import WordMemo, slices, text_bytes, word_runs


def byte_pieces(tokenizer_json: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file, as bytes.

    Such files write each printable Latin-1 byte as its own character and the
    others, in order, as the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return [bytes(byte_of[c] for c in piece) for piece in vocabulary if all(c in byte_of for c in piece)]


class PieceAutomaton:
    """Counts the longest-match pieces of a word; every single byte is a piece."""

    def __init__(self, pieces: Iterable[bytes]):
        child: dict[int, int] = {}
        whole = {0: False}
        for piece in [*(bytes([b]) for b in range(256)), *pieces]:
            node = 0
            for byte in piece:
                node = child.setdefault(node << 8 | byte, len(child) + 1)
            whole[node] = True
        self._child = child
        self._link, self._popped = [0] * (len(child) + 1), [0] * (len(child) + 1)
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        level = [0]
        while level:
            for parent in level:
                for byte, node in below.get(parent, ()):
                    if whole.get(node):
                        self._popped[node] = 1
                    else:
                        rest, popped = self._link[parent], self._popped[parent]
                        while (rest << 8 | byte) not in child:
                            rest, popped = self._link[rest], popped + self._popped[rest]
                        self._link[node], self._popped[node] = child[rest << 8 | byte], popped
            level = [node for parent in level for _, node in below.get(parent, ())]

    def count(self, word: bytes) -> int:
        child, link, popped = self._child, self._link, self._popped
        node = count = 0
        for byte in word:
            step = child.get(node << 8 | byte)
            while step is None:
                count += popped[node]
                node = link[node]
                step = child.get(node << 8 | byte)
            node = step
        while node:
            count += popped[node]
            node = link[node]
        return count


class TokenCounter:
    """Tokens of whole texts; each distinct word is matched once."""

    def __init__(self, tokenizer_json: str):
        self._automaton = PieceAutomaton(byte_pieces(tokenizer_json))
        self._clear()
        self._memo = WordMemo(self._add, self._clear)

    def _clear(self) -> None:
        self._counts = np.zeros(0, np.int64)

    def _add(self, words: list[bytes]) -> None:
        counts = [self._automaton.count(b" " + word.rstrip(b" \t\n\v\f\r")) for word in words]
        self._counts = np.concatenate([self._counts, np.array(counts, np.int64)])

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(words, tokens) of each text."""
        raw, ends = text_bytes(texts)
        words, tokens = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for at, to in slices(ends):
            part, bounds = raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            hashes, starts = word_runs(part, bounds, lower=False)
            numbers = self._memo.numbers(hashes, part, starts)
            total = np.concatenate([[0], np.cumsum(self._counts[numbers])])
            cuts = np.searchsorted(starts, bounds)
            words[at:to], tokens[at:to] = np.diff(cuts), np.diff(total[cuts])
        return words, tokens


@functools.lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    """Kept by a worker from task to task, with the words that it knows."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, text_column: str = "text") -> DataFrame:
    """Add `n_words` and `n_tokens` of each whole text under a byte-level vocabulary.

    Words are separated by white space, and each is matched greedily with one
    space before it, so white space itself costs nothing.  Null, empty and
    blank texts have no tokens.  All rows and columns stay; columns that have
    the names of the new ones are replaced.
    """

    @F.arrow_udf("n_words bigint, n_tokens bigint")
    def count(texts: pa.Array) -> pa.Array:
        words, tokens = _counter(tokenizer_json).count(texts)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(tokens)], ["n_words", "n_tokens"])

    counted = docs.withColumn("__counts", count(F.col(text_column).cast("string")))
    return counted.withColumns({c: F.col("__counts")[c] for c in ("n_words", "n_tokens")}).drop("__counts")
