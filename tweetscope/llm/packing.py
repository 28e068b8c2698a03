"""Pack documents into token sequences of equal length and balanced cost.

Each task tokenises its documents once and packs them as it goes, so no text
and no token crosses the network.  A sequence's cost is the sum over its
pieces of a linear part (feed-forward work) and a quadratic part (attention
within the piece); pieces go, longest first, to the cheapest sequence that
still has room.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.shingles import WordMemo, hashed_runs, slices, text_bytes

SEQUENCE_TOKENS = 4096

# Attention's share of a token's cost at a piece of SEQUENCE_TOKENS tokens.
ATTENTION_SHARE = 0.5

# A shard is packed at once: bounds a task's memory and the work of a search.
SHARD_TOKENS = 8 << 20
SHARD_DOCUMENTS = 1 << 16

_SCHEMA = (
    "{id} {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)

# Byte classes: white space 0, letter 1, other ASCII symbol 2, apostrophe 3, any other byte 4.
_CLASS = np.full(256, 4, np.uint8)
_CLASS[0x21:0x30] = _CLASS[0x3A:0x41] = _CLASS[0x5B:0x61] = _CLASS[0x7B:0x7F] = 2
_CLASS[ord("A") : ord("Z") + 1] = _CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("'")] = 3
_BLANK = bytes([0x20, *range(0x09, 0x0E)])
_CLASS[list(_BLANK)] = 0

# Words are encoded many at a time with this special token between them.
_BETWEEN = "<|endoftext|>"


class WordTokenizer:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that lower-case, drop white space and split letters from
    symbols: there a text's ids are those of its runs, one after another.  A
    text that may hold a special token is encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._between = self._tokenizer.token_to_id(_BETWEEN)
        self._clear()
        self._memo = WordMemo(self._add, self._clear)

    def _clear(self) -> None:
        self._lengths, self._firsts, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _add(self, words: list[bytes]) -> None:
        groups = [_BETWEEN.join(w.strip(_BLANK).decode() for w in words[i : i + 4096]) for i in range(0, len(words), 4096)]
        parts = [self._tokenizer.encode(g, add_special_tokens=False).ids + [self._between] for g in groups]
        ids = np.concatenate([np.array(p, np.uint32) for p in parts])
        cuts = np.flatnonzero(ids == self._between)
        firsts = np.concatenate([[0], cuts[:-1] + 1])
        self._lengths = np.concatenate([self._lengths, cuts - firsts])
        self._firsts = np.concatenate([self._firsts, firsts + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; none for a null or empty text."""
        raw, ends = text_bytes(texts)
        for at, to in slices(ends):
            part, bounds = raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            kind = _CLASS[part]
            inside = kind > 0
            first = inside.copy()
            before, now = kind[:-1], kind[1:]
            first[1:] &= (before == 0) | ((before == 1) & ((now == 2) | (now == 3))) | ((before == 2) & (now == 1))
            hashes, starts = hashed_runs(part, bounds, first, inside)
            numbers = self._memo.numbers(hashes, part, starts)
            lengths = self._lengths[numbers]
            total = np.concatenate([[0], np.cumsum(lengths)])
            ids = self._ids[np.repeat(self._firsts[numbers] - total[:-1], lengths) + np.arange(total[-1])]
            cuts = total[np.searchsorted(starts, bounds)]
            special = (part[:-1] == ord("<")) & (part[1:] == ord("|"))
            whole = set((np.searchsorted(bounds, np.flatnonzero(special), side="right") - 1).tolist())
            for i in range(to - at):
                if i in whole:
                    text = part[bounds[i] : bounds[i + 1]].tobytes().decode()
                    yield np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                else:
                    yield ids[cuts[i] : cuts[i + 1]]


@functools.lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    """Kept by a worker from task to task, with the words that it knows."""
    return WordTokenizer(tokenizer_json)


def capacities(tokens: int, most: int) -> np.ndarray:
    """Lengths of the sequences that hold `tokens` without padding.

    Full sequences, then one for each power of two in what is left.
    """
    rest = tokens % most
    return np.array([most] * (tokens // most) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1])


def assign(lengths: np.ndarray, most: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece.

    Longest pieces first, each to the cheapest sequence with room for it.
    Where no sequence has room for all of a piece, the roomiest takes what it
    can and the rest is assigned next.
    """
    room = capacities(int(lengths.sum()), most)
    size = room.copy()
    cost = np.zeros(len(room))
    quadratic = ATTENTION_SHARE / (1 - ATTENTION_SHARE) / most
    pieces = []

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        pieces.append((doc, start, length, sequence, int(size[sequence] - room[sequence])))
        room[sequence] -= length
        cost[sequence] += length * (1 + quadratic * length)

    full = 0  # sequences filled by one piece of a longer document
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left >= most and full < len(room) and size[full] == most and room[full] == most:
            put(doc, start, most, full)
            start, left, full = start + most, left - most, full + 1
        while left:
            fits = np.flatnonzero(room >= left)
            to = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(room))
            length = min(left, int(room[to]))
            put(doc, start, length, to)
            start, left = start + length, left - length
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    A document's tokens are its text's ids and then `end_id`, so a null or
    empty text has one token.  Each row is a document of its own, repeated and
    null ids included.  `ids` holds the piece's ids as little-endian unsigned
    32-bit integers.  Sequences are full, except that what is left of a task's
    shard lies in sequences of a power of two tokens, without padding.  Other
    columns are not read; an empty table gives no rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = _SCHEMA.format(id=f"`{id_column}`", kind=kind)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        task = TaskContext.get().partitionId() << 32
        used = 0
        keys: list[pa.Array] = []
        texts: list[np.ndarray] = []

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal used
            lengths = np.array([len(t) for t in texts])
            pieces = assign(lengths, sequence_tokens)
            key = pa.concat_arrays(keys)
            for at in range(0, len(pieces), 2048):
                doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces[at : at + 2048]))
                ids = [texts[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
                columns = [key.take(pa.array(doc)), start, length, pa.array(ids, pa.binary()), lengths[doc], sequence + used + task, offset]
                names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
            used += len(capacities(int(lengths.sum()), sequence_tokens))
            keys.clear()
            texts.clear()

        tokens = 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            at = 0
            for i, ids in enumerate(tokenizer.encode(batch.column(1))):
                texts.append(np.concatenate([ids, end]))
                tokens += len(ids) + 1
                if tokens >= SHARD_TOKENS or len(texts) >= SHARD_DOCUMENTS:
                    keys.append(batch.column(0).slice(at, i + 1 - at))
                    at = i + 1
                    yield from shard()
                    tokens = 0
            if at < batch.num_rows:
                keys.append(batch.column(0).slice(at))
        if texts:
            yield from shard()

    return docs.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(pack, schema)
