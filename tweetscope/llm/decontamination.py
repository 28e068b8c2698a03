"""Find benchmark items inside documents, however long the documents are.

Containment search by MinHash: an item is looked up by the least hashes of its
shingle set.  Items are partitioned by set size, and the largest set of a
partition fixes how many hashes its items need so that no document holding
`threshold` of an item can miss all of them.  Candidates are then verified by
the exact share of the item's shingles that the document holds.

The benchmark is the small side.  It is read in blocks of bounded size, and
every block is matched against all documents where they lie: no document is
shuffled, and a passage found in a third of all documents costs no task more
than its own documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.shingles import SHINGLE_WORDS, batch_sets, batch_shingles, batch_word_counts

CONTAINMENT = 0.75

# Bytes of benchmark text matched in one pass over the documents.
BLOCK_BYTES = 8 << 20

# Size of the table that tells quickly whether a shingle can be in a signature.
_GATE_BITS = 22


def signature_length(largest: int, threshold: float) -> int:
    """Least hashes needed for sets of up to `largest` shingles.

    A document that holds `threshold` of a set lacks at most
    floor((1 - threshold) * size) of its shingles, so one more always hits.
    """
    return math.floor((1 - threshold) * largest + 1e-9) + 1


class ItemIndex:
    """Signatures and whole shingle sets of one block of benchmark items."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self._sets, self._threshold = sets, threshold
        partition = [max(len(s), 1).bit_length() for s in sets]
        largest = {p: max(len(s) for s, q in zip(sets, partition) if q == p) for p in set(partition)}
        # The sets are in ascending order of hash, so their least hashes come first.
        signatures = [s[: signature_length(largest[p], threshold)] for s, p in zip(sets, partition)]
        hashes = np.concatenate([*signatures, np.zeros(0, np.uint64)])
        items = np.repeat(np.arange(len(sets)), [len(s) for s in signatures])
        order = np.argsort(hashes, kind="stable")
        self._hashes, self._items = hashes[order], items[order]
        self._gate = np.zeros(1 << _GATE_BITS, bool)
        self._gate[self._hashes >> np.uint64(64 - _GATE_BITS)] = True

    def matches(self, hashes: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) of every text that holds enough of an item."""
        near = np.flatnonzero(self._gate[hashes >> np.uint64(64 - _GATE_BITS)])
        low = np.searchsorted(self._hashes, hashes[near], side="left")
        count = np.searchsorted(self._hashes, hashes[near], side="right") - low
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pairs = np.unique(
            np.stack([np.repeat(owner[near], count), self._items[np.repeat(low, count) + steps]]), axis=1
        )
        last, held = -1, np.zeros(0, np.uint64)
        for text, item in pairs.T.tolist():
            if text != last:
                a, b = np.searchsorted(owner, [text, text + 1])
                last, held = text, np.unique(hashes[a:b])
            wanted = self._sets[item]
            place = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            shared = int((held[place] == wanted).sum())
            if shared >= self._threshold * len(wanted):
                yield text, item, shared


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[pa.Table]:
    """The distinct items with text, in blocks of about `BLOCK_BYTES`."""
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text"))
    items = items.where(F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / BLOCK_BYTES)
    for i in range(count):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i) if count > 1 else items
        yield part.toArrow()


def _index(block: pa.Table, threshold: float, size: int) -> tuple[ItemIndex, pa.Array, np.ndarray]:
    """(index, ids, set sizes) of the items of a block."""
    found = list(batch_sets(block.column("text").combine_chunks(), size))
    ids = block.column("item").combine_chunks().take(pa.array([i for i, _ in found], pa.int64()))
    return ItemIndex([s for _, s in found], threshold), ids, np.array([len(s) for _, s in found], np.int64)


def _by_length(block: pa.Table, size: int) -> Iterator[tuple[int, pa.Table]]:
    """The items of a block by shingle length: `size`, or all words of a shorter item."""
    length = np.minimum(batch_word_counts(block.column("text").combine_chunks()), size)
    for words in np.unique(length[length > 0]).tolist():
        yield words, block.take(pa.array(np.flatnonzero(length == words)))


def _holds_none(index: ItemIndex, size: int):
    """A column function: whether a text holds no item of the index."""

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        result = np.ones(len(texts), bool)
        for at, hashes, owner in batch_shingles(texts, size):
            result[[at + text for text, _, _ in index.matches(hashes, owner)]] = False
        return pa.array(result)

    return clean


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """The documents that hold `threshold` or more of no benchmark item.

    Matches as `find_contamination` does, but an item of fewer than
    `shingle_words` words only rejects a document that consists of just those
    words: such phrases are everyday prose, and clean documents hold them.
    Rows stay whole and where they are; null, empty and blank texts stay.
    """
    for block in _blocks(benchmark, item_column, item_text_column):
        clean = _holds_none(_index(block, threshold, shingle_words)[0], shingle_words)
        docs = docs.where(clean(F.col(text_column).cast("string")))
    return docs


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """One row per document and benchmark item of which it holds `threshold` or more.

    Returns the document's id, the item's id, `shared_shingles`,
    `item_shingles` and `containment`, their ratio.  An item of fewer than
    `shingle_words` words is one shingle of its own length: it is found wherever
    its words follow one another, also in ordinary prose if it is an everyday
    phrase.  Null, empty and blank texts match nothing.  Rows that repeat an id are matched one by one, so
    their matches repeat; repeated items count once.  An empty table on either
    side gives no rows.  Other columns are not read.
    """
    columns = [
        F.col(id_column).alias("__document"),
        F.col(text_column).cast("string").alias("__text"),
    ]
    texts = docs.select(*columns)
    document_type = texts.schema["__document"].dataType.simpleString()
    item_type = benchmark.schema[item_column].dataType.simpleString()
    document_name, item_name = id_column, item_column if item_column != id_column else f"item_{item_column}"
    schema = (
        f"`{document_name}` {document_type}, `{item_name}` {item_type}, "
        "shared_shingles bigint, item_shingles bigint, containment double"
    )

    def search(block: pa.Table, words: int) -> DataFrame:
        index, ids, sizes = _index(block, threshold, words)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, hashes, owner in batch_shingles(batch.column(1), words):
                    rows = list(index.matches(hashes, owner))
                    if not rows:
                        continue
                    text, item, shared = (np.array(c, np.int64) for c in zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(text + at)),
                            ids.take(pa.array(item)),
                            pa.array(shared),
                            pa.array(sizes[item]),
                            pa.array(shared / sizes[item]),
                        ],
                        [document_name, item_name, "shared_shingles", "item_shingles", "containment"],
                    )

        return texts.mapInArrow(match, schema)

    result = None
    for block in _blocks(benchmark, item_column, item_text_column):
        for words, items in _by_length(block, shingle_words):
            found = search(items, words)
            result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.sparkSession.createDataFrame([], schema)
    return result
