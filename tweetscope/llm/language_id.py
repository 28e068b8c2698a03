"""Language identification by the nearest of several centroids per language.

A text is the vector of its byte bigrams and trigrams, weighted by TF-IDF and
normalised.  Each language has a few centroids, found by clustering a sample
of its texts, so that tables, lists and prose of one language may lie apart.
A text farther from its nearest centroid than that centroid's own texts lie is
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.shingles import slices, text_bytes

# Hashed n-grams.
SLOTS = 2048
# Texts whose vectors are clustered, at most about; all texts count for the IDF.
SAMPLE_ROWS = 8_000
# Drawn from every language besides its share, so that chance leaves none out.
_SPARE_ROWS = 32
CENTROIDS = 4
# A text is rejected beyond this many times the distance that 99 % of a centroid's own texts keep.
REJECT_BEYOND = 1.25

UNDETERMINED = "und"

# Letters keep their place, in lower case; other bytes count as one kind of gap.
_LETTERS = np.zeros(256, np.int32)
for _byte in [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]:
    _LETTERS[_byte] = _byte
for _byte in range(ord("A"), ord("Z") + 1):
    _LETTERS[_byte] = _byte + 32


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, counts per text and slot) for slices of texts."""
    raw, ends = text_bytes(texts)
    for at, to in slices(ends, most=1024):
        letters = _LETTERS[raw[ends[at] : ends[to]]]
        owner = np.repeat(np.arange(to - at, dtype=np.int32), np.diff(ends[at : to + 1]))
        counts = np.zeros((to - at) * SLOTS, np.int64)
        for size, seed in ((2, 40503), (3, 60493)):
            n = len(letters) - size + 1
            if n <= 0:
                continue
            code = np.zeros(n, np.int64)
            blank = np.zeros(n, np.int8)
            for k in range(size):
                part = letters[k : k + n]
                code = code * 256 + part
                blank += part == 0
            whole = (owner[:n] == owner[size - 1 :]) & (blank < 2)
            slot = (code[whole] * seed * 2654435761 >> 12) % SLOTS
            counts += np.bincount(owner[:n][whole].astype(np.int64) * SLOTS + slot, minlength=len(counts))
        yield at, counts.reshape(-1, SLOTS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """(unit centroids, distance that 99 % of each one's vectors keep), by spherical k-means."""
    k = min(k, len(vectors))
    chosen = [0]
    while len(chosen) < k:  # each start is the vector least like those before it
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(k)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    near = vectors @ centroids.T
    nearest = np.argmax(near, axis=1)
    reach = [float(np.quantile(1 - near[nearest == c, c], 0.99)) if (nearest == c).any() else 0.0 for c in range(k)]
    return centroids, np.array(reach)


@dataclass
class LanguageModel:
    """Centroids with their language and reach, and the weight of every slot."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, cosine) of each text."""
        which, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for at, counts in ngram_counts(texts):
            near = _vectors(counts, self.idf) @ self.centroids.T
            which[at : at + len(near)] = np.argmax(near, axis=1)
            cosine[at : at + len(near)] = near.max(axis=1)
        return which, np.clip(cosine, 0, 1)


def fit_language(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit on all rows with a text and a language.

    Document frequencies count every such row; centroids are clustered on a
    sample of about `SAMPLE_ROWS` distinct texts of any length.  Rows without a
    language are not used.  An empty table gives a model without centroids.
    """
    known = docs.select(F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("lang")).where(
        "text is not null and lang is not null"
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, counts in ngram_counts(batch.column(0)):
                total += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, SLOTS)), pa.array(np.append(rows, total))], ["slot", "texts"])

    counted = known.select("text").mapInArrow(frequencies, "slot bigint, texts bigint").groupBy("slot").agg(F.sum("texts").alias("texts"))
    by_slot = {r["slot"]: r["texts"] for r in counted.collect()}
    total = by_slot.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([by_slot.get(i, 0) for i in range(SLOTS)]))).astype(np.float32) + 0.1
    if not total:
        return LanguageModel(idf, np.zeros((0, SLOTS), np.float32), [], np.zeros(0))

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            fresh = []
            for i, text in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if text not in seen:
                    seen.add(text)
                    fresh.append(i)
            batch = batch.take(pa.array(fresh, pa.int64()))
            for at, counts in ngram_counts(batch.column(0)):
                rows = [v.astype(np.float16).tobytes() for v in _vectors(counts, idf)]
                own = [batch.column(k).slice(at, len(rows)) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(rows, pa.binary())], ["lang", "key", "vector"])

    # Every language keeps a share of the sample, however rare it is; copies of a text count once.
    sizes = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    distinct = sum(sizes.values())
    shares = [(name, n, max(SAMPLE_ROWS // len(sizes), SAMPLE_ROWS * n // distinct) + _SPARE_ROWS) for name, n in sizes.items()]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, texts bigint, keep bigint")
    drawn = (
        known.withColumn("key", F.xxhash64("text"))
        .join(F.broadcast(shares), "lang")
        .where(F.pmod("key", "texts") < F.col("keep"))
        .select("text", "lang", "key")
    )
    # Tasks may have drawn copies of the same text.
    sample = drawn.mapInArrow(vectorise, "lang string, key bigint, vector binary").dropDuplicates(["lang", "key"]).toArrow()
    vectors = np.frombuffer(b"".join(sample.column("vector").to_pylist()), np.float16).reshape(-1, SLOTS)
    language = np.array(sample.column("lang").to_pylist())
    centroids, names, reach = [], [], []
    for name in sorted(set(language.tolist())):
        own = vectors[language == name].astype(np.float32)
        found, far = _cluster(own[np.lexsort(own.T[:8])], CENTROIDS)
        centroids.append(found)
        reach.append(far)
        names += [name] * len(found)
    return LanguageModel(idf, np.concatenate(centroids), names, np.concatenate(reach))


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add `lang_pred`, its cosine `score` and whether it is `rejected`.

    `lang_pred` is the language of the nearest centroid over the whole text;
    `rejected` says that the text is too far even from that one to be trusted.
    Null texts and texts without a letter get `und`, score 0 and are rejected,
    as does every text under a model without centroids.  All rows and columns
    stay; columns that have the names of the new ones are replaced.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        which, cosine = model.nearest(texts)
        names = pa.array(model.languages, pa.string()).take(pa.array(which))
        far = 1 - cosine > REJECT_BEYOND * model.reach[which]
        return pa.StructArray.from_arrays([names, pa.array(cosine), pa.array(far)], ["lang_pred", "score", "rejected"])

    text = F.col(text_column).cast("string")
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    nothing = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "rejected": F.lit(True)}
    if not model.languages:
        return docs.withColumns(nothing)
    found = docs.withColumns({"__found": identify(text), "__readable": readable})
    return found.withColumns(
        {name: F.when(F.col("__readable"), F.col("__found")[name]).otherwise(other) for name, other in nothing.items()}
    ).drop("__found", "__readable")
