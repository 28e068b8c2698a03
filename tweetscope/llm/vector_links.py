"""Link embeddings of high cosine within each label, by product quantisation.

Vectors lie in inverted lists under coarse centroids.  A list stores each
vector's offset from its centroid as one code per subspace.  A query reads the
lists whose border lies near enough to it, adds up table entries per code for
an approximate distance, and takes every vector whose distance, less the error
known for its code, may be close enough.  Those are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.operators.graph import connected_components
from tweetscope.session import ensure_checkpoint_dir

MIN_COSINE = 0.93

# Vectors used to fit centroids and codes, at most about; all vectors are indexed.
SAMPLE_ROWS = 16_000
# Vectors in a coarse list, about, and lists at most.
LIST_ROWS, MOST_LISTS = 2_000, 2_048
SUBSPACES, CODES = 8, 64
# A list is read if its border is within this share of the linking distance.
# The difference of two close vectors spreads over many dimensions, so little
# of it points at any one border: 0.5 is four standard deviations at 64.
BORDER_SHARE = 0.5
# Vectors of a list compared at once; longer lists are split.
BLOCK_ROWS = 1_024


def _kmeans(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(5)
    centroids = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        nearest = np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
        count = np.bincount(nearest, minlength=len(centroids))
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(count)
        centroids[filled] = np.add.reduceat(points[order], (np.cumsum(count) - count)[filled]) / count[filled, None]
    return centroids


@dataclass
class Quantiser:
    """Coarse centroids, and per subspace the centroids of offsets from them."""

    coarse: np.ndarray
    fine: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        coarse = _kmeans(sample, lists)
        offsets = sample - coarse[cls(coarse, []).nearest(sample)]
        return cls(coarse, [_kmeans(part, CODES) for part in np.array_split(offsets, min(SUBSPACES, sample.shape[1]), axis=1)])

    def nearest(self, units: np.ndarray) -> np.ndarray:
        return np.argmax(units @ self.coarse.T - (self.coarse**2).sum(axis=1) / 2, axis=1)

    def borders(self, units: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Distance of each vector to the border between its own list and every other."""
        sizes = (self.coarse**2).sum(axis=1)
        far = sizes - 2 * units @ self.coarse.T
        apart = sizes[own][:, None] + sizes - 2 * self.coarse[own] @ self.coarse.T
        return (far - far[np.arange(len(own)), own][:, None]) / (2 * np.sqrt(np.maximum(apart, 1e-12)))

    def encode(self, units: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
        """(code per subspace, distance between each vector and what its codes stand for)."""
        parts = np.array_split(units - self.coarse[lists], len(self.fine), axis=1)
        codes = np.stack([np.argmax(p @ f.T - (f**2).sum(axis=1) / 2, axis=1) for p, f in zip(parts, self.fine)], axis=1)
        error = sum(((p - f[c]) ** 2).sum(axis=1) for p, f, c in zip(parts, self.fine, codes.T))
        return codes, np.sqrt(error)

    def distances(self, queries: np.ndarray, codes: np.ndarray, lists: int) -> np.ndarray:
        """Approximate distance of every query to every coded vector of a list, by table."""
        parts = np.array_split(queries - self.coarse[lists], len(self.fine), axis=1)
        total = np.zeros((len(queries), len(codes)), np.float32)
        for part, fine, code in zip(parts, self.fine, codes.T):
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ fine.T + (fine**2).sum(axis=1)
            total += table.astype(np.float32)[:, code]
        return np.sqrt(np.maximum(total, 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors in double precision, one row each, padded with zeros to `width`."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.array(column.value_lengths())
    result = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    result[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return result


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _close(quantiser: Quantiser, x: np.ndarray, y: np.ndarray, lists: int, cosine: float) -> np.ndarray:
    """Which rows of x and y have at least `cosine`; y lies in the list."""
    codes, error = quantiser.encode(y, lists)
    most = math.sqrt(2 - 2 * cosine) + 1e-4
    a, b = np.nonzero(quantiser.distances(x, codes, lists) <= most + error.astype(np.float32))
    linked = np.zeros((len(x), len(y)), bool)
    for at in range(0, len(a), 1 << 15):
        i, j = a[at : at + (1 << 15)], b[at : at + (1 << 15)]
        linked[i, j] = np.einsum("nd,nd->n", x[i], y[j]) >= cosine
    return linked


def link_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    list_rows: int = LIST_ROWS,
    border_share: float = BORDER_SHARE,
) -> DataFrame:
    """Each vector's number of links and the component it lies in.

    Two vectors link when their labels are equal and not null and their cosine
    is `min_cosine` or more.  Returns the id, `n_links`, `component_id` (the
    smallest id that links reach) and `kept` (whether that is the row's own
    id), one row per input row.  Vectors that are null, empty or zero, or hold
    a null or a value that isn't finite, link with nothing, nor do vectors of
    different lengths.  `list_rows` vectors share a coarse list, about.  With a
    `border_share` of 1, every list that can hold a linked vector is read; less
    reads fewer lists and may miss a link.  Rows that repeat an id count as vectors of their own.
    An empty table gives an empty table.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.col(label_column).isNotNull() & finite & F.exists(vector, lambda v: v != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    # Equal vectors are one node from here on, however many there are.
    nodes = rows.where("usable").groupBy("node").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    ).checkpoint()
    total, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(total)) < SAMPLE_ROWS).limit(2 * SAMPLE_ROWS).select("vector").toArrow()
    sample = _units(_matrix(drawn.column(0).combine_chunks(), width))
    lists = max(1, min(MOST_LISTS, total // list_rows, len(sample) // 8))
    quantiser = Quantiser.fit(sample[np.lexsort(sample.T[:4])], lists)
    reach = border_share * math.sqrt(2 - 2 * min_cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                units = _units(_matrix(part.column(0), width))
                own = quantiser.nearest(units)
                near = quantiser.borders(units, own) <= reach
                # Of two lists the lower asks the higher, so a pair is met once.
                near &= np.arange(lists) > own[:, None]
                asked = [np.flatnonzero(row).tolist() for row in near]
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array(own.astype(np.int32)), pa.array(asked, pa.list_(pa.int32()))], ["node", "own", "asked"]
                )

    placed = nodes.select("vector", "node").mapInArrow(place, "node bigint, own int, asked array<int>")
    placed = nodes.join(placed, "node").withColumn("width", F.size("vector")).checkpoint()
    keys = ["label", "width", "list"]
    stored = placed.select("label", "width", F.col("own").alias("list"), "node", "copies", "vector", F.lit(False).alias("asks"), F.lit(False).alias("guest"))
    asking = placed.select("label", "width", F.explode(F.concat(F.array("own"), "asked")).alias("list"), "node", "copies", "vector", F.lit(True).alias("asks"), "own")
    asking = asking.withColumn("guest", F.col("own") != F.col("list")).drop("own")
    # A long list is split, and so are its queries; each block of one meets each of the other.
    both = stored.unionByName(asking)
    blocks = both.groupBy(*keys).agg(
        F.ceil(F.sum(F.when(~F.col("asks"), 1).otherwise(0)) / BLOCK_ROWS).cast("int").alias("stores"),
        F.ceil(F.sum(F.when(F.col("asks"), 1).otherwise(0)) / BLOCK_ROWS).cast("int").alias("queries"),
    ).where("stores > 0")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    one = lambda count: F.array(F.pmod(F.xxhash64("node"), F.col(count)).cast("int"))
    spread = (
        both.join(blocks, keys)
        .withColumn("s", F.explode(F.when(F.col("asks"), every("stores")).otherwise(one("stores"))))
        .withColumn("q", F.explode(F.when(F.col("asks"), one("queries")).otherwise(every("queries"))))
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks, guest = (group.column(c).to_numpy() for c in ("asks", "guest"))
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        empty = pa.table({"node": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        if asks.all() or not asks.any():
            return empty
        units = _units(_matrix(group.column("vector").combine_chunks(), width))
        x, y = np.flatnonzero(asks), np.flatnonzero(~asks)
        linked = _close(quantiser, units[x], units[y], group.column("list")[0].as_py(), min_cosine)
        linked &= node[x][:, None] != node[y]
        # A list's own vectors ask too, so only a guest's links count for both sides.
        links = np.concatenate([linked @ copies[y], (linked & guest[x][:, None]).T @ copies[x]])
        joined = np.concatenate([linked.any(axis=1), linked.any(axis=0)])
        if not joined.any():
            return empty
        from_x, from_y = node[x].copy(), node[y].copy()
        while True:  # least node that links reach within the block
            new_x = np.minimum(from_x, np.where(linked, from_y, np.iinfo(np.int64).max).min(axis=1))
            new_y = np.minimum(from_y, np.where(linked, new_x[:, None], np.iinfo(np.int64).max).min(axis=0))
            if (new_x == from_x).all() and (new_y == from_y).all():
                break
            from_x, from_y = new_x, new_y
        return pa.table({"node": np.concatenate([node[x], node[y]])[joined], "other": np.concatenate([from_x, from_y])[joined], "links": links[joined].astype(np.int64)})

    found = spread.groupBy(*keys, "s", "q").applyInArrow(compare, "node bigint, other bigint, links bigint").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(spark, found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    named = nodes.select("node", "id", "copies").join(links, "node", "left").join(components, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node")).where("copies > 1 or links > 0")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "id")
    return rows.join(named, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
