"""Hard negatives for contrastive training, by bounds along a spanning tree of anchors.

Anchors that lie near each other form a block, and each block a minimum
spanning tree.  A row's score with an anchor differs from its score with the
anchor's parent by at most the length of their edge times the row's norm, so
going down the tree, only rows whose bounds reach into the wanted window of
scores are scored again.

Anchors are as many as their share of the table, so they stay in the shared
folder: every task goes through their blocks, one at a time, for the rows it
holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.session import run_folder

# Vectors are compared as whole numbers, this many to one.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
LEAST_SHARE, MOST_SHARE = 50, 95

# Anchors in a tree at most, and rows that a task scores at once.
TREE_ANCHORS, TOGETHER = 1_024, 16_384
# Components whose signs put similar anchors beside each other.
_SIGNS = 24


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, edge length): a minimum spanning tree, each parent before its children.

    `order` lists the points, starting with the root, and `parent` and the
    lengths are those of the points in that order; a parent is given by its
    place in it, -1 for the root.  The largest subtree of a point comes last, so
    few points at a time have children still to come.
    """
    n = len(points)
    parent, edge = np.full(n, -1), np.zeros(n)
    near, via = np.full(n, np.inf), np.zeros(n, np.int64)
    done, at, joined = np.zeros(n, bool), 0, []
    for _ in range(n):
        done[at] = True
        joined.append(at)
        far = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = ~done & (far < near)
        near[closer], via[closer] = far[closer], at
        near[at] = np.inf
        if len(joined) < n:
            at = int(np.argmin(np.where(done, np.inf, near)))
            parent[at], edge[at] = via[at], near[at]
    size = np.ones(n, np.int64)
    for i in reversed(joined[1:]):
        size[parent[i]] += size[i]
    children: list[list[int]] = [[] for _ in range(n)]
    for i in joined[1:]:
        children[parent[i]].append(i)
    order, waiting = [], [0]
    while waiting:
        i = waiting.pop()
        order.append(i)
        waiting += sorted(children[i], key=lambda c: -size[c])
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return np.array(order), np.where(parent[order] < 0, -1, place[parent[order]]), edge[order]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Whole numbers as rows of doubles, padded with zeros to `width`."""
    sizes = np.array(column.value_lengths())
    result = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    result[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return result


def _exact(x: np.ndarray, norm: float) -> np.ndarray:
    """`x` in the cheapest type in which inner products up to `norm` squared are exact."""
    return x.astype(np.float32 if norm**2 < 1 << 24 else np.float64 if norm**2 < 1 << 53 else np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores, of equal ones those of the smallest ids."""
    near = np.arange(len(scores))
    if len(scores) > most:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - most)[len(scores) - most])
    return near[np.lexsort((ids[near], -scores[near]))[:most]]


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def _trees(files: list[str]) -> Iterator[pa.Table]:
    """The stored trees, one at a time."""
    for uri in files:
        store, name = fs.FileSystem.from_uri(uri)
        with store.open_input_file(name) as file:
            held: list[pa.RecordBatch] = []
            for batch in pq.ParquetFile(file).iter_batches(batch_size=TREE_ANCHORS):
                roots = np.flatnonzero(batch.column("place").to_numpy() == 0).tolist()
                for start, stop in zip([0, *roots], [*roots, batch.num_rows]):
                    if start in roots and held:
                        yield pa.Table.from_batches(held).combine_chunks()
                        held = []
                    if stop > start:
                        held.append(batch.slice(start, stop - start))
            if held:
                yield pa.Table.from_batches(held).combine_chunks()


class _Rows:
    """The rows that a task compares with every tree, in order of their label."""

    def __init__(self, table: pa.Table):
        labels = table.column("label").to_numpy()
        order = np.argsort(labels, kind="stable")
        self.labels, self.ids = labels[order], table.column("id").to_numpy()[order]
        vectors = table.column("vector").combine_chunks()
        self.vectors = _matrix(vectors, int(np.max(np.array(vectors.value_lengths()), initial=1)))[order]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))

    def walk(self, tree: pa.Table, rows: slice, window) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(anchor's place, rows within its window or near it, their scores) down a tree.

        `window(place, lower, upper)` gives the least and greatest score of
        interest, from bounds on the scores of all rows.
        """
        own = tree.column("vector").combine_chunks()
        width = max(self.vectors.shape[1], int(np.max(np.array(own.value_lengths()))))
        anchors, vectors, norms = _matrix(own, width), self.vectors[rows], self.norms[rows]
        vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
        most = max(norms.max(initial=0), np.sqrt((anchors**2).sum(axis=1)).max()) + 1
        anchors, vectors = _exact(anchors, most), _exact(vectors, most)
        parents, edges = tree.column("parent").to_numpy(), tree.column("edge").to_numpy()
        children = np.bincount(parents[parents >= 0], minlength=len(parents))
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for at, parent in enumerate(parents.tolist()):
            if parent < 0:
                asked = np.arange(len(norms))
                middle = slack = np.zeros(len(norms))
            else:
                middle, slack = known[parent]
                # The last term covers rounding.
                slack = slack + edges[at] * norms * (1 + 1e-9) + 1e-9 * most**2
                children[parent] -= 1
                if not children[parent]:
                    del known[parent]
                lower, upper = middle - slack, middle + slack
                least, greatest = window(at, lower, upper)
                asked = np.flatnonzero((upper >= least) & (lower <= greatest))
            if len(asked) > len(norms) // 4:  # cheaper than picking the rows out
                asked = np.arange(len(norms))
                scores = vectors @ anchors[at]
                middle, slack = scores.astype(np.float64), np.zeros(len(norms))
            else:
                scores = vectors[asked] @ anchors[at]
                middle = middle.copy()
                middle[asked], slack[asked] = scores, 0
            if children[at]:
                known[at] = middle, slack
            yield at, asked, scores


def _usable(vector: Column) -> Column:
    """Whether no component is null or not finite, and scores surely fit 64 bits."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    size = F.aggregate(vector, F.lit(0.0), lambda total, v: total + (v * SCALE) * (v * SCALE))
    return F.coalesce(finite & (size < float(1 << 61)), F.lit(False))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score nearly as high.

    `is_anchor` is a condition on the input's columns.  A score is the inner
    product of two vectors whose components were multiplied by `SCALE` and
    rounded down; higher ones come first, ties by the smaller id.  An anchor's
    positives are the first `POSITIVES` other rows of its label.  Returned are,
    for each of them, the first `NEGATIVES` rows of other labels whose score is
    from `LEAST_SHARE` to `MOST_SHARE` percent of the positive's: `anchor_id`,
    `positive_id`, `rank` from 1, `negative_id`, `positive_score` and
    `negative_score`.  Anchors and positives without such rows give none.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part, nor do vectors so long that a score could pass 64
    bits.  Of rows that repeat an id, the one with the least label and vector
    counts.  A shorter vector counts as if zeros followed.  Ids must be whole
    numbers.  An empty table gives an empty table.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_column].dataType
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"), vector.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    whole = F.transform("vector", lambda v: F.floor(v * SCALE))
    # Labels are compared by hash, so that any type will do.
    folder = run_folder(spark, "hard-negatives")
    rows.select("id", F.xxhash64("label").alias("label"), whole.alias("vector"), "anchor").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, 16 * TREE_ANCHORS):
            labels = table.column("label").to_numpy()
            starts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])).tolist()
            for start, stop in zip(starts, [*starts[1:], len(labels)]):
                for at in range(start, stop, TREE_ANCHORS):
                    part = table.slice(at, min(TREE_ANCHORS, stop - at))
                    column = part.column("vector").combine_chunks()
                    order, parent, edge = spanning_tree(_matrix(column, int(np.max(np.array(column.value_lengths()), initial=1))))
                    part = part.take(pa.array(order))
                    root = pa.array(np.full(len(order), part.column("id")[0].as_py()))
                    columns = [part.column("id").combine_chunks(), part.column("label").combine_chunks(), part.column("vector").combine_chunks()]
                    columns += [root, pa.array(np.arange(len(order))), pa.array(parent), pa.array(edge)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "root", "place", "parent", "edge"])

    signs = F.aggregate(F.slice("vector", 1, _SIGNS), F.lit(0), lambda code, v: code * 2 + (v >= 0).cast("int"))
    anchors = rows.where("anchor").select("id", "label", "vector", signs.alias("signs"))
    anchors = anchors.repartitionByRange("label", "signs", "id").sortWithinPartitions("label", "signs", "id").select("id", "label", "vector")
    planted = anchors.mapInArrow(plant, "id bigint, label bigint, vector array<bigint>, root bigint, place bigint, parent bigint, edge double")
    planted.write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    tree_files = trees.inputFiles()

    def positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, TOGETHER):
            held = _Rows(table)

            def window(at: int, lower: np.ndarray, upper: np.ndarray) -> tuple[float, float]:
                """Of the rows, POSITIVES besides the anchor surely score as high as this."""
                place = len(lower) - POSITIVES - 1
                return (np.partition(lower, place)[place] if place > 0 else -np.inf), np.inf

            for tree in _trees(tree_files):
                label = tree.column("label")[0].as_py()
                own = slice(*(int(np.searchsorted(held.labels, label, side)) for side in ("left", "right")))
                ids, anchor_ids = held.ids[own], tree.column("id").to_numpy()
                if not len(ids):
                    continue
                found = []
                for at, asked, scores in held.walk(tree, own, window):
                    other = ids[asked] != anchor_ids[at]
                    asked, scores = asked[other], scores[other]
                    best = _first(scores, ids[asked], POSITIVES)
                    found.append((np.full(len(best), anchor_ids[at]), ids[asked[best]], scores[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "positive", "positive_score"])

    plain = rows.select("id", "label", "vector")
    found = plain.mapInArrow(positives, "anchor bigint, positive bigint, positive_score bigint")
    by_score = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive")
    found = found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= POSITIVES)
    found = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("positive").alias("positives"), F.collect_list("positive_score").alias("scores"))
    searched = trees.join(found, "id", "left").repartitionByRange("root").sortWithinPartitions("root", "place")
    searched.write.parquet(f"{folder}/searched")
    searched_files = spark.read.parquet(f"{folder}/searched").inputFiles()

    def negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, TOGETHER):
            held = _Rows(table)
            for tree in _trees(searched_files):
                anchor_ids, label = tree.column("id").to_numpy(), tree.column("label")[0].as_py()
                partners, partner_scores = tree.column("positives").to_pylist(), tree.column("scores").to_pylist()
                # Whole scores from `least` to `most`; none for a score below zero.
                spans = [[(-(-LEAST_SHARE * s // 100), MOST_SHARE * s // 100) for s in own or ()] for own in partner_scores]
                reach = [(min((a for a, b in own if a <= b), default=np.inf), max((b for a, b in own if a <= b), default=-np.inf)) for own in spans]
                found = []
                for at, asked, scores in held.walk(tree, slice(None), lambda at, lower, upper: reach[at]):
                    near = (scores >= reach[at][0]) & (scores <= reach[at][1]) & (held.labels[asked] != label)
                    asked, scores = asked[near], scores[near]
                    for positive, score, (least, most) in zip(partners[at] or (), partner_scores[at] or (), spans[at]):
                        inside = np.flatnonzero((scores >= least) & (scores <= most))
                        best = inside[_first(scores[inside], held.ids[asked[inside]], NEGATIVES)]
                        same = lambda value: np.full(len(best), value, np.int64)
                        found.append((same(anchor_ids[at]), same(positive), same(score), held.ids[asked[best]], scores[best].astype(np.int64)))
                if found:
                    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)

    mined = plain.mapInArrow(negatives, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = mined.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= NEGATIVES)
    named = [F.col(c).cast(kind).alias(c) for c in ("anchor_id", "positive_id")]
    return mined.select(*named, "rank", F.col("negative_id").cast(kind).alias("negative_id"), "positive_score", "negative_score")
