"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

1. Every text's shingle set gets a fingerprint; equal sets are one node from
   then on.  Shingle counts, folded into a table that grows with the texts, put
   frequent shingles last in the order that all sets share.
2. Each set is listed under the first quarter of its shingles in that order.
   Two linked sets always meet in a list.  Lists are thinned inside each task
   first: where many sets share a shingle, they are tied to one of them and
   only that one is sent on.
3. Pairs that share too few listed shingles to be linked are ruled out.  What
   is left falls into small groups, within which whole sets are compared.
   A group beyond `GROUP_SHINGLES` is split into blocks that share some of
   their sets; sets that this leaves apart are then compared with every block.
4. Texts made from one template fall into one group though none may be linked.
   Where many sets of a group stay apart, they are first listed anew, what many
   of the group share last: two sets then only meet where their own parts do,
   or where their sizes and the template's share let them be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.llm.set_links import link_sets, needed, prefix_length
from tweetscope.llm.shingles import SHINGLE_WORDS, batch_sets, batch_shingles, mix
from tweetscope.operators.graph import connected_components
from tweetscope.session import ensure_checkpoint_dir

PERCENT = 75

# Shingle counts are folded into a slot for so many bytes of text, within these
# numbers of bits.  With more text in a slot, a shingle that many texts share
# wouldn't stand out, and unlike texts would meet under it.
_SLOT_BYTES = 1 << 10
_COUNT_BITS = 20, 24
_PARTS = 64

_POSTING = pa.schema([("token", pa.int64()), ("node", pa.int64()), ("n", pa.int32()), ("tied_to", pa.int64())])

# Postings of a task that are thinned at once.
_POSTINGS = 1 << 20
# Beyond this many sets, the sets of a list are tied to one of them.
_LONG_LIST = 32
# Stands for "share enough" where the shared shingles aren't counted.
_TIED = 1 << 30

# Shingles compared in one task; larger groups are split.
GROUP_SHINGLES = 1 << 20
# Bits of the table that tells which texts can be in a group.
_WANTED_BITS = 24
# Sets that all blocks of a split group have in common, about.
_SHARED_SETS = 16
# A shingle is frequent in a group if one in so many of its sets holds it.
_FREQUENT_SHARE = 32
# Frequent shingles are listed by size class; each class is larger by this factor.
_CLASS_STEP = 1.02


def _stored(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _count_bits(texts: DataFrame) -> int:
    """The binary logarithm of the number of slots for the shingle counts of all texts."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least, most = _COUNT_BITS
    return min(most, max(least, (size // _SLOT_BYTES).bit_length()))


def _slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    """Each hash's slot in a table of `slots`, a power of two."""
    return (hashes >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _fingerprint(shingles: np.ndarray) -> int:
    """64 bits that are equal for equal sets."""
    total = shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _packed(counts: np.ndarray) -> bytes:
    """Compressed counts, all lowest bytes first: most others are 0."""
    return pa.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, width).T).view(np.uint32).ravel()


def _fingerprints_and_counts(texts: DataFrame, id_type: str, size: int, slots: int) -> DataFrame:
    """Per text (id, row_key, n, node); per task the shingle counts of its texts, in packed parts."""
    width = slots // _PARTS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "row_key", "n", "node", "part", "counts"]
        counts = np.zeros(slots, np.uint32)
        id_kind = None
        for batch in batches:
            id_kind = batch.column(0).type
            n, node = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for i, shingles in batch_sets(batch.column(1), size):
                n[i] = len(shingles)
                node[i] = _fingerprint(shingles)
                np.add.at(counts, _slot(shingles, slots), 1)
            nothing = [pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n), pa.array(node, mask=n == 0), *nothing], names)
        if id_kind is not None:
            parts = [_packed(counts[i * width : (i + 1) * width]) for i in range(_PARTS)]
            empty = [pa.nulls(_PARTS, id_kind), *[pa.nulls(_PARTS, pa.int64())] * 3]
            yield pa.RecordBatch.from_arrays([*empty, pa.array(range(_PARTS), pa.int32()), pa.array(parts, pa.binary())], names)

    return texts.mapInArrow(run, f"id {id_type}, row_key bigint, n bigint, node bigint, part int, counts binary")


def _count_levels(counts: DataFrame, slots: int, shingles: int) -> np.ndarray:
    """Each slot's shingle count over all texts as a level from 0 to 63: one byte a slot.

    A level is a quarter of a doubling, and the mean count has level 16.  Slots
    hold many rare shingles together, so a frequent one shows as a slot that
    stands out from the mean.  `shingles` is the sum of all counts.
    """
    mean = max(shingles / slots, 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total.setdefault(part, np.zeros(slots // _PARTS, np.uint64))
                total[part] += _unpacked(counts.as_py(), slots // _PARTS)
        levels = [np.clip(16 + 4 * np.log2(np.maximum(t, 0.1) / mean), 0, 63).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    summed = counts.repartition(_PARTS, "part").mapInArrow(add, "part int, levels binary")
    rows = sorted(summed.collect(), key=lambda r: r["part"])
    return np.frombuffer(b"".join(r["levels"] for r in rows), np.uint8)


def _thin(token: np.ndarray, node: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """One task's postings, with long lists tied to their least node.

    A tie is a row with `tied_to`; its token only spreads it.  The node that
    stands for a long list has n = 0.
    """
    order = np.lexsort((node, token))
    token, node, n = token[order], node[order], n[order]
    fresh = np.ones(len(token), bool)
    fresh[1:] = (token[1:] != token[:-1]) | (node[1:] != node[:-1])
    token, node, n = token[fresh], node[fresh], n[fresh]
    starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    length = np.diff(np.append(starts, len(token)))
    head = np.repeat(starts, length)
    long = np.repeat(length > _LONG_LIST, length)
    tied = np.unique(np.stack([node[long], node[head[long]]]), axis=1)
    tied = tied[:, tied[0] != tied[1]]
    leads = long & (np.arange(len(token)) == head)
    n = np.where(leads, 0, n)
    keep = ~long | leads
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([token[keep], tied[0]])),
            pa.array(np.concatenate([node[keep], tied[0]])),
            pa.array(np.concatenate([n[keep], np.zeros(tied.shape[1], np.int64)]).astype(np.int32)),
            pa.array(np.concatenate([np.zeros(keep.sum(), np.int64), tied[1]]), mask=np.arange(keep.sum() + tied.shape[1]) < keep.sum()),
        ],
        ["token", "node", "n", "tied_to"],
    )


def _thin_sets(held: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
    """The thinned postings of some sets, given as (tokens, node, size)."""
    lengths = [len(tokens) for tokens, _, _ in held]
    node, n = (np.repeat(np.array([h[k] for h in held], np.int64), lengths) for k in (1, 2))
    return _thin(np.concatenate([h[0] for h in held]).view(np.int64), node, n)


def _postings(texts: DataFrame, levels: np.ndarray, percent: int, size: int) -> DataFrame:
    """Every set under the first of its shingles, rare ones first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, int, int]] = []
        count = 0

        for batch in batches:
            for _, shingles in batch_sets(batch.column(0), size):
                if not len(shingles):
                    continue
                # The level takes the top six bits, so ascending tokens are rare ones first.
                tokens = (levels[_slot(shingles, len(levels))].astype(np.uint64) << np.uint64(58)) | (shingles >> np.uint64(6))
                most = prefix_length(len(shingles), percent)
                if most < len(tokens):
                    tokens = np.partition(tokens, most - 1)[:most]
                held.append((tokens, _fingerprint(shingles), len(shingles)))
                count += most
                if count >= _POSTINGS:
                    yield _thin_sets(held)
                    held.clear()
                    count = 0
        if held:
            yield _thin_sets(held)

    return texts.select("text").mapInArrow(run, "token bigint, node bigint, n int, tied_to bigint")


def _meetings(postings: DataFrame) -> DataFrame:
    """(a, b, size_a, size_b, shared): nodes that meet in lists, and in how many."""

    def pairs(token: np.ndarray, node: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        length = np.diff(np.append(starts, len(token)))
        long = np.repeat((length > _LONG_LIST) | (np.minimum.reduceat(n, starts) == 0), length)
        head = np.repeat(starts, length)
        far = long & (np.arange(len(token)) != head)
        one = np.ones(far.sum(), np.int64)
        found = [np.stack([node[head[far]], node[far], one, one, one * _TIED])]
        token, node, n = token[~long], node[~long], n[~long]
        for step in range(1, _LONG_LIST):
            i = np.flatnonzero(token[step:] == token[:-step])
            if not len(i):
                break
            found.append(np.stack([node[i], node[i + step], n[i], n[i + step], np.ones(len(i), np.int64)]))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)

        def meet(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if not rows.shape[1]:
                return
            fresh = np.ones(rows.shape[1], bool)
            fresh[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
            a, b, n_a, n_b, shared = np.concatenate(pairs(*rows[:, fresh]), axis=1)
            yield from counted(a, b, n_a, n_b, shared)

        def counted(a, b, n_a, n_b, shared) -> Iterator[pa.RecordBatch]:
            keep = np.flatnonzero(a != b)
            if len(keep):
                order = keep[np.lexsort((b[keep], a[keep]))]
                a, b, n_a, n_b, shared = (c[order] for c in (a, b, n_a, n_b, shared))
                starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
                columns = [a[starts], b[starts], np.maximum.reduceat(n_a, starts), np.maximum.reduceat(n_b, starts), np.add.reduceat(shared, starts)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "size_a", "size_b", "shared"])

        for batch in batches:
            tied = np.flatnonzero(batch.column(3).is_valid().to_numpy(zero_copy_only=False))
            if len(tied):
                some = batch.take(pa.array(tied))
                one = np.ones(len(tied), np.int64)
                yield from counted(some.column(3).to_numpy(), some.column(1).to_numpy(), one, one, one * _TIED)
            lists = batch.filter(batch.column(3).is_null())
            rows = np.concatenate([held, np.stack([lists.column(k).to_numpy().astype(np.int64) for k in range(3)])], axis=1)
            # The last list may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield from meet(rows[:, :cut])
            held = rows[:, cut:]
        yield from meet(held)

    # Of equal rows the first counts, which is the one that stands for a long list, if any.
    sorted_lists = postings.repartition("token").sortWithinPartitions("token", "node", "n")
    return sorted_lists.mapInArrow(run, "a bigint, b bigint, size_a bigint, size_b bigint, shared bigint")


def _possible(meetings: DataFrame, percent: int) -> DataFrame:
    """The pairs that share enough listed shingles to be linked, or that are tied.

    Of the larger set's unlisted shingles all might be shared, no more.
    """
    larger, both = F.greatest("size_a", "size_b"), F.col("size_a") + F.col("size_b")
    unlisted = F.ceil(F.lit(percent) * larger / 100) - 1
    enough = F.ceil(F.lit(percent) * both / (100 + percent))
    return (
        meetings.groupBy("a", "b")
        .agg(F.max("size_a").alias("size_a"), F.max("size_b").alias("size_b"), F.sum("shared").alias("shared"))
        .where((F.col("shared") >= _TIED) | ((F.col("shared") + unlisted >= enough) & (F.least("size_a", "size_b") * 100 >= larger * percent)))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def _wanted(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of `ids` and a few others, found without a shuffle by a table of fixed size."""
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << _WANTED_BITS))
    bits = ids.select(slot("id").alias("slot")).groupBy(F.shiftright("slot", 5).alias("word"))
    words = bits.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (_WANTED_BITS - 5), np.uint32)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    @F.arrow_udf("boolean")
    def known(slots: pa.Array) -> pa.Array:
        values = slots.to_numpy()
        return pa.array(table[values >> 5] >> (values & 31).astype(np.uint32) & 1 == 1)

    return texts.where(known(slot("id")))


def _linked(texts: DataFrame, placed: DataFrame, percent: int, size: int) -> DataFrame:
    """(src, dst): edges that connect the linked nodes of every group.

    `placed` has a row per node and group: group key, node, its text's id, and
    a label shared by nodes known to be connected.
    """

    def link(group: pa.Table) -> pa.Table:
        found: dict[int, tuple[np.ndarray, int]] = {}
        at = 0
        nodes, labels = group.column("node").to_pylist(), group.column("label").to_pylist()
        for chunk in group.column("text").chunks:
            for i, shingles in batch_sets(chunk, size):
                # An id may stand on several rows; only the text meant counts.
                if len(shingles) and _fingerprint(shingles) == nodes[at + i]:
                    found[nodes[at + i]] = shingles, labels[at + i]
            at += len(chunk)
        node = np.array(list(found), np.int64)
        if len(node):
            before = np.array([v[1] for v in found.values()])
            label = link_sets([v[0] for v in found.values()], percent, before)
            lead = np.unique(label, return_index=True, return_inverse=True)
            other = node[lead[1]][lead[2]]
        else:
            other = node
        return pa.table({"src": node[node != other], "dst": other[node != other]})

    rows = texts.join(placed, "id").select("group", "node", "label", "text")
    return rows.groupBy("group").applyInArrow(link, "src bigint, dst bigint")


def link_similar_texts(
    docs: DataFrame,
    percent: int = PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """Each document's shingle count and the component of links it lies in.

    Two documents link when the Jaccard similarity of their shingle sets is
    `percent` / 100 or more; the join is exact.  Returns the id, `n_shingles`,
    `component_id`, the smallest id that links reach, and `row_key`, a hash of
    id and text, one row per input row.  Null, empty and blank texts have no shingles and link with nothing.
    Rows that repeat an id are compared one by one, each with its own text.  A
    row without an id gets a component only if it equals a text that has one.
    An empty table gives an empty table; other columns are not read.
    """
    spark = docs.sparkSession
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(F.col(id_column), text).alias("row_key"))
    id_type = texts.schema["id"].dataType.simpleString()

    slots = 1 << _count_bits(texts)
    first_pass = _stored(_fingerprints_and_counts(texts, id_type, shingle_words, slots))
    signed = first_pass.where(F.col("part").isNull()).select("id", "row_key", "n", "node")
    shingles = signed.agg(F.sum("n")).first()[0] or 0
    levels = _count_levels(first_pass.where(F.col("part").isNotNull()).select("part", "counts"), slots, shingles)
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.max("n").alias("n"), F.count(F.lit(1)).alias("copies")
    )
    if not len(levels):
        return signed.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("id").alias("component_id"), "row_key")
    near = _stored(_possible(_meetings(_postings(texts, levels, percent, shingle_words)), percent))
    groups = _stored(connected_components(spark, near).join(nodes, "node").where("id is not null"))
    texts = _wanted(texts, groups)
    parts = _parts_of_groups(texts, groups, percent, shingle_words, group_shingles)

    members = groups.select("node", "id").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    least = members.groupBy("part").agg(F.min("id").alias("component_id"))
    named = nodes.join(members.join(least, "part").select("node", "component_id"), "node", "left")
    named = named.select("node", F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(named, "node", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"), "row_key"
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that link to one of a smaller id, directly or over others.

    Of rows equal in id and text one stays.  Rows without shingles all stay,
    but for such repeats, and so do rows without an id that equal no text with
    one.  The columns stay as they are.
    """
    linked = link_similar_texts(docs, id_column=id_column, text_column=text_column)
    kept = linked.where(F.col("component_id").eqNullSafe(F.col(id_column))).select(F.col("row_key").alias("__key")).distinct()
    keyed = docs.withColumn("__key", F.xxhash64(F.col(id_column), F.col(text_column).cast("string")))
    repeat = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.join(kept.hint("merge"), "__key", "left_semi").withColumn("__repeat", repeat).where("__repeat = 1").drop("__key", "__repeat")


def _parts_of_groups(texts: DataFrame, groups: DataFrame, percent: int, size: int, most: int) -> DataFrame:
    """(node, part): nodes that links connect have equal parts.  Compares about `most` shingles at once."""
    spark = texts.sparkSession
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"), F.ceil(F.sum("n") / most).cast("int").alias("blocks"))
    sized = groups.join(sizes.where("nodes > 1"), "component")
    shared = F.pmod(F.xxhash64("node", F.lit("shared")), F.greatest(F.lit(1), F.floor(F.col("nodes") / _SHARED_SETS))) == 0
    blocks = F.when(shared, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block()))
    placed = sized.select("id", "node", F.col("node").alias("label"), "component", F.explode(blocks).alias("block"))
    links = _stored(_linked(texts, placed.withColumn("group", F.struct("component", "block")), percent, size))

    split = sized.where("blocks > 1")
    if split.isEmpty():
        # Each group was compared as a whole, so its edges lead straight to one node of each part.
        return links.select(F.col("src").alias("node"), F.col("dst").alias("part"))
    parts = connected_components(spark, links).select("node", F.col("component").alias("part"))
    split = split.join(parts, "node", "left").select("id", "node", "n", "component", "blocks", F.coalesce("part", "node").alias("label"))
    split = _listed_anew(texts, _stored(split), percent, size, most)
    more = _linked(texts, _every_block(split, most), percent, size)
    return connected_components(spark, links.unionByName(more)).withColumnRenamed("component", "part")


def _apart(split: DataFrame, most: int) -> DataFrame:
    """The sets outside the largest part of their group, and in how many blocks they ask."""
    counts = split.groupBy("component", "label").agg(F.count(F.lit(1)).alias("c"))
    largest = counts.groupBy("component").agg(F.max_by("label", F.struct("c", "label")).alias("largest"))
    apart = split.join(largest, "component").where("label != largest").drop("largest")
    return apart.join(apart.groupBy("component").agg(F.ceil(F.sum("n") / most).cast("int").alias("query_blocks")), "component")


def _every_block(split: DataFrame, most: int) -> DataFrame:
    """Groups in which the sets apart from the largest part of theirs meet all others."""
    asking = _apart(split, most)
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    query_block = F.pmod(F.xxhash64("node", F.lit("query")), F.col("query_blocks")).cast("int")
    asked = asking.select("id", "node", "label", "component", every, query_block.alias("query_block"))
    every_query = F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block")
    answering = split.join(asking.select("component", "query_blocks").distinct(), "component").select(
        "id", "node", "label", "component", _block().alias("block"), every_query
    )
    placed = asked.unionByName(answering).distinct()
    return placed.withColumn("group", F.struct("component", "block", "query_block"))


def _block() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")


def _listed_anew(texts: DataFrame, split: DataFrame, percent: int, size: int, most: int) -> DataFrame:
    """`split` with smaller groups where more sets are apart than one block holds.

    Repeats as long as it at least halves the sets in such groups.  Sets that
    can't be linked to any other are left out.
    """
    before = None
    while True:
        wide = _apart(split, most).where("query_blocks > 1").select("component").distinct()
        marked = _stored(split.join(wide.withColumn("wide", F.lit(True)), "component", "left"))
        left = marked.where("wide").count()
        if not left or (before is not None and 2 * left > before):
            return marked.drop("wide")
        before = left
        members = marked.where("wide").drop("wide")
        met = _meetings(_own_postings(texts, members, percent, size))
        fits = (F.col("shared") >= _TIED) | (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        finer = connected_components(texts.sparkSession, met.where(fits).select(F.col("a").alias("src"), F.col("b").alias("dst")))
        members = members.drop("component", "blocks").join(finer, "node")
        blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / most).cast("int").alias("blocks"))
        split = _stored(marked.where("wide is null").drop("wide").unionByName(members.join(blocks, "component")))


def _size_class(n: int) -> int:
    return int(np.log(n) / np.log(_CLASS_STEP))


def _own_tokens(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lists of a set, its group's frequent shingles last: own ones, those it opens, those it reads.

    Similar sets share a list: the first shingle that both hold, in that order.
    A frequent one counts once for every class of sizes that a similar set can
    have, as far as enough shingles follow it for sets of these two sizes.  The
    smaller set opens such a list; where none does, the larger ones needn't meet.
    """
    n = len(shingles)
    often = np.isin(shingles, frequent, assume_unique=True)
    own, common = shingles[~often], shingles[often]
    opened, read = [own[:0]], [own[:0]]
    mine = _size_class(n)
    for other in range(_size_class(-(-percent * n // 100)), _size_class(100 * n // percent) + 1):
        least = max(int(_CLASS_STEP**other) - 1, 1)
        reach = n - needed(n, least, percent) + 1 - len(own)
        if reach > 0:
            classes = np.array([min(mine, other) << 32 | max(mine, other)], np.uint64)
            (opened if other >= mine else read).append(mix(common[:reach] ^ mix(classes)))
    return own[: prefix_length(n, percent)], np.concatenate(opened), np.concatenate(read)


def _hashes(column: pa.ChunkedArray) -> np.ndarray:
    """The distinct hashes in a column of packed ones."""
    return np.unique(np.frombuffer(b"".join(v for v in column.to_pylist() if v), np.uint64))


def _in_blocks(texts: DataFrame, members: DataFrame, tables: DataFrame, size: int, run, schema: str) -> DataFrame:
    """`run` on each block's [(node, shingles)], its group's key and the group's `tables` of packed hashes."""
    names = [c for c in tables.columns if c != "component"]

    def block(group: pa.Table) -> pa.Table:
        given = [_hashes(group.column(c)) for c in names]
        group = group.filter(group.column("node").is_valid())
        nodes, at, sets = group.column("node").to_pylist(), 0, []
        for chunk in group.column("text").chunks:
            found = ((nodes[at + i], shingles) for i, shingles in batch_sets(chunk, size) if len(shingles))
            sets += [(node, shingles) for node, shingles in found if _fingerprint(shingles) == node]
            at += len(chunk)
        return run(sets, group.column("component").slice(0, 1), *given)

    dealt = members.select("id", "node", "component", _block().alias("block"))
    nothing = [F.lit(None).cast("binary").alias(c) for c in names]
    rows = texts.join(dealt, "id").select("component", "block", "node", "text", *nothing)
    given = dealt.select("component", "block").distinct().join(tables, "component")
    given = given.select("component", "block", F.lit(None).cast("bigint").alias("node"), F.lit(None).cast("string").alias("text"), *names)
    return rows.unionByName(given).groupBy("component", "block").applyInArrow(block, schema)


def _own_postings(texts: DataFrame, members: DataFrame, percent: int, size: int) -> DataFrame:
    """Postings of the sets of each group, thinned in blocks.

    Which shingles are frequent is taken from one block of the group; it only
    sets the order, in which all sets of the group agree.
    """

    def count(sets, component: pa.ChunkedArray) -> pa.Table:
        shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(s for _, s in sets)]), return_counts=True)
        frequent = shingles[(counts > 1) & (counts * _FREQUENT_SHARE >= len(sets))]
        return pa.table({"component": component, "frequent": pa.array([frequent.tobytes()] * len(component), pa.binary())})

    def open_lists(sets, component: pa.ChunkedArray, frequent: np.ndarray) -> pa.Table:
        opened = [_own_tokens(shingles, frequent, percent)[1] for _, shingles in sets]
        packed = np.unique(np.concatenate([np.zeros(0, np.uint64), *opened])).tobytes()
        return pa.table({"component": component, "opened": pa.array([packed] * len(component), pa.binary())})

    def post(sets, component: pa.ChunkedArray, frequent: np.ndarray, opened: np.ndarray) -> pa.Table:
        if not sets:
            return _POSTING.empty_table()
        # Sets of different groups aren't linked, so they shall not meet.
        salt = mix(component.to_numpy().view(np.uint64))
        held = []
        for node, shingles in sets:
            own, mine, read = _own_tokens(shingles, frequent, percent)
            held.append((np.concatenate([own, mine, read[np.isin(read, opened)]]) ^ salt, node, len(shingles)))
        return pa.Table.from_batches([_thin_sets(held)]).cast(_POSTING)

    groups = members.select("component").distinct()
    first = members.where(_block() == 0)
    frequent = _in_blocks(texts, first, groups, size, count, "component bigint, frequent binary")
    tables = _stored(groups.join(frequent, "component", "left"))
    opened = _in_blocks(texts, members, tables, size, open_lists, "component bigint, opened binary")
    merged = opened.groupBy("component").applyInArrow(
        lambda g: pa.table({"component": g.column("component").slice(0, 1), "opened": [_hashes(g.column("opened")).tobytes()]}),
        "component bigint, opened binary",
    )
    tables = tables.join(merged, "component")
    return _in_blocks(texts, members, tables, size, post, "token bigint, node bigint, n int, tied_to bigint")
