"""How the sources of a language differ in their words.

Every source has a smoothed distribution over the terms that its language
uses, in whole billionths.  Two sources are compared by the triangular
divergence of their distributions, and a source's leading terms are those that
set it most apart from its language.  Counts and values are whole numbers, so
that results don't depend on the order of the sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.llm.term_counts import Counts, TermCounter
from tweetscope.session import run_folder

# Texts of a language that a term must occur in.
LEAST_DOCS = 10
# Leading terms reported for each source.
TOP_TERMS = 10

_ONE = 1_000_000_000
# Sources are compared over some of a language's terms at a time: a block has about
# this many shares, and a language has so many blocks at least.
_BLOCK_SHARES, _LEAST_BLOCKS = 1 << 18, 32


def count_terms(docs: DataFrame, text_column: str = "text", language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term and the texts that have it.

    Null texts, languages and sources count as empty.  Each language and source
    also has a row with an empty term and no counts, even if it has no terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, numbers, names = TermCounter(), {}, []

        def rows(counts: Counts) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(counts.n), 1 << 16):
                part = Counts(*(getattr(counts, f)[at : at + (1 << 16)] for f in ("terms", "group", "n", "docs")))
                named = pa.array(names, pa.struct([("lang", pa.string()), ("source", pa.string())])).take(pa.array(part.group))
                yield pa.RecordBatch.from_arrays([*named.flatten(), part.strings(), pa.array(part.n), pa.array(part.docs)], ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            coded = [batch.column(k).dictionary_encode() for k in (1, 2)]
            both = coded[0].indices.to_numpy().astype(np.int64) * len(coded[1].dictionary) + coded[1].indices.to_numpy()
            distinct, own = np.unique(both, return_inverse=True)
            pairs = [(coded[0].dictionary[c // len(coded[1].dictionary)].as_py(), coded[1].dictionary[c % len(coded[1].dictionary)].as_py()) for c in distinct.tolist()]
            for lang, source in pairs:
                if (lang, source) not in numbers:
                    numbers[lang, source] = len(names)
                    names.append({"lang": lang, "source": source})
            group = np.array([numbers[pair] for pair in pairs], np.int64)[own]
            for counts in counter.add(batch.column(0), group):
                yield from rows(counts)
        for counts in counter.rest():
            yield from rows(counts)
        for lang, source in numbers:
            yield pa.RecordBatch.from_pylist([{"lang": lang, "source": source, "term": "", "n": 0, "docs": 0}], pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())]))

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in dict.fromkeys((text_column, language_column, source_column))]
    read = docs.select(*named).select(text_column, F.col(language_column).alias("lang"), F.col(source_column).alias("source"))
    found = read.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + the smoothed share in billionths, rounded down; exact for counts of any size."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.lit(1).cast("bigint") + F.call_function("div", wide(count + 2) * F.lit(_ONE).cast("decimal(10,0)"), wide(total + 2 * terms))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, text_column: str = "text", language_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Compare the sources of each language by their terms.

    A language keeps the terms of at least `LEAST_DOCS` of its texts.  A source
    (and the language as a whole) gives a kept term with c occurrences the share
    p = 1 + floor(10^9 (c + 2) / (N + 2 V)), for V kept terms that occur N times
    there.  Two shares differ by floor((p - q)^2 / (p + q)).

    Returns `lang`, `source`, `part`, `item`, `value` and `rank`.  Part `pair`
    lists every other source of the language with the sum of all differences,
    part `term` the `TOP_TERMS` terms of the source whose share exceeds the
    language's by the greatest difference.  Ranks start from 1, ties go by item.

    Null texts, languages and sources count as empty ones, repeated rows as
    texts of their own.  A source without kept terms still has all shares.  An
    empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source-terms")
    count_terms(docs, text_column, language_column, source_column).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("docs").alias("docs"))
    terms = terms.where(F.col("docs") >= LEAST_DOCS).drop("docs")
    counts.where("term != ''").select("lang", "source", "term", "n").join(terms, ["lang", "term"]).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    # One row per source, with what its language holds.
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(sums, ["lang", "source"], "left").fillna(0, ["total"])
    vocabulary = kept.groupBy("lang", "term").agg(F.first("everywhere").alias("n")).groupBy("lang").agg(F.count("term").alias("terms"), F.sum("n").alias("lang_total"))
    languages = sources.groupBy("lang").agg(F.count("source").alias("sources")).join(vocabulary, "lang", "left").fillna(0)
    sources = sources.join(languages, "lang").withColumn("blocks", F.greatest(F.lit(_LEAST_BLOCKS), F.ceil(F.col("terms") * F.col("sources") / _BLOCK_SHARES)).cast("int"))
    unseen = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    sources = sources.withColumn("unseen", unseen)

    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    usual = _share(F.col("everywhere"), F.col("lang_total"), F.col("terms"))
    leading = shares.withColumn("usual", usual).where("share > usual")
    leading = leading.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("share"), F.col("usual")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    leading = leading.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP_TERMS)

    # Every block gets all sources of its language, as a row without a term each.
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int")
    every = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), F.col("unseen").alias("share"))
    blocks = shares.select("lang", block.alias("block"), "source", "term", "share").unionByName(every)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        is_source = rows.column("term").is_null()
        listed = rows.filter(is_source)
        names = listed.column("source").combine_chunks()
        shares = rows.filter(pc.invert(is_source))
        term = shares.column("term").combine_chunks().dictionary_encode()
        table = np.repeat(listed.column("share").to_numpy()[None], len(term.dictionary), axis=0)
        column = pc.index_in(shares.column("source").combine_chunks(), names).to_numpy()
        table[term.indices.to_numpy(), column] = shares.column("share").to_numpy()
        sums = np.stack([((table - own[:, None]) ** 2 // (table + own[:, None])).sum(axis=0) for own in table.T])
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.array([rows.column("lang")[0].as_py()] * len(one), pa.string())
        return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": sums[one, other]})

    pairs = blocks.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(best))
    return pairs.unionByName(leading)
