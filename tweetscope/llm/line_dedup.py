"""Remove passages of three or more lines that an earlier document already has.

Every three consecutive lines of a text form a window.  A window that occurs
more than once anywhere in the corpus stays at its first place, and the lines
under its later occurrences go.  Overlapping windows cover a longer passage
together.  Only DataFrame expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3

# Characters that don't count at a line's ends; a line of nothing else is blank.
_BLANK = " \t\v\f\r"


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a generator, so that later lambdas can't evaluate them again per element."""
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANK))


def _inked(lines: Column) -> Column:
    """0-based positions of the lines that aren't blank."""
    numbered = F.transform(lines, lambda line, i: F.when(_bare(line) != "", i))
    return F.filter(numbered, lambda i: i.isNotNull())


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with later occurrences of repeated three-line windows cut out.

    The columns of `docs` stay, with the text replaced; `lines_removed` is
    added.  Windows pass over blank lines, which are never removed; lines are
    compared exactly, apart from white space at their ends.  "First" is by id,
    then by place in the text, null ids last.  The earliest occurrence of a
    line is never removed, so no content is lost from the corpus, also where
    windows overlap themselves.  Texts of fewer than three lines and null
    texts stay as they are.  Rows equal in id and text count as one document
    and are treated alike.  An empty table gives an empty table.
    """
    key, lines, hashes, covered = "__key", "__lines", "__hashes", "__covered"
    keyed = docs.withColumn(key, F.xxhash64(F.col(id_column), F.col(text_column)))

    text_lines = F.split(F.col(text_column), "\n", -1)
    trimmed = F.filter(F.transform(text_lines, _bare), lambda line: line != "")
    hashed = _once(
        keyed.select(F.col(id_column).alias("id"), F.col(key).alias("key"), F.col(text_column)).where(
            F.col(text_column).contains("\n")
        ),
        **{hashes: F.transform(trimmed, lambda line: F.xxhash64(line))},
    )
    count = F.size(hashes)
    triples = F.arrays_zip(
        F.col(hashes).alias("a"), F.slice(hashes, 2, F.greatest(count, F.lit(1))).alias("b"), F.slice(hashes, 3, F.greatest(count, F.lit(1))).alias("c")
    )
    windows = (
        hashed.where(count >= WINDOW_LINES)
        .select("id", "key", F.posexplode(triples).alias("at", "w"))
        .where(F.col("w.c").isNotNull())
        .select(F.xxhash64("w.a", "w.b", "w.c").alias("window"), F.struct(F.col("id").isNull().alias("no_id"), "id", "key", "at").alias("place"))
    )
    repeated = (
        windows.groupBy("window")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("window", "first")
    )
    later = (
        windows.join(repeated, "window")
        .where(F.col("place") != F.col("first"))
        .groupBy(F.col("place.key").alias(key))
        .agg(F.collect_set("place.at").alias(covered))
    )
    joined = _once(
        keyed.join(later.hint("merge"), key, "left"),
        **{lines: F.when(F.col(covered).isNotNull(), text_lines)},
    )
    joined = _once(joined, __inked=_inked(F.col(lines)))
    # Window `at` covers the lines at places at, at + 1 and at + 2 among those with text.
    places = F.array_distinct(F.flatten(F.transform(covered, lambda i: F.array(i, i + 1, i + 2))))
    gone = F.transform(places, lambda i: F.get(F.col("__inked"), i))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    cut = _once(joined, __kept=F.when(F.col(covered).isNotNull(), kept))
    text = F.array_join(F.transform("__kept", lambda i: F.get(F.col(lines), i)), "\n")
    return cut.select(
        *[
            F.when(F.col(covered).isNull(), F.col(c)).otherwise(text).alias(c) if c == text_column else F.col(f"`{c}`")
            for c in docs.columns
        ],
        F.when(F.col(covered).isNull(), 0).otherwise(F.size(lines) - F.size("__kept")).alias("lines_removed"),
    )
