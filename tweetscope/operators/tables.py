"""Stored tables that jobs merge into, run after run.

A stored table lives under a root folder and is made of named parts (say, a
table of counts and the ledger of input lines already merged).  Every run
writes its data into a new, uniquely named folder, then makes it visible by
appending one row to the root's commit log (`_commits`, a parquet table).
Readers only see folders named by a commit, so a run that stops part-way
leaves nothing visible, and rerunning it cannot apply anything twice.

Each part of a commit either *replaces* what came before (a merge that
rewrites that part) or is *appended* to it (inputs that only ever grow, such
as a ledger of ingested files).  All parts of one commit become visible
together.  One writer per root at a time is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("committed_ms", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("replaced", T.ArrayType(T.StringType())),
        T.StructField("appended", T.ArrayType(T.StringType())),
    ]
)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def committed_paths(spark: SparkSession, root: str, part: str) -> list[str]:
    """Folders holding the current rows of one part, oldest first.

    The commit log holds one small row per run, so it is read to the driver.
    """
    log = _commits(spark, root)
    if log is None:
        return []
    rows = sorted(log.collect(), key=lambda r: (r.committed_ms, r.folder))
    paths: list[str] = []
    for row in rows:
        if part in (row.replaced or []):
            paths = [f"{row.folder}/{part}"]
        elif part in (row.appended or []):
            paths.append(f"{row.folder}/{part}")
    return paths


def read_part(spark: SparkSession, root: str, part: str, schema: T.StructType) -> DataFrame:
    """The committed rows of one part of a stored table (empty if none yet)."""
    paths = committed_paths(spark, root, part)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def commit(
    spark: SparkSession,
    root: str,
    replace: dict[str, DataFrame] | None = None,
    append: dict[str, DataFrame] | None = None,
) -> str:
    """Write the given parts into a new folder, then make them visible at once.

    `replace` parts become the whole of their part; `append` parts are added
    to the rows already committed.  Data is written first and the commit row
    last: a run stopped before the commit row leaves an orphan folder that no
    reader sees.
    """
    replace, append = replace or {}, append or {}
    folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"
    for name, df in {**replace, **append}.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    # Later than all commits before it, even if the clock was set back since.
    log = _commits(spark, root)
    last = log.agg(F.max("committed_ms")).first()[0] if log is not None else None
    row = [(max(int(time.time() * 1000), (last or 0) + 1), folder, sorted(replace), sorted(append))]
    spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_commits"
    )
    return folder


def commit_count(spark: SparkSession, root: str, part: str) -> int:
    """How many committed folders currently make up one part."""
    return len(committed_paths(spark, root, part))


def keep_first(rows: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per `key`: the one smallest by `order` (the first seen wins).

    An aggregate, not a window: each task reduces its rows per key before the
    shuffle, so a key holding a large share of the rows costs one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = rows.columns
    best = rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return best.select(*[F.col("_r." + c).alias(c) for c in cols])


def keep_last(rows: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per `key`: the one greatest by `order` (the latest wins)."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = rows.columns
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return best.select(*[F.col("_r." + c).alias(c) for c in cols])
