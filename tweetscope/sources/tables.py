"""Sources: the capture tables in a folder, and raw capture files.

The tables live as `<tables_dir>/<name>.parquet`.  Reads are lazy and name
only the columns an operator needs, so Catalyst prunes the parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the capture tables, as stored.
TWEET_LINES = ["line_id", "file_name", "line_no", "arrived_at", "value"]
ACCOUNT_SNAPSHOTS = [
    "snapshot_id",
    "user_id",
    "screen_name",
    "display_name",
    "followers_count",
    "friends_count",
    "verified",
    "location",
    "description",
    "taken_at",
]
CAPTURE_FILES = [
    "file_name",
    "collector",
    "track_terms",
    "opened_at",
    "closed_at",
    "close_reason",
    "line_ending",
]
LANGUAGE_CODES = ["code", "name", "script"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read one capture table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns is not None else df


def capture_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines the collectors received (`tweet_lines`)."""
    return read_table(spark, tables_dir, "tweet_lines")


def split_paths(paths: str) -> list[str]:
    """The paths of a comma-separated list; commas inside a glob's braces stay."""
    return [p.strip() for p in re.split(r",(?![^{]*})", paths) if p.strip()]


def scan_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read raw capture files as text, one row per line.

    Takes a file, a folder (with its subfolders), a glob, or several of them
    as a list or separated by commas; compressed files are decompressed by
    extension.  A line ends at LF, CR or CR LF.  Returns `value` plus the file
    each line came from, so that a bad line can be traced.  A path that
    doesn't exist is an error.
    """
    path_list = split_paths(paths) if isinstance(paths, str) else list(paths)
    return spark.read.option("recursiveFileLookup", "true").text(path_list).select(
        F.col("value"), F.input_file_name().alias("file_name")
    )
