"""The capture prepared for keeping: the research collection and daily text archives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tweetscope.functions.time import utc_day
from tweetscope.operators import collection as ops
from tweetscope.operators.activity import deleted_tweet_ids
from tweetscope.operators.ingest import validate_records
from tweetscope.operators.tables import commit, read_part
from tweetscope.operators.upserts import first_capture_per_tweet
from tweetscope.plans.common import lines, stored
from tweetscope.schema import OK, TWEET_COLUMNS
from tweetscope.session import run_folder
from tweetscope.sources.tables import read_table, scan_lines


def research_collection(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Write the collection researchers work with, and return it.

    Each tweet once, by its first capture; tweets that a delete notice names,
    and retweets of them, left out; retweets with their full text; languages
    named.  It goes to `output_folder`, a new run folder by default.
    """
    folder = output_folder or run_folder(spark, "research-collection")
    classified = validate_records(lines(spark, tables_dir))
    needed = classified.where((F.col("status") == OK) | F.col("deleted_id").isNotNull())
    parsed = stored(
        needed.select("line_id", "arrived_at", "status", "deleted_id", *TWEET_COLUMNS), "parsed_lines"
    )
    tweets = first_capture_per_tweet(parsed.where(F.col("status") == OK).drop("status", "deleted_id"))
    codes = read_table(spark, tables_dir, "language_codes", ["code", "name"])
    found = ops.research_collection(tweets, deleted_tweet_ids(parsed), codes)
    found.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


# Daily text archives --------------------------------------------------------

# One row per archived day: its number of lines, a checksum of their ids, and where its files lie.
_DAYS = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("checksum", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]
)


def archive_days(captured: DataFrame, root: str) -> list[str]:
    """Write the lines of each UTC day of arrival as gzip text files; returns the days written.

    `captured` holds all lines of the days it touches.  A day's files, in order
    of their names, hold its values by arrival, ties by line id.  A day that
    the archive under `root` already has with the same lines is left alone; one
    with other lines is written anew, and readers turn to it once it is whole.
    The days are few, one row each, so their list is kept on the driver.
    """
    spark = captured.sparkSession
    dated = captured.select(
        utc_day(F.unix_millis("arrived_at")).cast("string").alias("day"), "arrived_at", "line_id", "value"
    )
    archived = {row.day: row for row in read_part(spark, root, "days", _DAYS).collect()}
    found = dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line_id")).alias("checksum")
    )
    changed = [row for row in found.collect() if row != archived.get(row.day, (None,) * 4)[:3]]
    if not changed:
        return []
    folder = f"{root.rstrip('/')}/lines-{uuid.uuid4().hex}"
    days = sorted(row.day for row in changed)
    (
        dated.where(F.col("day").isin(days))
        .orderBy("day", "arrived_at", "line_id")
        .select("day", "value")
        .write.partitionBy("day")
        .option("compression", "gzip")
        .text(folder)
    )
    archived |= {row.day: (*row, f"{folder}/day={row.day}") for row in changed}
    commit(spark, root, replace={"days": spark.createDataFrame(list(archived.values()), _DAYS).coalesce(1)})
    return days


def archive_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders of the archived days, in order: input for the jobs that read text archives."""
    return [row.folder for row in sorted(read_part(spark, root, "days", _DAYS).collect())]


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the archive: its day, its position in the day from 1, and its value.

    A line ends at LF, CR or CR LF, so a value with a break inside is several lines.
    """
    folders = archive_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], "day date, position bigint, value string")
    # A compressed file is read from its start by one task, so ids grow along it.
    # They are stored, as another reading could number the lines otherwise.
    read = scan_lines(spark, folders).withColumn("id", F.monotonically_increasing_id())
    numbered = stored(read, "archived-lines")
    files = numbered.groupBy("file_name").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    files = files.withColumn("day", F.regexp_extract("file_name", r".*/day=([^/]+)/", 1).cast("date"))
    before = Window.partitionBy("day").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    position = F.col("earlier") + F.col("id") - F.col("first") + 1
    return numbered.join(files, "file_name").select("day", position.alias("position"), "value")


def daily_capture_archive(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the capture's files into one text archive per day, and return its lines.

    The archive lies under `root`, a new run folder by default.
    """
    root = root or run_folder(spark, "daily-archive")
    archive_days(lines(spark, tables_dir), root)
    return read_archive(spark, root)
