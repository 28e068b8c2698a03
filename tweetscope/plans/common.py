"""Inputs shared by the table-level jobs: lines, tweets and retweets.

Each job takes the folder holding the capture tables and builds its result
lazily from them; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.operators.ingest import filter_retweets, ingest_tweets
from tweetscope.session import run_folder
from tweetscope.sources.tables import capture_lines, read_table


# Session setting: number of partitions that lines are dealt over before parsing.
INPUT_PARTITIONS = "spark.tweetscope.inputPartitions"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw capture lines, as the scan splits them.

    A capture in a few files that can't be split is parsed by as few tasks.
    Set `INPUT_PARTITIONS` to deal its lines over more.
    """
    captured = capture_lines(spark, tables_dir)
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return captured.repartition(int(partitions)) if partitions else captured


def tweets(
    spark: SparkSession,
    tables_dir: str,
    keep: Sequence[str] = ("line_id",),
    on_error: str = "drop",
) -> DataFrame:
    """The typed tweet table of the capture; bad lines dropped by default."""
    return ingest_tweets(lines(spark, tables_dir), on_error=on_error, keep=keep)


def retweets(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    return filter_retweets(tweets(spark, tables_dir, keep=keep))


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account profile lookups, with exact duplicate rows counted once.

    A retried batch wrote some rows twice, identical including snapshot_id,
    so one row per snapshot_id is kept.
    """
    return read_table(spark, tables_dir, "account_snapshots").dropDuplicates(["snapshot_id"])


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a new run folder and read back.

    For results that read their input more than once: the capture is then
    parsed once, and each further read is of the narrow table.
    """
    spark = df.sparkSession
    folder = run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
