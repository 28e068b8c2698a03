"""Ingest jobs over the capture tables: validation, the tweet table, quarantine
and JSON export, and the individual ingest steps as inspectable tables."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.operators import ingest as ops
from tweetscope.operators.privacy import pseudonymise
from tweetscope.plans.common import lines, tweets
from tweetscope.session import run_folder
from tweetscope.sinks.text import export_tweets_json as export_json_rows
from tweetscope.schema import TWEET_COLUMNS
from tweetscope.sources.tables import scan_lines


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, status) for every captured line."""
    return ops.validate_records(lines(spark, tables_dir)).select("line_id", "status")


def ingest_tweets(
    spark: SparkSession, tables_dir: str, on_error: str = "drop", output_folder: str | None = None
) -> DataFrame:
    """Write the typed tweet table (line_id plus the twelve tweet columns) and return it.

    It is written to `output_folder`, a new run folder by default.
    """
    return write_tweet_table(spark, tables_dir, output_folder or run_folder(spark, "tweets"), on_error)


def write_tweet_table(
    spark: SparkSession, tables_dir: str, folder: str, on_error: str = "fail"
) -> DataFrame:
    """Ingest and write the tweet table as parquet; returns the written table.

    With on_error='fail' a malformed or incomplete line fails the write and
    no table is committed.
    """
    tweets(spark, tables_dir, on_error=on_error).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def ingest_text_archive(
    spark: SparkSession, paths: str | list[str], on_error: str = "fail", output_folder: str | None = None
) -> DataFrame:
    """Write the tweet table of an archive of text files, plain or compressed, and return it.

    `paths` is a file, folder, glob or comma-separated list of these.  The
    table goes to `output_folder`, a new run folder by default.
    """
    folder = output_folder or run_folder(spark, "tweets")
    found = ops.ingest_tweets(scan_lines(spark, paths), on_error=on_error, keep=())
    found.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def pseudonymised_tweets(
    spark: SparkSession, tables_dir: str, secret: str | None = None, output_folder: str | None = None
) -> DataFrame:
    """Write the tweet table for sharing: pseudonyms for ids, no names, handles masked.

    The same secret gives the same pseudonyms in every run; without one, this
    run draws its own and forgets it.
    """
    folder = output_folder or run_folder(spark, "shared-tweets")
    shared = pseudonymise(tweets(spark, tables_dir), secret or secrets.token_hex(32))
    shared.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def quarantine_bad_lines(
    spark: SparkSession, tables_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Set aside malformed and incomplete lines; write the ok ones as tweets.

    Writes both tables under `output_folder` (a new run folder by default):
    `table=tweets`, the drop-mode tweet table, and `table=quarantine`
    (line_id, file_name, line_no, status, value).  Returns the quarantine.
    """
    folder = output_folder or run_folder(spark, "quarantine")
    classified = ops.validate_records(lines(spark, tables_dir))
    bad = F.col("status").isin("malformed", "incomplete")
    # One pass and one write: each kept line goes to the partition of its
    # table, so the lines are classified once for both outputs.
    table = F.when(bad, F.lit("quarantine")).otherwise(F.lit("tweets")).alias("table")
    classified.where(bad | (F.col("status") == "ok")).select(
        table, "line_id", "file_name", "line_no", "status",
        F.when(bad, F.col("value")).alias("value"), *TWEET_COLUMNS,
    ).write.mode("errorifexists").partitionBy("table").parquet(folder)
    # Read by the written schema: a clean capture leaves no quarantine folder.
    written = "line_id bigint, file_name string, line_no bigint, status string, value string, table string"
    stored = spark.read.schema(written).parquet(folder)
    return stored.where("table = 'quarantine'").drop("table")


def export_tweets_json(
    spark: SparkSession, tables_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the tweet table as JSON lines and return (line_id, json).

    The written files hold one object per line; the returned table pairs
    each object with the line it came from.
    """
    folder = output_folder or run_folder(spark, "tweets-json")
    rows = export_json_rows(tweets(spark, tables_dir))
    rows.write.mode("errorifexists").parquet(f"{folder}/by_line")
    written = spark.read.parquet(f"{folder}/by_line")
    written.select(F.col("json").alias("value")).write.mode("errorifexists").text(f"{folder}/json")
    return written


# The individual ingest steps, each over the whole capture.


def filter_nonempty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not the empty string (line_id, value)."""
    return ops.filter_nonempty_lines(lines(spark, tables_dir)).select("line_id", "value")


def filter_valid_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty lines with a usable top-level id, or that fail to parse.

    (line_id, status): what remains after notices and id-less objects are
    dropped; malformed lines stay, as they would fail a job.
    """
    classified = ops.validate_records(ops.filter_nonempty_lines(lines(spark, tables_dir)))
    return ops.filter_valid_tweets(classified).select("line_id", "status")


def project_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, user_id, user_name, followers_count) of every tweet."""
    return tweets(spark, tables_dir).select("line_id", "user_id", "user_name", "followers_count")


def project_retweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retweet flag and retweeted_* columns of every tweet."""
    return tweets(spark, tables_dir).select(
        "line_id",
        "is_retweet",
        "retweeted_user_id",
        "retweeted_tweet_id",
        "retweeted_user_name",
        "retweeted_text",
    )


def clean_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, language) with line feeds in the code replaced by spaces."""
    return tweets(spark, tables_dir).select("line_id", "language")


def cast_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six integer fields of every tweet, typed as longs."""
    return tweets(spark, tables_dir).select(
        "line_id",
        "tweet_id",
        "timestamp_ms",
        "user_id",
        "followers_count",
        "retweeted_tweet_id",
        "retweeted_user_id",
    )


def filter_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete retweets, all tweet columns."""
    return ops.filter_retweets(tweets(spark, tables_dir))


def project_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, text) of every tweet, retweets included."""
    return tweets(spark, tables_dir).select("line_id", "text")


def filter_language(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Tweets whose stored language equals `lang` exactly."""
    return ops.filter_language(tweets(spark, tables_dir), lang)
