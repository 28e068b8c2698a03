"""Most retweeted job over the capture, and its steps as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetscope.operators import retweets as ops
from tweetscope.operators.ingest import filter_retweets, ingest_tweets
from tweetscope.plans.common import retweets, stored
from tweetscope.session import run_folder
from tweetscope.sinks.text import sink_top_tweets as write_top_tweets


def most_retweeted_job(
    tweet_lines: DataFrame,
    output_folder: str,
    k: int = 10,
    on_error: str = "fail",
    single_file: bool = True,
) -> DataFrame:
    """Find the winning tweets of the k most retweeted authors and write them.

    `tweet_lines` has a `value` column of raw lines.  Writes the result as
    parquet under `<output_folder>/table` and as `(n,(name,text))` records
    under `<output_folder>/records`; returns the written table.
    """
    spark = tweet_lines.sparkSession
    tweets_df = ingest_tweets(tweet_lines, on_error=on_error, keep=())
    ranked = ops.most_retweeted(filter_retweets(tweets_df), k)
    ranked.write.mode("errorifexists").parquet(f"{output_folder}/table")
    table = spark.read.parquet(f"{output_folder}/table")
    write_top_tweets(table, f"{output_folder}/records", single_file=single_file)
    return table


def most_retweeted(
    spark: SparkSession, tables_dir: str, k: int = 10, output_folder: str | None = None, on_error: str = "drop"
) -> DataFrame:
    """(n, retweeted_user_name, retweeted_text), written as text records too."""
    folder = output_folder or run_folder(spark, "most-retweeted")
    lines = spark.read.parquet(f"{tables_dir.rstrip('/')}/tweet_lines.parquet")
    return most_retweeted_job(lines, folder, k=k, on_error=on_error)


def count_retweets_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(retweeted_user_name, n): retweets received per display name."""
    return ops.count_retweets_by_user(retweets(spark, tables_dir, keep=()))


def count_retweets_by_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(retweeted_user_name, retweeted_text, n): retweets per retweeted tweet."""
    return ops.count_retweets_by_tweet(retweets(spark, tables_dir, keep=()))


def max_retweets_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(retweeted_user_name, n): each author's highest per-tweet count."""
    return ops.max_retweets_by_user(count_retweets_by_tweet(spark, tables_dir))


def rank_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, retweeted_user_name), most retweeted first."""
    return ops.rank_users(count_retweets_by_user(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The names of the k most retweeted authors."""
    return ops.top_users(count_retweets_by_user(spark, tables_dir), k)


def semi_join_top_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(line_id, name, text) of every retweet of a top-k author."""
    rts = stored(retweets(spark, tables_dir).select("line_id", ops.NAME, ops.TEXT), "retweets")
    top = ops.top_users(ops.count_retweets_by_user(rts), k)
    return ops.semi_join_top_users(rts, top).select(
        "line_id", ops.NAME, ops.TEXT
    )


def semi_join_user_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, text, n) of every author's most retweeted tweet(s), ties kept."""
    counts = count_retweets_by_tweet(spark, tables_dir)
    return ops.semi_join_user_max(counts, ops.max_retweets_by_user(counts))


def rank_top_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, name, text) for every retweeted tweet, by count, name, text."""
    return ops.rank_top_tweets(count_retweets_by_tweet(spark, tables_dir))


def sink_top_tweets(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Write the most retweeted result as `(n,(name,text))` records; returns the file's lines."""
    folder = output_folder or run_folder(spark, "top-tweets")
    ranked = ops.most_retweeted(retweets(spark, tables_dir, keep=()))
    write_top_tweets(ranked, folder)
    return spark.read.option("lineSep", "\n").text(folder)
