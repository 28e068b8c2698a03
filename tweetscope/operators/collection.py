"""The tweet table as a collection for research: no deleted content, full texts, named languages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.functions.text import strip_edges


def without_deleted(tweets: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Tweets that are neither deleted nor point to a deleted original.

    A tweet without an original looks its own id up twice, so that missing
    originals don't all meet in one task.
    """
    original = F.coalesce("retweeted_tweet_id", "tweet_id")
    deleted_originals = deleted_ids.select(F.col("tweet_id").alias("_original"))
    return (
        tweets.join(deleted_ids, "tweet_id", "left_anti")
        .withColumn("_original", original)
        .join(deleted_originals, "_original", "left_anti")
        .drop("_original")
    )


def research_collection(tweets: DataFrame, deleted_ids: DataFrame, language_codes: DataFrame) -> DataFrame:
    """One row per tweet of `tweets` (one row per tweet id) that may still be shown.

    A retweet carries the whole text of its original, as its own is cut off.
    `language` loses U+0000-U+0020 at both ends; `language_name` is null for
    codes that the lookup doesn't hold.
    """
    if_retweet = lambda column: F.when(F.col("is_retweet"), F.col(column))
    rows = without_deleted(tweets, deleted_ids).select(
        "tweet_id",
        "user_id",
        "user_name",
        "timestamp_ms",
        "is_retweet",
        if_retweet("retweeted_tweet_id").alias("original_id"),
        if_retweet("retweeted_user_id").alias("original_user_id"),
        F.coalesce(if_retweet("retweeted_text"), "text").alias("full_text"),
        strip_edges(F.col("language")).alias("language"),
    )
    names = language_codes.groupBy(F.col("code").alias("language")).agg(F.min("name").alias("language_name"))
    return rows.join(names, "language", "left").select(*rows.columns, "language_name")
