"""Text and JSON sinks.

The record formats are plain text tuples: `(n,word)` for word counts and
`(n,(name,text))` for top tweets, printed without spaces or escaping (so a
text holding a line feed spans several lines of the file).

Records are range-partitioned by their order, and each task writes one sorted
part, so part files concatenate in rank order.  With `single_file=True`, one
more task appends the parts to one file; it sorts nothing and holds a few
thousand records at a time.

Every sink refuses to write into an existing folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetscope.session import run_folder


def sink_normalised_text(texts: DataFrame, folder: str) -> None:
    """Write every normalised text, unordered, one record per tweet, in parallel part files."""
    texts.select(F.col("text").alias("value")).write.mode("errorifexists").text(folder)


def _write_ranked(
    ranked: DataFrame, line: Column, order: list[Column], folder: str, single_file: bool
) -> None:
    out = ranked.select(line.alias("value"), *ranked.columns).orderBy(*order).select("value")
    if single_file:
        out = _appended(out)
    out.write.mode("errorifexists").text(folder)


def _appended(ordered: DataFrame) -> DataFrame:
    """The lines of an ordered table in one partition, in their order."""
    spark = ordered.sparkSession
    parts = run_folder(spark, "ordered-lines")
    ordered.write.parquet(parts)
    # Part files are numbered in the table's order.
    files = sorted(spark.read.schema(ordered.schema).parquet(parts).inputFiles(), key=lambda uri: uri.rsplit("/", 1)[1])

    def append(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in files:
            store, name = fs.FileSystem.from_uri(uri)
            with store.open_input_file(name) as file:
                for batch in pq.ParquetFile(file).iter_batches(batch_size=8192):
                    yield batch

    return spark.range(1).repartition(1).mapInArrow(append, "value string")


def sink_word_counts(
    word_counts: DataFrame, folder: str, column: str = "word", single_file: bool = True
) -> None:
    """Write `(n,word)` records, most frequent first, ties by word."""
    line = F.format_string("(%d,%s)", F.col("n"), F.col(column))
    _write_ranked(word_counts, line, [F.desc("n"), F.asc(column)], folder, single_file)


def sink_top_tweets(
    tweet_counts: DataFrame,
    folder: str,
    author: str = "retweeted_user_name",
    tweet: str = "retweeted_text",
    single_file: bool = True,
) -> None:
    """Write `(n,(name,text))` records by n descending, then name, then text."""
    line = F.format_string("(%d,(%s,%s))", F.col("n"), F.col(author), F.col(tweet))
    order = [F.desc("n"), F.asc(author), F.asc(tweet)]
    _write_ranked(tweet_counts, line, order, folder, single_file)


# Field names of the exported JSON object, in order, with the tweet column
# each one takes its value from.
EXPORT_FIELDS = [
    ("tweetId", "tweet_id"),
    ("text", "text"),
    ("userId", "user_id"),
    ("userName", "user_name"),
    ("language", "language"),
    ("followersCount", "followers_count"),
    ("isRetweeted", "is_retweet"),
    ("retweetedUserId", "retweeted_user_id"),
    ("retweetedTweetId", "retweeted_tweet_id"),
    ("retweetedUserName", "retweeted_user_name"),
    ("timestampMs", "timestamp_ms"),
    ("retweetedText", "retweeted_text"),
]


def tweet_json(tweets: DataFrame) -> Column:
    """One flat JSON object per tweet; null fields are left out."""
    fields = [F.col(column).alias(name) for name, column in EXPORT_FIELDS]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def export_tweets_json(tweets: DataFrame) -> DataFrame:
    """(line_id, json) for every tweet."""
    return tweets.select("line_id", tweet_json(tweets).alias("json"))
