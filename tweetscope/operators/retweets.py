"""Retweet rankings: most retweeted authors and their most retweeted tweets.

Authors are keyed by display name and tweets by (display name, text), exactly
as stored, unless a caller keys them by id.  Every record counts, repeated
captures included.

Plan shape of `most_retweeted`.  Retweets are counted once per (name, text)
with a partial-then-final aggregation, so one hot author or tweet is combined
inside the map tasks.  Per-author totals and maxima are a second aggregation
of those counts.  The top `k` authors are a bounded top-k (at most `k` rows,
so broadcasting them is safe at any scale), and the winning tweets are the
tweet counts joined to that small side on (name, n = best).  No step holds
all of one author's rows in one task, and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.operators.ingest import filter_retweets

NAME = "retweeted_user_name"
TEXT = "retweeted_text"


def count_retweets_by_user(retweets: DataFrame, author: str = NAME) -> DataFrame:
    """(author, n): retweets received per author."""
    return retweets.groupBy(author).agg(F.count(F.lit(1)).alias("n"))


def count_retweets_by_tweet(
    retweets: DataFrame, author: str = NAME, tweet: str = TEXT, by: Sequence[str] = ()
) -> DataFrame:
    """(by..., author, tweet, n): retweets per retweeted tweet."""
    return retweets.groupBy(*by, author, tweet).agg(F.count(F.lit(1)).alias("n"))


def max_retweets_by_user(tweet_counts: DataFrame, author: str = NAME) -> DataFrame:
    """(author, n): each author's highest per-tweet count."""
    return tweet_counts.groupBy(author).agg(F.max("n").alias("n"))


def rank_users(user_counts: DataFrame, author: str = NAME) -> DataFrame:
    """(n, author), most retweeted first, ties by author ascending."""
    return user_counts.select("n", author).orderBy(F.desc("n"), F.asc(author))


def top_users(user_counts: DataFrame, k: int = 10, author: str = NAME) -> DataFrame:
    """The first `k` authors of `rank_users` (all if fewer): at most k rows."""
    return user_counts.orderBy(F.desc("n"), F.asc(author)).limit(k).select(author)


def semi_join_top_users(df: DataFrame, top: DataFrame, author: str = NAME) -> DataFrame:
    """Rows of `df` whose author is among `top` (a bounded top-k side)."""
    return df.join(F.broadcast(top), author, "left_semi")


def semi_join_user_max(tweet_counts: DataFrame, user_max: DataFrame, author: str = NAME) -> DataFrame:
    """Tweet counts equal to their author's maximum; tied winners all kept."""
    return tweet_counts.join(user_max, [author, "n"], "left_semi")


def rank_top_tweets(tweet_counts: DataFrame, author: str = NAME, tweet: str = TEXT) -> DataFrame:
    """(n, author, tweet) by the tweet's count, then author, then tweet."""
    return tweet_counts.select("n", author, tweet).orderBy(
        F.desc("n"), F.asc(author), F.asc(tweet)
    )


def top_tweets_of_top_authors(
    tweet_counts: DataFrame,
    k: int,
    author: str = NAME,
    tweet: str = TEXT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Winning tweets of the `k` most retweeted authors, per group of `by`.

    `tweet_counts` has one row per (by..., author, tweet) with its count `n`.
    Authors rank by total count descending, then by the author key.  Every
    tweet whose count equals its author's highest is kept.

    Author totals and best counts are an aggregate, combined inside each
    task, so an author holding a large share of the rows never lands whole
    in one task.  Without groups the top k is a `TakeOrderedAndProject` of
    k rows, which is the only thing broadcast; with groups Spark limits each
    task to its own top k per group before the ranking exchange.  The counts
    are computed once: both branches read the same shuffle.
    """
    stats = tweet_counts.groupBy(*by, author).agg(
        F.sum("n").alias("_total"), F.max("n").alias("_best")
    )
    if by:
        w = Window.partitionBy(*by).orderBy(F.desc("_total"), F.asc(author))
        top = stats.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
        joined = tweet_counts.join(top.select(*by, author, "_best"), [*by, author])
    else:
        top = stats.orderBy(F.desc("_total"), F.asc(author)).limit(k)
        joined = tweet_counts.join(F.broadcast(top.select(author, "_best")), author)
    return joined.where(F.col("n") == F.col("_best")).drop("_best")


def most_retweeted(retweets: DataFrame, k: int = 10) -> DataFrame:
    """(n, name, text) for the winning tweets of the k most retweeted authors.

    `retweets` are complete retweets (is_retweet true).  Order: n descending,
    then name, then text.  No retweets give no rows; ties all stay, so the
    result may exceed k rows.
    """
    keyed = retweets.where(F.col(NAME).isNotNull() & F.col(TEXT).isNotNull())
    counts = count_retweets_by_tweet(keyed)
    winners = top_tweets_of_top_authors(counts, k)
    return rank_top_tweets(winners)


def most_retweeted_from_tweets(tweets: DataFrame, k: int = 10) -> DataFrame:
    """`most_retweeted` over a whole tweet table."""
    return most_retweeted(filter_retweets(tweets), k)


def retweeted_author_ranking(retweets: DataFrame) -> DataFrame:
    """(n, retweeted_user_name) for every retweeted display name, ranked."""
    return rank_users(count_retweets_by_user(retweets))


def retweet_counts_by_tweet(retweets: DataFrame) -> DataFrame:
    """(n, name, text) for every retweeted tweet, ranked."""
    return rank_top_tweets(count_retweets_by_tweet(retweets))


def author_reach(retweets: DataFrame) -> DataFrame:
    """Per retweeted account: retweets, distinct retweeters and their audience.

    A first aggregation per (author, retweeter) keeps each retweeter's
    largest follower count; the second sums those per author.  A famous
    author's retweets spread over the retweeters, not into one task.
    """
    pairs = retweets.groupBy("retweeted_user_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("followers_count").alias("_followers")
    )
    return pairs.groupBy("retweeted_user_id").agg(
        F.sum("_n").alias("retweets"),
        F.count(F.lit(1)).alias("retweeters"),
        F.sum("_followers").alias("reach"),
    )


def top_retweeters(retweets: DataFrame, k: int = 100) -> DataFrame:
    """The k accounts that retweet the most, with distinct authors and latest name."""
    per_user = retweets.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("retweeted_user_id").alias("distinct_authors"),
        F.max_by("user_name", F.struct("timestamp_ms", "line_id")).alias("user_name"),
    )
    return per_user.orderBy(F.desc("n"), F.asc("user_id")).limit(k)


def retweets_by_time(retweets: DataFrame) -> DataFrame:
    """(retweeted_tweet_id, user_id, timestamp_ms, retweeted_user_id, n): equal retweets folded."""
    return retweets.groupBy("retweeted_tweet_id", "user_id", "timestamp_ms").agg(
        F.min("retweeted_user_id").alias("retweeted_user_id"), F.count(F.lit(1)).alias("n")
    )


def retweet_cascade_stats(by_time: DataFrame, burst_ms: int = 3_600_000) -> DataFrame:
    """Per retweeted tweet: size, retweeters, first and last time, first-hour burst.

    `by_time` are `retweets_by_time`, read twice, so pass a stored table.  The
    burst compares each distinct time with its tweet's first one.
    """
    stats = by_time.groupBy("retweeted_tweet_id").agg(
        F.min("retweeted_user_id").alias("retweeted_user_id"),
        F.sum("n").alias("retweets"),
        F.countDistinct("user_id").alias("retweeters"),
        F.min("timestamp_ms").alias("first_ms"),
        F.max("timestamp_ms").alias("last_ms"),
    )
    per_time = by_time.groupBy("retweeted_tweet_id", "timestamp_ms").agg(F.sum("n").alias("_c"))
    burst = (
        per_time.join(stats.select("retweeted_tweet_id", "first_ms"), "retweeted_tweet_id")
        .where(F.col("timestamp_ms") < F.col("first_ms") + burst_ms)
        .groupBy("retweeted_tweet_id")
        .agg(F.sum("_c").alias("first_hour"))
    )
    return stats.join(burst, "retweeted_tweet_id").select(
        "retweeted_tweet_id", "retweeted_user_id", "retweets", "retweeters", "first_ms", "last_ms", "first_hour"
    )


def original_tweets(tweets: DataFrame) -> DataFrame:
    """(tweet_id, captured, text, user_id, user_name, retweets), one row per original.

    An original's own first capture gives its text and author; without one,
    its latest retweet does.  Each tweet belongs to exactly one original, so
    one aggregate does it all.
    """
    own = ~F.col("is_retweet")
    fields = ("text", "user_id", "user_name")
    first_own = F.min_by(F.struct(*fields), F.when(own, F.struct("arrived_at", "line_id")))
    inside = F.struct(
        F.col(TEXT).alias("text"), F.col("retweeted_user_id").alias("user_id"), F.col(NAME).alias("user_name")
    )
    last_inside = F.max_by(inside, F.when(~own, F.struct("timestamp_ms", "line_id")))
    originals = tweets.groupBy(
        F.when(own, F.col("tweet_id")).otherwise(F.col("retweeted_tweet_id")).alias("original_id")
    ).agg(
        F.bool_or(own).alias("captured"),
        F.coalesce(first_own, last_inside).alias("_o"),
        F.count(F.when(~own, 1)).alias("retweets"),
    )
    return originals.select(
        F.col("original_id").alias("tweet_id"), "captured", *[F.col(f"_o.{f}").alias(f) for f in fields], "retweets"
    )


def coordinated_retweeters(by_time: DataFrame, window_ms: int, min_tweets: int) -> DataFrame:
    """(account_a, account_b, tweets, min_gap_ms): accounts that meet on `min_tweets` tweets or more.

    Two accounts meet on a tweet if they retweet it at most `window_ms` apart.
    `by_time` are `retweets_by_time`, read several times, so pass a stored
    table.  Retweets join within their tweet's time buckets, each with its own
    bucket and the next, so a viral tweet's retweets are only compared with
    those made at about the same time.  Accounts with fewer than `min_tweets`
    tweets can't qualify and are left out first.
    """
    tweets_of = by_time.groupBy("user_id").agg(F.countDistinct("retweeted_tweet_id").alias("tweets"))
    active = tweets_of.where(F.col("tweets") >= min_tweets).select("user_id")
    bucket = F.floor(F.col("timestamp_ms") / F.lit(max(window_ms, 1)))
    events = by_time.join(active, "user_id", "left_semi").select(
        "retweeted_tweet_id", "user_id", "timestamp_ms", bucket.alias("bucket")
    )
    earlier = events.select(
        "retweeted_tweet_id",
        F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)).alias("bucket"),
        F.col("user_id").alias("first_user"),
        F.col("timestamp_ms").alias("first_ms"),
    )
    gap = F.col("timestamp_ms") - F.col("first_ms")
    met = earlier.join(events, ["retweeted_tweet_id", "bucket"]).where(
        gap.between(0, window_ms) & (F.col("user_id") != F.col("first_user"))
    )
    per_tweet = met.groupBy(
        F.least("user_id", "first_user").alias("account_a"),
        F.greatest("user_id", "first_user").alias("account_b"),
        "retweeted_tweet_id",
    ).agg(F.min(gap).alias("gap"))
    pairs = per_tweet.groupBy("account_a", "account_b").agg(
        F.count(F.lit(1)).alias("tweets"), F.min("gap").alias("min_gap_ms")
    )
    return pairs.where(F.col("tweets") >= min_tweets)


def audiences(retweets: DataFrame) -> DataFrame:
    """(author, user_id): which accounts retweet which, once each."""
    return retweets.select(F.col("retweeted_user_id").alias("author"), "user_id").distinct()


def audience_overlap(audience: DataFrame) -> DataFrame:
    """(author_a, author_b, shared, jaccard) for accounts that share a retweeter.

    `audience` are `audiences`, read several times, so pass a stored table.
    Pairs grow with the square of the authors that one account retweets.
    """
    size = audience.groupBy("author").agg(F.count(F.lit(1)).alias("size"))
    a = audience.withColumnRenamed("author", "author_a")
    b = audience.withColumnRenamed("author", "author_b")
    shared = (
        a.join(b, "user_id")
        .where(F.col("author_a") < F.col("author_b"))
        .groupBy("author_a", "author_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sized = shared.join(size.toDF("author_a", "size_a"), "author_a").join(size.toDF("author_b", "size_b"), "author_b")
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return sized.select("author_a", "author_b", "shared", (F.col("shared") / either).alias("jaccard"))


def retweet_graph_edges(retweets: DataFrame) -> DataFrame:
    """(user_id, retweeted_user_id, n): who retweets whom, self-loops kept."""
    return retweets.groupBy("user_id", "retweeted_user_id").agg(F.count(F.lit(1)).alias("n"))


def count_retweets_by_id(retweets: DataFrame) -> DataFrame:
    """(retweeted_user_id, retweeted_tweet_id, n, name, text): name and text of the latest retweet."""
    counts = retweets.groupBy("retweeted_user_id", "retweeted_tweet_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(F.struct(NAME, TEXT), F.struct("timestamp_ms", "line_id")).alias("_latest"),
    )
    return counts.select("retweeted_user_id", "retweeted_tweet_id", "n", "_latest.*")


def most_retweeted_by_account_id(counts: DataFrame, k: int = 10) -> DataFrame:
    """Most retweeted job keyed by account and tweet ids.

    `counts` are `count_retweets_by_id`, read twice, so pass a stored table.
    Authors rank by retweets, ties by smaller id.
    """
    winners = top_tweets_of_top_authors(
        counts, k, author="retweeted_user_id", tweet="retweeted_tweet_id"
    )
    return winners.select("n", "retweeted_user_id", "retweeted_tweet_id", NAME, TEXT).orderBy(
        F.desc("n"), "retweeted_user_id", "retweeted_tweet_id"
    )


def most_retweeted_per_group(retweets: DataFrame, by: str, k: int) -> DataFrame:
    """`most_retweeted` applied within every value of column `by`."""
    keyed = retweets.where(F.col(NAME).isNotNull() & F.col(TEXT).isNotNull())
    counts = count_retweets_by_tweet(keyed, by=[by])
    winners = top_tweets_of_top_authors(counts, k, by=[by])
    return winners.select(by, "n", NAME, TEXT).orderBy(by, F.desc("n"), NAME, TEXT)


def top_authors_by_id(retweets: DataFrame, k: int = 10) -> DataFrame:
    """(retweeted_user_id, n) for the k most retweeted accounts, ties by id."""
    return (
        retweets.groupBy("retweeted_user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("retweeted_user_id"))
        .limit(k)
    )
