"""Approximate aggregates and sampling for exploration at scale.

Distinct counts use HyperLogLog++ sketches and quantiles Spark's
Greenwald-Khanna based `percentile_approx`; both merge partial sketches
across tasks, so memory per group is fixed however large the group is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.functions.time import utc_day

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Words that the frequent-items sketch tracks; its error is below 3.5 / TRACKED_WORDS of all tokens.
TRACKED_WORDS = 10_000


def approx_distinct_accounts_by_language(tweets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(language, day, accounts): estimated distinct authors per language and UTC day."""
    return tweets.groupBy("language", utc_day(F.col("timestamp_ms")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("accounts")
    )


def approx_distinct_words_per_day(tweets: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(day, words): estimated distinct non-empty tokens per UTC day."""
    words = tweets.select(
        utc_day(F.col("timestamp_ms")).alias("day"),
        F.explode(tx.nonempty_tokens(F.col("text"))).alias("word"),
    )
    return words.groupBy("day").agg(F.approx_count_distinct("word", rsd).alias("words"))


def approx_tweet_length_quantiles(
    tweets: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """(language, tweets, p50, p90, p99) of tokens per tweet."""
    sized = tweets.select("language", F.size(tx.tokens(F.col("text"))).alias("toks"))
    q = F.percentile_approx("toks", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("language").agg(F.count(F.lit(1)).alias("tweets"), q.alias("q")).select(
        "language",
        "tweets",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_words(tweets: DataFrame, share: float = 0.005) -> DataFrame:
    """(word, n) for tokens making up at least `share` of all tokens, in one pass.

    A frequent-items sketch and the total come from the same aggregate.  The
    sketch errs by less than a thousandth of all tokens at TRACKED_WORDS, so
    every word of at least `share` appears and none below nine tenths of it,
    less that error.
    """
    words = tweets.select(F.explode(tx.tokens(F.col("text"))).alias("word"))
    wanted = math.ceil(1 / (0.9 * share)) + 1
    sketch = F.expr(f"approx_top_k(word, {wanted}, {TRACKED_WORDS})")
    found = words.agg(sketch.alias("top"), F.count(F.lit(1)).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.lit(0.9 * share) * F.col("total")).select(
        F.col("item").alias("word"), F.col("count").alias("n")
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability `fraction`.

    The decision is a hash of the row's key and the seed, so a rerun, a
    retried task or a different partitioning keeps exactly the same rows.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(draw < F.lit(int(round(fraction * buckets))))
