"""Merges of new rows into stored tables, keyed by an id.

Every merge here is order-insensitive and idempotent: merging the same rows
again, or the same rows split into other batches and merged in another
order, leaves the same table.  Where a merge adds up counts, that only holds
if no input row is applied twice, so those merges keep a ledger of the input
rows already applied and skip them.

All of these are aggregates or joins on the key.  Each task reduces its own
rows per key before the shuffle, so a key that holds a large share of the
rows (one famous account, one repeated tweet) costs one row per task, not a
skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.operators.tables import keep_first, keep_last

# Tweet table: first capture of a tweet id wins.
TWEET_KEY = "tweet_id"
TWEET_ORDER = ["arrived_at", "line_id"]


def first_capture_per_tweet(tweets: DataFrame) -> DataFrame:
    """One row per tweet id: the earliest arrival, ties by smaller line id."""
    return keep_first(tweets, TWEET_KEY, TWEET_ORDER)


def tweets_that_win(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Rows of `batch` (one per tweet id) that beat the stored table.

    A row wins if its tweet id is new, or arrived earlier (ties by line id)
    than the stored row.  `stored_keys` needs only tweet_id, arrived_at and
    line_id, so the stored table is read for three columns only.
    """
    best = first_capture_per_tweet(batch)
    stored = stored_keys.select(
        F.col(TWEET_KEY),
        F.struct(*[F.col(c) for c in TWEET_ORDER]).alias("_stored_order"),
    )
    # Stored rows are one per key after a merge, but several appended folders
    # may name the same key until they are compacted; keep the best of them.
    stored = stored.groupBy(TWEET_KEY).agg(F.min("_stored_order").alias("_stored_order"))
    joined = best.join(stored, TWEET_KEY, "left")
    mine = F.struct(*[F.col(c) for c in TWEET_ORDER])
    wins = F.col("_stored_order").isNull() | (mine < F.col("_stored_order"))
    return joined.where(wins).select(*batch.columns)


# Accounts table built from tweet authors.
ACCOUNT_COLUMNS = [
    "user_id",
    "user_name",
    "followers_count",
    "tweets",
    "first_seen_ms",
    "last_seen_ms",
]
# Stored beside the public columns: the line of the tweet the profile came
# from, which breaks ties between tweets of the same millisecond.
ACCOUNT_STORED_COLUMNS = [*ACCOUNT_COLUMNS, "profile_line_id"]


def account_partials(tweets: DataFrame) -> DataFrame:
    """Per author of `tweets`: latest profile, tweet count and first/last time."""
    latest = F.max_by(
        F.struct("user_name", "followers_count", F.col("line_id").alias("profile_line_id")),
        F.struct("timestamp_ms", "line_id"),
    )
    agg = tweets.groupBy("user_id").agg(
        latest.alias("_p"),
        F.count(F.lit(1)).alias("tweets"),
        F.min("timestamp_ms").alias("first_seen_ms"),
        F.max("timestamp_ms").alias("last_seen_ms"),
    )
    return agg.select(
        "user_id",
        F.col("_p.user_name").alias("user_name"),
        F.col("_p.followers_count").alias("followers_count"),
        "tweets",
        "first_seen_ms",
        "last_seen_ms",
        F.col("_p.profile_line_id").alias("profile_line_id"),
    )


def merge_accounts(partials: DataFrame) -> DataFrame:
    """One row per account from the partials of any number of batches.

    The profile comes from the row whose latest tweet is latest (time, then
    line id); counts add up; first and last seen take the min and max.
    """
    latest = F.max_by(
        F.struct("user_name", "followers_count", "profile_line_id"),
        F.struct("last_seen_ms", "profile_line_id"),
    )
    agg = partials.groupBy("user_id").agg(
        latest.alias("_p"),
        F.sum("tweets").alias("tweets"),
        F.min("first_seen_ms").alias("first_seen_ms"),
        F.max("last_seen_ms").alias("last_seen_ms"),
    )
    return agg.select(
        "user_id",
        F.col("_p.user_name").alias("user_name"),
        F.col("_p.followers_count").alias("followers_count"),
        "tweets",
        "first_seen_ms",
        "last_seen_ms",
        F.col("_p.profile_line_id").alias("profile_line_id"),
    )


# Profiles table built from account lookups.
PROFILE_COLUMNS = [
    "user_id",
    "snapshot_id",
    "screen_name",
    "display_name",
    "followers_count",
    "taken_at",
]


def merge_profiles(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest lookup per account: greatest taken_at, ties by greater snapshot_id.

    The winning lookup is taken whole, nulls included.  Identical copies of
    a lookup collapse, as the maximum of equal rows is that row.
    """
    both = stored.select(*PROFILE_COLUMNS).unionByName(snapshots.select(*PROFILE_COLUMNS))
    return keep_last(both, "user_id", ["taken_at", "snapshot_id"])


# Per-day word counts.
def merge_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from the counts of any number of batches."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def not_yet_applied(rows: DataFrame, ledger: DataFrame, key: str) -> DataFrame:
    """Rows whose `key` is not in the ledger of rows already applied."""
    return rows.join(ledger.select(key), key, "left_anti")
