"""Activity over time and per account: counts per hour and day, sessions,
late and repeated captures, collector gaps and per-file ingest reports.

Ordered work per key (an account's sessions, a collector's gaps) aggregates
time buckets first and orders only the buckets of each key.  An account or
collector holding a large share of all rows is therefore combined inside each
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.functions.time import lag_ms, utc_day, utc_hour
from tweetscope.schema import STATUSES

SESSION_GAP_MS = 1_800_000
LATE_AFTER_MS = 600_000
CAPTURE_GAP_SECONDS = 300


def hourly_tweet_counts(tweets: DataFrame) -> DataFrame:
    """(hour, tweets, retweets, accounts) for every UTC hour with a tweet."""
    return tweets.groupBy(utc_hour(F.col("timestamp_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.col("is_retweet"), 1)).alias("retweets"),
        F.countDistinct("user_id").alias("accounts"),
    )


def daily_active_accounts(tweets: DataFrame) -> DataFrame:
    """(day, accounts, new_accounts): distinct tweeting accounts per UTC day.

    One row per (account, day) is kept first; an account's first day is a
    window over its own days only, so no window partition outgrows the number
    of days in the capture.
    """
    active = tweets.select("user_id", utc_day(F.col("timestamp_ms")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (
        active.withColumn("first_day", first)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_accounts"),
        )
    )


def latest_by(value: Column, *order: str) -> Column:
    """The value from the row greatest by `order` (e.g. time, then line id)."""
    return F.max_by(value, F.struct(*[F.col(c) for c in order]))


def user_activity_summary(tweets: DataFrame) -> DataFrame:
    """Per tweeting account: counts, first and last time, active days, latest name."""
    return (
        tweets.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("tweets"),
            F.count(F.when(F.col("is_retweet"), 1)).alias("retweets"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            F.countDistinct(utc_day(F.col("timestamp_ms"))).alias("active_days"),
            latest_by(F.col("user_name"), "timestamp_ms", "line_id").alias("user_name"),
        )
        .select(
            "user_id",
            "tweets",
            "retweets",
            (F.col("tweets") - F.col("retweets")).alias("originals"),
            "first_ms",
            "last_ms",
            "active_days",
            "user_name",
        )
    )


def user_sessions(tweets: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """(user_id, start_ms, end_ms, tweets): runs of tweets with gaps <= gap_ms.

    Two tweets in one bucket of `gap_ms` are never further apart than that, so
    each (account, bucket) belongs to one session whole.  Only the buckets'
    first and last times are ordered, never the tweets.
    """
    pieces = tweets.groupBy("user_id", F.floor(F.col("timestamp_ms") / F.lit(gap_ms)).alias("_bucket")).agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("tweets"),
    )
    w = Window.partitionBy("user_id").orderBy("_bucket")
    gap = F.col("start_ms") - F.lag("end_ms").over(w)
    merged = pieces.withColumn("_new", F.when(gap > gap_ms, 1).otherwise(0)).withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return merged.groupBy("user_id", "_session").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("tweets").alias("tweets"),
    ).drop("_session")


def late_arrivals(tweets: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Tweets that reached the collector more than `late_after_ms` after posting."""
    lag = lag_ms(F.col("arrived_at"), F.col("timestamp_ms"))
    return tweets.select("line_id", "tweet_id", "file_name", lag.alias("lag_ms")).where(
        F.col("lag_ms") > late_after_ms
    )


def duplicate_captures(tweets: DataFrame) -> DataFrame:
    """Tweet ids delivered more than once, with whether the lines were identical."""
    return (
        tweets.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("value") == F.max("value")).alias("identical"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def collector_of(file_name: Column) -> Column:
    """The collector that wrote a capture file: its path up to the first '/'."""
    return F.substring_index(file_name, "/", 1)


def capture_gaps(lines: DataFrame, gap_seconds: int = CAPTURE_GAP_SECONDS) -> DataFrame:
    """(collector, gap_start, gap_end, seconds) where a collector received nothing.

    No gap fits inside a bucket of `gap_seconds`, so only the first and last
    arrivals of each (collector, bucket) are ordered.
    """
    arrived_us = F.unix_micros(F.col("arrived_at"))
    buckets = lines.groupBy(
        collector_of(F.col("file_name")).alias("collector"),
        F.floor(arrived_us / F.lit(gap_seconds * 1_000_000)).alias("_bucket"),
    ).agg(F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))
    before = F.lag("last_at").over(Window.partitionBy("collector").orderBy("_bucket"))
    gaps = buckets.select("collector", before.alias("gap_start"), F.col("first_at").alias("gap_end"))
    seconds = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(1e6)
    return gaps.withColumn("seconds", seconds).where(F.col("seconds") > gap_seconds)


def ingest_report_by_file(classified: DataFrame, capture_files: DataFrame) -> DataFrame:
    """Per capture file: lines by status, retweets, arrival span, manifest state."""
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES]
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *counts,
        F.count(F.when((F.col("status") == "ok") & F.col("is_retweet"), 1)).alias("retweets"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    manifest = capture_files.select(
        "file_name", F.lit(True).alias("in_manifest"), F.col("closed_at").isNotNull().alias("closed"), "close_reason"
    )
    joined = per_file.join(manifest, "file_name", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "file_name",
        F.coalesce("lines", zero).alias("lines"),
        *[F.coalesce(s, zero).alias(s) for s in STATUSES],
        F.coalesce("retweets", zero).alias("retweets"),
        "first_arrival",
        "last_arrival",
        F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"),
        "closed",
        "close_reason",
    )


def track_term_yield(tweets: DataFrame, capture_files: DataFrame) -> DataFrame:
    """(term, files, tweets, matched, only_match) for every term that a file tracks.

    `tweets` counts the tweets of the term's files, `matched` those whose text
    holds it, and `only_match` those that hold no other term of their file.
    Terms and texts are compared trimmed and lower-cased.
    """
    terms = F.array_distinct(F.filter(F.transform("track_terms", tx.normalise), lambda t: t != ""))
    tracked = capture_files.select("file_name", terms.alias("terms"))
    texts = tweets.select("file_name", tx.normalise(F.col("text")).alias("_text"))
    held = F.filter("terms", lambda t: F.contains(F.col("_text"), t))
    found = texts.join(tracked, "file_name").select("terms", held.alias("held"))
    per_term = found.select(F.explode("terms").alias("term"), "held").groupBy("term").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.array_contains("held", F.col("term")), 1)).alias("matched"),
        F.count(F.when(F.array_contains("held", F.col("term")) & (F.size("held") == 1), 1)).alias("only_match"),
    )
    files = tracked.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("files"))
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("tweets", "matched", "only_match")]
    return files.join(per_term, "term", "left").select("term", "files", *counts)


def language_report(tweets: DataFrame, language_codes: DataFrame) -> DataFrame:
    """Tweets per stored language with its name and script where the code is known."""
    counts = tweets.groupBy("language").agg(F.count(F.lit(1)).alias("tweets"))
    codes = language_codes.select(F.col("code").alias("language"), "name", "script", F.lit(True).alias("_known"))
    return counts.join(codes, "language", "left").select(
        "language", "tweets", "name", "script", F.coalesce("_known", F.lit(False)).alias("known")
    )


def retweet_share_by_language(tweets: DataFrame) -> DataFrame:
    """(language, tweets, retweets, share) per stored language value."""
    return tweets.groupBy("language").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(F.col("is_retweet"), 1)).alias("retweets"),
    ).withColumn("share", F.col("retweets").cast("double") / F.col("tweets"))


def tweet_length_stats(tweets: DataFrame) -> DataFrame:
    """Per language: tweets, mean and max length in code points and in tokens."""
    sized = tweets.select(
        "language",
        F.length("text").alias("chars"),
        F.size(tx.tokens(F.col("text"))).alias("toks"),
    )
    return sized.groupBy("language").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.avg("chars").alias("avg_chars"),
        F.max("chars").cast("long").alias("max_chars"),
        F.avg("toks").alias("avg_tokens"),
        F.max("toks").cast("long").alias("max_tokens"),
    )


def identical_text_campaigns(tweets: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Normalised original texts posted by at least `min_accounts` accounts."""
    originals = tweets.where(~F.col("is_retweet")).select(
        tx.normalise(F.col("text")).alias("text"), "user_id", "timestamp_ms"
    ).where(F.col("text") != "")
    return (
        originals.groupBy("text")
        .agg(
            F.countDistinct("user_id").alias("accounts"),
            F.count(F.lit(1)).alias("tweets"),
            F.min("timestamp_ms").alias("first_ms"),
        )
        .where(F.col("accounts") >= min_accounts)
    )


def deleted_tweet_ids(classified_with_deletes: DataFrame) -> DataFrame:
    """(tweet_id) named by delete notices, one row per id."""
    return (
        classified_with_deletes.where(F.col("deleted_id").isNotNull())
        .select(F.col("deleted_id").alias("tweet_id"))
        .distinct()
    )


def apply_delete_notices(tweets: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Tweets whose id no notice deletes; every copy of a deleted tweet goes."""
    return tweets.join(deleted_ids, "tweet_id", "left_anti")
