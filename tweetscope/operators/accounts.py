"""Accounts: display-name sightings, profile lookups and their histories.

Profile lookups (`account_snapshots`) are few per account, so ordering an
account's lookups in one window is bounded.  Tweets are not: attaching the
profile in force at each tweet's time is done per (account, hour), with the
profile carried into each hour computed from the lookups alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.functions.time import HOUR_MS, ms_to_us

NAME = "retweeted_user_name"


def name_sightings(tweets: DataFrame) -> DataFrame:
    """(user_id, name): each tweet's author, and its retweeted author if named."""
    author = F.struct("user_id", F.col("user_name").alias("name"))
    retweeted = F.struct(F.col("retweeted_user_id").alias("user_id"), F.col(NAME).alias("name"))
    named = F.col("retweeted_user_id").isNotNull() & F.col(NAME).isNotNull()
    return tweets.select(F.inline(F.when(named, F.array(author, retweeted)).otherwise(F.array(author))))


def renamed_accounts(tweets: DataFrame) -> DataFrame:
    """(user_id, names, n_names) for accounts seen under two or more names."""
    pairs = name_sightings(tweets).distinct()
    return (
        pairs.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("name")).alias("names"), F.count(F.lit(1)).alias("n_names"))
        .where(F.col("n_names") >= 2)
    )


def shared_display_names(tweets: DataFrame) -> DataFrame:
    """(display_name, accounts, sightings) for names used by two or more ids."""
    return (
        name_sightings(tweets)
        .groupBy(F.col("name").alias("display_name"))
        .agg(F.countDistinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("sightings"))
        .where(F.col("accounts") >= 2)
    )


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Per account, the lookup with the greatest taken_at, ties by snapshot_id."""
    cols = ["snapshot_id", "screen_name", "display_name", "followers_count", "taken_at"]
    latest = snapshots.groupBy("user_id").agg(
        F.max_by(F.struct(*cols), F.struct("taken_at", "snapshot_id")).alias("p")
    )
    return latest.select("user_id", *[F.col("p." + c).alias(c) for c in cols])


def account_name_history(snapshots: DataFrame) -> DataFrame:
    """(user_id, display_name, valid_from, valid_to): runs of one display name."""
    w = Window.partitionBy("user_id").orderBy("taken_at", "snapshot_id")
    changed = ~F.col("display_name").eqNullSafe(F.lag("display_name").over(w))
    first = F.row_number().over(w) == 1
    runs = snapshots.withColumn("_new", F.when(first | changed, 1).otherwise(0)).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = runs.groupBy("user_id", "_run").agg(
        F.min_by("display_name", F.struct("taken_at", "snapshot_id")).alias("display_name"),
        F.min("taken_at").alias("valid_from"),
    )
    wr = Window.partitionBy("user_id").orderBy("_run")
    return spans.select(
        "user_id", "display_name", "valid_from", F.lead("valid_from").over(wr).alias("valid_to")
    )


def follower_growth(snapshots: DataFrame) -> DataFrame:
    """Follower change between each account's first and last counted lookup."""
    order = F.struct("taken_at", "snapshot_id")
    counted = snapshots.where(F.col("followers_count").isNotNull())
    return (
        counted.groupBy("user_id")
        .agg(
            F.min_by("followers_count", order).alias("first_followers"),
            F.max_by("followers_count", order).alias("last_followers"),
            F.count(F.lit(1)).alias("lookups"),
            F.min_by("taken_at", order).alias("first_at"),
            F.max_by("taken_at", order).alias("last_at"),
        )
        .select(
            "user_id",
            "first_followers",
            "last_followers",
            (F.col("last_followers") - F.col("first_followers")).alias("delta"),
            "lookups",
            "first_at",
            "last_at",
        )
    )


def profile_asof(tweets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach to each tweet the author's latest lookup at or before its time.

    (line_id, user_id, snapshot_id, snapshot_followers, tweet_followers).
    Rows are ordered within (account, hour of tweet time).  The lookup in
    force when an hour starts is the last one of the account's earlier hours,
    carried forward over one row per hour.  It enters the hour's ordering as
    its first row, so no window ever holds more than one account's hour.
    """
    hour_us = HOUR_MS * 1000
    t = tweets.select(
        "line_id",
        "user_id",
        ms_to_us(F.col("timestamp_ms")).alias("t_us"),
        F.col("followers_count").alias("tweet_followers"),
    ).withColumn("bucket", F.floor(F.col("t_us") / F.lit(hour_us)))
    s = snapshots.select(
        "user_id",
        "snapshot_id",
        F.col("followers_count").alias("snapshot_followers"),
        F.unix_micros("taken_at").alias("t_us"),
    ).withColumn("bucket", F.floor(F.col("t_us") / F.lit(hour_us)))
    keys = t.select("user_id", "bucket").distinct()
    last_in_hour = s.groupBy("user_id", "bucket").agg(
        F.max_by(F.struct("snapshot_id", "snapshot_followers"), F.struct("t_us", "snapshot_id")).alias("s")
    )
    earlier_hours = (
        Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        keys.withColumn("tweeted", F.lit(True))
        .join(last_in_hour, ["user_id", "bucket"], "full_outer")
        .withColumn("s", F.last("s", ignorenulls=True).over(earlier_hours))
        .where(F.col("tweeted") & F.col("s").isNotNull())
        .select(
            "user_id",
            "bucket",
            F.lit(None).cast("long").alias("line_id"),
            (F.col("bucket") * hour_us - 1).alias("t_us"),
            F.lit(0).alias("kind"),
            F.col("s.snapshot_id").alias("snapshot_id"),
            F.col("s.snapshot_followers").alias("snapshot_followers"),
            F.lit(None).cast("long").alias("tweet_followers"),
        )
    )
    in_hour = s.join(keys, ["user_id", "bucket"], "left_semi").select(
        "user_id",
        "bucket",
        F.lit(None).cast("long").alias("line_id"),
        "t_us",
        F.lit(1).alias("kind"),
        "snapshot_id",
        "snapshot_followers",
        F.lit(None).cast("long").alias("tweet_followers"),
    )
    tweet_rows = t.select(
        "user_id",
        "bucket",
        "line_id",
        "t_us",
        F.lit(2).alias("kind"),
        F.lit(None).cast("long").alias("snapshot_id"),
        F.lit(None).cast("long").alias("snapshot_followers"),
        "tweet_followers",
    )
    events = carried.unionByName(in_hour).unionByName(tweet_rows)
    w = (
        Window.partitionBy("user_id", "bucket")
        .orderBy("t_us", "kind", "snapshot_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.last(
        F.when(F.col("kind") < 2, F.struct("snapshot_id", "snapshot_followers")), ignorenulls=True
    ).over(w)
    return (
        events.withColumn("_s", latest)
        .where(F.col("kind") == 2)
        .select(
            "line_id",
            "user_id",
            F.col("_s.snapshot_id").alias("snapshot_id"),
            F.col("_s.snapshot_followers").alias("snapshot_followers"),
            "tweet_followers",
        )
    )


def top_authors_with_profiles(top_authors: DataFrame, profiles: DataFrame) -> DataFrame:
    """The top authors (a bounded list) with their current profile, if any."""
    wanted = profiles.join(
        F.broadcast(top_authors.select(F.col("retweeted_user_id").alias("user_id"))), "user_id", "left_semi"
    )
    return (
        top_authors.join(wanted, top_authors["retweeted_user_id"] == wanted["user_id"], "left")
        .select("retweeted_user_id", "n", "display_name", "screen_name", "followers_count")
        .orderBy(F.desc("n"), F.asc("retweeted_user_id"))
    )
