"""Which accounts address which, and which authors together reach the most accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.functions.json_fields import json_string
from tweetscope.session import ensure_checkpoint_dir


def handle_sightings(tweets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(handle, user_id, seen): every handle an account was seen under, and when.

    `tweets` carry their raw line as `value`.  `seen` is (milliseconds,
    microseconds beyond them), so that odd tweet times can't overflow.
    """
    raw = F.from_json("value", "user struct<screen_name: string>")["user"]["screen_name"]
    posted = tweets.select(
        json_string(F.col("value"), raw, ["user", "screen_name"]).alias("name"),
        "user_id",
        F.struct(F.col("timestamp_ms").alias("ms"), F.lit(0).cast("bigint").alias("us")).alias("seen"),
    )
    micros = F.unix_micros(F.col("taken_at").cast("timestamp"))
    looked_up = snapshots.select(
        F.col("screen_name").alias("name"),
        "user_id",
        F.struct(F.floor(micros / 1000).alias("ms"), F.pmod(micros, F.lit(1000)).alias("us")).alias("seen"),
    )
    named = posted.unionByName(looked_up).where("name is not null and user_id is not null")
    return named.select(F.concat(F.lit("@"), tx.normalise(F.col("name"))).alias("handle"), "user_id", "seen")


def mention_graph(tweets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(user_id, mention, mentioned_user_id, n): whom each account addresses in its own tweets.

    A handle stands for the account last seen under it, ties by greater id, or
    for none if it was never seen.  Retweets show handles but address nobody.
    Both sides are summed up before they meet: one row per account and handle,
    and one per handle.
    """
    own = tweets.where("not is_retweet").select("user_id", F.explode(tx.mentions(F.col("text"))).alias("mention"))
    counts = own.groupBy("user_id", "mention").agg(F.count(F.lit(1)).alias("n"))
    latest = handle_sightings(tweets, snapshots).groupBy(F.col("handle").alias("mention"))
    accounts = latest.agg(F.max(F.struct("seen", "user_id"))["user_id"].alias("mentioned_user_id"))
    return counts.join(accounts, "mention", "left").select("user_id", "mention", "mentioned_user_id", "n")


def joint_reach_authors(audience: DataFrame, k: int = 10) -> DataFrame:
    """(position, user_id, audience, added, covered): authors that together reach the most accounts.

    Each choice adds the most accounts that no earlier choice reaches, ties by
    smaller id; it ends after `k`, or when nobody adds any.  `audience` has
    distinct (author, user_id) and is read once a choice, so pass a stored
    table.  The driver sees one row a choice.
    """
    spark = audience.sparkSession
    ensure_checkpoint_dir(spark)
    left = audience.where("author is not null and user_id is not null")
    chosen, covered = [], 0
    for position in range(1, k + 1):
        gains = left.groupBy("author").agg(F.count(F.lit(1)).alias("added"))
        best = gains.orderBy(F.desc("added"), "author").first()
        if best is None:
            break
        covered += best.added
        chosen.append((position, best.author, best.added, covered))
        reached = left.where(F.col("author") == best.author).select("user_id")
        left = left.join(reached, "user_id", "left_anti").checkpoint()
    choices = spark.createDataFrame(chosen, "position int, author bigint, added bigint, covered bigint")
    whole = audience.where(F.col("author").isin([c[1] for c in chosen]) & F.col("user_id").isNotNull())
    sizes = whole.groupBy("author").agg(F.count(F.lit(1)).alias("audience"))
    return choices.join(sizes, "author").select("position", F.col("author").alias("user_id"), "audience", "added", "covered").orderBy("position")
