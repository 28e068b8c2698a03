"""Distinct accounts over any range of days, from one small summary per day.

Each day's accounts are kept as a HyperLogLog sketch.  Sketches of several
days merge into that of their union, so no range reads a tweet, and new tweets
only add sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.functions.time import utc_day
from tweetscope.operators.tables import commit, read_part

# 2^14 registers: 16 KB a day at most, and about 0.8 % standard error.
_REGISTERS = 14
_SCHEMA = "day date, accounts binary"


def add_active_accounts(spark: SparkSession, root: str, tweets: DataFrame) -> None:
    """Add the accounts of new tweets to the summaries stored under `root`."""
    days = tweets.groupBy(utc_day(F.col("timestamp_ms")).alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(_REGISTERS)).alias("accounts"))
    commit(spark, root, append={"days": days})


def active_accounts_between(
    spark: SparkSession, root: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """(first_day, last_day, accounts) for every range of days that hold tweets at both ends.

    With `first_day` and `last_day` only for that range, whose ends may be
    without tweets.  A longer range adds one day's sketch to the shorter one's,
    so the work grows with the number of ranges.  No stored days give no rows.
    """
    stored = read_part(spark, root, "days", _SCHEMA)
    if first_day is not None or last_day is not None:
        first, last = (F.lit(day) if day is not None else edge for day, edge in ((first_day, F.min("day")), (last_day, F.max("day"))))
        for day, inside in ((first_day, F.col("day") >= F.lit(first_day)), (last_day, F.col("day") <= F.lit(last_day))):
            stored = stored.where(inside) if day is not None else stored
        one = stored.agg(first.alias("first_day"), last.alias("last_day"), F.hll_union_agg("accounts").alias("accounts"), F.count(F.lit(1)).alias("days"))
        return one.where("days > 0").select("first_day", "last_day", F.hll_sketch_estimate("accounts").alias("accounts"))
    days = stored.groupBy("day").agg(F.hll_union_agg("accounts").alias("accounts"))
    ranges = days.select(F.col("day").alias("first_day")).join(days, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = ranges.withColumn("merged", F.hll_union_agg("accounts").over(so_far))
    return merged.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate("merged").alias("accounts"))
