"""When a hashtag bursts: a two-state model over the hours of the capture.

In each hour a hashtag is either calm, with its usual share p of the tweets,
or bursting, with 2p.  A state costs the negative logarithm of what the hour
shows under it, and every start of a burst costs ln(n) for n hours.  The
cheapest sequence of states gives the bursts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.functions.time import HOUR_MS

_RUNS = "array<struct<start_ms: bigint, end_ms: bigint, tweets: bigint, weight: double>>"


def cheapest_bursts(hours: list, total: int, tweets: int, start_cost: float) -> list[tuple[int, int, int, float]]:
    """(start, end, tweets, weight) of each burst of a hashtag that `total` of all `tweets` hold.

    `hours` are (start, holding, all, all before) of the hours with the hashtag,
    in order.  Hours without it only ever speak against a burst, so what lies
    between two entries counts as one step.
    """
    share = total / tweets
    if 2 * share >= 1:
        return []
    without = math.log1p(-2 * share) - math.log1p(-share)
    gains = [held * math.log(2) + (every - held) * without for _, held, every, _ in hours]
    # What bursting so far has over being calm, with the last hour bursting.
    lead, joined = [], []
    for i, gain in enumerate(gains):
        held_on = -math.inf
        if i:
            skipped = hours[i][3] - hours[i - 1][3] - hours[i - 1][2]
            held_on = min(lead[-1], 0.0) + skipped * without
        joined.append(held_on > -start_cost)
        lead.append(gain + max(held_on, -start_cost))
    runs, end = [], None
    for i in range(len(hours) - 1, -1, -1):
        if end is None and lead[i] > 0:
            end = i
        if end is not None and not joined[i]:
            skipped = hours[end][3] - hours[i][3] - sum(every for _, _, every, _ in hours[i:end])
            runs.append((hours[i][0], hours[end][0] + HOUR_MS, sum(h[1] for h in hours[i : end + 1]), sum(gains[i : end + 1]) + skipped * without))
            end = None
    return runs[::-1]


def hashtag_bursts(hourly: DataFrame, tagged: DataFrame) -> DataFrame:
    """(hashtag, start_ms, end_ms, tweets, weight), one row per burst.

    `hourly` are `tweets_per_hour` and `tagged` `hashtags_per_hour`, both read
    more than once, so pass stored tables.  `weight`
    says how much likelier the burst's hours are as a burst than calm, as a
    natural logarithm.  Ties go to fewer bursting hours.  A hashtag that half of
    all tweets hold has no bursts.
    """
    # One row per hour of the capture, so all of them fit one task.
    earlier = F.coalesce(F.sum("tweets").over(Window.orderBy("hour_ms").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    timed = hourly.select("hour_ms", F.col("tweets").alias("every"), earlier.alias("before"))
    tweets, hours = hourly.agg(F.sum("tweets"), F.count(F.lit(1))).first()
    start_cost = math.log(max(hours, 1))
    # A tweet adds ln(2) to a burst at most, so most hashtags are too rare to pay for one.
    able = tagged.groupBy("hashtag").agg(F.sum("tweets").alias("total")).where(F.col("total") * math.log(2) > start_cost)
    series = tagged.join(able, "hashtag").join(timed, "hour_ms").groupBy("hashtag", "total").agg(
        F.sort_array(F.collect_list(F.struct("hour_ms", "tweets", "every", "before"))).alias("hours")
    )
    found = F.udf(lambda *series: cheapest_bursts(*series), _RUNS)("hours", "total", F.lit(tweets), F.lit(start_cost))
    return series.select("hashtag", F.inline(found))


def _hour_ms(ms: Column) -> Column:
    return ms - F.pmod(ms, F.lit(HOUR_MS))


def tweets_per_hour(tweets: DataFrame) -> DataFrame:
    """(hour_ms, tweets) of every UTC hour with a tweet."""
    return tweets.groupBy(_hour_ms(F.col("timestamp_ms")).alias("hour_ms")).agg(F.count(F.lit(1)).alias("tweets"))


def hashtags_per_hour(tweets: DataFrame) -> DataFrame:
    """(hashtag, hour_ms, tweets): tweets that hold a hashtag, once or more."""
    tags = F.array_distinct(tx.hashtags(F.col("text")))
    held = tweets.select(_hour_ms(F.col("timestamp_ms")).alias("hour_ms"), F.explode(tags).alias("hashtag"))
    return held.groupBy("hashtag", "hour_ms").agg(F.count(F.lit(1)).alias("tweets"))
