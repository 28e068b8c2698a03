"""Tweets prepared for sharing: ids become pseudonyms, handles are masked.

A pseudonym is the HMAC-SHA256 of an id under a secret, built from Spark's
hash expressions.  Without the secret nobody can compute or test one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
HANDLE = "@[A-Za-z0-9_]+"


def keyed_hash(message: Column, secret: str) -> Column:
    """HMAC-SHA256 of a string column, in hex; null stays null."""
    key = secret.encode()
    if len(key) > BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def mask_handles(text: Column) -> Column:
    """Every handle in a text replaced by `@user`."""
    return F.regexp_replace(text, HANDLE, "@user")


def pseudonymise(tweets: DataFrame, secret: str) -> DataFrame:
    """The tweet table without names, handles or ids.

    Tweet ids and account ids have pseudonyms of their own, equal wherever the
    id is equal.
    """

    def pseudonym(kind: str, column: str) -> Column:
        return keyed_hash(F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")), secret)

    return tweets.select(
        "line_id",
        pseudonym("tweet", "tweet_id").alias("tweet_key"),
        pseudonym("user", "user_id").alias("user_key"),
        "language",
        "timestamp_ms",
        "is_retweet",
        mask_handles(F.col("text")).alias("text"),
        pseudonym("tweet", "retweeted_tweet_id").alias("retweeted_tweet_key"),
        pseudonym("user", "retweeted_user_id").alias("retweeted_user_key"),
        mask_handles(F.col("retweeted_text")).alias("retweeted_text"),
    )
