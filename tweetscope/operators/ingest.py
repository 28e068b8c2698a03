"""Ingest: raw capture lines to a validated, typed tweet table.

A raw line is one JSON object per line.  Each line gets a status, decided in
this order (the first rule that matches wins):

``blank``       the line is the empty string;
``malformed``   not valid JSON, not a JSON object, or white space only;
``no_id``       the top-level ``id`` is missing, null or not an integer
                (stream notices such as deletes and limits land here);
``incomplete``  ``text``, ``lang``, ``timestamp_ms``, ``user``, ``user.id``,
                ``user.name`` or ``user.followers_count`` is missing, null or
                of the wrong kind;
``ok``          everything else.

``blank`` and ``no_id`` lines are always skipped.  ``malformed`` and
``incomplete`` lines fail the job by default (``on_error='fail'``) or are
skipped with ``on_error='drop'``.

The retweet part is read from ``retweeted_status`` in the order id, text,
user.id, user.name; the first value that is missing, null or of the wrong kind
ends the read, leaving it and every later value null.  ``is_retweet`` is true
only when all four were read.

The line is parsed once, by Spark's JSON reader with every leaf typed as a
string; typing and validation are plain column expressions afterwards.  No
Python runs per row, and the whole operator is narrow: it never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetscope.functions.json_fields import JSON_WHITESPACE, primitive_string, strict_long
from tweetscope.schema import (
    BLANK,
    FAILING_STATUSES,
    INCOMPLETE,
    MALFORMED,
    NO_ID,
    OK,
    RAW_JSON_OPTIONS,
    RAW_TWEET_SCHEMA,
    TWEET_COLUMNS,
)

ON_ERROR_MODES = ("fail", "drop")

_SYNTAX_PROBE_SCHEMA = "`_syntax_probe` string, `_corrupt` string"


def filter_nonempty_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines; lines of white space stay (they are malformed)."""
    return lines.where(F.col("value") != "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `j`, the line parsed against the raw tweet schema.

    The parse sits in a generator so that Catalyst evaluates it exactly once
    per line: as a plain projection it would be copied into every predicate
    pushed below it.
    """
    parsed = F.from_json(F.col("value"), RAW_TWEET_SCHEMA, RAW_JSON_OPTIONS)
    return lines.select("*", F.explode(F.array(parsed)).alias("j"))


def _malformed(value: Column, j: Column) -> Column:
    """True if the line is not one JSON object, white space around it allowed.

    Spark flags a record as corrupt both for broken JSON and for a nested
    value of the wrong kind.  Only for flagged lines is the line parsed again
    with a schema that cannot mismatch (one string field that no tweet has),
    so a flag there means broken syntax or a value that is not an object.
    Spark's reader also stops after the first value, so the line must also be
    the only element of an array put around it: that rules out a second object
    and stray text or braces after the first.
    """
    syntax_probe = F.from_json(value, _SYNTAX_PROBE_SCHEMA, RAW_JSON_OPTIONS)
    broken = F.when(
        j["_corrupt"].isNotNull(),
        syntax_probe.isNull() | syntax_probe["_corrupt"].isNotNull(),
    ).otherwise(F.lit(False))
    elements = F.json_array_length(F.concat(F.lit("["), value, F.lit("]")))
    trailing_text = ~F.rtrim(value, F.lit(JSON_WHITESPACE)).endswith("}")
    return j.isNull() | broken | trailing_text | F.coalesce(elements != 1, F.lit(True))


def clean_language(lang: Column) -> Column:
    """The language code with each line feed replaced by a space; no trimming."""
    return F.translate(lang, "\n", " ")


def project_author(value: Column, j: Column) -> dict[str, Column]:
    """The author's id, display name and follower count from `user`."""
    return {
        "user_id": strict_long(j["user"]["id"]),
        "user_name": primitive_string(value, j["user"]["name"], ["user", "name"]),
        "followers_count": strict_long(j["user"]["followers_count"]),
    }


def project_retweet(value: Column, j: Column) -> dict[str, Column]:
    """The retweet flag and the four retweeted_* values, read in order.

    Each value is only taken if every earlier one was; a struct that is not a
    JSON object is null here, so all four stay null.
    """
    status = j["retweeted_status"]
    tweet_id = strict_long(status["id"])
    text = F.when(
        tweet_id.isNotNull(),
        primitive_string(value, status["text"], ["retweeted_status", "text"]),
    )
    user_id = F.when(text.isNotNull(), strict_long(status["user"]["id"]))
    user_name = F.when(
        user_id.isNotNull(),
        primitive_string(value, status["user"]["name"], ["retweeted_status", "user", "name"]),
    )
    return {
        "retweeted_tweet_id": tweet_id,
        "retweeted_text": text,
        "retweeted_user_id": user_id,
        "retweeted_user_name": user_name,
    }


def validate_records(lines: DataFrame) -> DataFrame:
    """Every input line with its status and its typed tweet columns.

    Columns of `lines` are kept; `status` and the tweet columns are added
    (the tweet columns are only meaningful where status is 'ok'), and
    `deleted_id`, the tweet id a delete notice names (any status but
    malformed).
    """
    parsed = parse_lines(lines)
    value, j = F.col("value"), F.col("j")
    author = project_author(value, j)
    retweet = project_retweet(value, j)
    typed = parsed.select(
        *[c for c in lines.columns],
        _malformed(value, j).alias("_malformed"),
        strict_long(j["id"]).alias("tweet_id"),
        primitive_string(value, j["text"], ["text"]).alias("text"),
        author["user_id"].alias("user_id"),
        author["user_name"].alias("user_name"),
        clean_language(primitive_string(value, j["lang"], ["lang"])).alias("language"),
        author["followers_count"].alias("followers_count"),
        (j["user"].isNotNull()).alias("_has_user"),
        retweet["retweeted_user_id"].alias("retweeted_user_id"),
        retweet["retweeted_tweet_id"].alias("retweeted_tweet_id"),
        retweet["retweeted_user_name"].alias("retweeted_user_name"),
        strict_long(j["timestamp_ms"]).alias("timestamp_ms"),
        retweet["retweeted_text"].alias("retweeted_text"),
        strict_long(j["delete"]["status"]["id"]).alias("_deleted_id"),
    )
    required = ["text", "language", "timestamp_ms", "user_id", "user_name", "followers_count"]
    incomplete = ~F.col("_has_user")
    for name in required:
        incomplete = incomplete | F.col(name).isNull()
    status = (
        F.when(F.col("value") == "", F.lit(BLANK))
        .when(F.col("_malformed"), F.lit(MALFORMED))
        .when(F.col("tweet_id").isNull(), F.lit(NO_ID))
        .when(incomplete, F.lit(INCOMPLETE))
        .otherwise(F.lit(OK))
    )
    return typed.select(
        *[c for c in lines.columns],
        status.alias("status"),
        *[c for c in TWEET_COLUMNS if c != "is_retweet"],
        F.col("retweeted_user_name").isNotNull().alias("is_retweet"),
        F.when(~F.col("_malformed"), F.col("_deleted_id")).alias("deleted_id"),
    )


def _keep_ok(classified: DataFrame, on_error: str) -> DataFrame:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    is_ok = F.col("status") == OK
    if on_error == "drop":
        return classified.where(is_ok)
    failing = F.col("status").isin(*FAILING_STATUSES)
    message = F.concat(
        F.lit("ingest failed on a "),
        F.col("status"),
        F.lit(" line (use on_error='drop' to skip such lines): "),
        F.substring(F.col("value"), 1, 200),
    )
    return classified.where(F.when(failing, F.raise_error(message)).otherwise(is_ok))


def ingest_tweets(
    lines: DataFrame, on_error: str = "fail", keep: Iterable[str] = ("line_id",)
) -> DataFrame:
    """The typed tweet table: one row per line whose status is 'ok'.

    `keep` names columns of `lines` to carry along (by default `line_id`);
    they come first, then the twelve tweet columns.  With on_error='fail' the
    first malformed or incomplete line fails the job when it runs.
    """
    keep = [c for c in keep if c in lines.columns]
    classified = validate_records(lines)
    return _keep_ok(classified, on_error).select(*keep, *TWEET_COLUMNS)


def filter_valid_tweets(classified: DataFrame) -> DataFrame:
    """Drop lines without a usable top-level id, such as stream notices."""
    return classified.where(F.col("status") != NO_ID)


def filter_retweets(tweets: DataFrame) -> DataFrame:
    """Keep complete retweets."""
    return tweets.where(F.col("is_retweet"))


def project_text(tweets: DataFrame) -> DataFrame:
    """Each tweet's own text, retweets included."""
    return tweets.select("text")


def filter_language(tweets: DataFrame, lang: str | None) -> DataFrame:
    """Exact, case-sensitive match on the stored language; None keeps all."""
    if lang is None:
        return tweets
    return tweets.where(F.col("language") == F.lit(lang))
