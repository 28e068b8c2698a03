"""Schemas of the raw capture lines, the parsed JSON and the typed tweet table."""

from pyspark.sql import types as T

# Every JSON leaf is read as a string: a long field may arrive quoted or bare,
# and a string field may hold any JSON primitive.  Typing happens after the
# parse, so one wrongly typed value never hides the others.
RAW_TWEET_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("followers_count", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "retweeted_status",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("text", T.StringType()),
                    T.StructField(
                        "user",
                        T.StructType(
                            [
                                T.StructField("id", T.StringType()),
                                T.StructField("name", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "delete",
            T.StructType(
                [
                    T.StructField(
                        "status", T.StructType([T.StructField("id", T.StringType())])
                    )
                ]
            ),
        ),
        T.StructField("_corrupt", T.StringType()),
    ]
)

# Options for Spark's JSON reader: strict JSON (no single quotes, no NaN), and
# a column that flags records the parser could not fully convert.
RAW_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The typed tweet table, in the order of the original record class.
TWEET_COLUMNS = [
    "tweet_id",
    "text",
    "user_id",
    "user_name",
    "language",
    "followers_count",
    "is_retweet",
    "retweeted_user_id",
    "retweeted_tweet_id",
    "retweeted_user_name",
    "timestamp_ms",
    "retweeted_text",
]

# Validation outcomes of a raw line; the first matching rule wins.
BLANK = "blank"
MALFORMED = "malformed"
NO_ID = "no_id"
INCOMPLETE = "incomplete"
OK = "ok"
STATUSES = [BLANK, MALFORMED, NO_ID, INCOMPLETE, OK]

# Lines that fail an ingest run unless it is asked to drop them.
FAILING_STATUSES = [MALFORMED, INCOMPLETE]
