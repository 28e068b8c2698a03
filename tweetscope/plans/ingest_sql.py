"""Reference SQL (DuckDB) for line validation and the typed tweet table.

These statements restate the ingest rules with DuckDB's own JSON functions,
independently of Spark's JSON reader, over the capture tables registered as
views under their own names.  The tests run them next to the Spark jobs and
compare the results.  `CLASSIFIED_LINES_SQL` and `TWEETS_SQL` are common
table expressions that the other reference statements start from.
"""

from __future__ import annotations


def _long(path: str) -> str:
    """A JSON integer, or a string holding one, at `path`; else null."""
    return (
        f"CASE json_type(j, '{path}') "
        f"WHEN 'BIGINT' THEN TRY_CAST(j->>'{path}' AS BIGINT) "
        f"WHEN 'UBIGINT' THEN TRY_CAST(j->>'{path}' AS BIGINT) "
        f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(j->>'{path}', '[+-]?[0-9]+') "
        f"THEN TRY_CAST(j->>'{path}' AS BIGINT) END END"
    )


def _string(path: str) -> str:
    """Any JSON primitive at `path` as text; null for null, objects and arrays."""
    return (
        f"CASE WHEN json_type(j, '{path}') IN "
        f"('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') "
        f"THEN j->>'{path}' END"
    )


# Every line of tweet_lines with its validation status and typed columns.
CLASSIFIED_LINES_SQL = f"""
parsed_lines AS (
  SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM tweet_lines
),
typed_lines AS (
  SELECT *,
    {_long('$.id')} AS tweet_id,
    {_string('$.text')} AS text,
    {_long('$.user.id')} AS user_id,
    {_string('$.user.name')} AS user_name,
    replace({_string('$.lang')}, chr(10), ' ') AS language,
    {_long('$.user.followers_count')} AS followers_count,
    {_long('$.timestamp_ms')} AS timestamp_ms,
    CASE WHEN json_type(j, '$.retweeted_status') = 'OBJECT'
         THEN {_long('$.retweeted_status.id')} END AS rs_id,
    {_string('$.retweeted_status.text')} AS rs_text,
    CASE WHEN json_type(j, '$.retweeted_status.user') = 'OBJECT'
         THEN {_long('$.retweeted_status.user.id')} END AS rs_user_id,
    {_string('$.retweeted_status.user.name')} AS rs_user_name,
    CASE WHEN json_type(j) = 'OBJECT' THEN {_long('$.delete.status.id')} END AS deleted_id
  FROM parsed_lines
),
ordered_retweet AS (
  SELECT *,
    CASE WHEN rs_id IS NOT NULL THEN rs_text END AS rt_text
  FROM typed_lines
),
ordered_retweet2 AS (
  SELECT *, CASE WHEN rt_text IS NOT NULL THEN rs_user_id END AS rt_user_id
  FROM ordered_retweet
),
classified_lines AS (
  SELECT line_id, file_name, line_no, arrived_at, value,
    CASE WHEN value = '' THEN 'blank'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
         WHEN tweet_id IS NULL THEN 'no_id'
         WHEN text IS NULL OR language IS NULL OR timestamp_ms IS NULL
           OR user_id IS NULL OR user_name IS NULL OR followers_count IS NULL
           THEN 'incomplete'
         ELSE 'ok' END AS status,
    tweet_id, text, user_id, user_name, language, followers_count,
    CASE WHEN rt_user_id IS NOT NULL THEN rs_user_name END IS NOT NULL AS is_retweet,
    rt_user_id AS retweeted_user_id,
    rs_id AS retweeted_tweet_id,
    CASE WHEN rt_user_id IS NOT NULL THEN rs_user_name END AS retweeted_user_name,
    timestamp_ms,
    rt_text AS retweeted_text,
    deleted_id
  FROM ordered_retweet2
)"""

# The typed tweet table in drop mode, with the line columns carried along.
TWEETS_SQL = (
    CLASSIFIED_LINES_SQL
    + """,
tweets AS (
  SELECT * EXCLUDE (status, deleted_id) FROM classified_lines WHERE status = 'ok'
)"""
)

TWEET_TABLE_COLUMNS = (
    "line_id, tweet_id, text, user_id, user_name, language, followers_count, is_retweet, "
    "retweeted_user_id, retweeted_tweet_id, retweeted_user_name, timestamp_ms, retweeted_text"
)

VALIDATE_RECORDS_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT line_id, status FROM classified_lines"

INGEST_TWEETS_SQL = f"WITH {TWEETS_SQL} SELECT {TWEET_TABLE_COLUMNS} FROM tweets"

QUARANTINE_BAD_LINES_SQL = (
    f"WITH {CLASSIFIED_LINES_SQL} SELECT line_id, file_name, line_no, status, value "
    "FROM classified_lines WHERE status IN ('malformed', 'incomplete')"
)

NONEMPTY_LINES_SQL = "SELECT line_id, value FROM tweet_lines WHERE value <> ''"

VALID_TWEET_LINES_SQL = (
    f"WITH {CLASSIFIED_LINES_SQL} SELECT line_id, status FROM classified_lines "
    "WHERE status NOT IN ('blank', 'no_id')"
)

AUTHORS_SQL = f"WITH {TWEETS_SQL} SELECT line_id, user_id, user_name, followers_count FROM tweets"

RETWEET_PARTS_SQL = (
    f"WITH {TWEETS_SQL} SELECT line_id, is_retweet, retweeted_user_id, retweeted_tweet_id, "
    "retweeted_user_name, retweeted_text FROM tweets"
)

RETWEETS_ONLY_SQL = f"WITH {TWEETS_SQL} SELECT {TWEET_TABLE_COLUMNS} FROM tweets WHERE is_retweet"

TEXTS_SQL = f"WITH {TWEETS_SQL} SELECT line_id, text FROM tweets"

SPANISH_TWEETS_SQL = f"WITH {TWEETS_SQL} SELECT {TWEET_TABLE_COLUMNS} FROM tweets WHERE language = 'es'"

LANGUAGES_SQL = f"WITH {TWEETS_SQL} SELECT line_id, language FROM tweets"

INTEGER_FIELDS_SQL = (
    f"WITH {TWEETS_SQL} SELECT line_id, tweet_id, timestamp_ms, user_id, followers_count, "
    "retweeted_tweet_id, retweeted_user_id FROM tweets"
)

# Export: merging into an empty object drops the null fields.
EXPORT_TWEETS_JSON_SQL = f"""WITH {TWEETS_SQL}
SELECT line_id, json_merge_patch('{{}}', json_object(
  'tweetId', tweet_id, 'text', text, 'userId', user_id, 'userName', user_name,
  'language', language, 'followersCount', followers_count, 'isRetweeted', is_retweet,
  'retweetedUserId', retweeted_user_id, 'retweetedTweetId', retweeted_tweet_id,
  'retweetedUserName', retweeted_user_name, 'timestampMs', timestamp_ms,
  'retweetedText', retweeted_text))::VARCHAR AS json
FROM tweets"""
