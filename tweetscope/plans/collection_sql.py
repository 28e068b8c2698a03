"""Reference SQL (DuckDB) for the research collection and the daily text archives."""

from __future__ import annotations

from tweetscope.plans.analytics_sql import UPSERT_TWEETS_SQL
from tweetscope.plans.ingest_sql import CLASSIFIED_LINES_SQL

RESEARCH_COLLECTION_SQL = rf"""WITH {CLASSIFIED_LINES_SQL},
deleted AS (SELECT deleted_id FROM classified_lines WHERE deleted_id IS NOT NULL),
kept AS (
  SELECT *, regexp_replace(language, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code FROM ({UPSERT_TWEETS_SQL})
  WHERE tweet_id NOT IN (FROM deleted) AND coalesce(retweeted_tweet_id NOT IN (FROM deleted), true)
)
SELECT tweet_id, user_id, user_name, timestamp_ms, is_retweet,
  CASE WHEN is_retweet THEN retweeted_tweet_id END AS original_id,
  CASE WHEN is_retweet THEN retweeted_user_id END AS original_user_id,
  CASE WHEN is_retweet THEN retweeted_text ELSE text END AS full_text,
  code AS language, (SELECT min(name) FROM language_codes c WHERE c.code = kept.code) AS language_name
FROM kept"""

# A carriage return at a value's end joins the line feed written after it.
DAILY_CAPTURE_ARCHIVE_SQL = r"""WITH split AS (
  SELECT CAST(arrived_at AS DATE) AS day, arrived_at, line_id,
    string_split_regex(regexp_replace(value, '\r$', ''), '\r\n|\r|\n') AS parts
  FROM tweet_lines
), parts AS (
  SELECT day, arrived_at, line_id, unnest(parts) AS value, generate_subscripts(parts, 1) AS part FROM split
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY arrived_at, line_id, part) AS position, value FROM parts"""
