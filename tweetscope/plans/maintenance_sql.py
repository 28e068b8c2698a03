"""Reference SQL (DuckDB) for the maintained tables: what each table holds once
every line has been applied, whatever the split into runs."""

from __future__ import annotations

from tweetscope.plans.analytics_sql import (
    LATEST_ACCOUNT_PROFILES_SQL,
    MOST_RETWEETED_DEDUPLICATED_SQL,
    UPSERT_TWEETS_SQL,
    WORD_FREQUENCY_BY_DAY_SQL,
)
from tweetscope.plans.ingest_sql import TWEET_TABLE_COLUMNS, TWEETS_SQL

PARTITIONED_TWEET_TABLE_SQL = f"""WITH {TWEETS_SQL}
SELECT {TWEET_TABLE_COLUMNS}, CAST(epoch_ms(timestamp_ms) AS DATE) AS day FROM tweets"""

ACCOUNT_UPSERT_FROM_TWEETS_SQL = f"""WITH {TWEETS_SQL}
SELECT user_id,
  arg_max(user_name, (timestamp_ms, line_id)) AS user_name,
  arg_max(followers_count, (timestamp_ms, line_id)) AS followers_count,
  count(*) AS tweets, min(timestamp_ms) AS first_seen_ms, max(timestamp_ms) AS last_seen_ms
FROM tweets GROUP BY user_id"""

DAILY_WORD_COUNTS_MERGE_SQL = WORD_FREQUENCY_BY_DAY_SQL

INCREMENTAL_INGEST_TWEETS_SQL = f"""WITH {TWEETS_SQL}
SELECT {TWEET_TABLE_COLUMNS}, file_name FROM tweets
WHERE file_name IN (SELECT file_name FROM capture_files WHERE closed_at IS NOT NULL)"""

__all__ = [
    "ACCOUNT_UPSERT_FROM_TWEETS_SQL",
    "DAILY_WORD_COUNTS_MERGE_SQL",
    "INCREMENTAL_INGEST_TWEETS_SQL",
    "LATEST_ACCOUNT_PROFILES_SQL",
    "MOST_RETWEETED_DEDUPLICATED_SQL",
    "PARTITIONED_TWEET_TABLE_SQL",
    "UPSERT_TWEETS_SQL",
]
