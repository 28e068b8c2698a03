"""Reference SQL (DuckDB) for the retweet jobs."""

from __future__ import annotations

from tweetscope.plans.ingest_sql import TWEETS_SQL

RETWEETS_SQL = (
    TWEETS_SQL
    + """,
retweets AS (SELECT * FROM tweets WHERE is_retweet)"""
)

# The winning tweets of the ten most retweeted authors, by display name.
_WINNERS_CTE = f"""{RETWEETS_SQL},
top_users AS (
  SELECT retweeted_user_name FROM retweets
  GROUP BY 1 ORDER BY count(*) DESC, retweeted_user_name LIMIT 10
),
p AS (
  SELECT count(*) AS n, retweeted_user_name, retweeted_text FROM retweets
  WHERE retweeted_user_name IN (SELECT retweeted_user_name FROM top_users)
  GROUP BY 2, 3
),
winners AS (
  SELECT * FROM p
  WHERE n = (SELECT max(n) FROM p q WHERE q.retweeted_user_name = p.retweeted_user_name)
)"""

MOST_RETWEETED_SQL = f"WITH {_WINNERS_CTE} SELECT * FROM winners"

# The lines of the `(n,(name,text))` file: texts may hold line feeds.
TOP_TWEET_RECORDS_SQL = f"""WITH {_WINNERS_CTE}
SELECT unnest(string_split(
  '(' || n || ',(' || retweeted_user_name || ',' || retweeted_text || '))', chr(10))) AS value
FROM winners"""

COUNT_RETWEETS_BY_USER_SQL = f"""WITH {RETWEETS_SQL}
SELECT retweeted_user_name, count(*) AS n FROM retweets GROUP BY 1"""

RANK_USERS_SQL = f"""WITH {RETWEETS_SQL}
SELECT count(*) AS n, retweeted_user_name FROM retweets GROUP BY 2"""

COUNT_RETWEETS_BY_TWEET_SQL = f"""WITH {RETWEETS_SQL}
SELECT retweeted_user_name, retweeted_text, count(*) AS n FROM retweets GROUP BY 1, 2"""

RANK_TOP_TWEETS_SQL = f"""WITH {RETWEETS_SQL}
SELECT count(*) AS n, retweeted_user_name, retweeted_text FROM retweets GROUP BY 2, 3"""

MAX_RETWEETS_BY_USER_SQL = f"""WITH {RETWEETS_SQL}
SELECT retweeted_user_name, max(n) AS n FROM (
  SELECT retweeted_user_name, count(*) AS n FROM retweets GROUP BY retweeted_user_name, retweeted_text
) GROUP BY 1"""

TOP_USERS_SQL = f"""WITH {RETWEETS_SQL}
SELECT retweeted_user_name FROM retweets
GROUP BY 1 ORDER BY count(*) DESC, retweeted_user_name LIMIT 10"""

SEMI_JOIN_TOP_USERS_SQL = f"""WITH {RETWEETS_SQL},
top_users AS (
  SELECT retweeted_user_name FROM retweets
  GROUP BY 1 ORDER BY count(*) DESC, retweeted_user_name LIMIT 10
)
SELECT line_id, retweeted_user_name, retweeted_text FROM retweets
WHERE retweeted_user_name IN (SELECT retweeted_user_name FROM top_users)"""

SEMI_JOIN_USER_MAX_SQL = f"""WITH {RETWEETS_SQL},
p AS (SELECT count(*) AS n, retweeted_user_name, retweeted_text FROM retweets GROUP BY 2, 3)
SELECT retweeted_user_name, retweeted_text, n FROM p
WHERE n = (SELECT max(n) FROM p q WHERE q.retweeted_user_name = p.retweeted_user_name)"""

