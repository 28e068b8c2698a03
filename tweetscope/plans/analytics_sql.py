"""Reference SQL (DuckDB) for the analytics jobs, over the capture tables."""

from __future__ import annotations

from tweetscope.plans.ingest_sql import CLASSIFIED_LINES_SQL, TWEET_TABLE_COLUMNS, TWEETS_SQL
from tweetscope.plans.retweets_sql import RANK_TOP_TWEETS_SQL, RANK_USERS_SQL, RETWEETS_SQL
from tweetscope.plans.words_sql import TOKENS_SQL

_DAY = "CAST(epoch_ms(timestamp_ms) AS DATE)"
_NORM_TEXT = r"lower(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))"

HOURLY_TWEET_COUNTS_SQL = f"""WITH {TWEETS_SQL}
SELECT epoch_ms(timestamp_ms - (timestamp_ms % 3600000)) AS hour, count(*) AS tweets,
  count(*) FILTER (WHERE is_retweet) AS retweets, count(DISTINCT user_id) AS accounts
FROM tweets GROUP BY 1"""

DAILY_ACTIVE_ACCOUNTS_SQL = f"""WITH {TWEETS_SQL},
d AS (SELECT DISTINCT user_id, {_DAY} AS day FROM tweets),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY 1)
SELECT d.day, count(*) AS accounts, count(*) FILTER (WHERE d.day = f.first_day) AS new_accounts
FROM d JOIN f USING (user_id) GROUP BY 1"""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {TWEETS_SQL}
SELECT user_id, count(*) AS tweets, count(*) FILTER (WHERE is_retweet) AS retweets,
  count(*) FILTER (WHERE NOT is_retweet) AS originals, min(timestamp_ms) AS first_ms,
  max(timestamp_ms) AS last_ms, count(DISTINCT {_DAY}) AS active_days,
  arg_max(user_name, (timestamp_ms, line_id)) AS user_name
FROM tweets GROUP BY 1"""

USER_SESSIONS_SQL = f"""WITH {TWEETS_SQL},
o AS (SELECT user_id, timestamp_ms AS ts,
        lag(timestamp_ms) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS prev FROM tweets),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(ts) AS start_ms, max(ts) AS end_ms, count(*) AS tweets FROM s GROUP BY user_id, sid"""

LATE_ARRIVALS_SQL = f"""WITH {TWEETS_SQL}
SELECT line_id, tweet_id, file_name, epoch_us(arrived_at) // 1000 - timestamp_ms AS lag_ms FROM tweets
WHERE epoch_us(arrived_at) // 1000 - timestamp_ms > 600000"""

DUPLICATE_CAPTURES_SQL = f"""WITH {TWEETS_SQL}
SELECT tweet_id, count(*) AS copies, count(DISTINCT value) = 1 AS identical,
  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM tweets GROUP BY 1 HAVING count(*) >= 2"""

CAPTURE_GAPS_SQL = """SELECT collector, gap_start, gap_end, seconds FROM (
  SELECT split_part(file_name, '/', 1) AS collector, lag(arrived_at) OVER w AS gap_start,
    arrived_at AS gap_end, (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER w)) / 1e6 AS seconds
  FROM tweet_lines WINDOW w AS (PARTITION BY split_part(file_name, '/', 1) ORDER BY arrived_at)
) WHERE seconds > 300"""

INGEST_REPORT_BY_FILE_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
pf AS (
  SELECT file_name, count(*) AS lines,
    count(*) FILTER (WHERE status = 'blank') AS blank,
    count(*) FILTER (WHERE status = 'malformed') AS malformed,
    count(*) FILTER (WHERE status = 'no_id') AS no_id,
    count(*) FILTER (WHERE status = 'incomplete') AS incomplete,
    count(*) FILTER (WHERE status = 'ok') AS ok,
    count(*) FILTER (WHERE status = 'ok' AND is_retweet) AS retweets,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
  FROM classified_lines GROUP BY 1
)
SELECT coalesce(pf.file_name, cf.file_name) AS file_name, coalesce(lines, 0) AS lines,
  coalesce(blank, 0) AS blank, coalesce(malformed, 0) AS malformed, coalesce(no_id, 0) AS no_id,
  coalesce(incomplete, 0) AS incomplete, coalesce(ok, 0) AS ok, coalesce(retweets, 0) AS retweets,
  first_arrival, last_arrival, cf.file_name IS NOT NULL AS in_manifest,
  CASE WHEN cf.file_name IS NOT NULL THEN cf.closed_at IS NOT NULL END AS closed, cf.close_reason
FROM pf FULL OUTER JOIN capture_files cf ON pf.file_name = cf.file_name"""

APPLY_DELETE_NOTICES_SQL = f"""WITH {TWEETS_SQL}
SELECT {TWEET_TABLE_COLUMNS} FROM tweets
WHERE tweet_id NOT IN (SELECT deleted_id FROM classified_lines WHERE deleted_id IS NOT NULL)"""

LANGUAGE_REPORT_SQL = f"""WITH {TWEETS_SQL}
SELECT t.language, count(*) AS tweets, any_value(c.name) AS name, any_value(c.script) AS script,
  any_value(c.code) IS NOT NULL AS known
FROM tweets t LEFT JOIN language_codes c ON c.code = t.language GROUP BY t.language"""

RETWEET_SHARE_BY_LANGUAGE_SQL = f"""WITH {TWEETS_SQL}
SELECT language, count(*) AS tweets, count(*) FILTER (WHERE is_retweet) AS retweets,
  (count(*) FILTER (WHERE is_retweet))::DOUBLE / count(*) AS share
FROM tweets GROUP BY 1"""

TWEET_LENGTH_STATS_SQL = f"""WITH {TOKENS_SQL}
SELECT language, count(*) AS tweets, avg(length(text)) AS avg_chars, max(length(text)) AS max_chars,
  avg(len(toks)) AS avg_tokens, max(len(toks)) AS max_tokens
FROM tokenised GROUP BY 1"""

IDENTICAL_TEXT_CAMPAIGNS_SQL = f"""WITH {TWEETS_SQL},
o AS (SELECT {_NORM_TEXT} AS t, user_id, timestamp_ms FROM tweets WHERE NOT is_retweet)
SELECT t AS text, count(DISTINCT user_id) AS accounts, count(*) AS tweets, min(timestamp_ms) AS first_ms
FROM o WHERE t <> '' GROUP BY 1 HAVING count(DISTINCT user_id) >= 3"""

VOCABULARY_BY_LANGUAGE_SQL = f"""WITH {TOKENS_SQL},
v AS (SELECT language, count(DISTINCT w) AS vocabulary
      FROM (SELECT language, unnest(words) AS w FROM nonempty) GROUP BY 1)
SELECT t.language, count(*) AS tweets, sum(len(toks))::BIGINT AS tokens,
  coalesce(any_value(v.vocabulary), 0) AS vocabulary,
  sum(len(toks) - len(words))::BIGINT AS empty_tokens
FROM nonempty t LEFT JOIN v USING (language) GROUP BY t.language"""

_BY_LANGUAGE = """by_language AS (
  SELECT language, word, count(*) AS n
  FROM (SELECT language, unnest(toks) AS word FROM tokenised) GROUP BY 1, 2
)"""

_BY_DAY = f"""by_day AS (
  SELECT day, word, count(*) AS n
  FROM (SELECT {_DAY} AS day, unnest(toks) AS word FROM tokenised) GROUP BY 1, 2
)"""

WORD_FREQUENCY_BY_LANGUAGE_SQL = f"WITH {TOKENS_SQL}, {_BY_LANGUAGE} SELECT * FROM by_language"

WORD_FREQUENCY_BY_DAY_SQL = f"WITH {TOKENS_SQL}, {_BY_DAY} SELECT * FROM by_day"

TOP_WORDS_PER_LANGUAGE_SQL = f"""WITH {TOKENS_SQL}, {_BY_LANGUAGE},
r AS (SELECT language, row_number() OVER (PARTITION BY language ORDER BY n DESC, word) AS position,
        word, n FROM by_language WHERE word <> '')
SELECT * FROM r WHERE position <= 20"""

TRENDING_WORDS_SQL = f"""WITH {TOKENS_SQL}, {_BY_DAY},
bd AS (SELECT * FROM by_day WHERE word <> ''),
sc AS (
  SELECT a.day, a.word, a.n, coalesce(b.n, 0) AS prev,
    (a.n + 1)::DOUBLE / (coalesce(b.n, 0) + 1) AS score
  FROM bd a LEFT JOIN bd b ON b.word = a.word AND b.day = a.day - 1
  WHERE a.n >= 10 AND a.day > (SELECT min(day) FROM bd)
),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS position,
        word, n, prev, score FROM sc)
SELECT * FROM r WHERE position <= 10"""

TF_IDF_BY_DAY_SQL = f"""WITH {TOKENS_SQL}, {_BY_DAY},
bd AS (SELECT * FROM by_day WHERE word <> ''),
tot AS (SELECT day, sum(n) AS total FROM bd GROUP BY 1),
df AS (SELECT word, count(*) AS df FROM bd GROUP BY 1)
SELECT bd.day, bd.word, bd.n, bd.n / tot.total AS tf,
  bd.n / tot.total * ln((SELECT count(DISTINCT day) FROM bd) / df.df) AS tfidf
FROM bd JOIN tot USING (day) JOIN df USING (word)"""

BIGRAM_PMI_SQL = f"""WITH {TOKENS_SQL},
u AS (SELECT w, count(*) AS c FROM (SELECT unnest(words) AS w FROM nonempty) GROUP BY 1),
b AS (SELECT bigram, count(*) AS n FROM (
  SELECT unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS bigram
  FROM nonempty) GROUP BY 1)
SELECT bigram, n, ln((n / (SELECT sum(n) FROM b)) /
  ((ua.c / (SELECT sum(c) FROM u)) * (ub.c / (SELECT sum(c) FROM u)))) AS pmi
FROM b JOIN u ua ON ua.w = split_part(bigram, ' ', 1) JOIN u ub ON ub.w = split_part(bigram, ' ', 2)
WHERE n >= 10"""

WORD_COOCCURRENCE_SQL = f"""WITH {TOKENS_SQL},
e AS (SELECT DISTINCT line_id, unnest(words) AS w FROM nonempty)
SELECT a.w AS word_a, b.w AS word_b, count(*) AS tweets
FROM e a JOIN e b ON a.line_id = b.line_id AND a.w < b.w
GROUP BY 1, 2 HAVING count(*) >= 20"""

_TAGS = """{name} AS (
  SELECT line_id, unnest(list_filter(list_transform(list_filter(toks, lambda t: starts_with(t, '{prefix}')),
    lambda t: rtrim(t, '.,!?:;…''")')), lambda t: length(t) > 1)) AS tag
  FROM tokenised
)"""

HASHTAG_FREQUENCY_SQL = f"""WITH {TOKENS_SQL}, {_TAGS.format(name='tags', prefix='#')}
SELECT count(*) AS n, tag AS hashtag FROM tags GROUP BY 2"""

MENTION_FREQUENCY_SQL = f"""WITH {TOKENS_SQL}, {_TAGS.format(name='tags', prefix='@')}
SELECT count(*) AS n, tag AS mention FROM tags GROUP BY 2"""

HASHTAG_COOCCURRENCE_SQL = f"""WITH {TOKENS_SQL}, {_TAGS.format(name='tags', prefix='#')},
e AS (SELECT DISTINCT line_id, tag FROM tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tweets
FROM e a JOIN e b ON a.line_id = b.line_id AND a.tag < b.tag GROUP BY 1, 2"""

URL_DOMAIN_COUNTS_SQL = f"""WITH {TOKENS_SQL},
l AS (SELECT line_id, unnest(list_filter(list_transform(
        list_filter(toks, lambda t: starts_with(t, 'http://') OR starts_with(t, 'https://')),
        lambda t: regexp_extract(t, '^https?://([^/?#]*)', 1)), lambda h: h <> '')) AS host
      FROM tokenised)
SELECT host, count(*) AS n, count(DISTINCT line_id) AS tweets FROM l GROUP BY 1"""

EMOJI_FREQUENCY_SQL = f"""WITH {TWEETS_SQL},
e AS (SELECT line_id, unnest(regexp_extract_all(text, '[\\x{{1F300}}-\\x{{1FAFF}}\\x{{2600}}-\\x{{27BF}}]')) AS emoji
      FROM tweets)
SELECT emoji, count(*) AS n, count(DISTINCT line_id) AS tweets FROM e GROUP BY 1"""

RETWEETED_AUTHOR_RANKING_SQL = RANK_USERS_SQL

RETWEET_COUNTS_BY_TWEET_SQL = RANK_TOP_TWEETS_SQL

AUTHOR_REACH_SQL = f"""WITH {RETWEETS_SQL},
p AS (SELECT retweeted_user_id, user_id, count(*) AS n, max(followers_count) AS f
      FROM retweets GROUP BY 1, 2)
SELECT retweeted_user_id, sum(n)::BIGINT AS retweets, count(*) AS retweeters, sum(f)::BIGINT AS reach
FROM p GROUP BY 1"""

TOP_RETWEETERS_SQL = f"""WITH {RETWEETS_SQL}
SELECT user_id, count(*) AS n, count(DISTINCT retweeted_user_id) AS distinct_authors,
  arg_max(user_name, (timestamp_ms, line_id)) AS user_name
FROM retweets GROUP BY 1 ORDER BY n DESC, user_id LIMIT 100"""

RETWEET_CASCADE_STATS_SQL = f"""WITH {RETWEETS_SQL},
s AS (SELECT retweeted_tweet_id, min(retweeted_user_id) AS retweeted_user_id, count(*) AS retweets,
        count(DISTINCT user_id) AS retweeters, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
      FROM retweets GROUP BY 1)
SELECT s.*, (SELECT count(*) FROM retweets r WHERE r.retweeted_tweet_id = s.retweeted_tweet_id
             AND r.timestamp_ms < s.first_ms + 3600000) AS first_hour
FROM s"""

RETWEET_GRAPH_EDGES_SQL = f"""WITH {RETWEETS_SQL}
SELECT user_id, retweeted_user_id, count(*) AS n FROM retweets GROUP BY 1, 2"""

MOST_RETWEETED_BY_ACCOUNT_ID_SQL = f"""WITH {RETWEETS_SQL},
c AS (SELECT retweeted_user_id, retweeted_tweet_id, count(*) AS n,
        arg_max(retweeted_user_name, (timestamp_ms, line_id)) AS retweeted_user_name,
        arg_max(retweeted_text, (timestamp_ms, line_id)) AS retweeted_text
      FROM retweets GROUP BY 1, 2),
top AS (SELECT retweeted_user_id FROM retweets GROUP BY 1 ORDER BY count(*) DESC, retweeted_user_id LIMIT 10)
SELECT n, retweeted_user_id, retweeted_tweet_id, retweeted_user_name, retweeted_text FROM c
WHERE retweeted_user_id IN (SELECT retweeted_user_id FROM top)
  AND n = (SELECT max(n) FROM c c2 WHERE c2.retweeted_user_id = c.retweeted_user_id)"""


def _per_group_most_retweeted(group_expr: str, group: str, k: int, source: str = "retweets") -> str:
    return f"""c AS (SELECT {group_expr} AS {group}, retweeted_user_name, retweeted_text, count(*) AS n
      FROM {source} GROUP BY 1, 2, 3),
a AS (SELECT {group}, retweeted_user_name, max(n) AS best,
        row_number() OVER (PARTITION BY {group} ORDER BY sum(n) DESC, retweeted_user_name) AS rk
      FROM c GROUP BY 1, 2)
SELECT c.{group}, c.n, c.retweeted_user_name, c.retweeted_text
FROM c JOIN a USING ({group}, retweeted_user_name) WHERE a.rk <= {k} AND c.n = a.best"""


MOST_RETWEETED_PER_LANGUAGE_SQL = (
    f"WITH {RETWEETS_SQL}, {_per_group_most_retweeted('language', 'language', 3)}"
)

MOST_RETWEETED_PER_DAY_SQL = f"WITH {RETWEETS_SQL}, {_per_group_most_retweeted(_DAY, 'day', 10)}"

_DEDUPED = """deduped AS (
  SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY arrived_at, line_id) = 1
)"""

UPSERT_TWEETS_SQL = f"WITH {TWEETS_SQL}, {_DEDUPED} SELECT {TWEET_TABLE_COLUMNS}, arrived_at FROM deduped"

MOST_RETWEETED_DEDUPLICATED_SQL = f"""WITH {TWEETS_SQL}, {_DEDUPED},
r AS (SELECT * FROM deduped WHERE is_retweet),
top_users AS (SELECT retweeted_user_name FROM r GROUP BY 1 ORDER BY count(*) DESC, retweeted_user_name LIMIT 10),
p AS (SELECT count(*) AS n, retweeted_user_name, retweeted_text FROM r
      WHERE retweeted_user_name IN (SELECT retweeted_user_name FROM top_users) GROUP BY 2, 3)
SELECT * FROM p WHERE n = (SELECT max(n) FROM p q WHERE q.retweeted_user_name = p.retweeted_user_name)"""

_SNAPSHOTS = "snaps AS (SELECT DISTINCT * FROM account_snapshots)"

_LATEST = """latest AS (
  SELECT * FROM snaps QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY taken_at DESC, snapshot_id DESC) = 1
)"""

LATEST_ACCOUNT_PROFILES_SQL = f"""WITH {_SNAPSHOTS}, {_LATEST}
SELECT user_id, snapshot_id, screen_name, display_name, followers_count, taken_at FROM latest"""

TOP_AUTHORS_WITH_PROFILES_SQL = f"""WITH {RETWEETS_SQL}, {_SNAPSHOTS}, {_LATEST},
top AS (SELECT retweeted_user_id, count(*) AS n FROM retweets GROUP BY 1 ORDER BY n DESC, retweeted_user_id LIMIT 10)
SELECT top.retweeted_user_id, top.n, latest.display_name, latest.screen_name, latest.followers_count
FROM top LEFT JOIN latest ON latest.user_id = top.retweeted_user_id"""

_SIGHTINGS = """sightings AS (
  SELECT user_id, user_name AS name FROM tweets
  UNION ALL
  SELECT retweeted_user_id, retweeted_user_name FROM tweets
  WHERE retweeted_user_id IS NOT NULL AND retweeted_user_name IS NOT NULL
)"""

RENAMED_ACCOUNTS_SQL = f"""WITH {TWEETS_SQL}, {_SIGHTINGS}
SELECT user_id, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name) AS n_names
FROM sightings GROUP BY 1 HAVING count(DISTINCT name) >= 2"""

SHARED_DISPLAY_NAMES_SQL = f"""WITH {TWEETS_SQL}, {_SIGHTINGS}
SELECT name AS display_name, count(DISTINCT user_id) AS accounts, count(*) AS sightings
FROM sightings GROUP BY 1 HAVING count(DISTINCT user_id) >= 2"""

ACCOUNT_NAME_HISTORY_SQL = f"""WITH {_SNAPSHOTS},
o AS (SELECT user_id, display_name, taken_at, snapshot_id, lag(display_name) OVER w AS prev,
        row_number() OVER w AS rn
      FROM snaps WINDOW w AS (PARTITION BY user_id ORDER BY taken_at, snapshot_id)),
r AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM display_name THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY taken_at, snapshot_id ROWS UNBOUNDED PRECEDING) AS run FROM o),
g AS (SELECT user_id, run, any_value(display_name) AS display_name, min(taken_at) AS valid_from
      FROM r GROUP BY 1, 2)
SELECT user_id, display_name, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to
FROM g"""

FOLLOWER_GROWTH_SQL = f"""WITH {_SNAPSHOTS},
c AS (SELECT * FROM snaps WHERE followers_count IS NOT NULL),
g AS (SELECT user_id, arg_min(followers_count, (taken_at, snapshot_id)) AS first_followers,
        arg_max(followers_count, (taken_at, snapshot_id)) AS last_followers, count(*) AS lookups,
        min(taken_at) AS first_at, max(taken_at) AS last_at
      FROM c GROUP BY 1)
SELECT user_id, first_followers, last_followers, last_followers - first_followers AS delta, lookups,
  first_at, last_at FROM g"""

TWEET_AUTHOR_PROFILE_ASOF_SQL = f"""WITH {TWEETS_SQL}, {_SNAPSHOTS},
m AS (
  SELECT t.line_id, t.user_id, s.snapshot_id, s.followers_count AS snapshot_followers,
    t.followers_count AS tweet_followers,
    row_number() OVER (PARTITION BY t.line_id ORDER BY s.taken_at DESC NULLS LAST,
                       s.snapshot_id DESC NULLS LAST) AS rn
  FROM tweets t LEFT JOIN snaps s ON s.user_id = t.user_id AND epoch_us(s.taken_at) <= t.timestamp_ms * 1000
)
SELECT line_id, user_id, snapshot_id, snapshot_followers, tweet_followers FROM m WHERE rn = 1"""
