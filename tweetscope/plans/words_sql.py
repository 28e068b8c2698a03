"""Reference SQL (DuckDB) for the word jobs.

`TOKENS_SQL` extends the tweet table with `toks`, each tweet's token list:
the text stripped of U+0000-U+0020 at both ends, lower-cased, split on
U+0020, and each piece stripped again.
"""

from __future__ import annotations

from tweetscope.plans.ingest_sql import TWEETS_SQL

_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _strip(expr: str) -> str:
    return _STRIP.format(x=expr)


TOKENS_SQL = (
    TWEETS_SQL
    + f""",
tokenised AS (
  SELECT *, list_transform(string_split(lower({_strip('text')}), ' '), lambda p: {_strip('p')}) AS toks
  FROM tweets
),
nonempty AS (
  SELECT *, list_filter(toks, lambda t: t <> '') AS words FROM tokenised
)"""
)

WORD_FREQUENCY_SQL = f"""WITH {TOKENS_SQL}
SELECT count(*) AS n, word FROM (SELECT unnest(toks) AS word FROM tokenised) GROUP BY word"""

WORD_FREQUENCY_ES_SQL = f"""WITH {TOKENS_SQL}
SELECT count(*) AS n, word FROM (SELECT unnest(toks) AS word FROM tokenised WHERE language = 'es')
GROUP BY word"""

BIGRAM_FREQUENCY_SQL = f"""WITH {TOKENS_SQL}
SELECT count(*) AS n, bigram FROM (
  SELECT unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS bigram
  FROM nonempty
) GROUP BY bigram"""

NORMALISED_TEXT_SQL = f"""WITH {TWEETS_SQL}
SELECT line_id, lower({_strip('text')}) AS text FROM tweets"""

TOKENS_BY_LINE_SQL = f"""WITH {TOKENS_SQL}
SELECT line_id, unnest(toks) AS word FROM tokenised"""

WORD_RECORDS_SQL = f"""WITH {TOKENS_SQL},
counts AS (SELECT count(*) AS n, word FROM (SELECT unnest(toks) AS word FROM tokenised) GROUP BY word)
SELECT unnest(string_split('(' || n || ',' || word || ')', chr(10))) AS value FROM counts"""

NORMALISED_TEXT_LINES_SQL = f"""WITH {TWEETS_SQL}
SELECT unnest(string_split(lower({_strip('text')}), chr(10))) AS value FROM tweets"""
