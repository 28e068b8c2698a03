"""Jobs over the sample capture give what their reference SQL says."""

from __future__ import annotations

import pytest

from helpers import same_rows
from tweetscope.plans import analytics, analytics_sql, ingest, ingest_sql, maintenance, maintenance_sql, retweets, retweets_sql, words, words_sql

JOBS = [
    (analytics.vocabulary_by_language, analytics_sql.VOCABULARY_BY_LANGUAGE_SQL),
    (analytics.word_frequency_by_language, analytics_sql.WORD_FREQUENCY_BY_LANGUAGE_SQL),
    (analytics.word_frequency_by_day, analytics_sql.WORD_FREQUENCY_BY_DAY_SQL),
    (analytics.top_words_per_language, analytics_sql.TOP_WORDS_PER_LANGUAGE_SQL),
    (analytics.trending_words, analytics_sql.TRENDING_WORDS_SQL),
    (analytics.tf_idf_by_day, analytics_sql.TF_IDF_BY_DAY_SQL),
    (analytics.bigram_pmi, analytics_sql.BIGRAM_PMI_SQL),
    (analytics.word_cooccurrence, analytics_sql.WORD_COOCCURRENCE_SQL),
    (analytics.hashtag_cooccurrence, analytics_sql.HASHTAG_COOCCURRENCE_SQL),
    (analytics.url_domain_counts, analytics_sql.URL_DOMAIN_COUNTS_SQL),
    (analytics.emoji_frequency, analytics_sql.EMOJI_FREQUENCY_SQL),
    (analytics.retweeted_author_ranking, analytics_sql.RETWEETED_AUTHOR_RANKING_SQL),
    (analytics.retweet_counts_by_tweet, analytics_sql.RETWEET_COUNTS_BY_TWEET_SQL),
    (analytics.retweet_graph_edges, analytics_sql.RETWEET_GRAPH_EDGES_SQL),
    (analytics.most_retweeted_by_account_id, analytics_sql.MOST_RETWEETED_BY_ACCOUNT_ID_SQL),
    (analytics.most_retweeted_per_language, analytics_sql.MOST_RETWEETED_PER_LANGUAGE_SQL),
    (analytics.most_retweeted_per_day, analytics_sql.MOST_RETWEETED_PER_DAY_SQL),
    (analytics.top_authors_with_profiles, analytics_sql.TOP_AUTHORS_WITH_PROFILES_SQL),
    (analytics.ingest_report_by_file, analytics_sql.INGEST_REPORT_BY_FILE_SQL),
    (maintenance.most_retweeted_deduplicated, maintenance_sql.MOST_RETWEETED_DEDUPLICATED_SQL),
    (ingest.ingest_tweets, ingest_sql.INGEST_TWEETS_SQL),
    (ingest.quarantine_bad_lines, ingest_sql.QUARANTINE_BAD_LINES_SQL),
    (ingest.export_tweets_json, ingest_sql.EXPORT_TWEETS_JSON_SQL),
    (retweets.most_retweeted, retweets_sql.MOST_RETWEETED_SQL),
    (retweets.semi_join_top_users, retweets_sql.SEMI_JOIN_TOP_USERS_SQL),
    (retweets.semi_join_user_max, retweets_sql.SEMI_JOIN_USER_MAX_SQL),
    (words.bigram_frequency, words_sql.BIGRAM_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_its_sql(spark, duck, tables_dir, job, sql):
    same, difference = same_rows(job(spark, tables_dir), duck, sql)
    assert same, difference
