"""Analytics jobs over the capture tables.

Each function takes the folder of capture tables and returns a lazy
DataFrame; see the operator modules for how each result is computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.operators import accounts as acc
from tweetscope.operators import active_accounts as active
from tweetscope.operators import activity as act
from tweetscope.operators import approx as apx
from tweetscope.operators import bursts, reach, search
from tweetscope.operators import retweets as rt
from tweetscope.operators import similar_texts as alike
from tweetscope.operators import words as wd
from tweetscope.operators.ingest import validate_records
from tweetscope.plans.common import lines, retweets, snapshots, stored, tweets
from tweetscope.session import ensure_checkpoint_dir, run_folder
from tweetscope.sources.tables import read_table

# Activity over time


def hourly_tweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.hourly_tweet_counts(tweets(spark, tables_dir))


def daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.daily_active_accounts(tweets(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.user_activity_summary(tweets(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.user_sessions(tweets(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tweets(spark, tables_dir, keep=("line_id", "file_name", "arrived_at"))
    return act.late_arrivals(t)


def duplicate_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tweets(spark, tables_dir, keep=("line_id", "arrived_at", "value"))
    return act.duplicate_captures(t)


def capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.capture_gaps(lines(spark, tables_dir))


def ingest_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = validate_records(lines(spark, tables_dir))
    return act.ingest_report_by_file(classified, read_table(spark, tables_dir, "capture_files"))


def track_term_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter term of the collectors brings in, alone and with others."""
    files = read_table(spark, tables_dir, "capture_files")
    return act.track_term_yield(tweets(spark, tables_dir, keep=("file_name",)), files)


# Languages and text


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = read_table(spark, tables_dir, "language_codes")
    return act.language_report(tweets(spark, tables_dir), codes)


def retweet_share_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.retweet_share_by_language(tweets(spark, tables_dir))


def tweet_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.tweet_length_stats(tweets(spark, tables_dir))


def identical_text_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.identical_text_campaigns(tweets(spark, tables_dir))


def vocabulary_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.vocabulary_by_language(tweets(spark, tables_dir))


def word_frequency_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_frequency_by_language(tweets(spark, tables_dir))


def word_frequency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_frequency_by_day(tweets(spark, tables_dir))


def top_words_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.top_words_per_language(word_frequency_by_language(spark, tables_dir))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.trending_words(stored(word_frequency_by_day(spark, tables_dir), "day_words"))


def tf_idf_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.tf_idf_by_day(stored(word_frequency_by_day(spark, tables_dir), "day_words"))


def bigram_pmi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.bigram_pmi(stored(wd.adjacent_word_counts(tweets(spark, tables_dir)), "word_pairs"))


def word_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_cooccurrence(stored(tweets(spark, tables_dir).select("line_id", "text"), "texts"))


def hashtag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.hashtag_frequency(tweets(spark, tables_dir))


def mention_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.mention_frequency(tweets(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.hashtag_cooccurrence(tweets(spark, tables_dir))


def url_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.url_domain_counts(tweets(spark, tables_dir))


def emoji_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.emoji_frequency(tweets(spark, tables_dir))


# Retweets


def retweeted_author_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.retweeted_author_ranking(retweets(spark, tables_dir, keep=()))


def retweet_counts_by_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.retweet_counts_by_tweet(retweets(spark, tables_dir, keep=()))


def author_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.author_reach(retweets(spark, tables_dir))


def top_retweeters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.top_retweeters(retweets(spark, tables_dir))


def retweet_cascade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.retweet_cascade_stats(stored(rt.retweets_by_time(retweets(spark, tables_dir)), "retweet_times"))


def original_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every original tweet, also those that reached the capture only inside retweets."""
    return rt.original_tweets(tweets(spark, tables_dir, keep=("line_id", "arrived_at")))


def coordinated_retweeters(
    spark: SparkSession, tables_dir: str, window_ms: int = 60_000, min_tweets: int = 2
) -> DataFrame:
    """Pairs of accounts that repeatedly retweet the same tweets at about the same time."""
    by_time = stored(rt.retweets_by_time(retweets(spark, tables_dir)), "retweet_times")
    return rt.coordinated_retweeters(by_time, window_ms, min_tweets)


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of retweeted accounts by how many accounts retweet both."""
    return rt.audience_overlap(stored(rt.audiences(retweets(spark, tables_dir)), "audiences"))


def joint_reach_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The accounts whose retweeters together are the most, chosen one after another."""
    return reach.joint_reach_authors(stored(rt.audiences(retweets(spark, tables_dir)), "audiences"), k)


def mention_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which accounts address which in their own tweets, handles resolved to accounts."""
    posted = tweets(spark, tables_dir, keep=("line_id", "value"))
    return reach.mention_graph(posted, snapshots(spark, tables_dir))


def retweet_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.retweet_graph_edges(retweets(spark, tables_dir))


def most_retweeted_by_account_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.most_retweeted_by_account_id(
        stored(rt.count_retweets_by_id(retweets(spark, tables_dir)), "retweet_counts")
    )


def most_retweeted_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.most_retweeted_per_group(retweets(spark, tables_dir), "language", k=3)


def most_retweeted_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tweetscope.functions.time import utc_day

    dated = retweets(spark, tables_dir).withColumn("day", utc_day(F.col("timestamp_ms")))
    return rt.most_retweeted_per_group(dated, "day", k=10)


def top_authors_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = rt.top_authors_by_id(retweets(spark, tables_dir), k=10)
    return acc.top_authors_with_profiles(top, acc.latest_profiles(snapshots(spark, tables_dir)))


# Accounts


def renamed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.renamed_accounts(tweets(spark, tables_dir))


def shared_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.shared_display_names(tweets(spark, tables_dir))


def account_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.account_name_history(snapshots(spark, tables_dir))


def follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.follower_growth(snapshots(spark, tables_dir))


def tweet_author_profile_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = tweets(spark, tables_dir).select("line_id", "user_id", "timestamp_ms", "followers_count")
    return acc.profile_asof(stored(timed, "tweet_times"), snapshots(spark, tables_dir))


# Approximate aggregates and sampling


def approx_distinct_accounts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apx.approx_distinct_accounts_by_language(tweets(spark, tables_dir))


def approx_distinct_words_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apx.approx_distinct_words_per_day(tweets(spark, tables_dir))


def approx_tweet_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apx.approx_tweet_length_quantiles(tweets(spark, tables_dir))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apx.heavy_hitter_words(tweets(spark, tables_dir))


def sample_tweets_by_language(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """About one tweet in a hundred, drawn independently within every language."""
    return apx.sample_by_key(tweets(spark, tables_dir), "line_id", 0.01, seed)


# Bursts, search and ranges of days


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each hashtag was used far above its usual share of tweets."""
    texts = stored(tweets(spark, tables_dir).select("timestamp_ms", "text"), "tweet_texts")
    hourly = stored(bursts.tweets_per_hour(texts), "hourly_tweets")
    return bursts.hashtag_bursts(hourly, stored(bursts.hashtags_per_hour(texts), "hourly_hashtags"))


def tweet_search(spark: SparkSession, tables_dir: str, query: str = "#FestiVoz2026 #GranFinal", k: int = 10) -> DataFrame:
    """Index the capture's original tweets, then find those that fit a query best.

    For further searches call `search_tweets` on the index's folder.
    """
    folder = run_folder(spark, "search-index")
    search.build_search_index(stored(original_tweets(spark, tables_dir).select("tweet_id", "text"), "originals"), folder)
    return search.search_tweets(spark, folder, query, k)


def active_accounts_between(
    spark: SparkSession, tables_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """Distinct accounts of every range of days, or of one, from a summary per day."""
    root = run_folder(spark, "active-accounts")
    active.add_active_accounts(spark, root, tweets(spark, tables_dir))
    return active.active_accounts_between(spark, root, first_day, last_day)


def similar_text_campaigns(spark: SparkSession, tables_dir: str, min_accounts: int = 3) -> DataFrame:
    """Nearly identical original texts that several accounts posted."""
    ensure_checkpoint_dir(spark)
    posts = stored(alike.compared_posts(tweets(spark, tables_dir)), "compared_posts")
    return alike.similar_text_campaigns(spark, posts, min_accounts)
