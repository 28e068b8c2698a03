"""Model jobs over the capture: language identification, retweet popularity,
topics and word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.operators import models as m
from tweetscope.operators.tables import keep_last
from tweetscope.operators.topic_model import TopicModel
from tweetscope.plans.common import snapshots, stored, tweets
from tweetscope.session import shared_folder


def language_identification_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, predicted) for held-out own tweets (every tenth line id).

    The model learns character n-grams of the other labelled tweets.
    """
    labelled = m.language_training_rows(tweets(spark, tables_dir))
    held = F.col("line_id") % 10 == 0
    return m.identify_languages(labelled.where(~held), labelled.where(held))


def retweet_popularity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tweet_id, author_id, split, retweets, predicted) for every original tweet."""
    lookups = snapshots(spark, tables_dir).select(
        "user_id", "followers_count", "verified", "taken_at", "snapshot_id"
    )
    profiles = keep_last(lookups, "user_id", ["taken_at", "snapshot_id"])
    examples = m.popularity_examples(tweets(spark, tables_dir), profiles)
    return m.predict_popularity(stored(examples, "popularity_examples"))


def retweet_popularity_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity model's error on held-out tweets beside that of predicting the mean."""
    return m.popularity_error(retweet_popularity_model(spark, tables_dir))


def _worded_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(tweets(spark, tables_dir).select("line_id", "user_id", "timestamp_ms", "text"), "tweet_texts")


def _topics(spark: SparkSession, captured: DataFrame, k: int) -> TopicModel | None:
    """Both topic jobs share one model of a capture, kept in the shared folder."""
    return m.shared_topics(spark, f"{shared_folder(spark)}/topic-models", captured, k)


def topic_clusters(spark: SparkSession, tables_dir: str, k: int = m.TOPICS) -> DataFrame:
    """(topic, tweets, terms): what the capture's tweets talk about."""
    captured = _worded_tweets(spark, tables_dir)
    return m.topic_clusters(captured, _topics(spark, captured, k))


def topic_assignments(spark: SparkSession, tables_dir: str, k: int = m.TOPICS) -> DataFrame:
    """(line_id, user_id, day, topic, probability): every tweet's most probable one of `topic_clusters`."""
    captured = _worded_tweets(spark, tables_dir)
    return m.assign_topics(captured, _topics(spark, captured, k))


def word_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, vector) for every word used at least five times."""
    return m.word_embeddings(tweets(spark, tables_dir))


def nearest_words(spark: SparkSession, tables_dir: str, word: str | None = None, k: int = 10) -> DataFrame:
    """(position, word, similarity): words used like `word`, by default the leading Spanish one."""
    captured = stored(tweets(spark, tables_dir).select("text", "language", "is_retweet"), "tweet_texts")
    given = m.leading_word(captured, "es") if word is None else word
    return m.nearest_words(stored(m.word_embeddings(captured), "word_vectors"), given, k)
