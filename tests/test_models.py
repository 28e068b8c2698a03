"""Learned models: held-out accuracy and structural checks on the sample capture."""

from __future__ import annotations

from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.operators import models as m
from tweetscope.plans import models as jobs
from tweetscope.plans.common import tweets


def test_language_model_held_out_accuracy(spark, tables_dir):
    pred = jobs.language_identification_model(spark, tables_dir)
    truth = tweets(spark, tables_dir).select("line_id", "language")
    row = pred.join(truth, "line_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("language")).cast("double")).alias("accuracy"),
    ).first()
    held = m.language_training_rows(tweets(spark, tables_dir)).where(F.col("line_id") % 10 == 0)
    assert row["n"] == held.count() > 0
    assert row["accuracy"] >= 0.85


def test_characters_keep_every_character(spark):
    df = spark.createDataFrame([("añb ",)], "t string")
    got = df.select(m.characters(F.col("t")).alias("c")).first()["c"]
    assert got == [" ", "a", "ñ", "b", " ", " "]


def test_word_vectors_cover_frequent_words(spark, small_tables_dir):
    vectors = jobs.word_embeddings(spark, small_tables_dir)
    rows = vectors.collect()
    assert rows and all(len(r.vector) == 200 for r in rows)
    near = m.nearest_words(vectors, rows[0].word, 5).collect()
    assert len(near) == 5 and all(-1.0001 <= r.similarity <= 1.0001 for r in near)


def test_nearest_words_by_hand(spark):
    vectors = spark.createDataFrame(
        [("sol", [1.0, 0.0]), ("luz", [0.6, 0.8]), ("mar", [0.6, -0.8]), ("no", [-1.0, 0.0]), ("día", [0.8, 0.6])],
        "word string, vector array<double>",
    )
    near = m.nearest_words(vectors, " SOL ", 3).orderBy("position").collect()
    assert [(r.position, r.word, round(r.similarity, 9)) for r in near] == [(1, "día", 0.8), (2, "luz", 0.6), (3, "mar", 0.6)]
    assert m.nearest_words(vectors, "ninguna").count() == 0
    assert m.nearest_words(vectors, None).count() == 0


def test_leading_word_leaves_out_retweets_and_other_languages(spark):
    rows = [("b a", "es", False), ("a B", "es", False), ("c c c", "es", True), ("d d d", "en", False)]
    tweets = spark.createDataFrame(rows, "text string, language string, is_retweet boolean")
    assert m.leading_word(tweets, "es") == "a"
    assert m.leading_word(tweets, "fr") is None


def test_topics_cover_every_tweet_with_words(spark, small_tables_dir):
    topics = jobs.topic_clusters(spark, small_tables_dir).collect()
    words = F.size(tx.nonempty_tokens(F.col("text")))
    assert sum(t.tweets for t in topics) == tweets(spark, small_tables_dir).where(words > 0).count()
    assert sorted(t.topic for t in topics) == list(range(10))
    assert all(len(t.terms) == 10 for t in topics)


def test_both_topic_jobs_number_topics_alike(spark, small_tables_dir):
    sizes = {t.topic: t.tweets for t in jobs.topic_clusters(spark, small_tables_dir).collect()}
    found = jobs.topic_assignments(spark, small_tables_dir).where("topic is not null").groupBy("topic").count().collect()
    assert {r["topic"]: r["count"] for r in found} == {topic: n for topic, n in sizes.items() if n}


def test_tweets_of_the_same_words_share_a_topic(spark):
    # Made-up tweets: two subjects, each in its own words, and one without words.
    day = 1778630400000
    texts = ["gol balón portero"] * 20 + ["Portero GOL balón"] + ["voto urna escaño"] * 20 + ["  "]
    rows = [(i, 7, day, text) for i, text in enumerate(texts)]
    captured = spark.createDataFrame(rows, "line_id bigint, user_id bigint, timestamp_ms bigint, text string")
    got = {r.line_id: r for r in m.assign_topics(captured, m.fit_topics(captured, k=2)).collect()}
    assert len({got[i].topic for i in range(21)}) == 1
    assert len({got[i].topic for i in range(21, 41)}) == 1
    assert got[0].topic != got[21].topic
    assert all(0.5 <= got[i].probability <= 1 and str(got[i].day) == "2026-05-13" for i in range(41))
    assert got[41].topic is None and got[41].probability is None
    blank = captured.where("line_id = 41")
    assert [r.topic for r in m.assign_topics(blank, m.fit_topics(blank)).collect()] == [None]
    assert m.topic_clusters(blank, None).count() == 0


def test_popularity_error_by_hand(spark):
    e = 2.718281828459045
    rows = [("train", e - 1, 0.0), ("train", e**3 - 1, 0.0), ("test", e - 1, e - 1), ("test", e**3 - 1, e**2 - 1)]
    scored = spark.createDataFrame(rows, "split string, retweets double, predicted double")
    row = m.popularity_error(scored).first()
    # Targets 1 and 3 on both sides: the mean is 2, and the model misses by 0 and 1.
    assert (row.examples, row.held_out, round(row.baseline_error, 9), round(row.model_error, 9)) == (4, 2, 1.0, round(0.5**0.5, 9))
    for part in ("train", "test"):
        alone = m.popularity_error(scored.where(F.col("split") == part)).first()
        assert alone.baseline_error is None
    assert alone.held_out == 2


def test_popularity_examples_count_retweets_of_originals_in_and_out_of_the_capture(spark):
    rows = [
        (1, 10, "uno #a", False, None, None, None),
        (2, 11, "RT uno", True, 1, 10, "uno #a"),
        (3, 12, "RT uno", True, 1, 10, "uno #a"),
        (4, 11, "RT dos", True, 9, 20, "dos"),
    ]
    schema = (
        "tweet_id bigint, user_id bigint, text string, is_retweet boolean, "
        "retweeted_tweet_id bigint, retweeted_user_id bigint, retweeted_text string"
    )
    profiles = spark.createDataFrame([(20, 99, True)], "user_id bigint, followers_count bigint, verified boolean")
    got = m.popularity_examples(spark.createDataFrame(rows, schema), profiles).orderBy("tweet_id").collect()
    assert [(r.tweet_id, r.author_id, r.retweets, r.hashtags, r.verified) for r in got] == [(1, 10, 2, 1.0, 0.0), (9, 20, 1, 0.0, 1.0)]


def test_popularity_model_beats_the_mean_on_held_out_tweets(spark, tables_dir):
    df = jobs.retweet_popularity_model(spark, tables_dir)
    mean_train = df.where("split = 'train'").agg(F.avg(F.log1p("retweets"))).first()[0]
    err = df.where("split = 'test'").agg(
        F.sqrt(F.avg((F.log1p("predicted") - F.log1p("retweets")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean_train) - F.log1p("retweets")) ** 2)).alias("mean"),
    ).first()
    assert err["model"] < err["mean"]
    assert df.select("tweet_id").distinct().count() == df.count()
