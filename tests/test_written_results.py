"""Lines that only look like one tweet, and the files that jobs write by default."""

from pyspark.sql import functions as F

from tweetscope.functions.json_fields import strict_long
from tweetscope.operators import graph, models
from tweetscope.operators.ingest import validate_records
from tweetscope.plans import ingest, words

# A made-up tweet.
TWEET = '{"id":1,"text":"a b","lang":"es","timestamp_ms":"5","user":{"id":2,"name":"n","followers_count":3}}'


def test_a_line_holds_exactly_one_object(lines_df):
    lines = [TWEET, f" {TWEET}\r", TWEET + TWEET, f"{TWEET},{TWEET}", TWEET + "}", f"{TWEET} x", f"[{TWEET}]"]
    found = validate_records(lines_df(lines)).orderBy("line_id").collect()
    assert [r.status for r in found] == ["ok", "ok", *["malformed"] * 5]


def test_integers_end_where_the_string_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), (" 12",), ("-3",), ("1.0",)], "v string")
    assert [r.n for r in rows.select(strict_long(F.col("v")).alias("n")).collect()] == [12, None, None, -3, None]


def written_lines(lines_df, scratch, name, values):
    folder = f"{scratch}/{name}"
    lines_df(values).write.parquet(f"{folder}/tweet_lines.parquet")
    return folder


def test_word_frequency_writes_texts_and_records(spark, lines_df, scratch):
    tables = written_lines(lines_df, scratch, "word-tables", [TWEET, TWEET.replace('"a b"', '"A c"')])
    found = words.word_frequency(spark, tables, output_folder=f"{scratch}/word-out")
    assert {(r.n, r.word) for r in found.collect()} == {(2, "a"), (1, "b"), (1, "c")}
    assert [r.value for r in spark.read.text(f"{scratch}/word-out/records").collect()] == ["(2,a)", "(1,b)", "(1,c)"]
    assert {r.value for r in spark.read.text(f"{scratch}/word-out/texts").collect()} == {"a b", "a c"}
    words.bigram_frequency(spark, tables, output_folder=f"{scratch}/pair-out")
    assert {r.value for r in spark.read.text(f"{scratch}/pair-out/records").collect()} == {"(1,a b)", "(1,a c)"}


def test_a_clean_capture_has_an_empty_quarantine(spark, lines_df, scratch):
    tables = written_lines(lines_df, scratch, "clean-tables", [TWEET])
    assert ingest.quarantine_bad_lines(spark, tables).count() == 0
    assert ingest.ingest_tweets(spark, tables, output_folder=f"{scratch}/tweets").count() == 1
    assert spark.read.parquet(f"{scratch}/tweets").count() == 1


def test_communities_settle_where_neighbours_would_swap_labels(spark):
    edges = spark.createDataFrame([(1, 2, 1), (3, 4, 1), (4, 5, 1), (3, 5, 1), (9, 9, 1)], "src long, dst long, weight long")
    found = {r.node: r.community for r in graph.label_propagation(spark, edges).collect()}
    assert found[1] == found[2] and found[3] == found[4] == found[5] and found[9] == 9 and found[1] != found[3]


def test_topics_count_tweets_with_rare_words(spark):
    texts = ["estadio gol partido"] * 6 + ["unicornio"]
    rows = [(i, 1, 0, text) for i, text in enumerate([*texts, "", "de la"])]
    tweets = spark.createDataFrame(rows, "line_id long, user_id long, timestamp_ms long, text string")
    topics = models.topic_clusters(tweets, models.fit_topics(tweets, k=2)).collect()
    assert sum(r.tweets for r in topics) == 8
    assert not {"de", "la"} & {word for r in topics for word in r.terms}
    assert "unicornio" in {word for r in topics for word in r.terms}
