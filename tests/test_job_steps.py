"""The steps of both core jobs on a few worked lines and tweets, and the files they write."""

from __future__ import annotations

import json
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, tweet_table
from tweetscope.operators import ingest
from tweetscope.operators import retweets as rt
from tweetscope.operators import words as wd
from tweetscope.plans import retweets as jobs
from tweetscope.sinks import text as sinks

# A made-up tweet, a stream notice and lines of nothing or white space.
TWEET = '{"id":1,"text":" A b","lang":"es","timestamp_ms":"5","user":{"id":2,"name":"n","followers_count":3}}'
NOTICE = '{"delete":{"status":{"id":7,"user_id":2}}}'
LINES = [TWEET, "", " ", "\t", NOTICE, '{"id":null}', '{"id":"x"}', '{"id":4}', "{broken"]


def test_lines_with_text_stay(lines_df):
    kept = ingest.filter_nonempty_lines(lines_df(LINES))
    assert [r.value for r in kept.orderBy("line_id").collect()] == [TWEET, " ", "\t", *LINES[4:]]


def test_lines_without_a_usable_id_go(lines_df):
    classified = ingest.validate_records(lines_df(LINES))
    statuses = [r.status for r in classified.orderBy("line_id").collect()]
    assert statuses == ["ok", "blank", "malformed", "malformed", "no_id", "no_id", "no_id", "incomplete", "malformed"]
    kept = ingest.filter_valid_tweets(classified).orderBy("line_id").collect()
    assert [r.value for r in kept] == [TWEET, "", " ", "\t", '{"id":4}', "{broken"]
    assert {r.deleted_id for r in classified.where("status = 'no_id'").collect()} == {7, None}


def test_texts_stay_as_written(lines_df):
    tweets = ingest.ingest_tweets(lines_df([TWEET, TWEET, NOTICE]), on_error="drop")
    assert rows_of(ingest.project_text(tweets)) == [(" A b",), (" A b",)]


def retweet(name, text):
    return {"retweeted_tweet_id": 1, "retweeted_user_id": 1, "retweeted_user_name": name, "retweeted_text": text}


@pytest.fixture
def retweets(spark):
    """Three authors with 3, 2 and 2 retweets, one of them with two leading tweets."""
    return tweet_table(
        spark, retweet("Bo", "p"), retweet("Bo", "q"), retweet("Ana", "x"), retweet("Ana", "x"), retweet("Ana", "y"), retweet("ana", "x"), retweet("ana", "x")
    )


def test_counts_per_author_and_tweet(retweets):
    assert rows_of(rt.count_retweets_by_user(retweets)) == [("Ana", 3), ("Bo", 2), ("ana", 2)]
    by_tweet = rt.count_retweets_by_tweet(retweets)
    assert rows_of(by_tweet) == [("Ana", "x", 2), ("Ana", "y", 1), ("Bo", "p", 1), ("Bo", "q", 1), ("ana", "x", 2)]
    most = rt.max_retweets_by_user(by_tweet)
    assert rows_of(most) == [("Ana", 2), ("Bo", 1), ("ana", 2)]
    leading = rt.semi_join_user_max(by_tweet, most)
    assert sorted((r.retweeted_user_name, r.retweeted_text, r.n) for r in leading.collect()) == [("Ana", "x", 2), ("Bo", "p", 1), ("Bo", "q", 1), ("ana", "x", 2)]


def test_authors_tied_at_the_last_place(retweets):
    counts = rt.count_retweets_by_user(retweets)
    assert [(r.n, r.retweeted_user_name) for r in rt.rank_users(counts).collect()] == [(3, "Ana"), (2, "Bo"), (2, "ana")]
    # Bo and ana tie for the second place: the lesser name gets it.
    for k, names in ((1, ["Ana"]), (2, ["Ana", "Bo"]), (5, ["Ana", "Bo", "ana"])):
        top = rt.top_users(counts, k)
        assert sorted(r.retweeted_user_name for r in top.collect()) == names
        kept = rt.semi_join_top_users(retweets, top)
        assert sorted(r.line_id for r in kept.collect()) == [i + 1 for i, name in enumerate(["Bo", "Bo", "Ana", "Ana", "Ana", "ana", "ana"]) if name in names]


def new_folder(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def read_file(folder):
    """The one text file of a folder, as it is."""
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def test_top_tweets_file(spark, retweets, scratch):
    folder = new_folder(scratch)
    more = rt.count_retweets_by_tweet(retweets).unionByName(spark.createDataFrame([("Cy", "two\nlines, é", 9)], "retweeted_user_name string, retweeted_text string, n long"))
    sinks.sink_top_tweets(more, folder)
    assert read_file(folder) == "(9,(Cy,two\nlines, é))\n(2,(Ana,x))\n(2,(ana,x))\n(1,(Ana,y))\n(1,(Bo,p))\n(1,(Bo,q))\n"
    with pytest.raises(Exception, match="exists"):
        sinks.sink_top_tweets(more, folder)


@pytest.fixture
def small_parts(spark):
    """Keep adaptive execution from joining the few records of the test to one part."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_word_file_of_many_parts_is_in_rank_order(spark, small_parts, scratch):
    counts = spark.range(5000).select(F.concat(F.lit("w"), F.col("id")).alias("word"), (F.col("id") % 97).alias("n")).repartition(7)
    expected = [f"({n},{word})" for n, word in sorted(((r.n, r.word) for r in counts.collect()), key=lambda r: (-r[0], r[1]))]
    folder = new_folder(scratch)
    sinks.sink_word_counts(counts, folder)
    assert read_file(folder).splitlines() == expected
    parts = new_folder(scratch)
    sinks.sink_word_counts(counts, parts, single_file=False)
    names = sorted(f for f in os.listdir(parts) if f.startswith("part-"))
    assert len(names) > 1
    assert [line for f in names for line in open(os.path.join(parts, f), encoding="utf-8").read().splitlines()] == expected
    nothing = new_folder(scratch)
    sinks.sink_word_counts(counts.where("false"), nothing)
    assert spark.read.text(nothing).count() == 0


def test_exported_tweets_hold_all_but_nulls(spark):
    tweets = tweet_table(spark, {"text": 'a "b"\n<é>', "tweet_id": 2**62 + 1}, retweet("Ana", "x"))
    plain, retweeted = (json.loads(r.json) for r in ingest_order(sinks.export_tweets_json(tweets)))
    assert plain == {
        "tweetId": 2**62 + 1, "text": 'a "b"\n<é>', "userId": 1, "userName": "Ana", "language": "es", "followersCount": 0, "isRetweeted": False, "timestampMs": 0
    }
    assert retweeted["retweetedUserName"] == "Ana" and retweeted["retweetedText"] == "x" and retweeted["isRetweeted"] is True


def ingest_order(df):
    return df.orderBy("line_id").collect()


def test_a_bad_line_fails_the_most_retweeted_job_if_asked(spark, lines_df, scratch):
    folder = new_folder(scratch)
    lines_df([TWEET, "{broken"]).write.parquet(f"{folder}/tweet_lines.parquet")
    assert jobs.most_retweeted(spark, folder).count() == 0
    with pytest.raises(Exception, match="ingest failed on a malformed line"):
        jobs.most_retweeted(spark, folder, on_error="fail").count()


def test_items_of_texts(spark):
    tweets = tweet_table(
        spark,
        {"text": "#A #b #a http://X.example/1 https://y.example?q 😀😀 la"}, {"text": "#b #c http://x.example la gran la"}, {"text": "la gran 😀"}, {"text": ""},
    )
    assert rows_of(wd.hashtag_cooccurrence(tweets)) == [("#a", "#b", 1), ("#b", "#c", 1)]
    assert rows_of(wd.url_domain_counts(tweets)) == [("x.example", 2, 2), ("y.example", 1, 1)]
    assert rows_of(wd.emoji_frequency(tweets)) == [("😀", 3, 2)]
    counts = {(r.a, r.b): (r.c, r.pairs) for r in wd.adjacent_word_counts(tweets).where("level = 0").collect()}
    assert counts["la", "gran"] == (2, 2) and counts["gran", "la"] == (1, 1) and counts["la", None] == (2, 0)
    pmi = {r.bigram: (r.n, r.pmi) for r in wd.bigram_pmi(wd.adjacent_word_counts(tweets), min_count=2).collect()}
    # 16 words, 13 pairs; "la" 4 times and "gran" twice.
    assert pmi == {"la gran": (2, pytest.approx(math.log((2 / 13) / (4 / 16 * 2 / 16))))}
