"""The research collection and the daily text archives."""

from __future__ import annotations

import datetime as dt
import glob
import uuid

from helpers import rows_of, same_rows, tweet_table
from tweetscope.operators.collection import research_collection
from tweetscope.plans import collection, collection_sql
from tweetscope.plans.ingest import ingest_text_archive

LINES = "line_id long, arrived_at timestamp, value string"


def test_collection_matches_its_sql(spark, duck, tables_dir):
    same, difference = same_rows(
        collection.research_collection(spark, tables_dir), duck, collection_sql.RESEARCH_COLLECTION_SQL
    )
    assert same, difference


def test_daily_archive_matches_its_sql(spark, duck, tables_dir):
    same, difference = same_rows(
        collection.daily_capture_archive(spark, tables_dir), duck, collection_sql.DAILY_CAPTURE_ARCHIVE_SQL
    )
    assert same, difference


def test_deleted_originals_take_their_retweets_along(spark):
    retweet = {"retweeted_text": " Full\ntext ", "retweeted_user_id": 5, "text": "RT @b: Fu"}
    tweets = tweet_table(
        spark,
        {"tweet_id": 1, "text": " own "},
        {"tweet_id": 2},
        retweet | {"tweet_id": 3, "retweeted_tweet_id": 2},
        retweet | {"tweet_id": 4, "retweeted_tweet_id": 90, "language": " es\t"},
        retweet | {"tweet_id": 6, "retweeted_tweet_id": 91, "is_retweet": False, "language": "in"},
        retweet | {"tweet_id": 7, "retweeted_tweet_id": 92, "is_retweet": False},
    )
    deleted = spark.createDataFrame([(2,), (92,)], "tweet_id long")
    codes = spark.createDataFrame([("es", "Spanish"), ("es", "Spanish"), (None, "none")], "code string, name string")
    found = research_collection(tweets, deleted, codes)
    shown = found.select("tweet_id", "original_id", "original_user_id", "full_text", "language", "language_name")
    assert rows_of(shown) == [
        (1, None, None, " own ", "es", "Spanish"),
        (4, 90, 5, " Full\ntext ", "es", "Spanish"),
        (6, None, None, "RT @b: Fu", "in", None),
    ]


def captured(spark, *rows):
    start = dt.datetime(2026, 5, 10, 23, 0)
    return spark.createDataFrame([(i, start + dt.timedelta(minutes=m), v) for i, m, v in rows], LINES).repartition(3)


def test_archive_keeps_order_and_line_breaks(spark, scratch):
    root = f"{scratch}/archive-{uuid.uuid4().hex}"
    first = [(9, 0, "b\r"), (2, 0, "a"), (3, 5, ""), (4, 6, "x\r\ny\n"), (5, 70, "  next ")]
    days = collection.archive_days(captured(spark, *first), root)
    assert days == ["2026-05-10", "2026-05-11"]
    day, later = dt.date(2026, 5, 10), dt.date(2026, 5, 11)
    texts = ["a", "b", "", "x", "y", ""]
    expected = [*((day, i, text) for i, text in enumerate(texts, 1)), (later, 1, "  next ")]
    assert rows_of(collection.read_archive(spark, root)) == sorted(expected, key=repr)

    files = set(glob.glob(f"{root}/lines-*/*/*.gz"))
    assert collection.archive_days(captured(spark, *first), root) == []
    assert set(glob.glob(f"{root}/lines-*/*/*.gz")) == files

    assert collection.archive_days(captured(spark, *first, (6, 65, "early")), root) == ["2026-05-11"]
    expected[-1:] = [(later, 1, "early"), (later, 2, "  next ")]
    assert rows_of(collection.read_archive(spark, root)) == sorted(expected, key=repr)


def test_positions_run_through_all_files_of_a_day(spark, scratch):
    root = f"{scratch}/archive-{uuid.uuid4().hex}"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        collection.archive_days(captured(spark, *((i, i % 50, str(i)) for i in range(500))), root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{root}/lines-*/*/*.gz")) > 1
    found = [r.value for r in collection.read_archive(spark, root).orderBy("position").collect()]
    assert found == [str(i) for i in sorted(range(500), key=lambda i: (i % 50, i))]


def test_archive_is_input_for_ingest(spark, scratch):
    root = f"{scratch}/archive-{uuid.uuid4().hex}"
    # A made-up tweet.
    tweet = '{"id":1,"text":"a","lang":"es","timestamp_ms":"5","user":{"id":2,"name":"n","followers_count":3}}'
    assert collection.read_archive(spark, root).count() == 0
    assert collection.archive_days(captured(spark), root) == []
    collection.archive_days(captured(spark, (1, 0, tweet), (2, 99, tweet)), root)
    assert ingest_text_archive(spark, collection.archive_folders(spark, root)).count() == 2
