"""Maintained tables: merges give the same table for any split into runs,
replays change nothing, stopped runs leave nothing visible, and partition
overwrites touch only the partitions of the run."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from helpers import as_multiset, rows_of, tweet_table
from tweetscope.operators import tables
from tweetscope.operators import upserts as up
from tweetscope.operators.tables import commit, read_part
from tweetscope.plans import maintenance as mt

T0 = dt.datetime(2026, 5, 10, 12, 0, 0)


def tweet_line(tweet_id, user_id, name, ts_ms, text="hola", followers=1):
    """A made-up tweet object as one raw line."""
    return json.dumps(
        {
            "id": tweet_id,
            "text": text,
            "lang": "es",
            "timestamp_ms": str(ts_ms),
            "user": {"id": user_id, "name": name, "followers_count": followers},
        }
    )


# (line_id, minutes after T0 it arrived, value); line 3 repeats tweet 100,
# line 5 is a repeat that arrived earlier than line 4 with a higher line id,
# line 6 is junk and line 7 a delete notice.
LINES = [
    (1, 0, tweet_line(100, 1, "Ana", 1778414400000, "hola a todos")),
    (2, 1, tweet_line(101, 2, "Bo", 1778414460000, "hola hola", followers=5)),
    (3, 90, tweet_line(100, 1, "Ana", 1778414400000, "hola a todos")),
    (4, 200, tweet_line(102, 1, "Ana B", 1778418000000, "adiós", followers=9)),
    (5, 150, tweet_line(102, 1, "Ana B", 1778418000000, "adiós", followers=9)),
    (6, 160, "{broken"),
    (7, 170, json.dumps({"delete": {"status": {"id": 101}}})),
    (8, 3000, tweet_line(103, 2, "Bo", 1778500800000, "otro día", followers=6)),
]


@pytest.fixture
def lines(spark):
    rows = [
        (lid, "c1/f1.ndjson" if lid < 5 else "c1/f2.ndjson", lid, T0 + dt.timedelta(minutes=m), v)
        for lid, m, v in LINES
    ]
    return spark.createDataFrame(
        rows, "line_id long, file_name string, line_no long, arrived_at timestamp, value string"
    )


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, "tables", uuid.uuid4().hex)


def ingest(lines):
    from tweetscope.operators.ingest import ingest_tweets

    return ingest_tweets(lines, on_error="drop", keep=("line_id", "arrived_at"))


def splits(df):
    ids = [r.line_id for r in df.select("line_id").collect()]
    yield [df]
    yield [df.where(F.col("line_id") <= 3), df.where(F.col("line_id") > 3)]
    yield [df.where(F.col("line_id") > 3), df.where(F.col("line_id") <= 3), df]
    yield [df.where(F.col("line_id") == i) for i in sorted(ids, reverse=True)]


def test_upsert_any_split_same_table(spark, lines, scratch):
    tweets = ingest(lines)
    expected = None
    for runs in splits(tweets):
        root = os.path.join(scratch, "upsert", uuid.uuid4().hex)
        for batch in runs:
            mt.upsert_tweets_run(spark, root, batch)
        got = as_multiset(mt.read_upserted_tweets(spark, root).select("tweet_id", "line_id").collect())
        expected = expected or got
        assert got == expected
    # Tweet 100 keeps its first line, tweet 102 the line that arrived first.
    assert expected == as_multiset([(100, 1), (101, 2), (102, 5), (103, 8)])


def test_upsert_compaction_keeps_result(spark, lines, root, monkeypatch):
    monkeypatch.setattr(mt, "COMPACT_AFTER", 2)
    tweets = ingest(lines)
    for lid in (4, 3, 2, 1, 5, 8):
        mt.upsert_tweets_run(spark, root, tweets.where(F.col("line_id") == lid))
    got = {(r.tweet_id, r.line_id) for r in mt.read_upserted_tweets(spark, root).collect()}
    assert got == {(100, 1), (101, 2), (102, 5), (103, 8)}


def test_accounts_replay_does_not_double_count(spark, lines, root):
    tweets = ingest(lines)
    mt.account_upsert_run(spark, root, tweets.where(F.col("line_id") <= 4))
    mt.account_upsert_run(spark, root, tweets)
    mt.account_upsert_run(spark, root, tweets)
    got = {r.user_id: tuple(r)[1:] for r in mt.read_accounts(spark, root).collect()}
    # Ana: tweets of lines 1, 3, 4, 5; the latest (same ms) is line 5.
    assert got[1] == ("Ana B", 9, 4, 1778414400000, 1778418000000)
    assert got[2] == ("Bo", 6, 2, 1778414460000, 1778500800000)


def test_daily_word_counts_merge_matches_one_pass(spark, lines, root):
    from tweetscope.operators.words import word_frequency_by_day

    mt.daily_word_counts_run(spark, root, lines.where(F.col("line_id") > 4))
    mt.daily_word_counts_run(spark, root, lines)
    mt.daily_word_counts_run(spark, root, lines.where(F.col("line_id") <= 4))
    got = as_multiset(mt.read_daily_word_counts(spark, root).select("day", "word", "n").collect())
    want = as_multiset(word_frequency_by_day(ingest(lines)).select("day", "word", "n").collect())
    assert got == want


def test_merged_tables_stay_the_same_through_compaction(spark, lines, root, monkeypatch):
    monkeypatch.setattr(mt, "COMPACT_AFTER", 2)
    tweets = ingest(lines)
    for chosen in ("line_id = 5", "line_id < 3", "line_id between 2 and 5", "line_id > 3", "false"):
        mt.account_upsert_run(spark, f"{root}/accounts", tweets.where(chosen))
        mt.daily_word_counts_run(spark, f"{root}/words", lines.where(chosen))
    accounts = {r.user_id: (r.user_name, r.tweets) for r in mt.read_accounts(spark, f"{root}/accounts").collect()}
    assert accounts == {1: ("Ana B", 4), 2: ("Bo", 2)}
    assert tables.commit_count(spark, f"{root}/accounts", "accounts") < 5
    words = {(str(r.day), r.word): r.n for r in mt.read_daily_word_counts(spark, f"{root}/words").collect()}
    assert words[("2026-05-10", "hola")] == 4 and words[("2026-05-11", "otro")] == 1


def test_a_run_reads_only_its_range_of_the_ledger(spark, lines, root):
    mt.account_upsert_run(spark, root, ingest(lines))
    new = mt.not_applied(spark, root, "applied_lines", lines.where("line_id between 6 and 8"))
    assert sorted(r.line_id for r in new.collect()) == [6, 7]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(line_id,6), LessThanOrEqual(line_id,8)" in plan


def test_stopped_run_leaves_nothing_visible(spark, lines, root):
    schema = "line_id long"
    commit(spark, root, append={"ledger": lines.select("line_id").where("line_id < 3")})
    # A run that wrote its data but stopped before its commit row.
    lines.select("line_id").write.parquet(f"{root}/run-orphan/ledger")
    from pyspark.sql import types as T

    part = read_part(spark, root, "ledger", T._parse_datatype_string(schema))
    assert sorted(r.line_id for r in part.collect()) == [1, 2]


def test_incremental_ingest_resumes_without_repeats(spark, lines, root):
    files = spark.createDataFrame(
        [("c1/f1.ndjson", T0 + dt.timedelta(hours=1)), ("c1/f2.ndjson", None)],
        "file_name string, closed_at timestamp",
    )
    mt.incremental_ingest_run(spark, root, lines, files)
    mt.incremental_ingest_run(spark, root, lines, files)
    got = sorted(r.line_id for r in mt.read_incremental_tweets(spark, root).collect())
    assert got == [1, 2, 3, 4]
    closed = files.withColumn("closed_at", F.lit(T0 + dt.timedelta(days=3)))
    mt.incremental_ingest_run(spark, root, lines, closed)
    mt.incremental_ingest_run(spark, root, lines, closed)
    got = sorted(r.line_id for r in mt.read_incremental_tweets(spark, root).collect())
    assert got == [1, 2, 3, 4, 5, 8]


def test_partition_overwrite_touches_only_run_partitions(spark, lines, root):
    tweets = ingest(lines).drop("arrived_at")
    mt.write_partitioned_tweets(tweets, root)
    first_day = tweets.where(F.col("line_id") != 8)
    # Rewrite the first day with one tweet fewer: the second day must stay.
    mt.write_partitioned_tweets(first_day.where(F.col("line_id") != 3), root)
    got = sorted(r.line_id for r in mt.read_partitioned_tweets(spark, root).collect())
    assert got == [1, 2, 4, 5, 8]


def test_latest_profiles_keeps_newest_lookup(spark, root):
    rows = [
        (1, 10, "a", "Ana", 5, T0),
        (2, 10, "a2", None, None, T0 + dt.timedelta(hours=1)),
        (2, 10, "a2", None, None, T0 + dt.timedelta(hours=1)),
        (3, 11, "b", "Bo", 1, T0),
    ]
    snaps = spark.createDataFrame(
        rows,
        "snapshot_id long, user_id long, screen_name string, display_name string, "
        "followers_count long, taken_at timestamp",
    )
    mt.latest_profiles_run(spark, root, snaps.where("snapshot_id = 2"))
    mt.latest_profiles_run(spark, root, snaps)
    got = {r.user_id: (r.snapshot_id, r.display_name) for r in mt.read_profiles(spark, root).collect()}
    assert got == {10: (2, None), 11: (3, "Bo")}


def test_first_capture_is_one_aggregate(spark, lines):
    plan = up.first_capture_per_tweet(ingest(lines))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_partitioned_table_keeps_an_empty_language(spark, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    tweets = tweet_table(spark, {"language": ""}, {"language": "es"}, {"language": "es "})
    mt.write_partitioned_tweets(tweets, root)
    assert rows_of(mt.read_partitioned_tweets(spark, root).select("line_id", "language")) == [(1, ""), (2, "es"), (3, "es ")]


def test_deleted_tweets_leave_the_stored_table(spark, scratch):
    root = f"{scratch}/{uuid.uuid4().hex}"
    tweets = tweet_table(spark, {"tweet_id": 7}, {"tweet_id": 7}, {"tweet_id": 8}).drop("arrived_at", "file_name")
    commit(spark, root, replace={"tweets": tweets})
    mt.delete_tweets_run(spark, root, spark.createDataFrame([(7,), (9,)], "tweet_id long"))
    assert [r.tweet_id for r in mt.read_tweets(spark, root).collect()] == [8]


def test_commits_keep_their_order_when_the_clock_is_set_back(spark, scratch, monkeypatch):
    root, now = f"{scratch}/clock-{uuid.uuid4().hex}", 2_000_000_000.0
    for value in (1, 2, 3):
        monkeypatch.setattr(tables, "time", SimpleNamespace(time=lambda value=value: now - 1000 * value))
        commit(spark, root, replace={"rows": spark.range(value, value + 1)})
        assert [r.id for r in read_part(spark, root, "rows", "id long").collect()] == [value]
