"""Hand-worked word, bigram and tag results on a few texts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.operators import words as ops
from tweetscope.plans.words import word_frequency_job

TEXTS = ["\t Hola  MUNDO \n", "hola mundo!", "Hola\n mundo", "a\nb", "", "ÑU #Tag"]

WORDS = [(3, "hola"), (2, ""), (2, "mundo"), (1, "#tag"), (1, "a\nb"), (1, "mundo!"), (1, "ñu")]
BIGRAMS = [(2, "hola mundo"), (1, "hola mundo!"), (1, "ñu #tag")]


@pytest.fixture
def tweets(spark):
    rows = [(i, t, "es" if i % 2 else "en") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "line_id long, text string, language string")


def test_word_frequency_order(tweets):
    got = [(r.n, r.word) for r in ops.word_frequency(tweets).collect()]
    assert got == WORDS


def test_bigram_frequency_order(tweets):
    got = [(r.n, r.bigram) for r in ops.bigram_frequency(tweets).collect()]
    assert got == BIGRAMS


def test_language_filter_is_exact(tweets):
    got = {r.word: r.n for r in ops.word_frequency(tweets, "es").collect()}
    assert got == {"hola": 1, "mundo!": 1, "a\nb": 1, "ñu": 1, "#tag": 1}


def test_token_count_sum(tweets):
    total = sum(r.n for r in ops.word_frequency(tweets).collect())
    tokens = tweets.select(F.size(tx.tokens(F.col("text"))).alias("k")).groupBy().sum("k")
    assert total == tokens.collect()[0][0] == 11


def test_case_mapping(spark):
    # Greek final sigma and dotted capital I follow full Unicode case mapping.
    df = spark.createDataFrame([("ΟΔΟΣ ΟΔΟΣ,",), ("İ",)], "text string")
    got = {r.word for r in df.select(F.explode(tx.tokens(F.col("text"))).alias("word")).collect()}
    assert got == {"οδος", "οδος,", "i̇"}


def test_tags_links_and_emoji(spark):
    text = "RT @Ana: mira #FestiVoz!! #x #VotaYa… https://Vote.example/a?b=1 http://x.example 🎉🎉 ✨"
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(
        tx.hashtags(F.col("text")).alias("h"),
        tx.mentions(F.col("text")).alias("m"),
        tx.link_hosts(F.col("text")).alias("l"),
        tx.emoji(F.col("text")).alias("e"),
    ).collect()[0]
    assert row.h == ["#festivoz", "#x", "#votaya"]
    assert row.m == ["@ana"]
    assert row.l == ["vote.example", "x.example"]
    assert row.e == ["🎉", "🎉", "✨"]


def test_word_job_writes_ranked_records(spark, scratch, lines_df):
    # Raw lines made up for the test: two tweets, one notice, one blank line.
    def line(i, text):
        return json.dumps(
            {"id": i, "text": text, "lang": "es", "timestamp_ms": "1",
             "user": {"id": 1, "name": "a", "followers_count": 0}}
        )

    values = [line(1, "b a"), line(2, "A\nz"), '{"delete":{}}', ""]
    out = os.path.join(scratch, "word-job")
    table = word_frequency_job(lines_df(values), out, texts_folder=os.path.join(out, "texts"))
    assert [(r.n, r.word) for r in table.collect()] == [(1, "a"), (1, "a\nz"), (1, "b")]
    parts = [p for p in os.listdir(os.path.join(out, "records")) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, "records", parts[0]), encoding="utf-8") as fh:
        assert fh.read() == "(1,a)\n(1,a\nz)\n(1,b)\n"
    with pytest.raises(Exception):
        word_frequency_job(lines_df(values), out)
