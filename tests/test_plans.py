"""Plan shapes: one scan and one parse per result, no Python in the data path."""

from __future__ import annotations

import pytest

from tweetscope.operators.retweets import most_retweeted_from_tweets
from tweetscope.operators.words import bigram_frequency, word_frequency
from tweetscope.plans.common import tweets


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [word_frequency, bigram_frequency])
def test_one_scan_one_parse_no_python(spark, tables_dir, build):
    plan = physical_plan(build(tweets(spark, tables_dir)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Generate explode(array(from_json") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_reads_the_capture_once(spark, tables_dir):
    df = most_retweeted_from_tweets(tweets(spark, tables_dir))
    df.collect()
    final = physical_plan(df).split("== Initial Plan ==")[0]
    # The counts shuffle feeds both the ranking and the winners.
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
    # Only the k top authors are broadcast.
    assert "TakeOrderedAndProject" in physical_plan(df)


def test_flagship_has_no_python(spark, tables_dir):
    plan = physical_plan(most_retweeted_from_tweets(tweets(spark, tables_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = physical_plan(word_frequency(tweets(spark, tables_dir, keep=())))
    assert "ReadSchema: struct<value:string>" in plan


def test_conf_for_input_scales_partitions():
    from tweetscope.session import TARGET_PARTITION_BYTES, conf_for_input

    small = conf_for_input(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    hundred_tb = conf_for_input(100 * 1024**4, cores=8000)
    assert int(hundred_tb["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // TARGET_PARTITION_BYTES
    assert hundred_tb["spark.sql.adaptive.enabled"] == "true"
