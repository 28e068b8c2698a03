"""Word jobs over the capture: word and bigram frequency, and their steps.

`word_frequency_job` is the complete batch job: ingest (failing on bad lines
by default), a side output of the normalised texts, and the ranked
`(n,word)` records in one text file.  The table-level functions return the
same results as DataFrames after writing them into a run folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.operators import words as ops
from tweetscope.operators.ingest import filter_language, ingest_tweets
from tweetscope.plans.common import lines, tweets
from tweetscope.session import run_folder
from tweetscope.sinks.text import sink_normalised_text as write_normalised_text
from tweetscope.sinks.text import sink_word_counts as write_word_counts


def word_frequency_job(
    tweet_lines: DataFrame,
    output_folder: str,
    texts_folder: str | None = None,
    lang: str | None = None,
    on_error: str = "fail",
    single_file: bool = True,
) -> DataFrame:
    """Rank the words of raw capture lines and write `(n,word)` records.

    `tweet_lines` has a `value` column of raw lines.  When `texts_folder` is
    given, the normalised texts are written there first.  The ranked counts
    are written as parquet under `<output_folder>/table` and as text records
    under `<output_folder>/records`; both folders must not exist.  Returns
    the ranked table as written.
    """
    spark = tweet_lines.sparkSession
    tweets_df = filter_language(ingest_tweets(tweet_lines, on_error=on_error, keep=()), lang)
    if texts_folder is not None:
        write_normalised_text(ops.normalise_text(tweets_df), texts_folder)
    ranked = ops.word_frequency(tweets_df)
    ranked.write.mode("errorifexists").parquet(f"{output_folder}/table")
    table = spark.read.parquet(f"{output_folder}/table")
    write_word_counts(table, f"{output_folder}/records", single_file=single_file)
    return table


def word_frequency(
    spark: SparkSession, tables_dir: str, output_folder: str | None = None, on_error: str = "drop"
) -> DataFrame:
    """(n, word) over all tweets, most frequent first.

    The normalised texts, the ranked table and its text records are written
    under `output_folder`, a new run folder by default.
    """
    folder = output_folder or run_folder(spark, "word-frequency")
    return word_frequency_job(lines(spark, tables_dir), folder, texts_folder=f"{folder}/texts", on_error=on_error)


def word_frequency_for_language(
    spark: SparkSession,
    tables_dir: str,
    lang: str | None = "es",
    output_folder: str | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """(n, word) over tweets whose stored language equals `lang` exactly.

    The ranked table and its records are written under `output_folder`, a new
    run folder by default.
    """
    folder = output_folder or run_folder(spark, "word-frequency-for-language")
    return word_frequency_job(lines(spark, tables_dir), folder, lang=lang, on_error=on_error)


def bigram_frequency(
    spark: SparkSession,
    tables_dir: str,
    lang: str | None = None,
    output_folder: str | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """(n, bigram): adjacent non-empty token pairs within each tweet.

    The ranked table and its `(n,bigram)` records are written under
    `output_folder`, a new run folder by default.
    """
    ranked = ops.bigram_frequency(tweets(spark, tables_dir, keep=(), on_error=on_error), lang)
    folder = output_folder or run_folder(spark, "bigram-frequency")
    ranked.write.mode("errorifexists").parquet(f"{folder}/table")
    table = spark.read.parquet(f"{folder}/table")
    write_word_counts(table, f"{folder}/records", column="bigram")
    return table


# Steps of the word job as tables over the whole capture.


def normalise_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, text) with each text trimmed and lower-cased."""
    t = tweets(spark, tables_dir)
    return t.select("line_id", tx.normalise(F.col("text")).alias("text"))


def tokenise_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, word): one row per token of every tweet."""
    return ops.tokenise_words(tweets(spark, tables_dir), keep=("line_id",))


def count_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n) over all tweets, unordered."""
    words = ops.tokenise_words(tweets(spark, tables_dir, keep=()))
    return ops.count_words(words)


def rank_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, word) by n descending, then word."""
    return ops.rank_words(count_words(spark, tables_dir))


def sink_normalised_text(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Write the normalised texts as text files; returns their lines."""
    folder = output_folder or run_folder(spark, "normalised-text")
    texts = ops.normalise_text(tweets(spark, tables_dir, keep=()))
    write_normalised_text(texts, folder)
    return spark.read.option("lineSep", "\n").text(folder)


def sink_word_counts(spark: SparkSession, tables_dir: str, output_folder: str | None = None) -> DataFrame:
    """Write `(n,word)` records in rank order to one file; returns its lines."""
    folder = output_folder or run_folder(spark, "word-counts")
    write_word_counts(count_words(spark, tables_dir), folder)
    return spark.read.option("lineSep", "\n").text(folder)
