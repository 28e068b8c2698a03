"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept, stored as Parquet,
and returns documents of the same columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm import decontamination, line_dedup, ngram_join, packing, queries, toxicity
from tweetscope.session import run_folder
from tweetscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, score_column="__toxicity")
    return scored.where(F.col("__toxicity") < queries.PREDICTED_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; one that had nothing else goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    cut = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_removed") == 0, F.col("n_chars")).otherwise(F.char_length("text"))
        cut = cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of equal length, piece by piece."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of `sf_dir`; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
