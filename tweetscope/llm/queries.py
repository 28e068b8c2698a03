"""The operators applied to the tables of a folder, each `(spark, tables_dir) -> DataFrame`.

`documents` holds (doc_id, text, lang, source, n_chars), `labels` marks some of
them, `benchmark` has the test items to keep out of training data, `pages` raw
web pages and `embeddings` labelled vectors.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.llm import (
    decontamination,
    language_id,
    language_model,
    line_dedup,
    ngram_join,
    packing,
    quality,
    samples,
    source_divergence,
    token_counts,
    toxicity,
    vector_links,
    web_archive,
)
from tweetscope.session import run_folder
from tweetscope.sources.tables import read_table

# Scores from here on count as the label.
PREDICTED_FROM = 0.3

# The id that ends every packed document.
END_OF_DOCUMENT = 2


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _fold(folds: int) -> Column:
    """The fold of a document, from its id's text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _is(fold: Column, number: int) -> Column:
    return F.coalesce(fold == number, F.lit(False))


def token_count_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "n_words", "n_tokens")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(samples.labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_ROWS))


def toxicity_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, under a model that never saw the labels of fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = _is(_fold(4), 2)
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model, score_column="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item of which it holds three quarters or more."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and component of similar texts of every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return ngram_join.link_similar_texts(docs).drop("row_key")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into web archives and describe the records read back."""
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    kind = pages.schema["page_id"].dataType
    archives = web_archive.write_archives(pages, run_folder(spark, "web-archives"))
    records = web_archive.read_archives(spark, archives)
    return records.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def language_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, under a model that never saw fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = _is(_fold(5), 0)
    model = language_id.fit_language(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, under a model that never saw the labels of fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = _is(_fold(5), 0)
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = quality.fit_quality(samples.labelled_sample(docs, labels, "quality", quality.SAMPLE_ROWS))
    scored = quality.score_quality(docs, model, score_column="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the later occurrences of repeated passages cut out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return line_dedup.remove_repeated_lines(docs)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return vector_links.link_similar_vectors(read_table(spark, tables_dir, "embeddings"))


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each apart."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents", ["text", "lang", "source"]))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, under a model that never saw fold 2 of 7."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    held_out = _is(_fold(7), 2)
    model = language_model.fit_language_model(docs.where(~held_out))
    scored = language_model.score_language(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
