"""Full-text search over stored tweets: an inverted index ranked by BM25.

The index is built once and lies in a folder:

* `postings`: (word, tweet_id, times, length), in folders by the word's hash
  and in order of word inside, so a search opens only the folders of its words
  and skips what lies before and after them;
* `documents`: (tweet_id, text) in order of id, read for the tweets found;
* `totals`: how many documents there are and their mean length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.functions import text as tx

# Folders that the index's words are dealt over.
WORD_FOLDERS = 64

# BM25: how soon repeats of a word stop counting, and how much a text's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _folder_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_FOLDERS)).cast("int")


def build_search_index(documents: DataFrame, folder: str) -> None:
    """Write the index of (tweet_id, text) rows, one per tweet, into a new folder.

    Words are the texts' non-empty tokens.  `documents` is read twice, so pass a
    stored table.  A frequent word's postings are dealt over several tasks.
    """
    words = documents.select("tweet_id", tx.nonempty_tokens(F.col("text")).alias("words"))
    length = F.coalesce(F.size("words"), F.lit(0))
    found = words.select("tweet_id", length.alias("length"), F.explode("words").alias("word"))
    postings = found.groupBy("word", "tweet_id").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length"))
    postings = postings.withColumn("folder", _folder_of(F.col("word")))
    order = ("folder", "word", "tweet_id")
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("folder").parquet(f"{folder}/postings")
    documents.select("tweet_id", "text").repartitionByRange("tweet_id").sortWithinPartitions("tweet_id").write.parquet(f"{folder}/documents")
    words.agg(F.count(F.lit(1)).alias("documents"), F.avg(length).alias("mean_length")).write.parquet(f"{folder}/totals")


def search_tweets(spark: SparkSession, folder: str, query: str, k: int = 10) -> DataFrame:
    """(position, tweet_id, text, score): the k tweets that fit the query best.

    Only the index is read, and of it only the query's words.  A word repeated
    in the query counts once; case doesn't matter.  Ties go by smaller id.  A
    query without known words gives no rows.
    """
    asked = spark.createDataFrame([(query,)], "query string").select(F.explode(F.array_distinct(tx.nonempty_tokens(F.col("query")))).alias("word"))
    # The words of one query: a handful.
    asked = asked.select("word", _folder_of(F.col("word")).alias("folder")).collect()
    postings = spark.read.parquet(f"{folder}/postings")
    postings = postings.where(F.col("folder").isin([r["folder"] for r in asked]) & F.col("word").isin([r["word"] for r in asked]))
    holding = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    documents, mean_length = spark.read.parquet(f"{folder}/totals").first()
    rarity = F.log(1 + (documents - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weights = holding.select("word", rarity.alias("rarity"))
    damped = F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (mean_length or 1.0))
    scored = postings.join(F.broadcast(weights), "word").groupBy("tweet_id").agg(
        F.sum(F.col("rarity") * (SATURATION + 1) * F.col("times") / damped).alias("score")
    )
    best = scored.orderBy(F.desc("score"), "tweet_id").limit(k).collect()
    places = spark.createDataFrame([(i + 1, r["tweet_id"], r["score"]) for i, r in enumerate(best)], "position int, tweet_id bigint, score double")
    texts = spark.read.parquet(f"{folder}/documents").where(F.col("tweet_id").isin([r["tweet_id"] for r in best]))
    return texts.join(F.broadcast(places), "tweet_id").select("position", "tweet_id", "text", "score").orderBy("position")
