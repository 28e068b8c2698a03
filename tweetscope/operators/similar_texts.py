"""Groups of nearly identical texts, found by the words they share.

Two texts are similar if they share at least four fifths of all words in
either.  Words have one order for all texts, rarest first, and similar texts
have a word in common among the first few of each, so only texts that meet at
such a word are compared.

A template filled in thousands of ways would still meet itself at its own rare
words.  So each text of n words is split into its n // 9 rarest words and a
core.  Texts of one size and core are similar whatever the rest, and are linked
to one of them without any comparison.  Other pairs either share one of those
rarest words, and meet there, or only words of their cores, and then it is
enough to compare the cores, once for all texts that have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.operators.graph import connected_components

# Similar: shared words are this share of all words, as a fraction.
SHARED, OUT_OF = 4, 5
# Of n words, n // 9 may differ between texts of one size: (n - k) / (n + k) >= 4 / 5.
_FREE = (OUT_OF + SHARED) // (OUT_OF - SHARED)

_VARIED = ("@", "http://", "https://")


def compared_words(text: Column) -> Column:
    """The distinct words of a text in order, without handles and links."""
    plain = F.filter(tx.nonempty_tokens(text), lambda w: ~(w.startswith(_VARIED[0]) | w.startswith(_VARIED[1]) | w.startswith(_VARIED[2])))
    return F.array_sort(F.array_distinct(plain))


def _similar(shared: Column, size: Column, other_size: Column) -> Column:
    return shared * OUT_OF >= (size + other_size - shared) * SHARED


def _first(words: Column, size: Column) -> Column:
    """The words at which a text can first meet a similar one: all but the 4/5 of `size` that it must share, and one."""
    return F.slice(words, 1, F.size(words) - F.ceil(size * SHARED / OUT_OF).cast("int") + 1)


def similar_sets(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """(a, b): links that join every two similar sets, directly or in a chain.

    `sets` has a `node` and its distinct `words`, one row per different set, and
    is read more than once, so pass a stored table.
    """
    listed = sets.select("node", F.explode("words").alias("word"))
    frequency = listed.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ordered = listed.join(frequency, "word").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ordered"))
    ordered = ordered.select("node", F.col("ordered.word").alias("words"), F.size("ordered").alias("size"))
    free = F.floor(F.col("size") / _FREE).cast("int")
    parted = ordered.withColumns({"free": free, "core": F.slice("words", free + 1, F.col("size") - free)}).withColumn("family", F.xxhash64("core", "size"))
    parted = parted.checkpoint()

    families = parted.groupBy("family").agg(F.min("node").alias("first"), F.first("core").alias("core"), F.first("size").alias("size"))
    within = parted.join(families.select("family", "first"), "family").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))

    at_core = families.select("first", "core", "size", F.explode(_first(F.col("core"), F.col("size"))).alias("word"))
    other = at_core.select("word", F.col("first").alias("b"), F.col("core").alias("other"), F.col("size").alias("other_size"))
    cores = at_core.join(other, "word").where(F.col("first") < F.col("b"))
    cores = cores.where(_similar(F.size(F.array_intersect("core", "other")), F.col("size"), F.col("other_size"))).select(F.col("first").alias("a"), "b")

    at_rare = parted.select("node", "words", "size", F.explode(F.slice("words", 1, F.col("free"))).alias("word"))
    met = parted.select(F.col("node").alias("b"), F.col("words").alias("other"), F.col("size").alias("other_size"), F.explode(_first(F.col("words"), F.col("size"))).alias("word"))
    rare = at_rare.join(met, "word").where(F.col("node") != F.col("b"))
    rare = rare.where(_similar(F.size(F.array_intersect("words", "other")), F.col("size"), F.col("other_size"))).select(F.col("node").alias("a"), "b")
    return within.unionByName(cores).unionByName(rare)


def similar_text_campaigns(spark: SparkSession, posts: DataFrame, min_accounts: int = 3) -> DataFrame:
    """(text, texts, accounts, tweets, first_ms) of each group that enough accounts posted.

    `posts` are `compared_posts`, read more than once, so pass a stored table.
    A group holds all texts that chains of similar ones join; its least text
    stands for it.
    """
    sets = posts.groupBy("node").agg(F.first("words").alias("words"))
    groups = connected_components(spark, similar_sets(spark, sets), "a", "b")
    grouped = posts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = grouped.groupBy("component").agg(
        F.min("text").alias("text"),
        F.countDistinct("text").alias("texts"),
        F.countDistinct("user_id").alias("accounts"),
        F.count(F.lit(1)).alias("tweets"),
        F.min("timestamp_ms").alias("first_ms"),
    )
    return found.where(F.col("accounts") >= min_accounts).drop("component")


def compared_posts(tweets: DataFrame) -> DataFrame:
    """(node, words, text, user_id, timestamp_ms) of every original tweet with words to compare."""
    posts = tweets.where(~F.col("is_retweet")).select("user_id", "timestamp_ms", tx.normalise(F.col("text")).alias("text"))
    worded = posts.select("*", F.explode(F.array(compared_words(F.col("text")))).alias("words")).where(F.size("words") > 0)
    return worded.withColumn("node", F.xxhash64("words"))
