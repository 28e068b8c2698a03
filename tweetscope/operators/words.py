"""Word, bigram and tag counting over the tweet table.

Counting explodes each tweet's token array and groups by the token.  The
aggregation is partial-then-final, so frequent tokens (the empty token, "rt",
a campaign hashtag) are combined inside each map task before the shuffle and
never pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.operators.ingest import filter_language


def normalise_text(texts: DataFrame, column: str = "text") -> DataFrame:
    """Trim U+0000-U+0020 from both ends, then lower-case, a text column."""
    return texts.select(tx.normalise(F.col(column)).alias(column))


def tokenise_words(texts: DataFrame, column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each text, in column `word`."""
    return texts.select(*keep, F.explode(tx.tokens(F.col(column))).alias("word"))


def count_words(words: DataFrame, by: tuple[str, ...] = (), column: str = "word") -> DataFrame:
    """Occurrences of each distinct value of `column`, optionally per group."""
    return words.groupBy(*by, column).agg(F.count(F.lit(1)).alias("n"))


def rank_words(word_counts: DataFrame, column: str = "word") -> DataFrame:
    """(n, word), most frequent first, ties by word."""
    return word_counts.select("n", column).orderBy(F.desc("n"), F.asc(column))


def _count_exploded(tweets: DataFrame, array: Column, column: str, by=()) -> DataFrame:
    items = tweets.select(*by, F.explode(array).alias(column))
    return count_words(items, by=tuple(by), column=column)


def word_frequency(tweets: DataFrame, lang: str | None = None) -> DataFrame:
    """Rank every token of the tweets' texts by occurrences (n, word)."""
    tweets = filter_language(tweets, lang)
    return rank_words(_count_exploded(tweets, tx.tokens(F.col("text")), "word"))


def bigram_frequency(tweets: DataFrame, lang: str | None = None) -> DataFrame:
    """Rank adjacent pairs of non-empty tokens, within each tweet (n, bigram)."""
    tweets = filter_language(tweets, lang)
    counts = _count_exploded(tweets, tx.bigrams(F.col("text")), "bigram")
    return rank_words(counts, "bigram")


def hashtag_frequency(tweets: DataFrame) -> DataFrame:
    counts = _count_exploded(tweets, tx.hashtags(F.col("text")), "hashtag")
    return rank_words(counts, "hashtag")


def mention_frequency(tweets: DataFrame) -> DataFrame:
    counts = _count_exploded(tweets, tx.mentions(F.col("text")), "mention")
    return rank_words(counts, "mention")


def word_counts_by(tweets: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """(by..., word, n): token occurrences per group, empty token included."""
    return _count_exploded(tweets, tx.tokens(F.col("text")), "word", by=by)


def word_frequency_by_language(tweets: DataFrame) -> DataFrame:
    """(language, word, n) for every stored language, in one pass."""
    return word_counts_by(tweets, ("language",)).select("language", "word", "n")


def word_frequency_by_day(tweets: DataFrame) -> DataFrame:
    """(day, word, n): token occurrences per UTC day of tweet time."""
    from tweetscope.functions.time import utc_day

    dated = tweets.withColumn("day", utc_day(F.col("timestamp_ms")))
    return word_counts_by(dated, ("day",)).select("day", "word", "n")


def top_words_per_language(by_language: DataFrame, k: int = 20) -> DataFrame:
    """(language, position, word, n): the k most frequent non-empty words.

    The rank filter lets Spark keep only each task's own top k per language
    before the exchange, so a language with a huge vocabulary moves k rows
    per task.
    """
    w = Window.partitionBy("language").orderBy(F.desc("n"), F.asc("word"))
    return (
        by_language.where(F.col("word") != "")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("language", "position", "word", "n")
    )


def vocabulary_by_language(tweets: DataFrame) -> DataFrame:
    """(language, tweets, tokens, vocabulary, empty_tokens) in one exploded pass.

    Every tweet has at least one token, so counting the tokens at position 0
    counts the tweets.
    """
    exploded = tweets.select("language", F.posexplode(tx.tokens(F.col("text"))).alias("pos", "word"))
    return exploded.groupBy("language").agg(
        F.count(F.when(F.col("pos") == 0, 1)).alias("tweets"),
        F.count(F.lit(1)).alias("tokens"),
        F.countDistinct(F.when(F.col("word") != "", F.col("word"))).alias("vocabulary"),
        F.count(F.when(F.col("word") == "", 1)).alias("empty_tokens"),
    )


def _listed(tweets: DataFrame, items: Column) -> DataFrame:
    """The array `items` of every tweet, made once; a lambda would make it again for each element."""
    return tweets.select(F.explode(F.array(items)).alias("items"))


def _occurrences_with_tweets(tweets: DataFrame, items: Column, column: str) -> DataFrame:
    """(column, n, tweets): occurrences and tweets holding each item.

    Each tweet's items are folded to (item, occurrences in this tweet) inside
    the row, so the count of tweets needs no distinct aggregation.
    """
    folded = F.transform(
        F.array_distinct("items"),
        lambda x: F.struct(x.alias("item"), F.size(F.filter("items", lambda y: y == x)).alias("k")),
    )
    exploded = _listed(tweets, items).select(F.explode(folded).alias("e"))
    return exploded.groupBy(F.col("e.item").alias(column)).agg(
        F.sum("e.k").cast("long").alias("n"), F.count(F.lit(1)).alias("tweets")
    )


def url_domain_counts(tweets: DataFrame) -> DataFrame:
    """(host, n, tweets) for links in tweet texts."""
    return _occurrences_with_tweets(tweets, tx.link_hosts(F.col("text")), "host")


def emoji_frequency(tweets: DataFrame) -> DataFrame:
    """(emoji, n, tweets), by n descending, then emoji."""
    counts = _occurrences_with_tweets(tweets, tx.emoji(F.col("text")), "emoji")
    return counts.orderBy(F.desc("n"), F.asc("emoji"))


def unordered_pairs(items: Column) -> Column:
    """Every (a, b) with a < b from an array of distinct, sorted strings."""
    return F.flatten(
        F.transform(
            items,
            lambda x, i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )


def hashtag_cooccurrence(tweets: DataFrame) -> DataFrame:
    """(tag_a, tag_b, tweets): tweets holding both hashtags, tag_a < tag_b."""
    tags = F.sort_array(F.array_distinct(tx.hashtags(F.col("text"))))
    pairs = _listed(tweets, tags).select(F.explode(unordered_pairs(F.col("items"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("tweets")
    )


def word_cooccurrence(tweets: DataFrame, min_tweets: int = 20) -> DataFrame:
    """(word_a, word_b, tweets) for word pairs held by at least `min_tweets` tweets.

    A pair can only reach the threshold if both words do, so each tweet's
    word set is first cut to words held by at least `min_tweets` tweets (an
    exact pruning), and pairs are formed from what remains.
    """
    sets = tweets.select(
        "line_id", F.explode(F.array_distinct(tx.nonempty_tokens(F.col("text")))).alias("word")
    )
    frequent = sets.groupBy("word").agg(F.count(F.lit(1)).alias("df")).where(
        F.col("df") >= min_tweets
    )
    kept = sets.join(frequent.select("word"), "word", "left_semi")
    per_tweet = kept.groupBy("line_id").agg(F.sort_array(F.collect_list("word")).alias("words"))
    pairs = per_tweet.select(F.explode(unordered_pairs(F.col("words"))).alias("p"))
    return (
        pairs.groupBy(F.col("p.a").alias("word_a"), F.col("p.b").alias("word_b"))
        .agg(F.count(F.lit(1)).alias("tweets"))
        .where(F.col("tweets") >= min_tweets)
    )


def trending_words(by_day: DataFrame, min_count: int = 10, k: int = 10) -> DataFrame:
    """Per day after the first: the k words that rose most against the day before.

    `by_day` is read twice, so pass a stored table.  A word has at most one
    row per day, which bounds the window that looks up its day before.
    """
    counts = by_day.where(F.col("word") != "")
    first_day = counts.agg(F.min("day")).scalar()
    days_of_word = Window.partitionBy("word").orderBy("day")
    follows = F.lag("day").over(days_of_word) == F.date_sub("day", 1)
    prev = F.when(follows, F.lag("n").over(days_of_word)).otherwise(F.lit(0).cast("long"))
    scored = (
        counts.withColumn("prev", prev)
        .where((F.col("n") >= min_count) & (F.col("day") > first_day))
        .withColumn("score", (F.col("n") + 1).cast("double") / (F.col("prev") + 1))
    )
    w = Window.partitionBy("day").orderBy(F.desc("score"), F.asc("word"))
    return (
        scored.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("day", "position", "word", "n", "prev", "score")
    )


def tf_idf_by_day(by_day: DataFrame) -> DataFrame:
    """(day, word, n, tf, tfidf) for the non-empty words of each day.

    `by_day` is read three times, so pass a stored table.
    """
    counts = by_day.where(F.col("word") != "")
    days = counts.select(F.countDistinct("day")).scalar()
    day_totals = counts.groupBy("day").agg(F.sum("n").alias("_total"))
    days_with_word = F.count(F.lit(1)).over(Window.partitionBy("word"))
    tf = F.col("n") / F.col("_total")
    return (
        counts.withColumn("_df", days_with_word)
        .join(day_totals, "day")
        .select("day", "word", "n", tf.alias("tf"), (tf * F.log(days / F.col("_df"))).alias("tfidf"))
    )


def adjacent_word_counts(tweets: DataFrame) -> DataFrame:
    """(a, b, c, pairs, level): counts of words and of adjacent pairs, in one pass.

    Each non-empty token is exploded with its successor.  Level 0 has one row
    per pair (b is null for last words), 1 one per word, 3 the totals.
    """
    # The second array starts one word later, so its last entry is missing.
    nexts = F.slice("items", 2, F.greatest(F.size("items"), F.lit(1)))
    pairs = F.arrays_zip(F.col("items").alias("w"), nexts.alias("nx"))
    exploded = _listed(tweets, tx.nonempty_tokens(F.col("text"))).select(F.explode(pairs).alias("t"))
    flat = exploded.select(F.col("t.w").alias("a"), F.col("t.nx").alias("b"))
    return flat.rollup("a", "b").agg(
        F.count(F.lit(1)).alias("c"),
        F.count("b").alias("pairs"),
        F.grouping_id().alias("level"),
    )


def bigram_pmi(counts: DataFrame, min_count: int = 10) -> DataFrame:
    """(bigram, n, pmi) for adjacent pairs seen at least `min_count` times.

    `counts` are `adjacent_word_counts`, read several times, so pass a stored table.
    """
    totals = counts.where(F.col("level") == 3)
    tokens_total = totals.select("c").scalar()
    pairs_total = totals.select("pairs").scalar()
    words = counts.where(F.col("level") == 1)
    bigrams = counts.where((F.col("level") == 0) & F.col("b").isNotNull() & (F.col("c") >= min_count))
    scored = (
        bigrams.select("a", "b", "c")
        .join(words.select("a", F.col("c").alias("ca")), "a")
        .join(words.select(F.col("a").alias("b"), F.col("c").alias("cb")), "b")
    )
    pmi = F.log(
        (F.col("c") / pairs_total) / ((F.col("ca") / tokens_total) * (F.col("cb") / tokens_total))
    )
    return scored.select(
        F.concat(F.col("a"), F.lit(" "), F.col("b")).alias("bigram"), F.col("c").alias("n"), pmi.alias("pmi")
    )
