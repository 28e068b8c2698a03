"""Learned models over the tweet table, built with Spark ML pipelines and grouped sums.

Features are hashed or counted by Spark and the models train
on executors; the only things that reach the driver are model parameters
(class weights, a bounded vocabulary, cluster centres), never rows.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetscope.functions import text as tx
from tweetscope.functions.time import utc_day
from tweetscope.operators import topic_model
from tweetscope.operators.tables import commit, read_part
from tweetscope.operators.topic_model import TopicModel
from tweetscope.session import run_folder

# Language codes the language model tells apart.
LANGUAGE_LABELS = ["es", "en", "ca", "fr", "pt", "it", "de", "nl", "tr", "ja", "ru", "el", "eu"]

# Tokens that say nothing about a tweet's language or topic: links,
# mentions and the retweet marker.
_NOISE = r"https?://\S+|@\w+|\brt\b"


def clean_text(text: Column) -> Column:
    """Lower-cased text without links, mentions or the retweet marker."""
    return F.trim(F.regexp_replace(F.lower(text), _NOISE, " "))


def characters(text: Column) -> Column:
    """The characters of a text, padded with a space at each end."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.filter(F.split(padded, "(?!^)"), lambda c: c != F.lit(""))


# Language identification -----------------------------------------------


def language_training_rows(tweets: DataFrame) -> DataFrame:
    """Own tweets (not retweets) whose stored language is one of the labels."""
    return tweets.where(~F.col("is_retweet") & F.col("language").isin(*LANGUAGE_LABELS))


def language_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Character 1- to 3-grams, hashed together, into a multinomial naive Bayes model.

    All n-grams share one hashed space of `num_features` slots, so the model
    (one weight per slot and language) stays a few megabytes.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="language", outputCol="label", handleInvalid="keep"),
            NGram(n=2, inputCol="chars", outputCol="g2"),
            NGram(n=3, inputCol="chars", outputCol="g3"),
            SQLTransformer(statement="SELECT *, concat(chars, g2, g3) AS grams FROM __THIS__"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=0.1),
        ]
    )


def with_characters(tweets: DataFrame) -> DataFrame:
    return tweets.withColumn("chars", characters(clean_text(F.col("text"))))


def identify_languages(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Fit on `train` and predict `held_out`: (line_id, predicted)."""
    model = language_pipeline().fit(with_characters(train))
    labels = model.stages[0].labels
    scored = model.transform(with_characters(held_out))
    to_code = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_code.transform(scored).select("line_id", "predicted")


# Retweet popularity --------------------------------------------------------


def popularity_examples(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per original tweet seen in the capture, with its retweet count.

    Originals are the tweets posted in the capture (not retweets) and the
    tweets that captured retweets point to.  The label is the number of
    captured retweet records of that tweet id.  Author features come from the
    author's latest profile lookup.  Values that only a captured original has,
    such as its time or its author's followers then, would give the label away
    and are left out.
    """
    retweet = F.col("is_retweet")
    originals = (
        tweets.select(
            F.when(retweet, F.col("retweeted_tweet_id")).otherwise(F.col("tweet_id")).alias("tweet_id"),
            F.when(retweet, F.col("retweeted_user_id")).otherwise(F.col("user_id")).alias("author_id"),
            F.when(retweet, F.col("retweeted_text")).otherwise(F.col("text")).alias("text"),
            retweet.cast("bigint").alias("retweet"),
        )
        .groupBy("tweet_id")
        .agg(F.min(F.struct("author_id", "text")).alias("original"), F.sum("retweet").alias("retweets"))
        .select("tweet_id", "original.*", "retweets")
    )
    prof = profiles.select(
        F.col("user_id").alias("author_id"),
        F.col("followers_count").alias("profile_followers"),
        F.col("verified").cast("double").alias("verified"),
    )
    return originals.join(prof, "author_id", "left").select(
        "tweet_id",
        "author_id",
        "text",
        "retweets",
        F.log1p(F.coalesce("profile_followers", F.lit(0)).cast("double")).alias("log_followers"),
        F.coalesce("verified", F.lit(0.0)).alias("verified"),
        F.length("text").cast("double").alias("length"),
        F.size(tx.hashtags(F.col("text"))).cast("double").alias("hashtags"),
        F.size(tx.mentions(F.col("text"))).cast("double").alias("mentions"),
        F.size(tx.link_hosts(F.col("text"))).cast("double").alias("links"),
    )


POPULARITY_FEATURES = ["log_followers", "verified", "length", "hashtags", "mentions", "links"]

# Tweets whose id this number divides are held out of the fit.
HELD_OUT_EVERY = 7


def popularity_pipeline(seed: int = 7) -> Pipeline:
    """Gradient-boosted trees on author and text features, target log(1 + retweets)."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=POPULARITY_FEATURES, outputCol="features"),
            GBTRegressor(labelCol="label", featuresCol="features", maxIter=30, maxDepth=5, seed=seed),
        ]
    )


def predict_popularity(examples: DataFrame, seed: int = 7) -> DataFrame:
    """Fit on the tweets not held out, predict all: (tweet_id, author_id, split, retweets, predicted).

    Without tweets to learn from, predictions are null.
    """
    labelled = examples.withColumn("label", F.log1p(F.col("retweets").cast("double")))
    held_out = F.col("tweet_id") % HELD_OUT_EVERY == 0
    labelled = labelled.withColumn("split", F.when(held_out, "test").otherwise("train"))
    train = labelled.where(F.col("split") == "train")
    if train.isEmpty():
        scored = labelled.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = popularity_pipeline(seed).fit(train).transform(labelled)
    predicted = F.when(F.col("prediction").isNotNull(), F.greatest(F.expm1("prediction"), F.lit(0.0)))
    return scored.select(
        "tweet_id",
        "author_id",
        "split",
        "retweets",
        predicted.alias("predicted"),
    )


def popularity_error(predictions: DataFrame) -> DataFrame:
    """One row: (examples, held_out, baseline_error, model_error).

    Errors are root mean squares over the held-out tweets' log(1 + retweets).
    The baseline always predicts the mean of the other tweets.  Both errors are
    null where there are no held-out tweets or no others.
    """
    target = F.log1p(F.col("retweets").cast("double"))
    held_out = F.when(F.col("split") == "test", target)
    others = F.when(F.col("split") == "train", target)
    # The mean square distance from a value is the variance plus the squared distance of the mean.
    baseline = F.sqrt(F.var_pop(held_out) + F.pow(F.avg(held_out) - F.avg(others), F.lit(2)))
    return predictions.agg(
        F.count(F.lit(1)).alias("examples"),
        F.count(held_out).alias("held_out"),
        baseline.alias("baseline_error"),
        F.sqrt(F.avg(F.pow(F.log1p("predicted") - held_out, F.lit(2)))).alias("model_error"),
    )


# Topics --------------------------------------------------------------------

# Languages whose stop words Spark ships and that occur in the capture.
STOP_WORD_LANGUAGES = ["english", "spanish", "french", "portuguese", "italian", "german", "dutch", "turkish", "russian"]

TOPICS = 10
TOPIC_SLOTS = 1 << 14


def _telling(word: Column) -> Column:
    """Whether a word can name a topic: no link, mention, stop word, sign or very short word."""
    stop = sorted({w for lang in STOP_WORD_LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(lang)})
    return (F.length(clean_text(word)) > 2) & ~word.rlike(r"^\W+$") & ~word.isin(stop)


def _slot(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")


def _word_slots(text: Column, slots: int) -> Column:
    """The slots of a text's non-empty tokens, in order, so that the order of words doesn't matter."""
    return F.array_sort(F.transform(tx.nonempty_tokens(text), lambda w: _slot(w, slots)))


def fit_topics(tweets: DataFrame, k: int = TOPICS, slots: int = TOPIC_SLOTS, seed: int = 7) -> TopicModel | None:
    """An LDA model of `k` topics over every word of every tweet; None if there are no words.

    Words are hashed into `slots`, which bounds the model's size.
    """
    spark = tweets.sparkSession
    # Every round of the fit reads the slots again, so the words are split before.
    folder = run_folder(spark, "topic-words")
    words = tweets.select(_word_slots(F.col("text"), slots).alias("slots")).where(F.size("slots") > 0)
    words.repartition(spark.sparkContext.defaultParallelism).write.parquet(folder)
    return topic_model.fit(spark.read.schema("slots array<int>").parquet(folder), k, slots, seed)


def shared_topics(spark: SparkSession, root: str, tweets: DataFrame, k: int = TOPICS) -> TopicModel | None:
    """The topics of these tweets, fitted once and kept under `root`.

    Every later call with the same tweets and `k` loads the same model, so topic
    numbers agree between results.  `tweets` is read more than once, so pass a
    stored table.
    """
    count, combined = tweets.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("line_id", "text"))).first()
    key = f"{k}-{count}-{combined}"
    schema = "key string, fit string, topic int, prior double, weights array<double>"

    def kept() -> TopicModel | None:
        rows = read_part(spark, root, "topics", schema).where(F.col("key") == key).collect()
        first = min((row["fit"] for row in rows), default=None)
        rows = sorted((row for row in rows if row["fit"] == first), key=lambda row: row["topic"])
        return TopicModel(np.array([row["weights"] for row in rows]), np.array([row["prior"] for row in rows])) if rows else None

    if (model := kept()) is not None:
        return model
    model = fit_topics(tweets, k)
    if model is None:
        return None
    fit = uuid.uuid4().hex
    rows = [(key, fit, i, float(model.prior[i]), model.weights[i].tolist()) for i in range(k)]
    commit(spark, root, append={"topics": spark.createDataFrame(rows, schema)})
    return kept()


def assign_topics(tweets: DataFrame, model: TopicModel | None) -> DataFrame:
    """(line_id, user_id, day, topic, probability): each tweet's most probable topic.

    Ties go to the smaller number.  Tweets without words have no topic.
    """
    columns = ["line_id", "user_id", utc_day(F.col("timestamp_ms")).alias("day")]
    if model is None:
        return tweets.select(*columns, F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("probability"))
    chosen = topic_model.most_probable(model)(_word_slots(F.col("text"), model.weights.shape[1]))
    return tweets.select(*columns, chosen.alias("chosen")).select("line_id", "user_id", "day", "chosen.topic", "chosen.probability")


def topic_clusters(tweets: DataFrame, model: TopicModel | None, top_terms: int = 10) -> DataFrame:
    """(topic, tweets, terms): the topics, their size and leading words.

    A slot stands for its most frequent word.  Slots that stand for stop words,
    links, mentions or signs shape topics but don't name them.
    """
    if model is None:
        return tweets.sparkSession.createDataFrame([], "topic int, tweets bigint, terms array<string>")
    slots = model.weights.shape[1]
    words = tweets.select(F.explode(tx.nonempty_tokens(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    names = counts.groupBy(_slot(F.col("word"), slots).alias("term")).agg(
        F.max_by("word", F.struct("n", "word")).alias("word")
    )
    leading = np.argsort(-model.weights, axis=1, kind="stable").tolist()
    ranked = tweets.sparkSession.createDataFrame(list(enumerate(leading)), "topic int, terms array<int>")
    weights = ranked.select("topic", F.posexplode("terms").alias("rank", "term"))
    order = Window.partitionBy("topic").orderBy("rank")
    topics = (
        weights.join(names.where(_telling(F.col("word"))), "term")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= top_terms)
        .groupBy("topic")
        .agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("leading"))
        .select("topic", F.col("leading.word").alias("terms"))
    )
    sizes = assign_topics(tweets, model).groupBy("topic").agg(F.count(F.lit(1)).alias("tweets"))
    every = weights.select("topic").distinct()
    return every.join(topics, "topic", "left").join(sizes, "topic", "left").select(
        "topic", F.coalesce("tweets", F.lit(0)).alias("tweets"), F.coalesce("terms", F.array().cast("array<string>")).alias("terms")
    )


# Word vectors ----------------------------------------------------------------


def word_embeddings(
    tweets: DataFrame, size: int = 200, min_count: int = 5, window: int = 5
) -> DataFrame:
    """(word, vector): a vector per word used at least `min_count` times.

    A word's neighbours are the tokens up to `window` places away in the same
    tweet.  Each neighbour's positive pointwise mutual information with the
    word is added, with a sign of its own, to one of `size` dimensions, both
    picked by its hash; vectors have length 1.  With few dimensions, neighbours
    that share one blur the vectors.  Words that appear in similar
    contexts get nearby vectors.  All of it is grouped counts.
    """
    sentences = tweets.select(tx.nonempty_tokens(F.col("text")).alias("words"))
    placed = sentences.select("words", F.posexplode("words").alias("at", "word"))
    before = F.slice("words", F.greatest(F.col("at") + 1 - window, F.lit(1)), F.least("at", F.lit(window)))
    after = F.slice("words", F.col("at") + 2, F.lit(window))
    pairs = placed.select("word", F.explode(F.concat(before, after)).alias("near"))
    pairs = pairs.groupBy("word", "near").agg(F.count(F.lit(1)).alias("n"))
    # Pairs are symmetric, so one table of totals serves words and neighbours.
    totals = pairs.groupBy("word").agg(F.sum("n").alias("total"))
    used = placed.groupBy("word").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") >= min_count)
    everything = F.broadcast(totals.agg(F.sum("total").alias("all")))
    information = F.log(F.col("n") * F.col("all") / (F.col("total") * F.col("near_total")))
    weighed = (
        pairs.join(used.select("word"), "word")
        .join(totals, "word")
        .join(totals.select(F.col("word").alias("near"), F.col("total").alias("near_total")), "near")
        .join(everything)
        .select("word", F.xxhash64("near").alias("h"), F.greatest(information, F.lit(0.0)).alias("pmi"))
    )
    sign = F.when(F.shiftright("h", 40) % 2 == 0, 1).otherwise(-1)
    dimensions = weighed.groupBy("word", F.pmod("h", F.lit(size)).cast("int").alias("d")).agg(
        F.sum(F.col("pmi") * sign).alias("x")
    )
    filled = dimensions.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("d", "x"))).alias("m"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    vectors = filled.select("word", F.inline(F.array(F.struct(vector.alias("v")))))
    vectors = vectors.select("word", "v", F.inline(F.array(F.struct(_norm(F.col("v")).alias("length")))))
    return vectors.where("length > 0").select("word", F.transform("v", lambda x: x / F.col("length")).alias("vector"))


def _norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(F.transform(vector, lambda x: x * x), F.lit(0.0), lambda a, x: a + x))


def nearest_words(vectors: DataFrame, word: str | None, k: int = 10) -> DataFrame:
    """(position, word, similarity): the k words whose vectors are closest in cosine to `word`'s.

    `word` is cleaned like a token; ties go by word.  A word without a vector
    gives no rows.  Only the one query vector is read to the driver; the
    scoring runs where the vectors are.
    """
    given = tx.normalise(F.lit(word))
    row = vectors.where(F.col("word") == given).select("vector").first()
    if row is None:
        return vectors.sparkSession.createDataFrame([], "position int, word string, similarity double")
    target = F.array(*[F.lit(float(x)) for x in row["vector"]])
    dot = F.aggregate(
        F.zip_with("vector", target, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    cosine = F.least(F.greatest(dot / (_norm(F.col("vector")) * _norm(target)), F.lit(-1.0)), F.lit(1.0))
    scored = vectors.where(F.col("word") != given).select("word", cosine.alias("similarity"))
    order = [F.desc("similarity"), F.asc("word")]
    nearest = scored.orderBy(*order).limit(k)
    return nearest.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "word", "similarity")


def leading_word(tweets: DataFrame, language: str) -> str | None:
    """The most frequent word of a language's own tweets (not retweets), ties by word."""
    own = tweets.where(~F.col("is_retweet") & (F.col("language") == language))
    words = own.select(F.explode(tx.nonempty_tokens(F.col("text"))).alias("word"))
    row = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").first()
    return row["word"] if row else None
