"""Log-probabilities of whole texts under a gated recurrent language model.

The words of all training texts are counted.  The most frequent ones get a
number in the network; others are told apart by their counts.  The network
learns from every text: tasks learn from different texts, starting from the
same weights, and their weights are averaged, round after round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetscope.llm.recurrent_model import NUMBERED, OTHER, RecurrentModel
from tweetscope.llm.shingles import slices, text_bytes, word_hashes
from tweetscope.session import run_folder

# Stands for the end of a text, beside the hashes of its words.
END = 0

# Words whose counts every task gets, at most: those that occur most often.  The
# counts of others are joined.
SHARED_WORDS = 1 << 20

# Rounds of learning, which share out all texts, and the words that one uses at
# least, if there are as many; small inputs are read again each round.
ROUNDS, LEAST_WORDS = 3, 750_000
# Words that a task learns from in a round, about.
TASK_WORDS = 1 << 19

# Weights of the network that tasks send on together.
_BLOCK = 1 << 12

# Words that a task scores or counts at once, about.
_TOGETHER = 1 << 21
_LN_10 = float(np.log(10))


def ended_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes of the words of some texts and of their ends, bounds of each text)."""
    raw, ends = text_bytes(texts)
    held, bounds, first, size = [], [np.zeros(1, np.int64)], 0, 0
    for at, to in slices(ends):
        words, firsts = word_hashes(raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        held.append(np.insert(words.view(np.int64), firsts[1:], END))
        bounds.append(firsts[1:] + np.arange(1, to - at + 1) + size)
        size += len(held[-1])
        if size >= _TOGETHER or to == len(texts):
            yield first, np.concatenate(held), np.concatenate(bounds)
            held, bounds, first, size = [], [np.zeros(1, np.int64)], to, 0


def _summed(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = np.concatenate(words), np.concatenate(counts)
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
    return words[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) of a table of one text column: the hash of every word and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, words, _ in ended_words(batch.column(0)):
                held.append(np.unique(words, return_counts=True))
                if sum(len(w) for w, _ in held) > _TOGETHER:
                    held = [_summed(*map(list, zip(*held)))]
                    if len(held[0][0]) > _TOGETHER // 2:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], ["word", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(*map(list, zip(*held))))], ["word", "n"])

    return texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class SharedWords:
    """Frequent words in ascending order of hash, with the count and the network's number of each.

    `places` has, by the last bits of a hash, the place of the most frequent word with them.
    """

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: np.ndarray) -> SharedWords:
        """The most frequent words get the numbers."""
        numbers = np.full(len(words), OTHER)
        leading = np.lexsort((words, -counts))[:NUMBERED]
        numbers[leading] = np.arange(len(leading))
        places = np.zeros(1 << (2 * len(words)).bit_length(), np.int32)
        rising = np.argsort(counts, kind="stable")
        places[words[rising] & (len(places) - 1)] = rising
        return cls(words, counts, numbers, places)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, number in the network) of every word; count -1 if it isn't shared."""
        if not len(self.words):
            return np.full(len(words), -1), np.full(len(words), OTHER)
        place = self.places[words & (len(self.places) - 1)]
        known = self.words[place] == words
        rest = np.flatnonzero(~known)
        place[rest] = np.minimum(np.searchsorted(self.words, words[rest]), len(self.words) - 1)
        known[rest] = self.words[place[rest]] == words[rest]
        return np.where(known, self.counts[place], -1), np.where(known, self.numbers[place], OTHER)


@dataclass
class LanguageModel:
    """The table of all training words' counts, frequent words at hand, and the network.

    `words` and `distinct` are the numbers of all training words and of
    different ones, `others` and `distinct_others` of those without a number.
    """

    counts: DataFrame
    words: int
    distinct: int
    others: int
    distinct_others: int
    shared: SharedWords
    network: RecurrentModel


def fit_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn from all texts of a table; null texts count as empty.

    All words are counted.  An empty table gives a model without words.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language-model")
    texts = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    count_words(texts).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # How many words occur about as often, to find from where on they are few enough to share.
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("word").alias("distinct"), F.sum("n").alias("words")).orderBy(F.desc("level")).collect()
    above = np.cumsum([row["distinct"] for row in levels])
    low = next((levels[i]["level"] for i in range(len(levels) - 1, -1, -1) if above[i] <= SHARED_WORDS), 1 << 20)
    frequent = counts.where(level >= low).toArrow().sort_by("word")
    shared = SharedWords.of(*(frequent.column(c).to_numpy().astype(np.int64) for c in ("word", "n")))
    numbered = np.zeros(NUMBERED, np.int64)
    own = shared.numbers < OTHER
    numbered[shared.numbers[own]] = shared.counts[own]
    words, distinct = sum(row["words"] for row in levels), sum(row["distinct"] for row in levels)
    others = words - int(numbered.sum())
    # Words not seen yet count as one at least, also where all others have a number.
    network = RecurrentModel.start(numbered, max(1, others))
    model = LanguageModel(counts, words, distinct, others, distinct - int(own.sum()), shared, network)
    if words:
        model.network = _taught(model, texts, folder)
    return model


def _share(words: int) -> float:
    """The share of all texts that a round learns from."""
    return min(1.0, max(1 / ROUNDS, LEAST_WORDS / words))


def _in_round(turn: int, share: float) -> Column:
    """Whether a text's place on the circle is among those of a round; the last ones are followed by the first."""
    return F.pmod(F.col("place") - turn * share % 1.0 + 1.0, F.lit(1.0)) < share


def _mean_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block of weights as the mean over all tasks, by the words that a task learned from."""
    total: dict[int, np.ndarray] = {}
    words: dict[int, int] = {}
    for batch in batches:
        for at, weights, learned in zip(*(column.to_pylist() for column in batch.columns)):
            total[at] = total.get(at, 0) + np.frombuffer(weights, np.float32).astype(np.float64) * learned
            words[at] = words.get(at, 0) + learned
    means = [(total[at] / words[at]).astype(np.float32).tobytes() for at in total]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(means, pa.binary())], ["at", "weights"])


def _taught(model: LanguageModel, texts: DataFrame, folder: str) -> RecurrentModel:
    """The model's network, taught in rounds, each from its own share of the texts."""
    spark, share = texts.sparkSession, _share(model.words)
    parts = 1 << 20
    # A text's place on a circle; a round takes the texts from its start on.
    place = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(parts)) / parts
    network, shared = model.network, model.shared

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words, ends in ended_words(batch.column(0)):
                numbers = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(shared.look_up(words)[1].astype(np.int16)))
                yield pa.RecordBatch.from_arrays([numbers, batch.column(1).slice(at, len(ends) - 1)], ["words", "place"])

    placed = texts.withColumn("place", place).mapInArrow(number, "words array<smallint>, place double")
    placed.write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    tasks = max(1, round(share * model.words / TASK_WORDS))
    for turn in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], network: RecurrentModel = network) -> Iterator[pa.RecordBatch]:
            own, held, size = network.like(network.flat()), [], 0
            learned = 0
            for batch in batches:
                held.append(batch.column(0).flatten().to_numpy().astype(np.int64))
                size += len(held[-1])
                if size >= 2 * TASK_WORDS:
                    own.learn(np.concatenate(held))
                    learned, held, size = learned + size, [], 0
            if size:
                own.learn(np.concatenate(held))
                learned += size
            if learned:
                flat = own.flat()
                starts = range(0, len(flat), _BLOCK)
                blocks = [flat[at : at + _BLOCK].tobytes() for at in starts]
                yield pa.RecordBatch.from_arrays([pa.array(starts, pa.int32()), pa.array(blocks, pa.binary()), pa.array([learned] * len(blocks))], ["at", "weights", "words"])

        learned = numbered.where(_in_round(turn, share)).select("words").repartition(tasks).mapInArrow(learn, "at int, weights binary, words bigint")
        blocks = learned.repartition("at").mapInArrow(_mean_weights, "at int, weights binary").collect()
        weights = np.frombuffer(b"".join(row["weights"] for row in sorted(blocks, key=lambda row: row["at"])), np.float32)
        if len(weights):
            network = network.like(weights)
    return network


def score_language(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the log-probability of every whole text, and what its words' counts alone give.

    A text's words are runs of characters other than white space, with A-Z
    lower-cased, and one end follows them.  Added are `n_tokens`, `n_known`
    (those that occur in the training texts), `train_tokens` (all of the
    training texts), `base_score` (the decimal logarithm of the probability by
    counts, each raised by one, with one place for unknown words) and `score`
    (that of the model).  A null text counts as an empty one: just an end.  All
    rows stay, with the columns that `keep` names or else with all of them;
    columns that have the names of the new ones are replaced.  Under a model without words, all scores are 0.
    """
    spark = docs.sparkSession
    shared, network = model.shared, model.network
    log_others, log_all = np.log10(model.others + model.distinct_others + 1), np.log10(model.words + model.distinct + 1)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = []
            for _, words, ends in ended_words(texts):
                count, numbers = shared.look_up(words)
                text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                by_text = lambda values, text=text, ends=ends: np.bincount(text, values, minlength=len(ends) - 1)
                raised = np.log10(np.maximum(count, 0) + 1)
                known = by_text(count > 0).astype(np.int64)
                net = network.log_probabilities(numbers, ends) / _LN_10 + by_text(np.where(numbers == OTHER, raised - log_others, 0))
                rare = count < 0
                rare_ends = np.append(0, np.cumsum(by_text(rare))).astype(np.int32)
                listed = pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(words[rare]))
                columns.append([pa.array(np.diff(ends)), pa.array(known), pa.array(by_text(raised)), pa.array(net), listed])
            names = ["tokens", "known", "raised", "net", "rare"]
            yield pa.concat_arrays([pa.StructArray.from_arrays(c, names) for c in columns])

    taken = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in (docs.columns if keep is None else keep) if c not in taken]
    scorer = F.arrow_udf(score, "tokens bigint, known bigint, raised double, net double, rare array<bigint>")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    scored = docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)), scorer(text).alias("found"))
    folder = run_folder(spark, "language-scores")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    found = spark.read.parquet(folder)

    # Words that are too rare for every task to know their counts.
    rare = found.select("row", F.explode("found.rare").alias("word")).join(model.counts, "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("extra"))
    extra, more = F.coalesce("extra", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return found.join(rare, "row", "left").select(
        *(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)),
        F.col("found.tokens").alias("n_tokens"),
        (F.col("found.known") + more).alias("n_known"),
        F.lit(model.words).cast("bigint").alias("train_tokens"),
        (F.col("found.raised") + extra - F.col("found.tokens") * float(log_all)).alias("base_score"),
        (F.col("found.net") + extra).alias("score"),
    )
