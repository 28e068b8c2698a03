"""Properties over generated tweets: word counts match a plain-Python reading
of the tokenising rule, and results do not depend on partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tweetscope.operators.retweets import most_retweeted
from tweetscope.operators.words import bigram_frequency, word_frequency

# Letters, an accented one, digits, '#', and the white space the rule cares
# about: spaces (split), tabs, line feeds and other control characters (trimmed
# at edges only).
ALPHABET = "abABé1#@ \t\n\r\x0b\x1f"
EDGE = "".join(chr(c) for c in range(0x21))


def reference_tokens(text: str) -> list[str]:
    return [piece.strip(EDGE).lower() for piece in text.strip(EDGE).lower().split(" ")]


def reference_bigrams(text: str) -> list[str]:
    words = [w for w in reference_tokens(text) if w]
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def tweets_of(spark, values):
    rows = [(i, v, "es") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, text string, language string")


@SETTINGS
@given(values=texts)
def test_word_counts_follow_the_rule(spark, values):
    got = {r.word: r.n for r in word_frequency(tweets_of(spark, values)).collect()}
    want = Counter(w for v in values for w in reference_tokens(v))
    assert got == dict(want)


@SETTINGS
@given(values=texts)
def test_bigram_counts_follow_the_rule(spark, values):
    got = {r.bigram: r.n for r in bigram_frequency(tweets_of(spark, values)).collect()}
    want = Counter(b for v in values for b in reference_bigrams(v))
    assert got == dict(want)


retweet_rows = st.lists(
    st.tuples(st.sampled_from(["Ana", "Bo", "Cy", "ana", "D", "E"]), st.sampled_from(["x", "y", "z"])),
    min_size=0,
    max_size=40,
)


@SETTINGS
@given(rows=retweet_rows, k=st.integers(min_value=1, max_value=4))
def test_most_retweeted_matches_brute_force_and_partitioning(spark, rows, k):
    df = spark.createDataFrame(
        [(name, text, True) for name, text in rows],
        "retweeted_user_name string, retweeted_text string, is_retweet boolean",
    )
    got = [tuple(r) for r in most_retweeted(df, k).collect()]
    per_tweet = Counter(rows)
    totals = Counter(name for name, _ in rows)
    top = sorted(totals, key=lambda a: (-totals[a], a))[:k]
    want = []
    for author in top:
        best = max(n for (a, _), n in per_tweet.items() if a == author)
        want += [(n, a, t) for (a, t), n in per_tweet.items() if a == author and n == best]
    want.sort(key=lambda r: (-r[0], r[1], r[2]))
    assert got == want
    assert [tuple(r) for r in most_retweeted(df.repartition(3), k).collect()] == want
