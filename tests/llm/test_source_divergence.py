"""Divergence of sources against SQL, on rows made up for the test."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa

from tweetscope.llm import shingles, source_divergence, term_counts
from tweetscope.llm.source_divergence_sql import SOURCE_DIVERGENCE_SQL

SCHEMA = "text string, lang string, source string, term string, n int, share int"  # names that the operator uses inside


def made_up_rows():
    rng = random.Random(2)
    words = ["the", "The", "ÉTÉ", "été", "İx", "well-known", "a1b", "donaudampfschifffahrt", "q" * 40, "ünsäglich", "x", "sixteenlettersab", "日本", "eightlet"]
    words += ["".join(rng.choice("abc") for _ in range(rng.randint(1, 20))) for _ in range(40)]
    text = lambda: rng.choice(" \n\t_").join(rng.choices(words, k=rng.choice([0, 1, 5, 60])))
    rows = [(text(), rng.choice(["en", "de", None]), rng.choice(["a", "B", "é", None]), "clash", 1, 1) for _ in range(300)]
    rows += [rows[0]] * 20 + [(None, "en", "a", None, None, None), (" ".join(words) * 300, "en", "long", None, None, None)]
    # A language whose terms are too rare to be kept, and one source alone.
    return [*rows, ("rare words", "fr", "a", None, None, None), (None, "fr", "b", None, None, None), ("", "es", "a", None, None, None)]


def test_divergence_matches_sql(spark):
    rows = made_up_rows()
    found = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    documents = pa.table({name: [r[i] for r in rows] for i, name in enumerate(("text", "lang", "source"))})
    con = duckdb.connect()
    con.register("documents", documents)
    expected = con.execute(SOURCE_DIVERGENCE_SQL).fetchall()
    columns = ("lang", "source", "part", "item", "value", "rank")
    assert {tuple(r[c] for c in columns) for r in found} == set(expected)
    assert len(found) == len(expected) > 100


def test_no_texts_give_no_rows(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_are_exact_when_parts_are_passed_on(monkeypatch):
    monkeypatch.setattr(term_counts, "_HELD_COUNTS", 20)
    for module in (shingles, term_counts):
        monkeypatch.setattr(module, "SLICE_BYTES", 300)
    texts = [r[0] for r in made_up_rows()]
    group = np.arange(len(texts)) % 3
    counter, total, docs = term_counts.TermCounter(), Counter(), Counter()
    parts = [*counter.add(pa.array(texts), group), *counter.rest()]
    for part in parts:
        for term, g, n, d in zip(part.strings().to_pylist(), part.group.tolist(), part.n.tolist(), part.docs.tolist()):
            total[term, g] += n
            docs[term, g] += d
    expected, in_docs = Counter(), Counter()
    for text, g in zip(texts, group.tolist()):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected.update((t, g) for t in terms)
        in_docs.update((t, g) for t in set(terms))
    assert len(parts) > 10
    assert total == expected and docs == in_docs
