"""Operators on texts against brute force, on rows made up for the tests."""

import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tweetscope.llm import decontamination, line_dedup, ngram_join, packing, queries, token_counts
from tweetscope.llm.set_links import link_sets

SCHEMA = "doc_id bigint, text string, id string, at int"  # two columns whose names operators use inside


def made_up_texts(seed=3, count=60):
    """Random words in families of near copies, with odd rows among them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    texts = []
    while len(texts) < count:
        base = [word() for _ in range(rng.choice([1, 3, 5, 8, 30, 120]))]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", " \t "]).join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    return [*texts, None, "", "  \n ", texts[0], "x" * 300_000, " ".join(["same"] * 50_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None)], SCHEMA).repartition(5)


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def components(rows, linked):
    least = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


@pytest.mark.parametrize("group_shingles", [ngram_join.GROUP_SHINGLES, 100])
def test_similar_texts_match_brute_force(docs, group_shingles):
    rows = {r.doc_id: shingles(r.text) for r in docs.where("doc_id is not null").collect()}
    linked = [(a, b) for a, b in combinations(rows, 2) if rows[a] and 100 * len(rows[a] & rows[b]) >= 75 * len(rows[a] | rows[b])]
    expected = components(rows, linked)
    found = ngram_join.link_similar_texts(docs, group_shingles=group_shingles).collect()
    assert len(found) == docs.count()
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(rows[r.doc_id]), expected[r.doc_id])


def test_copies_of_a_text_that_stands_for_others_in_another_partition(spark):
    words = lambda name, count: " ".join(f"{name}{i}" for i in range(count))
    passage, chapter = words("p", 60), words("c", 120)
    node = lambda text: ngram_join._fingerprint(next(ngram_join.batch_sets(pa.array([text])))[1])
    short = [f"{passage} short{i}" for i in range(40)]
    # The long text has the least fingerprint, so the short ones are tied to it.
    least = min(map(node, short))
    quoting = next(t for t in (f"{chapter} {passage} n{i}" for i in range(10_000)) if node(t) < least)
    # The chapter is more frequent than the passage, so the long text is listed under the passage.
    others = [" ".join(f"{chapter} own{i}-{k}" if not k else f"own{i}-{k}" for k in range(100)) for i in range(80)]
    crowded, sparse = [*short, quoting], [quoting, f"{passage} apart"]
    for parts in ([crowded, sparse, others], [sparse, crowded, others]):
        rows = [[(100 * p + i, t) for i, t in enumerate(part)] for p, part in enumerate(parts)]
        dealt = spark.sparkContext.parallelize(rows, len(rows)).flatMap(lambda part: part)
        found = ngram_join.link_similar_texts(spark.createDataFrame(dealt, "doc_id int, text string")).collect()
        component = {r.doc_id: r.component_id for r in found}
        assert len({component[i] for part in rows for i, t in part if t.startswith(passage)}) == 1


def template_texts(count, own, seed=1):
    """Made-up pages: one shared passage and `own` words of their own; every 50th page has a near copy."""
    rng = random.Random(seed)
    shared = [f"shared{i}" for i in range(200)]
    texts = []
    for i in range(count):
        words = [f"own{rng.randrange(10**9)}" for _ in range(own)]
        texts.append(" ".join(shared + words))
        if i % 50 == 0:
            texts.append(" ".join(shared + words[:-1] + ["changed"]))
    return texts


def test_pages_of_one_template_are_compared_in_step_with_their_number(spark, monkeypatch):
    compared = []
    linked = ngram_join._linked

    def counted(texts, placed, percent, size):
        compared[-1] += placed.count()
        return linked(texts, placed, percent, size)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    for count in (200, 400):
        compared.append(0)
        texts = template_texts(count, own=50)
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
        found = {r.doc_id: r.component_id for r in ngram_join.link_similar_texts(table, group_shingles=5000).collect()}
        sets = [shingles(t) for t in texts]
        pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
        assert len(pairs) == count // 50
        assert found == components(range(len(texts)), pairs)
    assert compared[1] < 2.5 * compared[0]


def test_pages_linked_over_the_bare_template(spark):
    texts = [t for own in (30, 45, 66) for t in template_texts(60, own, seed=own)]
    texts.append(" ".join(f"shared{i}" for i in range(200)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in ngram_join.link_similar_texts(table, group_shingles=2000).collect()}
    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert found == components(range(len(texts)), pairs)


def test_a_shared_phrase_stands_out_in_any_amount_of_text(spark, monkeypatch):
    # Starts from a table so small that the texts below are a large input for it.
    monkeypatch.setattr(ngram_join, "_COUNT_BITS", (6, 24))
    own = lambda i: " ".join(f"{i}w{k}" for k in range(100))  # made-up words that no other text has
    texts = [own(i) + (" one phrase in many texts" if i % 8 == 0 else "") for i in range(2000)]
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id int, text string, row_key bigint").repartition(3)
    slots = 1 << ngram_join._count_bits(table)
    first = ngram_join._fingerprints_and_counts(table, "int", 5, slots).cache()
    total = first.agg({"n": "sum"}).first()[0]
    levels = ngram_join._count_levels(first.where("part is not null").select("part", "counts"), slots, total)
    shared = next(ngram_join.batch_sets(pa.array(["one phrase in many texts"])))[1]
    assert len(levels) == slots
    assert levels[ngram_join._slot(shared, slots)][0] >= np.median(levels) + 4  # twice as many as in other slots


def test_one_document_of_each_group_stays(docs):
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    linked = {r.doc_id: r.component_id for r in ngram_join.link_similar_texts(docs).collect()}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(a for a, b in linked.items() if a is not None and a == b)


def test_hashing_a_batch_takes_little_memory():
    texts = pa.array([" ".join(f"w{i}" for i in range(k, k + 500)) for k in range(2000)])
    tracemalloc.start()
    try:
        found = sum(len(shingles) for _, shingles in ngram_join.batch_sets(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 2000 * 496
    assert peak < 32 << 20


def test_lists_of_a_set_meet_those_of_every_similar_set():
    rng = np.random.default_rng(4)
    draw = lambda n: rng.integers(0, 1 << 63, n).astype(np.uint64)
    for _ in range(300):
        template = np.unique(draw(int(rng.integers(20, 200))))
        a, b = (np.unique(np.concatenate([template, draw(int(rng.integers(0, 60)))])) for _ in range(2))
        similar = 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
        (own_a, opened_a, read_a), (own_b, opened_b, read_b) = (ngram_join._own_tokens(s, template, 75) for s in (a, b))
        read = np.intersect1d(np.union1d(opened_a, read_a), np.union1d(opened_b, read_b))
        meet = len(np.intersect1d(own_a, own_b)) or len(np.intersect1d(read, np.union1d(opened_a, opened_b)))
        assert meet or not similar


def test_sets_link_as_brute_force_says():
    rng = np.random.default_rng(1)
    for _ in range(30):
        base = rng.integers(0, 60, 40)
        sets = [np.unique(np.where(rng.random(40) < 0.15, rng.integers(0, 200, 40), base)) for _ in range(25)]
        linked = [(a, b) for a, b in combinations(range(25), 2) if 4 * len(np.intersect1d(sets[a], sets[b])) >= 3 * len(np.union1d(sets[a], sets[b]))]
        expected = components(range(25), linked)
        label = link_sets(sets, 75)
        assert all((label[a] == label[b]) == (expected[a] == expected[b]) for a, b in combinations(range(25), 2))


def test_repeated_lines_go_from_later_texts(spark):
    passage = "one line\nanother line\na third\na fourth"
    rows = [
        (1, f"start\n{passage}\nend"),
        (2, f"other\n\n{passage}\n\nown end"),
        (3, "one line\nanother line"),
        (4, "\n".join(["again"] * 6)),
        (5, None),
        (6, ""),
        (7, "\n\n\n\n"),
    ]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA))
    assert found.columns == ["doc_id", "text", "id", "at", "lines_removed"]
    by_id = {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}
    assert by_id == {
        1: (rows[0][1], 0), 2: ("other\n\n\nown end", 4), 3: (rows[2][1], 0), 4: ("again", 5), 5: (None, 0), 6: ("", 0), 7: ("\n\n\n\n", 0),
    }


def test_line_ends_and_blank_lines_of_other_systems(spark):
    rows = [(1, "one\ntwo\nthree"), (2, "one\r\n\r\ntwo \r\n\t\r\nthree\r\nown\r\n"), (3, "\r\n\r\n\r\n\r\n"), (4, "\r\n\r\n\r\n\r\n")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    texts = {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}
    assert texts == {1: (rows[0][1], 0), 2: ("\r\n\t\r\nown\r\n", 3), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_copies_with_blank_lines_leave_no_blank_document(spark):
    rows = [(1, "one\n\ntwo\n\nthree"), (2, "one\n\ntwo\n\nthree"), (3, "one\n\n\ntwo\nthree\n\nown")]
    kept = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id int, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], (3, "\n\n\nown")]


def test_contamination_matches_brute_force(spark, docs):
    texts = [t for t in made_up_texts() if t and 20 < len(t.split()) < 200]
    items = [" ".join(texts[0].split()[:20]), texts[1] + " and some more words", texts[2], "two words", "", None, texts[2], "SAME same", " no\tid "]
    rows = [(i, t) for i, t in enumerate(items)] + [(0, items[0])]
    found = decontamination.find_contamination(docs, spark.createDataFrame(rows, "item_id int, text string")).collect()
    matches = lambda held_by: {
        (d.doc_id, i, len(shingles(t) & held_by(d.text, t)))
        for d in docs.collect() for i, t in enumerate(items)
        if shingles(t) and len(shingles(t) & held_by(d.text, t)) >= 0.75 * len(shingles(t))
    }
    # A short item is found inside a text, but only rejects one that is nothing else.
    inside = matches(lambda text, item: shingles(text, min(5, len(item.split()))))
    expected = matches(lambda text, item: shingles(text))
    assert {(r.doc_id, r.item_id, r.shared_shingles) for r in found} == inside
    assert expected and {i for _, i, _ in inside - expected} == {7, 8}
    clean = decontamination.drop_contaminated(docs, spark.createDataFrame(rows, "item_id int, text string"))
    assert clean.count() == sum(d.doc_id not in {e[0] for e in expected} for d in docs.collect())


def test_packing_keeps_every_token_once(spark, docs):
    tokenizer = queries.tokenizer_file("word_bpe_49k.json")
    odd = ["it's  3's «x».Y !'s á  b", "a <|endoftext|> b", "I'LL don't-stop... Kİ"]
    more = docs.unionByName(spark.createDataFrame([(1000 + i, t, None, 0) for i, t in enumerate(odd)], SCHEMA))
    pieces = packing.pack_documents(more.dropDuplicates(["doc_id"]), tokenizer, 2).collect()
    whole = Tokenizer.from_str(tokenizer)
    for d in more.dropDuplicates(["doc_id"]).collect():
        own = sorted((p for p in pieces if p.doc_id == d.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == whole.encode(d.text or "", add_special_tokens=False).ids + [2]
        assert {p.doc_tokens for p in own} == {len(ids)}
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == 4096 or at & (at - 1) == 0


def test_token_ids_of_texts_with_all_kinds_of_blanks_and_controls():
    tokenizer = queries.tokenizer_file("word_bpe_49k.json")
    whole, rng = Tokenizer.from_str(tokenizer), random.Random(8)
    signs = [*map(chr, range(0x21)), "\x7f", "\x85", "\xa0", "\u2028", "\u3000", "\ufeff", "a", "B", "é", "1", "'", ".", "日"]
    texts = ["\x1c", " \x1f ", *("".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(20_000))]
    found = packing.WordTokenizer(tokenizer).encode(pa.array(texts))
    wanted = whole.encode_batch(texts, add_special_tokens=False)
    assert [t for t, ids, w in zip(texts, found, wanted) if ids.tolist() != w.ids] == []


def test_balanced_sequences():
    lengths = np.array([3000] * 4 + [100] * 160 + [1000] * 4)
    pieces = packing.assign(lengths, 4096)
    cost = {}
    for _, _, length, sequence, _ in pieces:
        cost[sequence] = cost.get(sequence, 0) + length**2
    assert max(list(cost.values())[:7]) < 4096**2


def test_token_counts_match_longest_match(docs):
    vocabulary = queries.tokenizer_file("byte_bpe_50k.json")
    pieces = set(token_counts.byte_pieces(vocabulary)) | {bytes([b]) for b in range(256)}

    def brute(text):
        count = 0
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or ""):
            rest = b" " + word.encode()
            while rest:
                size = next(n for n in range(min(len(rest), 130), 0, -1) if rest[:n] in pieces)
                rest, count = rest[size:], count + 1
        return count

    some = docs.where("coalesce(length(text), 0) < 5000")
    counted = token_counts.count_tokens(some, vocabulary)
    assert counted.columns == [*docs.columns, "n_words", "n_tokens"]
    assert all(r.n_tokens == brute(r.text) for r in counted.collect())


def test_empty_tables(spark, docs):
    nothing = docs.where("false")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id int, text string")
    assert ngram_join.link_similar_texts(nothing).count() == 0
    assert line_dedup.remove_repeated_lines(nothing).count() == 0
    assert decontamination.find_contamination(nothing, items).count() == 0
    assert decontamination.find_contamination(docs, items.where("false")).count() == 0
    assert packing.pack_documents(nothing, queries.tokenizer_file("word_bpe_49k.json"), 2).count() == 0
