"""Groups of similar texts against every pair, on tweets made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from helpers import tweet_table
from tweetscope.operators import similar_texts


def made_up_posts():
    """Copies with a few words changed, templates with own words, common words only, and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=3))
    texts = []
    for size in [1, 2, 4, 5, 6, 9, 10, 12, 18, 20, 27, 40]:
        base = [word() for _ in range(size)]
        for _ in range(8):
            copy = [w if rng.random() > 0.08 else word() for w in base] + [word() for _ in range(rng.choice([0, 0, 1, size // 6]))]
            rng.shuffle(copy)
            texts.append(" ".join(copy))
    texts += [" ".join([*"the same long template text for all who vote".split(), f"code{i}"]) for i in range(40)]
    texts += [" ".join(rng.sample("la el de que y a en un ser se no haber por con su para".split(), rng.randint(8, 15))) for _ in range(60)]
    texts += ["", "@ana http://x.example", "@ana Hola  hola", "hola @bo https://y.example", " HOLA "]
    return [(rng.randrange(6), t) for t in texts + rng.sample(texts, 30)]


def groups_by_hand(posts, min_accounts=3):
    texts = {}
    for at, (user, text) in enumerate(posts):
        text = text.strip().lower()
        words = frozenset(w for w in text.split(" ") if w and not w.startswith(("@", "http://", "https://")))
        if words:
            texts.setdefault(text, (words, []))[1].append((user, at))
    group = {t: t for t in texts}

    def top(t):
        while group[t] != t:
            t = group[t]
        return t

    for a, b in combinations(texts, 2):
        x, y = texts[a][0], texts[b][0]
        if 5 * len(x & y) >= 4 * len(x | y):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    members = {}
    for t in texts:
        members.setdefault(top(t), []).append(t)
    found = set()
    for own in members.values():
        all_posts = [p for t in own for p in texts[t][1]]
        if len({u for u, _ in all_posts}) >= min_accounts:
            found.add((min(own), len(own), len({u for u, _ in all_posts}), len(all_posts), min(at for _, at in all_posts)))
    return found


def compared(spark, posts):
    tweets = tweet_table(spark, *({"user_id": u, "text": t, "timestamp_ms": at} for at, (u, t) in enumerate(posts)))
    return similar_texts.compared_posts(tweets)


def test_groups_match_every_pair(spark):
    posts = made_up_posts()
    found = similar_texts.similar_text_campaigns(spark, compared(spark, posts))
    assert found.columns == ["text", "texts", "accounts", "tweets", "first_ms"]
    expected = groups_by_hand(posts)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 8


def test_links_of_a_template_grow_with_its_texts(spark):
    template = "this very long text is the same for everybody but one"
    for count in (200, 400):
        posts = compared(spark, [(i, f"{template} own{i}") for i in range(count)])
        links = similar_texts.similar_sets(spark, posts.select("node", "words"))
        assert links.count() == count - 1


def test_no_posts(spark):
    assert similar_texts.similar_text_campaigns(spark, compared(spark, [(1, "@only")])).count() == 0
