"""Text expressions: normalisation, tokens, bigrams, hashtags, mentions, links, emoji.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from both ends of a text or token: every code point
# from U+0000 to U+0020, the set that Java's String.trim removes.
EDGE_CHARACTERS = "".join(chr(code) for code in range(0x21))

# Characters removed from the end of a hashtag or mention token.
TAG_TRAILING_PUNCTUATION = ".,!?:;…'\")"

# Code point ranges counted as emoji.
EMOJI_RANGES = [(0x1F300, 0x1FAFF), (0x2600, 0x27BF)]


def strip_edges(col: Column) -> Column:
    """Remove U+0000-U+0020 from both ends."""
    return F.btrim(col, F.lit(EDGE_CHARACTERS))


def normalise(col: Column) -> Column:
    """Strip U+0000-U+0020 from both ends, then lower-case (full Unicode mapping)."""
    return F.lower(strip_edges(col))


def tokens(text: Column) -> Column:
    """The word tokens of a tweet text, as an array.

    The text is normalised, split on U+0020 only, and each piece normalised
    again.  Empty pieces are tokens; an empty text gives one empty token.
    Lower-casing is idempotent, so each piece only needs its edges stripped.
    """
    return F.transform(F.split(normalise(text), " ", -1), strip_edges)


def nonempty_tokens(text: Column) -> Column:
    """Tokens without the empty ones, in their order."""
    return F.filter(tokens(text), lambda t: t != F.lit(""))


def adjacent_pairs(words: Column) -> Column:
    """'a b' for each pair of neighbouring elements of an array of strings."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, pairs),
        F.slice(words, 2, pairs),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def bigrams(text: Column) -> Column:
    """Adjacent pairs of the non-empty tokens of one text."""
    return adjacent_pairs(nonempty_tokens(text))


def _strip_trailing_tag_punctuation(token: Column) -> Column:
    return F.rtrim(token, F.lit(TAG_TRAILING_PUNCTUATION))


def prefixed_tags(text: Column, prefix: str) -> Column:
    """Tokens starting with `prefix` ('#' or '@'), trailing punctuation removed.

    Only tags longer than one character are kept.
    """
    tags = F.transform(
        F.filter(tokens(text), lambda t: t.startswith(prefix)),
        _strip_trailing_tag_punctuation,
    )
    return F.filter(tags, lambda t: F.length(t) > 1)


def hashtags(text: Column) -> Column:
    return prefixed_tags(text, "#")


def mentions(text: Column) -> Column:
    return prefixed_tags(text, "@")


def link_hosts(text: Column) -> Column:
    """Host of every token that is an http or https link; empty hosts dropped."""
    links = F.filter(
        tokens(text), lambda t: t.startswith("http://") | t.startswith("https://")
    )
    hosts = F.transform(
        links, lambda t: F.regexp_extract(t, r"^https?://([^/?#]*)", 1)
    )
    return F.filter(hosts, lambda h: h != F.lit(""))


def _emoji_class() -> str:
    return "".join(f"\\x{{{lo:X}}}-\\x{{{hi:X}}}" for lo, hi in EMOJI_RANGES)


def emoji(text: Column) -> Column:
    """Every emoji code point of a text, one array element per occurrence."""
    return F.regexp_extract_all(text, F.lit(f"([{_emoji_class()}])"), 1)
