"""Validation and typing of single raw lines, one changed path at a time."""

from __future__ import annotations

import copy
import json

import pytest
from py4j.protocol import Py4JJavaError

from tweetscope.operators.ingest import ingest_tweets, validate_records

# A complete retweet record, made up for the tests.
BASE = {
    "id": 995000000000000001,
    "text": "RT Hola",
    "lang": "es",
    "timestamp_ms": "1526000000000",
    "user": {"id": 7, "name": "Bo", "followers_count": 3},
    "retweeted_status": {"id": 50, "text": "Hola", "user": {"id": 9, "name": "Ana"}},
}

REMOVE = object()

FULL = [True, 50, "Hola", 9, "Ana"]
NONE = [False, None, None, None, None]

# (path, new value or REMOVE, status, [is_retweet, rt tweet id, rt text, rt user id, rt user name])
CASES = [
    ("extra", {"a": [1]}, "ok", FULL),
    ("id", "12", "ok", FULL),
    ("timestamp_ms", 1526000000000, "ok", FULL),
    ("text", "", "ok", FULL),
    ("text", 5, "ok", FULL),
    ("text", "{not an object", "ok", FULL),
    ("retweeted_status", REMOVE, "ok", NONE),
    ("retweeted_status", None, "ok", NONE),
    ("retweeted_status", "x", "ok", NONE),
    ("retweeted_status", [1, 2], "ok", NONE),
    ("retweeted_status.id", REMOVE, "ok", NONE),
    ("retweeted_status.text", REMOVE, "ok", [False, 50, None, None, None]),
    ("retweeted_status.text", {"a": 1}, "ok", [False, 50, None, None, None]),
    ("retweeted_status.user", 5, "ok", [False, 50, "Hola", None, None]),
    ("retweeted_status.user", None, "ok", [False, 50, "Hola", None, None]),
    ("retweeted_status.user.id", REMOVE, "ok", [False, 50, "Hola", None, None]),
    ("retweeted_status.user.name", REMOVE, "ok", [False, 50, "Hola", 9, None]),
    ("id", REMOVE, "no_id", None),
    ("id", None, "no_id", None),
    ("id", "abc", "no_id", None),
    ("id", 1.5, "no_id", None),
    ("id", " 12", "no_id", None),
    ("id", 99999999999999999999, "no_id", None),
    ("text", REMOVE, "incomplete", None),
    ("text", {"a": 1}, "incomplete", None),
    ("text", ["a"], "incomplete", None),
    ("lang", None, "incomplete", None),
    ("timestamp_ms", "soon", "incomplete", None),
    ("user", REMOVE, "incomplete", None),
    ("user", "x", "incomplete", None),
    ("user.id", REMOVE, "incomplete", None),
    ("user.name", REMOVE, "incomplete", None),
    ("user.followers_count", REMOVE, "incomplete", None),
    ("user.followers_count", "3", "ok", FULL),
]

WHOLE_LINES = [
    ("", "blank"),
    ("   ", "malformed"),
    ("42", "malformed"),
    ("null", "malformed"),
    ('[{"id":1}]', "malformed"),
    ("{}", "no_id"),
    ('{"user":5}', "no_id"),
    ('{"delete":{"status":{"id":1}}}', "no_id"),
    ("{'id':1}", "malformed"),
    ('{"id":1} trailing', "malformed"),
    ('{"id":1,"text":"a', "malformed"),
]


def _changed(path: str, value) -> str:
    record = copy.deepcopy(BASE)
    node = record
    keys = path.split(".")
    for key in keys[:-1]:
        node = node[key]
    if value is REMOVE:
        node.pop(keys[-1], None)
    else:
        node[keys[-1]] = value
    return json.dumps(record, ensure_ascii=False)


def test_changed_paths(lines_df):
    values = [_changed(path, value) for path, value, _, _ in CASES]
    out = {r.line_id: r for r in validate_records(lines_df(values)).collect()}
    for i, (path, value, status, retweet) in enumerate(CASES):
        row = out[i]
        assert row.status == status, (path, value, row.status)
        if retweet is not None:
            got = [
                row.is_retweet,
                row.retweeted_tweet_id,
                row.retweeted_text,
                row.retweeted_user_id,
                row.retweeted_user_name,
            ]
            assert got == retweet, (path, value, got)


def test_whole_lines(lines_df):
    values = [line for line, _ in WHOLE_LINES]
    out = {r.line_id: r.status for r in validate_records(lines_df(values)).collect()}
    assert [out[i] for i in range(len(values))] == [s for _, s in WHOLE_LINES]


def test_carriage_return_and_padding_allowed(lines_df):
    base = json.dumps(BASE)
    out = validate_records(lines_df([base + "\r", "  " + base + " "])).collect()
    assert [r.status for r in out] == ["ok", "ok"]


def test_typed_values_and_language(lines_df):
    record = copy.deepcopy(BASE)
    record["lang"] = "es\n"
    record["id"] = 9223372036854775807
    row = ingest_tweets(lines_df([json.dumps(record)]), on_error="drop").collect()[0]
    assert row.tweet_id == 9223372036854775807
    assert row.language == "es "
    assert row.timestamp_ms == 1526000000000
    assert (row.user_id, row.user_name, row.followers_count) == (7, "Bo", 3)


def test_drop_mode_keeps_only_ok_lines(lines_df):
    values = [json.dumps(BASE), "", "{", '{"delete":{}}', _changed("text", REMOVE), json.dumps(BASE)]
    out = ingest_tweets(lines_df(values), on_error="drop").collect()
    assert sorted(r.line_id for r in out) == [0, 5]


@pytest.mark.parametrize("bad", ["{", _changed("lang", None)])
def test_fail_mode_raises(lines_df, bad):
    df = ingest_tweets(lines_df([json.dumps(BASE), bad]), on_error="fail")
    with pytest.raises(Exception) as info:
        df.collect()
    assert "ingest failed" in str(info.value) or isinstance(info.value, Py4JJavaError)


def test_fail_mode_passes_clean_input(lines_df):
    values = [json.dumps(BASE), "", '{"delete":{"status":{"id":1}}}']
    assert len(ingest_tweets(lines_df(values), on_error="fail").collect()) == 1


def test_bad_mode_name(lines_df):
    with pytest.raises(ValueError):
        ingest_tweets(lines_df(["{}"]), on_error="ignore")
