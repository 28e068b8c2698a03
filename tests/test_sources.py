"""Raw capture files: plain and gzip text, several paths, traced to their file."""

from __future__ import annotations

import gzip
import json
import os
import uuid

from tweetscope.operators.ingest import ingest_tweets
from tweetscope.sources.tables import scan_lines


def made_up_line(tweet_id: int) -> str:
    """A made-up tweet object."""
    return json.dumps(
        {
            "id": tweet_id,
            "text": f"hola {tweet_id}",
            "lang": "es",
            "timestamp_ms": "1778414400000",
            "user": {"id": 1, "name": "Ana", "followers_count": 2},
        }
    )


def test_scan_plain_and_gzip_files(spark, scratch):
    folder = os.path.join(scratch, "raw", uuid.uuid4().hex)
    os.makedirs(folder)
    plain = os.path.join(folder, "a.ndjson")
    packed = os.path.join(folder, "b.ndjson.gz")
    with open(plain, "w", encoding="utf-8") as f:
        f.write("\n".join([made_up_line(1), "", made_up_line(2)]) + "\n")
    with gzip.open(packed, "wt", encoding="utf-8") as f:
        f.write(made_up_line(3) + "\n" + '{"delete":{"status":{"id":1}}}' + "\n")
    lines = scan_lines(spark, [plain, packed])
    assert lines.count() == 5
    tweets = ingest_tweets(lines, on_error="drop", keep=("file_name",)).collect()
    assert sorted(r.tweet_id for r in tweets) == [1, 2, 3]
    assert {os.path.basename(r.file_name) for r in tweets} == {"a.ndjson", "b.ndjson.gz"}
    # A folder reads every file in it.
    assert scan_lines(spark, folder).count() == 5


def test_tweets_from_an_archive_of_text_files(spark, tmp_path):
    import gzip
    import json

    import pytest

    from tweetscope.plans.ingest import ingest_text_archive

    def line(number):
        user = {"id": 1, "name": "Ana", "followers_count": 2}  # made up for the test
        return json.dumps({"id": number, "text": "hola", "lang": "es", "timestamp_ms": "5", "user": user})

    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_bytes(f"{line(1)}\r\n{line(2)}\r{line(2)}\n\n".encode())
    (tmp_path / "in" / "deep" / "b.gz").write_bytes(gzip.compress(f"{line(3)}\n{{broken\n".encode()))

    def ids(paths, **options):
        return sorted(r.tweet_id for r in ingest_text_archive(spark, paths, **options).collect())

    assert ids(f"{tmp_path}/in", on_error="drop") == [1, 2, 2, 3]
    assert ids(f"{tmp_path}/in/*.txt") == [1, 2, 2]
    assert ids(f"{tmp_path}/in/a.{{txt,csv}},{tmp_path}/in/deep", on_error="drop") == [1, 2, 2, 3]
    with pytest.raises(Exception, match="ingest failed on a malformed line"):
        ids(f"{tmp_path}/in")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ids(f"{tmp_path}/missing")
