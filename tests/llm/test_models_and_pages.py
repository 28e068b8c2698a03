"""Learned scores on held-out rows, web archives and vectors, on made-up rows."""

import base64
import hashlib
import io
import zipfile

import numpy as np
import pytest

from tweetscope.llm import language_id, quality, queries, samples, toxicity, vector_links, web_archive
from tweetscope.session import run_folder


@pytest.mark.parametrize("query,label", [(queries.toxicity_by_document, "toxic"), (queries.quality_by_document, "quality")])
def test_scores_agree_with_held_out_labels(spark, tables_dir, query, label):
    scored = query(spark, tables_dir)
    assert scored.count() == spark.read.parquet(f"{tables_dir}/documents.parquet").count()
    known = scored.where("held_out").join(spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in known)
    assert np.mean([r.predicted == r[label] for r in known]) > 0.9


def test_language_of_held_out_texts(spark, tables_dir):
    found = queries.language_by_document(spark, tables_dir).where("held_out")
    rows = found.join(spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id").where("lang is not null and text is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_models_on_odd_rows(spark):
    rows = spark.createDataFrame([(None, "en", 1), ("", "en", 2), ("12 34 !", None, 3), ("plain words here", "en", 4)], "text string, lang string, score int")
    found = language_id.identify_language(rows, language_id.fit_language(rows))
    assert [r.lang_pred for r in found.collect()] == ["und", "und", "und", "en"]
    none = language_id.fit_language(rows.where("false"))
    assert {r.lang_pred for r in language_id.identify_language(rows, none).collect()} == {"und"}
    sample = spark.createDataFrame([], "text string, label int")
    assert all(r.toxicity < 0.01 for r in toxicity.score_toxicity(rows, toxicity.fit_toxicity(sample)).collect())
    assert {r.quality_score for r in quality.score_quality(rows, quality.fit_quality(sample)).collect()} == {0.0}


def test_languages_of_long_and_of_copied_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_ROWS", 10)
    english = [(f"the weather of day {i} was good and the people went out", "en") for i in range(300)]
    german = [(f"das Wetter am Tag {i} war gut und die Leute gingen hinaus " * 1500, "de") for i in range(4)]
    french = [("le temps était beau et les gens sont sortis dans la rue", "fr")] * 3000
    for rows in (german, english + german + french):
        table = spark.createDataFrame(rows, "text string, lang string")
        found = language_id.identify_language(table.distinct(), language_id.fit_language(table))
        assert found.where("lang != lang_pred").count() == 0


def test_samples_take_long_texts_within_their_limit(spark, monkeypatch):
    docs = spark.range(40).selectExpr("id doc_id", "repeat(concat('word', id, ' '), 12000) text")
    labels = docs.selectExpr("doc_id", "int(doc_id = 7) toxic")
    drawn = samples.labelled_sample(docs.union(docs), labels, "toxic", 100)
    assert sorted(r.label for r in drawn.collect()) == [0] * 39 + [1]
    monkeypatch.setattr(samples, "SAMPLE_BYTES", 500_000)
    labels_drawn = [r.label for r in samples.labelled_sample(docs, labels, "toxic", 100).collect()]
    assert set(labels_drawn) == {0, 1} and 6 <= len(labels_drawn) <= 9
    assert samples.labelled_sample(docs, labels.where("false"), "toxic", 100).count() == 0


def test_posteriors_follow_the_better_voters():
    rng = np.random.default_rng(2)
    truth = rng.random(3000) < 0.2
    good = [np.where(rng.random(3000) < 0.9, truth, ~truth & (rng.random(3000) < 0.1)) for _ in range(4)]
    noise = rng.random(3000) < 0.3
    votes = np.column_stack([*good, noise, noise, noise]).astype(float)
    assert np.mean((toxicity.label_posteriors(votes, 0.2) > 0.5) == truth) > 0.95


def test_pages_survive_the_archive(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/\n", None), (4, "u", ""), (5, "u", "x" * 200_000), (1, "again", "<p>é</p>"), (None, "u", "alone")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    found = web_archive.read_archives(spark, web_archive.write_archives(table, run_folder(spark, "pages"))).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    refers = {2: "1", 4: "3"}
    expected = sorted((str(p or ""), len((h or "").encode()), digest(h), "revisit" if p in refers else "response", refers.get(p, "")) for p, _, h in pages)
    assert sorted((r.page_id or "", r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or "") for r in found) == expected
    assert web_archive.write_archives(table.where("false"), run_folder(spark, "pages")).count() == 0


def test_members_of_large_packages():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for i in range(66_000):  # more members than a plain end record can count
            package.writestr(f"{i}", b"")
        package.writestr("last", b"content")
    at, length = web_archive.stored_members(data, len(data.getvalue()))["last"]
    assert data.getvalue()[at : at + length] == b"content"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a", b"a" * 100)
    with pytest.raises(ValueError):
        web_archive.stored_members(packed, len(packed.getvalue()))


@pytest.mark.parametrize("list_rows", [vector_links.LIST_ROWS, 20])
def test_vectors_match_brute_force(spark, list_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.12).tolist(), i % 3) for i in range(400)]
    rows += [(400, rows[0][1], 0), (401, None, 1), (402, [0.0] * 16, 1), (403, [float("nan")] * 16, 1), (404, [None] * 16, 1), (405, rows[1][1], None), (406, [1.0], 1), (407, [], 1)]
    found = {r.vec_id: r for r in vector_links.link_similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), list_rows=list_rows, border_share=1.0).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if i <= 400]
    links, least = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    pairs = [(a, b) for a, x, l in usable for b, y, m in usable if a < b and l == m and x @ y >= 0.93]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
    for _ in range(20):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    assert len(found) == len(rows) and len(pairs) > 100
    assert all(found[i].n_links == links[i] and found[i].component_id == least[i] for i in least)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(401, 408))
    assert vector_links.link_similar_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0
