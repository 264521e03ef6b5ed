"""Every operator takes nulls, empty and long texts, repeats, empty tables and clashing column names.

All rows are made up for these tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from demandcast.llm import (
    boilerplate_lines,
    decontamination,
    language,
    near_duplicates,
    packing,
    pii,
    quality,
    similar_vectors,
    url_rules,
    warc,
)
from demandcast.session import run_dir

LONG = " ".join(f"word{i % 997}" for i in range(30_000))
ROWS = [
    (1, "the quick brown fox jumps over the lazy dog", "en", "a"),
    (1, "the quick brown fox jumps over the lazy dog", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, " \n\t ", None, "b"),
    (5, LONG, "en", None),
    (6, "12 34 !!", "en", "a"),
    (None, "the quick brown fox jumps over the lazy dog", "en", "a"),
    (None, None, None, None),
    (8, "ein kleiner Text ohne Sinn, aber mit Wörtern", "de", "b"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use inside.
CLASHES = ("id", "site", "_site", "_boilerplate", "_dropped_id", "component", "size", "label", "task", "rank")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    table = spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)
    return table.select("*", *[F.lit("x").alias(name) for name in CLASHES]).repartition(3)


def same_ids(result, docs):
    assert Counter(r[0] for r in result.select("doc_id").collect()) == Counter(r[0] for r in docs.select("doc_id").collect())


def test_per_document_results(spark, docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    statistics = quality.document_statistics(docs)
    same_ids(language.identify_languages(docs, language.train_language_model(docs)), docs)
    same_ids(quality.score_quality(statistics, quality.train_quality_model(statistics, labels)), docs)
    same_ids(pii.find_personal_data(docs, pii.train_personal_data_model(docs)), docs)
    groups = near_duplicates.near_duplicates(docs)
    same_ids(groups, docs)
    assert all(r.kept for r in groups.where("doc_id is null or n_shingles = 0").collect())


def test_filters_keep_columns(spark, docs):
    benchmark = spark.createDataFrame([(1, None), (None, "of no concern to any of the documents in this test, surely")], "item_id long, text string")
    for result in (
        boilerplate_lines.drop_boilerplate_lines(docs),
        near_duplicates.keep_one_of_each_group(docs),
        decontamination.drop_leaks(docs, benchmark),
    ):
        assert result.columns == docs.columns
        same_ids(result, docs)
    assert language.keep_identified(docs, language.train_language_model(docs)).columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark).count() == 0


def test_packing(docs):
    pieces = packing.pack(docs, TOKENIZER).toPandas()
    assert len(pieces[pieces.piece == 0]) == docs.count()
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= packing.SEQUENCE


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [2.0, 0.0], None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [1e300, 1e299]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("x"))
    result = {r.vec_id: r for r in similar_vectors.near_vectors(table).collect()}
    assert {i for i, r in result.items() if r.n_links} == {0, 1, 9}
    assert [result[i].component_id for i in (0, 1, 9)] == [0, 0, 0]
    assert similar_vectors.near_vectors(table.limit(0)).count() == 0


def test_pages(spark):
    # Made-up pages; the payloads imitate record starts.
    fake = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, None, None), (2, "http://a.com/x", "é" + fake * 2), (3, "no url", "é" + fake * 2), (None, "u", "text" + fake)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    folder = run_dir(spark, "archives")
    warc.write_archives(pages, folder)
    records = warc.read_archives(spark, folder)
    assert sorted(bytes(r.payload) for r in records.where("type = 'response'").collect()) == sorted(
        {(html or "").encode() for _, _, html in rows}
    )
    found = {r.page_id: (r.record_type, r.payload_bytes, r.refers_to) for r in warc.page_records(records).collect()}
    size = len(rows[1][2].encode())
    assert found[2] == ("response", size, None) and found[3] == ("revisit", size, 2)
    verdicts = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert verdicts[1] == ("", "", None, "allow") and verdicts[2] == ("a.com", "/x", "com/", "allow")
    empty = run_dir(spark, "archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.page_records(warc.read_archives(spark, empty)).count() == 0
