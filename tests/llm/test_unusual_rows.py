"""Columns with clashing names, repeated rows, and pages that are long or broken (all made up for the tests)."""

import time

from tarmac.llm.byte_quality import good_documents
from tarmac.llm.html_extraction import articles, train
from tarmac.llm.mixing import mixed, mixed_order
from tarmac.llm.near_duplicates import keep_one_per_group
from tarmac.llm.page_blocks import text_blocks

WORDS = "aalo bero cindo delta nerimo sato lemi tora "


def test_columns_of_any_name_come_out_unchanged(spark):
    rows = [(i, WORDS * 3 + str(i), f"s{i % 2}", i, -i, i / 2, i, i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int, number int, score double, before int, n int")
    for found in (mixed(docs), good_documents(docs, spark.createDataFrame([], "doc_id long, quality int")), keep_one_per_group(docs, percent=100)):
        assert found.columns == docs.columns and {tuple(r) for r in found.collect()} <= set(rows)
    assert mixed(docs).count() == 40
    assert sorted(r.position for r in mixed_order(docs).collect()) == list(range(40))


def test_of_equal_rows_one_stays(spark):
    rows = [(1, WORDS, 0), (1, WORDS, 0), (2, WORDS, 1), (3, None, 0), (3, None, 0), (None, "", 1), (None, "", 1)]
    found = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    assert sorted((r.doc_id or 0, r.n) for r in found.collect()) == [(0, 1), (0, 1), (1, 0), (3, 0)]


def test_long_comments_are_no_article():
    labeller = train()
    article = f"<article><h1>Title</h1><p>{WORDS * 5}</p><p>{WORDS * 3}</p></article>"
    for comment in ("reply comment says ago " + WORDS * 8, WORDS * 8 + "reply comment says ago"):
        found, = articles([f"<html><body>{article}<div class='comment'>{comment}</div></body></html>"], labeller)
        assert found.startswith("Title") and "reply" not in found


def test_many_open_tags_take_little_time():
    start = time.process_time()
    assert text_blocks("<p>a</p>" + "<p x" * 250_000)[0].text == "a"
    assert time.process_time() - start < 5


def test_text_behind_the_last_tag():
    texts = lambda html: [b.text for b in text_blocks(html)]
    assert texts("<p>a</p>b <!-- c") == ["a", "b"] and texts("<p>a</p><!-- b > c") == ["a"] and texts("<p>a</p><script>b > c") == ["a"]
    assert texts("<p>a</p><!-- x -->b <c") == ["a", "b <c"] and texts("a < b") == ["a < b"]
