"""Models against held-out cases, coders against exact round trips, search and chats against plain versions."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm.byte_quality import quality_scores, train as train_quality
from tarmac.llm.html_extraction import articles, main_text, train as train_labeller
from tarmac.llm.page_samples import sample_page
from tarmac.llm.token_coder import decode, encode
from tarmac.llm.token_files import read_token_blocks, write_token_blocks
from tarmac.llm.tool_calls import linked_calls
from tarmac.llm.vector_search import nearest_vectors


@pytest.mark.parametrize("n", [0, 1, 2, 255, 257, 1000, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 300, 49_408])
def test_ids_survive_coding(n, vocabulary):
    ids = np.random.default_rng(n).integers(0, vocabulary, n).astype(np.uint32)
    assert (decode(encode(ids, vocabulary)) == ids).all()


def test_damaged_blocks_are_noticed():
    block = bytearray(encode(np.arange(5000, dtype=np.uint32) % 70, 100))
    lanes = int.from_bytes(block[8:12], "little")
    for place in (0, 18, 20 + 4 * lanes + 3):  # the mark, the checksum, the first coded word
        hurt = block.copy()
        hurt[place] ^= 4
        with pytest.raises(ValueError):
            decode(bytes(hurt))
    with pytest.raises(ValueError):
        decode(bytes(block[:-4]))


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["it's 's<|endoftext|> b\x85c\x1cd", "İ ΑΣ Σ e ́"]
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    write_token_blocks(docs.union(more), file, f"{scratch}/blocks")
    tokenizer, start = Tokenizer.from_file(file), 0
    every = [*texts, *((10_000 + i, t) for i, t in enumerate(odd))]
    for row, (i, text) in zip(read_token_blocks(spark, f"{scratch}/blocks").orderBy("doc_id").collect(), every, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (i, start, len(ids), ids)
        start += len(ids)
    write_token_blocks(docs.limit(0), file, f"{scratch}/none")
    assert read_token_blocks(spark, f"{scratch}/none").count() == 0


def test_quality_network_tells_shouting_from_prose(spark):
    draw = random.Random(1)
    prose = lambda: " ".join("".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(60)) + "."
    texts = [prose() if k % 2 else prose().upper().replace(" ", "!! ") for k in range(300)]
    labels = np.arange(300) % 2
    network = train_quality(pa.array(texts[:200]), labels[:200].astype(np.float32))
    rows = [(i, t, "x") for i, t in enumerate([*texts[200:], None, "", "a" * 100_000])]
    found = quality_scores(spark.createDataFrame(rows, "doc_id long, text string, score string"), network).orderBy("doc_id").collect()
    scores = np.array([r.score for r in found])
    assert ((scores[:100] >= 0.5) == labels[200:]).mean() > 0.95
    assert ((0 <= scores) & (scores <= 1)).all()


def test_articles_of_pages_that_training_never_saw(spark):
    labeller = train_labeller()
    right = wrong = 0
    for seed in range(50_000, 50_100):
        html, article = sample_page(seed)
        found = set(articles([html], labeller)[0].split("\n"))
        right, wrong = right + len(found & article), wrong + len(found ^ article)
    assert wrong < 0.03 * right
    page = ("<html><body><nav><ul><li><a href=/>Home</a></ul></nav><script>var t='</p>';</script><!-- x --><article><h1>A  &amp; B</h1>"
            "<p>One\n <b>two</b>.<p>Three&nbsp;four five six.</article><footer>&copy; me</footer>")
    rows = [(1, page, 5), (2, None, 6), (3, "", 7), (4, "<<<", 8), (4, "<<<", 8)]
    found = main_text(spark.createDataFrame(rows, "page_id long, html string, text int"), labeller).orderBy("page_id").collect()
    assert [r.text for r in found][:3] == ["A & B\nOne two.\nThree four five six.", "", ""] and len(found) == 5


def test_search_equals_comparing_every_vector(spark, monkeypatch):
    monkeypatch.setattr("tarmac.llm.vector_search.BLOCK", 150)
    monkeypatch.setattr("tarmac.llm.vector_search.LEAF", 10)
    draw = np.random.default_rng(1)
    vectors = np.round(draw.standard_normal((400, 6)) + 3 * draw.standard_normal((400, 1)), 1)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1010, [1.0, None] * 3), (1020, [float("nan")] * 6), (None, [1.0] * 6)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 7).collect()
    whole = np.floor(vectors * 64)
    want = set()
    for q in range(0, 400, 10):
        best = sorted((-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q)[:7]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_calls_meet_results_in_order(spark):
    tools = spark.sql("select 'add' as name, array(named_struct('name', 'a', 'type', 'BIGINT', 'required', true)) as parameters")
    calls = '[{"id":"2","name":"add","after":["1"],"arguments":{"a": 1}},{"id":"1","name":"add","arguments":{"b":1, "a":"x"}},{"id":"3","name":"no","arguments":{}}]'
    rows = [(1, 0, "u", calls, None), (1, 1, "three", None, "2"), (1, 2, "later", None, "2"), (1, 3, "lost", None, "9"), (2, 0, "", "", None), (2, 1, None, "[{", None), (None, 0, None, None, None)]
    found = linked_calls(spark.createDataFrame(rows, "conv_id long, turn long, text string, calls string, result_of string"), tools)
    found = [(r.conv_id, r.place, r.call_id, r.status, r.arguments, r.result) for r in found.orderBy("conv_id", F.col("place").asc_nulls_last(), "turn").collect()]
    assert found == [(1, 0, "1", "bad arguments", '{"a":"x","b":1}', None), (1, 1, "2", "ok", '{"a":1}', "three"), (1, 2, "3", "unknown tool", "{}", None),
                     (1, None, "2", "further result", None, "later"), (1, None, "9", "no call", None, "lost"), (2, None, None, "bad json", None, None)]


def test_an_id_used_again_gets_the_result_of_its_own_turn(spark):
    tools = spark.sql("select 'now' as name, cast(array() as array<struct<name:string,type:string,required:boolean>>) as parameters")
    call = '[{"id":"call_0","name":"now","arguments":{}}]'
    # A made-up chat.
    rows = [(1, 0, "early", None, "call_0"), (1, 1, "", call, None), (1, 2, "one", None, "call_0"), (1, 3, "", call, None),
            (1, 4, "two", call, "call_0"), (1, 5, "three", None, "call_0"), (1, 6, "more", None, "call_0"), (1, 7, "", call, None)]
    found = linked_calls(spark.createDataFrame(rows, "conv_id long, turn long, text string, calls string, result_of string"), tools)
    assert [(r.turn, r.status, r.result) for r in found.orderBy("turn", "place").collect()] == [
        (0, "no call", "early"), (1, "ok", "one"), (3, "ok", "two"), (4, "ok", "three"), (6, "further result", "more"), (7, "no result", None)]
