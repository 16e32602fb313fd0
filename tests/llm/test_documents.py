"""Document operators against brute-force versions on small tables."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.decontamination import benchmark_matches, hit_words, remove_contaminated
from tarmac.llm.lm_scores import text_scores
from tarmac.llm.mixing import BLOCK, mixed_order
from tarmac.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from tests.llm.conftest import plain_words, words

EMPTY = "doc_id long, text string, source string"


def shingles(text, width):
    found = words(text)
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} or ({tuple(found)} if found else set())


def groups_by_hand(texts, width, percent=80):
    sets, root = {i: shingles(t, width) for i, t in texts}, {i: i for i, _ in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_equal_all_pairs_compared(docs, texts, width):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width=width).collect()}
    assert found == groups_by_hand(texts, width)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, long, "x", 7), (2, long.upper(), "y", 8), (3, None, "z", 9), (4, "", "z", 9), (None, long, "n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, registers string, band int")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, None}
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_benchmark_windows_equal_a_search_of_every_place(spark, docs, texts):
    items = [(1, " ".join(texts[4][1].split()[:14])), (2, "one two"), (3, None), (4, "!"), (None, "one two"), (5, texts[9][1]), (5, texts[9][1]), (6, "never there at all")]
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: (r.n_words, r.hit, set(r.items)) for r in found.withColumn("hit", hit_words(F.col("spans"))).collect()}
    want = {}
    for i, text in texts:
        own, hit, names = plain_words(text), set(), set()
        for item, passage in items:
            other = plain_words(passage)
            size = min(10, len(other))
            for k in range(len(other) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at : at + size] == other[k : k + size]:
                        hit.update(range(at, at + size))
                        names |= {str(item)} if item else set()
        want[i] = len(own), len(hit), names
    assert found == want


def test_clean_documents_stay_when_contaminated_ones_go(spark):
    docs = spark.createDataFrame([(1, "say one two now", "a"), (2, "one", "b"), (2, "one two", "c"), (None, None, "d")], "doc_id long, text string, items string")
    items = spark.createDataFrame([(1, "One, two!")], "item_id long, text string")
    assert {r["items"] for r in remove_contaminated(docs, items).collect()} == {"b", "d"}
    assert remove_contaminated(docs, items.limit(0)).count() == 4


def test_word_baseline_equals_a_count_by_hand(docs, texts, monkeypatch):
    monkeypatch.setattr("tarmac.llm.lm_scores.COMMON_WORDS", 50)
    found = {r.doc_id: r for r in text_scores(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*words(t), "\n"] for i, t in texts}
    counts = Counter(w for i, some in tokens.items() if i % 3 for w in some)
    total, smooth = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, some in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(some), sum(w in counts for w in some), total, i % 3 == 0)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / smooth) for w in some))
        assert r.score < 0


def test_sources_stay_within_a_block_of_their_share(spark):
    sizes = {"a": 3000, "b": 1000, "c": 500}
    rows = [(i, None, s) for s, n in sizes.items() for i in range(n)]
    mix = mixed_order(spark.createDataFrame(rows, EMPTY), {"a": 0.6, "b": 0.25, "c": 0.15}).orderBy("position").collect()
    assert [r.position for r in mix] == list(range(len(rows)))
    assert Counter(r.source for r in mix) == sizes
    order = np.array([r.source for r in mix])[: 2 * 400 * BLOCK // 2 : 1]
    for source, share in {"a": 0.6, "b": 0.25, "c": 0.15}.items():
        ahead = np.cumsum(order == source)[BLOCK - 1 :: BLOCK] / BLOCK - share * np.arange(1, len(order) // BLOCK + 1)
        assert np.abs(ahead).max() < 1


def test_a_long_mix_with_uneven_weights_stays_within_a_block(spark):
    weights = {"hot": 1 / 3} | {f"s{i:02}": 2 / 60 - 1e-4 / 20 for i in range(20)} | {"rare": 1e-4}
    n = 200_000
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"), F.when(F.col("id") < n // 3, "hot").when(
        F.col("id") >= n - 20, "rare").otherwise(F.format_string("s%02d", F.col("id") % 20)).alias("source"))
    mix = mixed_order(rows, weights).orderBy("position").toArrow()
    assert mix["position"].to_pylist() == list(range(n))
    # No source but the rare one runs out before this place.
    order = np.array(mix["source"].to_pylist())[: 180_000]
    for source, share in weights.items():
        ahead = np.cumsum(order == source)[BLOCK - 1 :: BLOCK] / BLOCK - share * np.arange(1, len(order) // BLOCK + 1)
        assert np.abs(ahead).max() < 1, source


def test_sources_without_a_weight_come_last(spark):
    rows = [(i, None, "abc"[i % 3]) for i in range(90)]
    mix = mixed_order(spark.createDataFrame(rows, EMPTY), {"b": 1.0}).orderBy("position").collect()
    assert [r.position for r in mix] == list(range(90)) and {r.source for r in mix[:30]} == {"b"}


def test_mix_of_nothing_and_of_rows_without_a_source(spark):
    assert mixed_order(spark.createDataFrame([], EMPTY)).count() == 0
    rows = [(1, None, None), (1, None, None), (None, "", "x")]
    assert sorted(r.position for r in mixed_order(spark.createDataFrame(rows, EMPTY)).collect()) == [0, 1, 2]
