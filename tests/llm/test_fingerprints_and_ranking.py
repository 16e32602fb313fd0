"""Fingerprint groups, resampling and ranked search against plain versions on small tables."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from tarmac.llm.hamming_links import Shares, correlated_parts, near_prints, piece_values, pieces
from tarmac.llm.lexical_search import best_documents, search_report
from tarmac.llm.resampling import resampled, resampling_report
from tarmac.llm.simhash import fingerprint_report, similar_fingerprints
from tests.llm.conftest import plain_words, words


def groups(items, linked):
    """Smallest member of each component of ``items`` under a link test on pairs."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in items:
        for j in items:
            if j < i and linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def plain_fingerprint(text):
    found = words(text)
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_all_pairs_compared(docs, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts}
    component = groups(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    found = similar_fingerprints(docs).collect()
    assert {r.doc_id: r.print % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == component
    assert len(found) == len(texts)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_join_just_the_fingerprints_within_reach(spark, most):
    draw = random.Random(most)
    prints = {draw.getrandbits(64) for _ in range(150)} | {0, 1, (1 << 64) - 1}
    for start in list(prints)[:40]:  # chains of near ones
        for _ in range(6):
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                start ^= 1 << bit
            prints.add(start)
    # A crowd around one value, as a large group of near copies gives; more than may be compared one by one.
    prints |= {1 << a | 1 << b for a in range(40) for b in range(a, 40)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = near_prints(spark.createDataFrame([(p,) for p in signed], "print long"), most).collect()
    links = {(min(r), max(r)) for r in rows}
    reach = 2 * ((most + 1) // 2)
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= reach for a, b in links)
    near = lambda i, j: ((i ^ j) & (1 << 64) - 1).bit_count() <= most
    assert groups(signed, lambda i, j: (j, i) in links) == groups(signed, near)


def test_correlated_bits_share_a_part_and_shares_add_up():
    draw = np.random.default_rng(5)
    bits = draw.integers(0, 2, (4000, 64))
    bits[:, 40:50] = bits[:, :1]  # ten bits that always agree with the first
    parts = correlated_parts((bits.T @ bits).astype(float), len(bits), 3)
    assert sorted(b for p in parts for b in p) == list(range(64)) and {0, *range(40, 50)} <= set(parts[0])
    counts = {(p, k): 1000 * np.bincount(piece_values(bits, piece), minlength=256) for p, part in enumerate(parts) for k, piece in enumerate(pieces(part))}
    prints = np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").view("<i8").reshape(-1)
    dealt = Shares(parts, counts, 1000 * len(bits), 2).deal(prints)
    assert set(dealt.sum(0)) == {3}
    assert (dealt[0] == 0).mean() > 0.5  # the part of few values is probed least


def test_odd_rows_have_defined_groups(spark):
    rows = [(3, None, 1), (2, "", 1), (None, " ", 1), (7, "one two three four", 2), (7, "one two three four", 2), (None, "alone here now", 3)]
    found = similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 2), (2, 2), (3, 2), (7, 7), (7, 7)]
    assert similar_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def resampled_by_hand(texts, target, most_words, percent=10, seed=2024):
    buckets = lambda t: [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000
                         for w in [plain_words(t)] for n in range(1, most_words + 1) for i in range(len(w) - n + 1)]
    own = {i: buckets(t) for i, t in texts}
    s, t = Counter(b for found in own.values() for b in found), Counter(b for x in target for b in buckets(x))
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = {}
    for i, found in own.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = [i for i, x in texts if len(plain_words(x)) >= 20]
    drawn = sorted(able, key=lambda i: (-rows[i][2], i))[: percent * len(able) // 100]
    return {i: (*row, drawn.index(i) + 1 if i in drawn else None) for i, row in rows.items()}


@pytest.mark.parametrize("most_words", [1, 3])
def test_resampling_equals_a_plain_version(spark, docs, texts, most_words):
    target = [t for _, t in texts[:6]] + [None, "w1 w2 w3 entirely new"]
    found = resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), most_words=most_words, percent=30)
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
    assert found == resampled_by_hand(texts, target, most_words, percent=30)


def test_resampling_of_odd_rows(spark):
    rows = [(1, None, 0), (1, "w " * 30, 0), (1, "w " * 30, 0), (None, "v " * 25, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = resampled(docs, spark.createDataFrame([], "text string"), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert resampled(docs.limit(0), docs).count() == 0


def best_by_hand(texts, items, best=20):
    found = {i: Counter(plain_words(t)) for i, t in texts}
    N, L = sum(1 for c in found.values() if c), sum(c.total() for c in found.values())
    df = Counter(w for c in found.values() for w in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in found.items():
            m = 75 + (25 * c.total() * N) // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 12 * m)) for w in plain_words(text))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, k): (i, -s) for k, (s, i) in enumerate(sorted(scores)[:best], 1)}
    return out


def test_ranking_equals_a_score_of_every_document(spark, docs, texts):
    items = [(1, texts[4][1]), (2, "w1 w1 W2 new"), (3, None), (4, "!"), (5, "日本"), (6, "never there"), (7, "one"), (8, texts[-4][1])]
    found = best_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == best_by_hand(texts, items)


def test_ranking_of_odd_rows(spark):
    copies = [(i, "same words here", 5) for i in range(100, 0, -1)] + [(None, "same", 1), (4, None, 1), (200, "other text", 1)]
    docs = spark.createDataFrame(copies, "doc_id long, text string, query int")
    items = spark.createDataFrame([(1, "same"), (1, "same"), (None, "other")], "item_id long, text string")
    found = best_documents(docs, items).collect()
    assert sorted((r["rank"], r.doc_id) for r in found if r.item_id == 1) == [(k, k) for k in range(1, 21)]
    assert [(r["rank"], r.doc_id) for r in found if r.item_id is None] == [(1, 200)]
    assert best_documents(docs.limit(0), items).count() == best_documents(docs, items.limit(0)).count() == 0


def test_reports_over_whole_tables(spark, small_dir):
    tables = small_dir
    texts = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    found = fingerprint_report(spark, tables).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts}
    component = groups(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resampling_report(spark, tables).collect()}
    assert found == resampled_by_hand(texts, [t for _, t in items], 1)
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in search_report(spark, tables).collect()}
    assert found == best_by_hand(texts, items)
