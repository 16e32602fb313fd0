"""The model of byte runs against plain loops over every byte (texts made up for the tests)."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import byte_model, lm_scores
from tarmac.llm.context_mixing import END, MIXES, ORDERS, PAD, PARTS, REACHES, SHIFT, SMOOTH, STRETCH, VOTE_STEPS, Tree, costs, first_weights, read_votes, votes
from tests.llm.conftest import ASCII_LOWER


def padded(text):
    return bytes([PAD] * 7) + (text or "").translate(ASCII_LOWER).encode() + bytes([END])


def path(tree, byte):
    first = tree.first[byte]
    return [(int(tree.node[s]), int(tree.branch[s])) for s in range(first, first + tree.depth[byte])]


def costs_by_hand(texts, learned):
    """Bits of each text, by counters of every context and tree node."""
    data = [padded(t) for t in texts]
    follow = Counter(d[i] for d, on in zip(data, learned) if on for i in range(7, len(d)))
    tree, weights, seen = Tree.of(np.array([follow[b] for b in range(256)])), first_weights(), Counter()
    for d in (d for d, on in zip(data, learned) if on):
        for i in range(7, len(d)):
            seen.update((d[i - order : i], node, branch) for node, branch in path(tree, d[i]) for order in ORDERS)

    def ratio(one, none):
        return max(-127, min(127, round(math.log((one + SMOOTH) / (none + SMOOTH)) * VOTE_STEPS))) / VOTE_STEPS

    def byte_costs(d, i):
        parts = []
        for reach, strength in MIXES:
            bits = 0
            for node, branch in path(tree, d[i]):
                vote = [ratio(seen[d[i - o : i], node, 1], seen[d[i - o : i], node, 0]) for o in ORDERS[:reach]]
                known = max((k + 1 for k, v in enumerate(vote) if v), default=0)
                gate = 2 * known + (known > 0 and abs(vote[known - 1]) > 2.5)
                mixed = strength * sum(w * v for w, v in zip(weights[REACHES.index(reach), gate], vote))
                bits += math.log2(1 + math.exp(-mixed if branch else mixed))
            parts.append((math.floor(bits * PARTS) + 1) / PARTS)
        return parts

    for d in data:
        total, trust = 0, [1 / len(MIXES)] * len(MIXES)
        for start in range(7, len(d), STRETCH):
            cost = np.sum([byte_costs(d, i) for i in range(start, min(start + STRETCH, len(d)))], axis=0)
            share = [t * 2.0 ** (min(cost) - c) for t, c in zip(trust, cost)]
            total += min(cost) - math.log2(sum(share))
            trust = [(1 - SHIFT) * s / sum(share) + SHIFT / len(MIXES) for s in share]
        yield total


def test_scores_equal_counting_by_hand(spark, monkeypatch):
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(["The", "cat", "sat", "on", "mats", "é日", "x\0y"], n)) for n in (1, 4, 30, 30, 300, 500)]
    texts += [None, "", " ", "A", texts[2], texts[2], "zq jv " * 40]
    learned = [i % 3 != 0 for i in range(len(texts))]
    monkeypatch.setattr(byte_model, "_learned_weights", lambda voted, tree: first_weights())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = lambda: [r.score for r in lm_scores.text_scores(docs, F.col("doc_id") % 3 != 0).orderBy("doc_id").collect()]
    want = [-bits * math.log10(2) for bits in costs_by_hand(texts, learned)]
    assert scores() == pytest.approx(want, rel=1e-4)

    def few(priced):
        run, price = byte_model.common_costs(priced)
        return run[run % 3 == 0], price[run % 3 == 0]

    monkeypatch.setattr(lm_scores, "common_costs", few)
    assert scores() == pytest.approx(want, rel=1e-4)


def test_chances_of_every_next_byte_add_up_to_one():
    run = np.arange(256) | np.int64(ord("t") << 8)
    times = np.random.default_rng(2).integers(0, 9, 256)
    tree = Tree.of(times)
    vote = read_votes(tree, run, pa.array([v.as_py() * len(ORDERS) for v in votes(tree, run, times)]))[0]
    packed = costs(tree, first_weights(), run, vote)
    for m in range(len(MIXES)):
        assert 0.99 < np.exp2(-(packed >> 16 * m & 0xFFFF) / PARTS).sum() <= 1


def test_learned_weights_help_on_held_out_texts(spark, monkeypatch):
    draw = np.random.default_rng(6)
    words = ["".join(draw.choice(list("etaoinshr"), draw.integers(2, 8))) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(draw.choice(words, 80))) for i in range(400)], "doc_id long, text string")
    held_out = lambda: lm_scores.text_scores(docs, F.col("doc_id") % 5 != 0).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    model, words_only = held_out()
    monkeypatch.setattr(byte_model, "_learned_weights", lambda voted, tree: first_weights())
    assert model > held_out()[0]


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "abc"), (1, "abc"), (None, None)], "doc_id long, text string")
    found = lm_scores.text_scores(docs, F.lit(False)).collect()
    assert len(found) == 3 and all(r.score < 0 and r.n_known == 0 and r.train_tokens == 0 for r in found)
    assert lm_scores.text_scores(docs.limit(0), F.lit(True)).count() == 0
