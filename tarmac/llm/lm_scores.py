"""Language-model scores of documents: a word-frequency baseline and a context-mixing model.

Both learn from every training document, and what they learn is kept in tables that grow with the
corpus. The commonest words and runs of bytes travel to the tasks as tables of fixed size; all
others are looked up by a join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.config import materialize
from tarmac.llm.byte_model import common_costs, run_costs, slot_table, slots
from tarmac.llm.context_mixing import MIXES, PAD, PARTS, adapted, plain, runs, stretches
from tarmac.llm.wordhash import SPACE, hashed_texts
from tarmac.sources.tables import read_table

# Words whose counts every task holds.
COMMON_WORDS = 300_000
# Runs of bytes that are looked up at once.
TOGETHER = 1 << 20


def _stretch_costs(known: np.ndarray, price: np.ndarray, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Costs of each text's stretches under every mix, the runs in each stretch that aren't in ``known``, and the texts' bytes."""
    every, starts, sizes = runs(texts)
    cuts, inside, parts = stretches(starts, sizes)
    ends = np.append(cuts[1:], len(every))
    total, missing, lost = np.zeros((len(cuts), len(MIXES)), np.int64), np.zeros(len(cuts), np.int64), [np.zeros(0, np.int64)]
    at = 0
    while at < len(cuts):
        to = max(at + 1, int(np.searchsorted(cuts, cuts[at] + TOGETHER)))
        run, begin = plain(every[cuts[at] : ends[to - 1]]).view(np.int64), cuts[at:to] - cuts[at]
        slot = slots(run)
        there = known[slot] == run
        cost = price[slot] * there
        for m in range(len(MIXES)):
            total[at:to, m] = np.add.reduceat(cost >> 16 * m & 0xFFFF, begin)
        away = np.flatnonzero(~there & ((run & 0xFF) != PAD))
        lost.append(run[away])
        missing[at:to] = np.bincount(np.searchsorted(begin, away, "right") - 1, minlength=to - at)
        at = to
    of_text = np.append(0, np.cumsum(parts))
    within = np.append(0, np.cumsum(missing[inside])).astype(np.int32)
    unknown = pa.ListArray.from_arrays(pa.array(within), pa.array(np.concatenate(lost)))
    return (pa.ListArray.from_arrays(pa.array((of_text * len(MIXES)).astype(np.int32)), pa.array(total[inside].ravel())),
            pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), unknown), pa.array(sizes))


def _bits(costs: pa.Array, more: pa.Array) -> pa.Array:
    """Bits of each text, from the costs of its stretches and those of some runs, each with the number of its stretch."""
    cost = costs.flatten().to_numpy().reshape(-1, len(MIXES)).astype(np.float64)
    parts = pc.list_value_length(costs).to_numpy() // len(MIXES)
    added = more.flatten().flatten().to_numpy().reshape(-1, 1 + len(MIXES))
    cost[(np.cumsum(parts) - parts)[pc.list_parent_indices(more).to_numpy()] + added[:, 0]] += added[:, 1:]
    return pa.array(adapted(cost / PARTS, parts))


def _costs_of_rare_runs(scored: DataFrame, priced: DataFrame) -> DataFrame:
    """Per row, the costs of its unknown runs, summed by stretch: arrays of the stretch and its cost under every mix."""
    lost = scored.select("row", F.posexplode("unknown").alias("stretch", "runs")).select("row", "stretch", F.explode("runs").alias("run"))
    part = [F.sum(F.shiftrightunsigned("costs", 16 * m).bitwiseAND(F.lit(0xFFFF))).alias(f"mix{m}") for m in range(len(MIXES))]
    sums = lost.join(priced.select("run", "costs"), "run").groupBy("row", "stretch").agg(*part)
    row = F.array(F.col("stretch").cast("long"), *[f"mix{m}" for m in range(len(MIXES))])
    return sums.groupBy("row").agg(F.collect_list(row).alias("more_costs"))


def word_counts(training: DataFrame) -> DataFrame:
    """How often every word hash occurs in ``training``."""

    def counted(batches):
        for batch in batches:
            hashes = [words.hashes for _, words in hashed_texts(batch["text"], SPACE)]
            word, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(times)], names=["word", "n"])

    return training.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def text_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document row of ``docs`` (doc_id, text), learning from the rows that ``training`` picks.

    ``n_tokens`` counts words and one end; ``n_known`` those that occur in the ``train_tokens`` training tokens.
    ``base_score`` is the log10 probability of the tokens by their smoothed frequency, ``score`` that of the
    lower-cased text by the model, and ``bits_per_byte`` the same per byte, the end included. A null text is
    empty and has only its end. Rows with equal ids are scored one by one. Without training rows every token is
    unknown and the model knows nothing.
    """
    learn = docs.where(training)
    counts = materialize(word_counts(learn), "word-counts")
    texts = learn.count()
    distinct, words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    total = words + texts
    smooth = total + 0.5 * (distinct + (texts > 0) + 1)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    context = docs.sparkSession.sparkContext
    marked = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    priced = run_costs(marked)
    shared = context.broadcast((common["word"].to_numpy(), common["n"].to_numpy(), *common_costs(priced)))
    cost = lambda n: np.log10((n + 0.5) / smooth)

    def score(batches):
        known, times, *common_runs = shared.value
        run_table = slot_table(*common_runs)
        for batch in batches:
            stretch_costs = _stretch_costs(*run_table, batch["text"])
            parts = []
            for _, words in hashed_texts(batch["text"], SPACE):
                word, n = words.hashes.view(np.int64), np.diff(words.offsets)
                place = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
                there = known[place] == word if len(known) else np.zeros(len(word), bool)
                sums = np.cumsum(np.concatenate([[0.0], np.where(there, cost(times[place]) if len(known) else 0, 0)]))
                found = np.cumsum(np.concatenate([[0], there]))
                rare = found[words.offsets] * -1 + words.offsets
                lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(word[~there]))
                parts.append((n + 1, np.diff(found[words.offsets]) + (texts > 0), np.diff(sums[words.offsets]) + cost(texts), lists))
            if parts:
                columns = [np.concatenate(c) for c in list(zip(*parts))[:3]]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["training"], *map(pa.array, columns), pa.concat_arrays([p[3] for p in parts]),
                     *stretch_costs],
                    names=["doc_id", "training", "n_tokens", "n_known", "base_score", "rare", "costs", "unknown", "size"])

    schema = marked.select("doc_id", "training", *[F.lit(0).cast(kind).alias(c) for c, kind in (
        ("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"))], F.array(F.lit(0).cast("long")).alias("rare"),
        F.array(F.lit(0).cast("long")).alias("costs"), F.array(F.array(F.lit(0).cast("long"))).alias("unknown"), F.lit(0).cast("long").alias("size")).schema
    scored = materialize(marked.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    of_rare = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(smooth)))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * of_rare).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("also"))
    zero, nothing = F.lit(0), F.array().cast("array<array<bigint>>")
    whole = scored.drop("unknown").join(rare, "row", "left").join(_costs_of_rare_runs(scored, priced), "row", "left")
    return whole.withColumn("bits", F.arrow_udf(_bits, "double")("costs", F.coalesce("more_costs", nothing))).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("also", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("more", zero)).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"), (F.col("bits") / F.col("size")).alias("bits_per_byte"))


def score_report(spark, tables_dir: str) -> DataFrame:
    """Scores of all documents by what four fifths of them teach; the others are held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return text_scores(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out)
