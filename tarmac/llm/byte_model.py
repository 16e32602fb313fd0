"""A language model of bytes as Spark tables that grow with the corpus.

The corpus is reduced to its distinct runs of seven bytes. Votes of shorter contexts are joined to
longer ones: a context is followed by at most 256 different bytes and a run extended by at most
256, so no group or join key is ever hot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import scratch_path
from tarmac.llm.context_mixing import GATES, LONGEST, ORDERS, REACHES, Learner, Tree, by_context, costs, distinct, first_weights, read_votes, runs, votes

# Runs that are sorted at once, rows of one learning step, and input partitions that one task reduces to distinct runs.
TOGETHER, STEP, PARTITIONS = 1 << 24, 2000, 2
# Runs whose costs every task holds: at most one for each of these slots.
SLOT_BITS = 22


def slots(run: np.ndarray) -> np.ndarray:
    return ((run.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _write(table: DataFrame, name: str) -> str:
    """Keep ``table`` in a new folder of the shared scratch space."""
    path = scratch_path(table.sparkSession, name)
    table.write.option("compression", "zstd").parquet(path)
    return path


def distinct_runs(docs: DataFrame) -> DataFrame:
    """Every run in ``docs`` (text, training) and how often training texts hold it (``n``)."""

    def found(batches):
        for batch in batches:
            for learn in (True, False):
                every = runs(batch["text"].filter(pa.compute.equal(batch["training"], learn)))[0]
                for start in range(0, len(every), TOGETHER):
                    run, times = distinct(every[start : start + TOGETHER])
                    yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(times * learn)], names=["run", "n"])

    texts = docs.select("text", "training")
    fewer = texts.coalesce(max(1, texts.rdd.getNumPartitions() // PARTITIONS))
    return fewer.mapInArrow(found, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _with_votes(every: DataFrame, tree: Tree) -> DataFrame:
    """All runs with the votes of each of their contexts."""

    def voted(batches):
        for run, times in by_context(batches):
            yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(times), votes(tree, run, times)], names=["run", "n", "vote"])

    joined = None
    for order in ORDERS:
        last = F.col("run").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        some = every if order == LONGEST else every.groupBy(last.alias("run")).agg(F.sum("n").alias("n"))
        together = some.repartition(F.shiftright("run", 8)).sortWithinPartitions("run")
        level = together.mapInArrow(voted, "run long, n long, vote binary")
        if joined is not None:
            shorter = joined.select(F.col("run").alias("shorter"), F.col("vote").alias("votes"))
            same = F.col("run").bitwiseAND(F.lit((1 << 8 * order) - 1)) == F.col("shorter")
            level = level.join(shorter, same).select("run", "n", F.concat("votes", "vote").alias("vote"))
        joined = level
    return joined


def _learned_weights(voted: DataFrame, tree: Tree) -> np.ndarray:
    """Weights of the gate: every task learns from its training runs, and the results are averaged by what each saw."""

    def learned(batches):
        learner, shuffled = Learner(), np.random.default_rng(3)
        for batch in batches:
            run, times = batch["run"].to_numpy(), batch["n"].to_numpy()
            if not len(run):
                continue
            owner, _, branch, _ = tree.steps(run)
            vote, turn = read_votes(tree, run, batch["vote"])[1], shuffled.integers(0, max(1, len(run) // STEP), len(run))[owner]
            for k in range(turn.max(initial=-1) + 1):
                now = turn == k
                learner.learn(vote[:, now], branch[now], times[owner[now]])
        places = np.arange(learner.weights.size)
        seen = np.repeat(learner.seen.ravel(), LONGEST)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(learner.weights.ravel()), pa.array(seen)], names=["place", "weight", "seen"])

    parts = voted.where("n > 0").mapInArrow(learned, "place long, weight double, seen double").where("seen > 0")
    weights = first_weights().ravel()
    for row in parts.groupBy("place").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).collect():
        weights[row["place"]] = row["weight"]
    return weights.reshape(len(REACHES), GATES, LONGEST)


def run_costs(docs: DataFrame) -> DataFrame:
    """What the last byte of every run in ``docs`` (text, training) costs, learned from the training texts.

    Returns run, n (its count in training texts), slot and costs, as ``context_mixing.costs`` packs them.
    """
    spark = docs.sparkSession
    runs_path = _write(distinct_runs(docs), "byte-runs")
    every = spark.read.parquet(runs_path)
    counts = np.zeros(256, np.int64)
    for row in every.groupBy(F.col("run").bitwiseAND(F.lit(0xFF)).alias("byte")).agg(F.sum("n").alias("n")).collect():
        counts[row["byte"]] = row["n"]
    tree = Tree.of(counts)
    votes_path = _write(_with_votes(every, tree), "byte-votes")
    voted = spark.read.parquet(votes_path)
    weights = _learned_weights(voted, tree)

    def priced(batches):
        for batch in batches:
            run = batch["run"].to_numpy()
            if not len(run):
                continue
            price = costs(tree, weights, run, read_votes(tree, run, batch["vote"])[0])
            yield pa.RecordBatch.from_arrays([batch["run"], batch["n"], pa.array(slots(run)), pa.array(price)], names=["run", "n", "slot", "costs"])

    costs_path = _write(voted.mapInArrow(priced, "run long, n long, slot long, costs long"), "byte-costs")
    for made_here in (runs_path, votes_path):  # the costs are all that is needed from here on
        folder = spark._jvm.org.apache.hadoop.fs.Path(made_here)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return spark.read.parquet(costs_path)


def common_costs(priced: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent training run of every slot, and its costs. The commoner a run, the less likely another displaces it."""
    best = priced.where("n > 0").groupBy("slot").agg(F.max(F.struct("n", "run", "costs")).alias("best"))
    rows = best.select("best.run", "best.costs").toArrow()
    return rows["run"].to_numpy(), rows["costs"].to_numpy()


def slot_table(run: np.ndarray, price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs and their costs by slot; free slots hold -1."""
    by_slot, prices = np.full(1 << SLOT_BITS, -1, np.int64), np.zeros(1 << SLOT_BITS, np.int64)
    place = slots(run)
    by_slot[place], prices[place] = run, price
    return by_slot, prices
