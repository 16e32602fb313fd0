"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into blocks by a hash of their id, and every block of queries meets every
block of vectors in a task of its own. There, both blocks become trees: a node covers its
vectors within a radius of its centre, and the centres of its children, picked farthest first,
are at least as far apart as the radius that they leave. A pair of nodes is skipped if even the
largest product that their radii allow is below the worst k-th score of the node's queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import materialize
from tarmac.sources.tables import read_table

# Vectors in a block, about, and in a leaf of a tree, at most (but for equal vectors).
BLOCK, LEAF = 4096, 128
CHILDREN = 8


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    length: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree over the given rows of ``vectors``."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own[0]
    nearest = np.linalg.norm(own - centre, axis=1)
    node = Node(rows, centre, float(nearest.max()), float(np.linalg.norm(centre)))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    child = np.zeros(len(rows), np.int64)
    for k in range(1, CHILDREN):
        far = int(nearest.argmax())
        if nearest[far] == 0:
            break
        distance = np.linalg.norm(own - own[far], axis=1)
        closer = distance < nearest
        child[closer], nearest[closer] = k, distance[closer]
    # The first row of a child is its centre.
    node.children = [cover_tree(vectors, rows[child == k]) for k in range(child.max() + 1)]
    return node


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors other than itself; missing places score -inf.

    Vectors hold whole numbers as floats. Ties go to the smaller id.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(q: Node, x: Node) -> None:
        most = q.centre @ x.centre + q.radius * x.length + x.radius * q.length + q.radius * x.radius
        if most * (1 + 1e-9) + 1e-6 < scores[q.rows, -1].min():
            return
        if q.children or x.children:
            pairs = [(a, b) for a in q.children or [q] for b in x.children or [x]]
            for a, b in sorted(pairs, key=lambda p: -(p[0].centre @ p[1].centre)):
                visit(a, b)
            return
        new = queries[q.rows] @ vectors[x.rows].T
        new[query_ids[q.rows][:, None] == ids[x.rows]] = -np.inf
        some = np.flatnonzero((new >= scores[q.rows, -1][:, None]).any(1))
        at = q.rows[some]
        every = np.concatenate([scores[at], new[some]], axis=1)
        names = np.concatenate([found[at], np.broadcast_to(ids[x.rows], (len(at), len(x.rows)))], axis=1)
        best = np.lexsort((names, -every), axis=1)[:, :k]
        scores[at], found[at] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)

    if len(queries) and len(vectors):
        visit(cover_tree(queries), cover_tree(vectors))
    return scores, found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, *, vec_id: str = "vec_id", embedding: str = "embedding", scale: int = 64) -> DataFrame:
    """For every row that ``is_query`` picks, its ``k`` best other rows by inner product.

    Components are scaled and rounded down to whole numbers, so scores are exact. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller id. Vectors that are null or empty or hold a null or
    non-finite component take no part, nor do rows without an id; vectors of different lengths never meet.
    """
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & finite).select(
        F.col(vec_id).cast("long").alias("id"), whole.alias("v"), F.size(embedding).alias("length"), is_query.alias("query"))
    rows = materialize(rows, "whole-vectors")

    def blocks(some: DataFrame, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(max(1, math.ceil(some.count() / BLOCK))))
        packed = some.groupBy("length", block.alias("block")).agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("v")).alias(name))
        return materialize(packed.drop("block"), name)

    pairs = blocks(rows.where("query"), "queries").join(blocks(rows, "vectors"), "length")

    def search(batches):
        for batch in batches:
            for row in range(len(batch)):
                length = batch["length"][row].as_py()
                part = lambda name: batch[name][row].values.to_numpy()
                query_ids = part("queries_ids")
                scores, found = top_products(part("queries").reshape(-1, length), query_ids, part("vectors").reshape(-1, length), part("vectors_ids"), k)
                query, place = np.nonzero(scores > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(found[query, place]), pa.array(scores[query, place].astype(np.int64))],
                                                 names=["query_id", "vec_id", "score"])

    # One block pair per task: each is much work for few bytes.
    spread = pairs.repartition(max(1, pairs.count()))
    found = spread.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_report(spark, tables_dir: str) -> DataFrame:
    """The 20 best matches for every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
