"""Mix documents of several sources to target weights by Pfair scheduling.

Every source's documents are cut into blocks. If all sources flowed steadily at their weights,
block k of a source would flow between two moments, worked out from k, the exact weight and the
moments at which other sources run dry. The block may be placed from the slot of the first moment
on and is due by that of the second. Earliest deadline first then keeps every source within less
than one block of its target at every slot, however long the mix. When a source runs out, the
others go on at the same ratio to each other, so no document is dropped or repeated.

Slots are dealt one after another, which takes a few microseconds per block; the documents
themselves are numbered by many tasks and find their place by joining the blocks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import materialize, scratch_path
from tarmac.sources.tables import read_table

BLOCK = 8
# Without given weights, a source's weight is its size to this power: small sources gain.
TEMPERATURE = 0.5
# Rows numbered in one group, about.
CHUNK = 512
# Blocks held in memory while slots are dealt.
PIECE = 1 << 20
# Moments this close to a slot's edge are on it: sums of fractions are not exact.
TINY = 1e-6


def _dealt(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """Source and block number for every slot in turn; all weights are above 0."""
    order = sorted(range(len(blocks)), key=lambda i: blocks[i] / weights[i])
    dry = [blocks[i] / weights[i] for i in order]
    spent = [0, *accumulate(blocks[i] for i in order)]
    flowing = [*accumulate(weights[i] for i in reversed(order))][::-1] + [0.0]

    def moment(level: float) -> float:
        """Slots used up when a source of weight 1 would have given ``level`` blocks."""
        gone = bisect_right(dry, level)
        return spent[gone] + level * flowing[gone]

    waiting = [(0, i, 0) for i in range(len(blocks))]
    heapify(waiting)
    ready: list[tuple[int, int, int, int]] = []
    for slot in range(sum(blocks)):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, i, k = heappop(waiting)
            end = moment((k + 1) / weights[i])
            heappush(ready, (math.ceil(end - TINY), i, k, math.floor(end + TINY)))
        _, i, k, following = heappop(ready)
        yield i, k
        if k + 1 < blocks[i]:
            heappush(waiting, (following, i, k + 1))


def _places(sizes: list[int], weights: list[float], block: int) -> Iterator[tuple[int, int, int]]:
    """Every block in mixed order: its source, its number and how many documents stand before it."""
    before = 0
    # Sources of weight 0 follow when all others have run out.
    for group, weight in (([i for i, w in enumerate(weights) if w > 0], weights), ([i for i, w in enumerate(weights) if not w > 0], [n**TEMPERATURE for n in sizes])):
        for i, k in _dealt([-(-sizes[g] // block) for g in group], [weight[g] for g in group]):
            yield group[i], k, before
            before += min(block, sizes[group[i]] - k * block)


def mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, *, source: str = "source", block: int = BLOCK,
                out: str = "position") -> DataFrame:
    """Every document row with its place in the mix, from 0, as ``out``.

    ``weights`` maps sources to target weights in documents; sources without one come after all others.
    Without ``weights``, they follow the sources' sizes (see ``TEMPERATURE``).
    Null is a source of its own. Rows of a source come in an order set by a hash, ties and repeated rows
    included. An empty table stays empty. A column ``out`` of the input is replaced.
    """
    spark = docs.sparkSession
    keep = [c for c in docs.columns if c != out]
    named = docs.select(*keep, F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"))
    sizes = sorted(tuple(row) for row in named.groupBy("_source").agg(F.count(F.lit(1))).collect())
    sources = spark.createDataFrame([(name, i, n, -(-n // CHUNK)) for i, (name, n) in enumerate(sizes)], "_source string, _number int, n long, _chunks long")
    given = [n**TEMPERATURE if weights is None else float(weights.get(name[1:], 0)) for name, n in sizes]
    places = _places([n for _, n in sizes], given, block)
    path = scratch_path(spark, "mix-blocks")
    kinds = {"_number": pa.int32(), "_block": pa.int64(), "before": pa.int64()}
    piece = list(islice(places, PIECE))
    while True:
        columns = zip(*piece) if piece else ((), (), ())
        spark.createDataFrame(pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})).write.mode("append").parquet(path)
        if not (piece := list(islice(places, PIECE))):
            break
    content = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if c in keep and not kind.startswith("map")])
    # A source's rows are dealt to chunks by a hash, so that numbering a large source takes many tasks.
    chunked = (named.withColumn("_hash", content).join(F.broadcast(sources.drop("n")), "_source")
               .withColumn("_chunk", F.pmod("_hash", "_chunks")))
    counts = materialize(chunked.groupBy("_number", "_chunk").agg(F.count(F.lit(1)).alias("n")), "mix-chunks")
    earlier = Window.partitionBy("_number").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    begin = counts.select("_number", "_chunk", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_begin"))
    held = begin.withColumn("_block", F.explode(F.expr(f"sequence(_begin div {block}, (_begin + n - 1) div {block})")))
    held = held.join(spark.read.parquet(path), ["_number", "_block"]).groupBy("_number", "_chunk", "_begin").agg(
        F.array_sort(F.collect_list(F.struct("_block", "before"))).alias("_held"))
    placed = (chunked.withColumn("_at", F.row_number().over(Window.partitionBy("_number", "_chunk").orderBy("_hash")) - 1)
              .join(materialize(held, "mix-chunk-blocks"), ["_number", "_chunk"]).withColumn("_at", F.col("_at") + F.col("_begin")))
    position = F.expr(f"_held[int(_at div {block} - _begin div {block})].before + _at % {block}")
    return placed.select(*keep, position.cast("long").alias(out))


def mixing_report(spark, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources, each weighted by the square root of its size."""
    return mixed_order(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "position")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The documents in mixed order, with their columns unchanged: files written from the result follow it.

    Nulls, ties, repeated rows and empty tables are treated as in :func:`mixed_order`.
    """
    placed = mixed_order(docs, weights, out="_mix_place")
    return placed.repartitionByRange("_mix_place").sortWithinPartitions("_mix_place").select(docs.columns)
