"""Row numbering that stays balanced when one group holds most of the rows.

``F.row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task, so a group holding a third of all rows becomes one huge
sort. ``ordered_row_number`` gives the same numbers without that: it
range-partitions the rows on ``(g, o)``, which cuts a large group into many
ordered slices, numbers each slice locally, and adds to each slice the row
count of the same group in the slices before it. Those counts come from a
table with at most two rows per slice, which is broadcast with that bound.

The sliced rows are written as a table in the shared checkpoint folder, so the
slice boundaries and positions stay fixed if an executor is lost and work
reruns.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import materialize

_PART = "_slice"
_POS = "_slice_pos"
_LOCAL = "_slice_rn"


def _sort_col(c: Column | str) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def sorted_slices(df: DataFrame, keys: list[Column], num_slices: int | None = None) -> DataFrame:
    """The rows sorted by ``keys`` over the whole frame and written in slices of similar size.

    Adds ``_slice`` (the slice's number in order) and ``_slice_pos`` (ascending within a slice).
    """
    spark = df.sparkSession
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning first samples its input, then shuffles it: keep the
    # input so the plan above it is computed once, not twice.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    sliced = (
        kept.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    try:
        return materialize(sliced, "slices")
    finally:
        kept.unpersist()


def ordered_row_number(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column | str],
    out: str = "rn",
    num_slices: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``partition_by`` group in ``order_by`` order.

    With ``weight``, a column of positive whole numbers, a row of a group counts that many
    times, so ``out`` is the running total up to and with the row.

    ``order_by`` should make the order total within a group (end it with a
    unique key) so the numbers are repeatable. With no ``partition_by`` the
    rows are numbered over the whole frame (dense surrogate keys).
    """
    group = list(partition_by)
    keys = [F.col(c).asc() for c in group] + [_sort_col(c) for c in order_by]
    sliced = sorted_slices(df, keys, num_slices)
    # Position inside the slice: monotonically_increasing_id is the slice index
    # shifted left by 33 bits plus the row's position in the sorted slice.
    in_slice = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33) + 1

    if not group:
        counts = sliced.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
        offsets = counts.select(
            _PART,
            F.coalesce(
                F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_offset"),
        )
        numbered = sliced.join(F.broadcast(offsets), _PART, "left")
        return numbered.withColumn(out, in_slice + F.col("_offset")).drop(_PART, _POS, "_offset")

    before = Window.partitionBy(_PART, *group).orderBy(_POS)
    local = sliced.withColumn(_LOCAL, F.sum(weight).over(before) if weight else F.row_number().over(before))
    # First group of each slice, and last group with its row count in the slice.
    bounds = local.groupBy(_PART).agg(
        F.min(F.struct(*group)).alias("_first"),
        F.max(F.struct(*group, F.col(_LOCAL).alias("_cnt"))).alias("_last"),
    )
    firsts = bounds.select(F.col(_PART).alias("_p"), *[F.col(f"_first.{c}").alias(c) for c in group])
    lasts = bounds.select(
        F.col(_PART).alias("_q"),
        *[F.col(f"_last.{c}").alias(f"_l_{c}") for c in group],
        F.col("_last._cnt").alias("_cnt"),
    )
    same = reduce(lambda a, b: a & b, [firsts[c].eqNullSafe(lasts[f"_l_{c}"]) for c in group])
    offsets = (
        firsts.join(F.broadcast(lasts), same & (lasts["_q"] < firsts["_p"]), "inner")
        .groupBy("_p", *group)
        .agg(F.sum("_cnt").alias("_offset"))
    )
    match = (local[_PART] == offsets["_p"]) & reduce(
        lambda a, b: a & b, [local[c].eqNullSafe(offsets[c]) for c in group]
    )
    numbered = local.join(F.broadcast(offsets), match, "left").select(
        *[local[c] for c in local.columns], offsets["_offset"]
    )
    return numbered.withColumn(
        out, (F.col(_LOCAL) + F.coalesce(F.col("_offset"), F.lit(0))).cast("long")
    ).drop(_PART, _POS, _LOCAL, "_offset")


def running_totals(df: DataFrame, partition_by: list[str], order_by: list[str], totals: dict[str, str]) -> DataFrame:
    """Add running totals within each group in ``order_by`` order, up to and with the row; ``totals`` names one for each column to sum.

    A large group is cut by the first column of the order: each piece is summed by itself, and the totals of the
    pieces before it, a short list, are added. So rows of a group are spread over many tasks as long as that column
    has many values. Rows with a null in the group or in that column are left out. ``df`` is read twice.
    """
    piece = [order_by[0], *partition_by]
    earlier = Window.partitionBy(*partition_by).orderBy(order_by[0]).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*piece).agg(*[F.sum(c).alias(f"_{c}") for c in totals])
    ahead = sums.select(*piece, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in totals])
    upto = Window.partitionBy(*piece).orderBy(*order_by[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select("*", *[F.sum(c).over(upto).alias(out) for c, out in totals.items()]).join(ahead, piece)
    return rows.select(*df.columns, *[(F.col(out) + F.col(f"_{c}")).alias(out) for c, out in totals.items()])


# Lines per chunk when numbering records in arrival order: every numbering
# group holds at most this many rows.
CHUNK_LINES = 100_000


def arrival_row_number(
    df: DataFrame,
    file_order: list[str],
    line_col: str = "line_no",
    out: str = "rn",
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Number rows 1, 2, ... over the whole frame in (file_order..., line) order.

    Each file is cut into chunks of ``chunk_lines`` line numbers; rows are
    numbered inside their (file, chunk) with a window whose groups hold at
    most ``chunk_lines`` rows, so a file holding a third of all rows is spread
    over many tasks. Each chunk's offset is the running total of the row
    counts of the chunks before it, computed on the chunk-count table (one
    row per chunk). Every step is a deterministic function of the data, so
    nothing needs to be materialized. ``(file_order..., line_col)`` must be
    unique per row.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(line_col) / F.lit(chunk_lines)).cast("long"))
    groups = [*file_order, "_chunk"]
    counts = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    # The running total walks the chunk-count table, one row per chunk.
    before = Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*groups).orderBy(line_col))
    numbered = keyed.withColumn("_local", local).join(offsets, groups, "inner")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).select(
        *df.columns, out)
