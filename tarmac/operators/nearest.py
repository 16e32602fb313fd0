"""Join each event to the nearest mark in time, with busy keys spread over many tasks.

Events and marks are sorted together by key and time and cut into slices of
similar size, so a key of very many rows fills several slices. Within a slice
a window carries the last mark before and the first mark after each event
along. Where a key runs on into other slices, the missing mark is the outermost
one there, taken from a table of one row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.numbering import sorted_slices


def nearest_mark(events: DataFrame, marks: DataFrame, key: list[str], time: str, mark: str) -> DataFrame:
    """Add ``mark`` and ``mark_time`` of the mark with equal ``key`` that is nearest to each event.

    ``events`` have ``key`` and ``time``; ``marks`` have ``key``, ``time`` and ``mark``, one per key and time.
    None of these may be null. Of two equally near marks the earlier is taken; an event whose key has no mark gets nulls.
    """
    rows = events.select(*events.columns, F.lit(None).cast(marks.schema[mark].dataType).alias("_mark")).unionByName(
        marks.select(*key, time, F.col(mark).alias("_mark")), allowMissingColumns=True)
    # A mark comes before the events of its own moment.
    rows = sorted_slices(rows, [*[F.col(k).asc() for k in key], F.col(time).asc(), F.col("_mark").isNull().asc()])
    here = F.when(F.col("_mark").isNotNull(), F.struct(F.col(time).alias("at"), F.col("_mark").alias("mark")))
    rows = rows.withColumn("_here", here)

    # For each slice, the first mark of its first key and the last mark of its last key.
    of_key = F.struct(*key)
    edges = rows.groupBy("_slice").agg(F.min(of_key).alias("first_key"), F.max(of_key).alias("last_key"))
    edges = rows.join(edges, "_slice").groupBy("_slice", "first_key", "last_key").agg(
        F.min(F.when(of_key == F.col("first_key"), F.col("_here"))).alias("first_mark"),
        F.max(F.when(of_key == F.col("last_key"), F.col("_here"))).alias("last_mark"))

    def beyond(own: str, other: str, found: str, later: bool) -> DataFrame:
        """For the key at a slice's edge, the nearest mark of that key in the slices beyond."""
        a, b = edges.select("_slice", F.col(own).alias("_key")), edges.select(F.col("_slice").alias("_other"), F.col(other).alias("_same"), F.col(found).alias("_found"))
        side = b["_other"] > a["_slice"] if later else b["_other"] < a["_slice"]
        pick = F.min if later else F.max
        met = a.join(b, (a["_key"] == b["_same"]) & side).groupBy("_slice", "_key").agg(pick("_found").alias("_after" if later else "_before"))
        return met.select("_slice", *[F.col("_key")[k].alias(k) for k in key], "_after" if later else "_before")

    by = Window.partitionBy("_slice", *key).orderBy("_slice_pos")
    events = rows.withColumns({
        "_last": F.last("_here", ignorenulls=True).over(by.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.first("_here", ignorenulls=True).over(by.rowsBetween(0, Window.unboundedFollowing)),
    }).where("_mark is null")
    for edge in (beyond("first_key", "last_key", "last_mark", False), beyond("last_key", "first_key", "first_mark", True)):
        events = events.join(edge, ["_slice", *key], "left")
    last, following = F.coalesce("_last", "_before"), F.coalesce("_next", "_after")
    first_is_nearer = following.isNull() | (F.col(time) - last["at"] <= following["at"] - F.col(time))
    chosen = F.when(last.isNotNull() & first_is_nearer, last).otherwise(following)
    given = [c for c in events.columns if not c.startswith("_")]
    return events.select(*given, chosen["mark"].alias(mark), chosen["at"].alias("mark_time"))
