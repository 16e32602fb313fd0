"""First-record-per-key and insert-if-absent, the rules of booking landing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Keep, for each key, the row that comes first in ``order`` (ascending).

    Rows equal in ``order`` must be copies of one row. Spark keeps only the
    first row of each key in every map task before the shuffle, so a key held
    by a third of all rows is small by then, and a row crosses the network
    once, with the columns that the caller reads. Null keys form one group.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") == 1).select(*df.columns)


def null_safe_match(left: DataFrame, right: DataFrame, key: list[str]):
    """Join condition equal on every key column, null matching null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in key])


def insert_if_absent(new: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not already in ``target`` (exact text).

    A left anti join; both sides are hash-partitioned on the key unless the
    adaptive planner sees a small target at run time and broadcasts it.
    """
    existing = target.select(*key).dropDuplicates(key)
    return new.join(existing, null_safe_match(new, existing, key), "left_anti")
