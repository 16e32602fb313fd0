"""Reading delivered CSV files into numbered records, each file by many tasks.

Each delivered file becomes rows of (feed_file, line_no, received_at,
n_fields, fields): the record's number in its file (the header is record 1
and is kept out), when the file landed (its modification time), how many
fields the record had, and the fields as text. An empty record has no fields.

A quoted field may hold line breaks, so a task that starts reading in the
middle of a file can't tell by itself whether its first line is inside
quotes. But each line, and so each stretch of a file, can be worked out for
both cases. One small row per stretch then tells, from the start of the file
on, which case holds and how many records came before. Only records that run
over several lines are put together by a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import materialize
from tarmac.sources.csv_text import ends_inside_quotes, record_fields

STRETCH = ["file", "block"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of the files under ``path`` with their places, and how each leaves the quotes.

    ``from_out`` and ``from_in`` tell whether the line ends inside quotes if it starts outside or inside them.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    meta = F.col("_metadata")
    quoted = F.col("value").contains('"')
    return text.select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("line"),
        meta["file_name"].alias("feed_file"), meta["file_modification_time"].cast("timestamp_ntz").alias("received_at"), "value",
    ).withColumns({
        "from_out": F.when(quoted, ends_inside_quotes("value").cast("int")).otherwise(0),
        "from_in": F.when(quoted, ends_inside_quotes(F.concat(F.lit('"'), F.col("value"))).cast("int")).otherwise(1),
    })


def _starts(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``if_out`` and ``if_in``: whether a row starts inside quotes (1) if its group starts outside or inside them.

    What counts is the last row before that leaves the quotes in one way whatever came before it, and how many
    rows have switched between inside and outside since.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    switches = F.when((F.col("from_out") == 1) & (F.col("from_in") == 0), 1).otherwise(0)
    fixed = F.when(F.col("from_out") == F.col("from_in"), F.struct(F.col("from_out").alias("state"), F.col("switched").alias("at")))
    counted = rows.withColumn("switched", F.coalesce(F.sum(switches).over(before), F.lit(0)))
    known = counted.withColumn("fixed", F.last(fixed, ignorenulls=True).over(before))
    since = F.col("fixed.state") + F.col("switched") - F.col("fixed.at")
    return known.withColumns({
        "if_out": F.coalesce(since, F.col("switched")) % 2, "if_in": F.coalesce(since, F.col("switched") + 1) % 2,
    }).drop("switched", "fixed")


def _either(inside: Column | str, if_in: str, if_out: str) -> Column:
    return F.when((F.col(inside) if isinstance(inside, str) else inside) == 1, F.col(if_in)).otherwise(F.col(if_out))


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Every record's text with its number in its file, the header included."""
    so_far = Window.partitionBy(*STRETCH).orderBy("line")
    lines = _starts(_lines(spark, path), STRETCH, "line").withColumns({
        "n_out": F.sum(1 - F.col("if_out")).over(so_far), "n_in": F.sum(1 - F.col("if_in")).over(so_far),
    })
    lines = materialize(lines, "csv-lines")

    last = lambda state: F.max_by(_either(state, "from_in", "from_out"), "line")
    stretches = lines.groupBy(*STRETCH).agg(
        last("if_out").alias("from_out"), last("if_in").alias("from_in"), F.max("n_out").alias("all_out"), F.max("n_in").alias("all_in"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stretches = _starts(stretches, ["file"], "block").select(
        *STRETCH, F.col("if_out").alias("inside"),
        F.coalesce(F.sum(_either("if_out", "all_in", "all_out")).over(earlier), F.lit(0)).alias("records_before"))

    placed = lines.join(stretches, STRETCH).withColumn("starts_in", _either("inside", "if_in", "if_out"))
    placed = placed.select(
        *STRETCH, "line", "feed_file", "received_at", "value", "starts_in", _either("starts_in", "from_in", "from_out").alias("ends_in"),
        (F.col("records_before") + _either("inside", "n_in", "n_out")).alias("line_no"))
    whole = (F.col("starts_in") == 0) & (F.col("ends_in") == 0)
    columns = ["feed_file", "line_no", "received_at"]
    parts = placed.where(~whole).groupBy("file", *columns).agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    joined = parts.select(*columns, F.array_join(F.col("lines.value"), "\n").alias("record"))
    return placed.where(whole).select(*columns, F.col("value").alias("record")).unionByName(joined)


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record (after the header) of the CSV files under ``path``, as a list of fields.

    Lines end with a line feed, which a carriage return may precede.
    """
    records = _records(spark, path).where("line_no > 1")
    fields = record_fields(F.regexp_replace("record", r"\r\z", ""))
    return records.select("feed_file", "line_no", "received_at", fields.alias("fields")).select(
        "feed_file", "line_no", "received_at", F.size("fields").alias("n_fields"), "fields")


def csv_feed(records: DataFrame, names: list[str]) -> DataFrame:
    """Spread record fields over named columns ('' stays '', missing fields are null)."""
    return records.select(
        "feed_file", "line_no", "received_at", "n_fields",
        *[F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(names)],
    )
