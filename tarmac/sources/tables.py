"""Reading the landed feed tables.

Each feed is a Parquet table with one row per landed record. A record is
identified by ``(feed_file, line_no)``; the landing process sometimes writes a
record twice, and such rows are exact copies, so a record-level view drops
the copies by that key (a hash aggregate with map-side combine, which stays
balanced because a key has only a handful of copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import RECORD_KEY

FEED_TABLES = (
    "flight_feed",
    "booking_feed",
    "operation_lines",
    "delay_reasons",
    "load_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(feed: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per landed record: rows equal in the record key are copies."""
    return feed.dropDuplicates(key or RECORD_KEY)
