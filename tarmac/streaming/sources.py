"""File-stream sources for the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.schemas import BOOKING_FEED_SCHEMA, FLIGHT_FEED_SCHEMA, OPERATION_LINES_SCHEMA

FEED_STREAM_SCHEMAS = {
    "flight_feed": FLIGHT_FEED_SCHEMA,
    "booking_feed": BOOKING_FEED_SCHEMA,
    "operation_lines": OPERATION_LINES_SCHEMA,
}


def feed_stream(spark: SparkSession, source_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed ``feed`` files as a stream, oldest file first."""
    reader = spark.readStream.schema(FEED_STREAM_SCHEMAS[feed]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
