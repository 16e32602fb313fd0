"""Lazy access to every warehouse layer computed from the feed tables.

Reports read the typed layers through this class; nothing is written. Each
property is a lazy DataFrame plan, built once per instance, so a report that
needs both typed bookings and typed flights composes one plan that Catalyst
optimizes end to end (column pruning reaches the Parquet scans).
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import extract, transform
from tarmac.sources.tables import read_table


def timestamp_literal(value: datetime | str) -> Column:
    """A session-time-zone timestamp literal with the given wall-clock time."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp")


def high_water_mark(*feeds: DataFrame) -> datetime:
    """Latest ``received_at`` over the given feeds: the data's as-of time.

    Loads stamp their rows with it when no load time is given, so a rerun
    over the same input writes the same rows.
    """
    marks = [f.agg(F.max("received_at")).first()[0] for f in feeds]
    marks = [m for m in marks if m is not None]
    return max(marks) if marks else datetime(1970, 1, 1)


class FeedLayers:
    """The extract and typed layers of one folder of feed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def flight_feed(self) -> DataFrame:
        return self.table("flight_feed")

    @cached_property
    def booking_feed(self) -> DataFrame:
        return self.table("booking_feed")

    @cached_property
    def operation_lines(self) -> DataFrame:
        return self.table("operation_lines")

    @cached_property
    def delay_reasons(self) -> DataFrame:
        return self.table("delay_reasons")

    @cached_property
    def load_requests(self) -> DataFrame:
        return self.table("load_requests")

    @cached_property
    def flight_ext(self) -> DataFrame:
        return extract.flight_extract_rows(self.flight_feed)

    @cached_property
    def passengers_ext(self) -> DataFrame:
        return extract.new_booking_rows(self.booking_feed)

    @cached_property
    def operations_ext(self) -> DataFrame:
        return extract.operation_extract_rows(self.operation_lines)

    @cached_property
    def delay_ext(self) -> DataFrame:
        return extract.delay_extract_rows(self.delay_reasons)

    @cached_property
    def flights(self) -> DataFrame:
        """transform_flights rows."""
        return transform.type_flights(self.flight_ext)

    @cached_property
    def bookings(self) -> DataFrame:
        """transform_passengers rows."""
        return transform.type_bookings(self.passengers_ext)

    @cached_property
    def whole_bookings(self) -> DataFrame:
        """transform_passengers rows for jobs that read all or most of their columns."""
        return transform.type_bookings(extract.new_booking_rows(self.booking_feed, whole=True))

    @cached_property
    def operations(self) -> DataFrame:
        """transform_operations rows."""
        return transform.clean_operations(self.operations_ext)

    @cached_property
    def delays(self) -> DataFrame:
        """transform_delays rows."""
        return transform.copy_delays(self.delay_ext)

    def load_time(self, given: datetime | str | None, *feeds: DataFrame) -> Column:
        """The load-time literal: ``given``, else the feeds' high-water mark."""
        if given is None:
            given = high_water_mark(*(feeds or (self.flight_feed, self.booking_feed)))
        return timestamp_literal(given)
