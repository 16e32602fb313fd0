"""Rules for records that don't fit, and for files that land later (all rows are made up for the tests)."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.functions.cleaning import day_first_timestamp, lenient_double, strict_double, strict_long
from tarmac.plans.export import csv_lines
from tarmac.plans.extract import extract_passengers, operation_extract_rows
from tarmac.plans.feedback import feedback_by_airline, feedback_score_distribution
from tarmac.plans.flights import merge_status
from tarmac.sources.csv_text import record_fields


@pytest.fixture()
def growing(spark, small_dir, scratch):
    """Feed tables with half of the booking records, and a function that lands the rest."""
    feed = spark.read.parquet(f"{small_dir}/booking_feed.parquet")
    later = F.col("line_no") % 2 == 0
    os.mkdir(f"{scratch}/t")
    for name in os.listdir(small_dir):
        if not name.startswith("booking_feed"):
            os.symlink(f"{small_dir}/{name}", f"{scratch}/t/{name}")
    path = f"{scratch}/t/booking_feed.parquet"
    feed.where(~later).write.parquet(path)
    return f"{scratch}/t", lambda: feed.where(later).write.mode("append").parquet(path), path


@pytest.mark.parametrize(("record", "count", "third"), [
    ('O1,AP,a "b, c" d,F1,t,n,x', 8, 'a "b'),
    ('O1,AP,"a ""b"", c",F1,t,n,x', 7, 'a "b", c'),
    ('O1,AP,"a\nb",F1,t,n,x', 7, "a\nb"),
    ('O1,AP,"' + "a" * 20_000 + '",F1,t,n,x', 7, "a" * 20_000),
    ("O1,AP,,F1,t,n", 6, ""),
    ("O1,AP, a ,F1,t,,", 7, " a "),
    ("O1,AP,a,F1,t,n,x,y,z", 9, "a"),
])
def test_fields_are_split_at_commas_outside_quotes(spark, record, count, third):
    fields = spark.createDataFrame([(record,)], "r string").select(record_fields("r").alias("f")).first().f
    assert (len(fields), fields[2]) == (count, third)


@pytest.mark.parametrize("record", ['O1,AP,a,F1,t,"n,x', "   ", "O1,AP,a,F1,t,n"])
def test_a_short_operation_record_fails_the_load(spark, record):
    """An open quote takes the rest of its record, so it can't make up for missing fields."""
    lines = spark.createDataFrame([("ops.csv", 2, record)], "feed_file string, line_no long, record string")
    with pytest.raises(Exception, match="fewer than seven fields"):
        operation_extract_rows(lines).collect()
    assert operation_extract_rows(lines.withColumn("record", F.lit(""))).collect() == []


def test_a_line_break_behind_a_value_makes_it_unreadable(spark):
    row = spark.createDataFrame([("05-03-2024 14:30\n", "05-03-2024 14:30", "12.5\n", "7\n")], "a string, b string, fare string, points string")
    assert row.select(day_first_timestamp("a")).first()[0] is None and row.select(day_first_timestamp("b")).first()[0] is not None
    for value in (strict_double("fare", "fare"), strict_long("points", "points")):
        with pytest.raises(Exception, match="untypeable"):
            row.select(value).collect()


def test_a_missing_fare_stays_missing_but_missing_points_fail(spark):
    row = spark.createDataFrame([(None,)], "v string")
    assert row.select(strict_double("v", "fare")).first()[0] is None
    with pytest.raises(Exception, match="untypeable points"):
        row.select(strict_long("v", "points")).collect()


def test_doubles_are_exported_in_plain_digits_and_read_back(spark):
    values = [1e25, 1e-20, 1.2345678901234568e-05, -12345678.9, 2.5, 13.0, 0.0, -1e7, 123456789012.5]
    lines = [r.line for r in csv_lines(spark.createDataFrame([(v,) for v in values], "x double")).collect()]
    assert [float(line) for line in lines] == values
    assert not any("E" in line for line in lines) and lines[4:6] == ["2.5", "13.0"]


def test_hexadecimal_text_is_no_duration(spark):
    row = spark.createDataFrame([("0x1p3", "2.5", "inf")], "a string, b string, c string").select(*[lenient_double(c) for c in "abc"]).first()
    assert tuple(row) == (None, 2.5, float("inf"))


def test_departures_without_a_flight_id_are_one_whatever_the_batches(spark):
    update = lambda day, flight, status: (flight, datetime(2024, 3, 5), status, "", datetime(2024, 1, day), "f", day)
    schema = "flight_id string, scheduled_departure timestamp_ntz, status string, delay_code string, received_at timestamp_ntz, feed_file string, line_no long"
    batches = [[update(1, None, "On Time"), update(2, "F1", "Delayed")], [update(4, None, "Delayed"), update(1, "F1", "On Time")]]
    current = None
    for batch in batches:
        current = merge_status(current, spark.createDataFrame(batch, schema))
    assert {(r.flight_id, r.status, r.versions) for r in current.collect()} == {(None, "Delayed", 2), ("F1", "Delayed", 2)}
