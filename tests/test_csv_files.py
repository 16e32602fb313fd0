"""Reading delivered CSV files with record numbers, on a small made-up file."""

import csv
import io
import os
import random

import pytest

from tarmac.schemas import FLIGHT_FIELDS
from tarmac.plans.extract import flight_extract_rows
from tarmac.sources.csv_files import csv_feed, read_csv_records
from tarmac.sources.csv_text import record_fields

# A made-up flights file: quoted comma, doubled quote, a quoted line break,
# a padded field, an empty field, a record with ten fields and a blank line.
FLIGHTS = (
    "flight_id,airline,source_airport_code,destination_airport_code,status,delay_code,"
    "scheduled_departure,scheduled_arrival,travel_duration_hours\n"
    'FL0000001,"Air, One",AP001,AP002,On Time,,05-03-2024 14:30,05-03-2024 16:30,2\n'
    'FL0000002,"Say ""Hi"" Air",AP002,AP003,Delayed,D01,5-3-2024 4:5,05-03-2024 06:00, 1.5\n'
    'FL0000003,"Two\nLines",AP003,AP001,Cancelled,,,,,extra\n'
    "\n"
)


def test_records_keep_numbers_quotes_and_widths(spark, scratch):
    folder = os.path.join(scratch, "flights")
    os.makedirs(folder)
    with open(os.path.join(folder, "flights_data_1.csv"), "w", newline="") as fh:
        fh.write(FLIGHTS)
    rows = {r.line_no: r for r in csv_feed(read_csv_records(spark, folder), FLIGHT_FIELDS).collect()}
    assert sorted(rows) == [2, 3, 4, 5]
    assert rows[2].airline == "Air, One" and rows[2].delay_code == "" and rows[2].n_fields == 9
    assert rows[3].airline == 'Say "Hi" Air' and rows[3].travel_duration_hours == " 1.5"
    assert rows[4].airline == "Two\nLines" and rows[4].n_fields == 10
    assert rows[5].n_fields == 0 and rows[5].flight_id is None
    assert {r.feed_file for r in rows.values()} == {"flights_data_1.csv"}


def test_csv_records_feed_the_extract(spark, scratch):
    folder = os.path.join(scratch, "flights")
    os.makedirs(folder)
    with open(os.path.join(folder, "flights_data_1.csv"), "w", newline="") as fh:
        fh.write(FLIGHTS.rstrip("\n") + "\n")
    feed = csv_feed(read_csv_records(spark, folder), FLIGHT_FIELDS)
    landed = flight_extract_rows(feed)
    assert landed.count() == 3


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def tiny_stretches(spark):
    """Reads files in stretches of a few bytes, so that records and quotes cross many of them."""
    sizes = {"spark.sql.files.maxPartitionBytes": "40b", "spark.sql.files.openCostInBytes": "1b", "spark.sql.files.minPartitionNum": "1"}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key in sizes:
        spark.conf.unset(key)


def test_files_read_in_stretches_equal_a_reader_from_start_to_end(spark, scratch, tiny_stretches):
    """Random text made up for the test, full of quotes, commas and line breaks, in and out of place."""
    draw = random.Random(8)
    folder, expected = os.path.join(scratch, "csv"), {}
    for k in range(12):
        plain = "".join(draw.choice(['"', '""', ",", ',"', '",', "\n", "a", "b c", "é"]) for _ in range(draw.choice([5, 60, 200]))) + "end"
        write(folder, f"f{k}.csv", plain)
        expected |= {(f"f{k}.csv", n): r for n, r in enumerate(csv.reader(io.StringIO(plain, newline="")), 1) if n > 1}
    assert {(r.feed_file, r.line_no): r.fields for r in read_csv_records(spark, folder).collect()} == expected


def test_long_fields_and_carriage_returns(spark, scratch):
    folder, long = os.path.join(scratch, "csv"), 'x""' * 100_000
    write(folder, "a.csv", f'h,i\r\n1,"{long}"\r\n2,"p\r\nq"\r\n')
    found = {r.line_no: r.fields for r in read_csv_records(spark, folder).collect()}
    assert found == {2: ["1", 'x"' * 100_000], 3: ["2", "p\r\nq"]}


def test_records_without_quotes_are_split_at_every_comma(spark):
    """Made-up records; those without a quote take no pattern matching."""
    records = ["", "a", ",", "a,,b,", " a , b\n", 'a,"b,c",', 'x"y,z']
    found = spark.createDataFrame([(r,) for r in records], "r string").select("r", record_fields("r").alias("f")).collect()
    assert {r.r: r.f for r in found} == {r: next(csv.reader([r]), []) if '"' in r else r.split(",") if r else [] for r in records}
