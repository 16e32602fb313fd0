"""Transform layer: type the landed text.

* flights: day-first times and the duration parsed, unparseable values null
* passengers: strict typing of birth date, fare, points and luggage weight
  (an untypeable value fails the whole load), feedback labels scored 1-4
* operations: operator contact cleaned to '+digits' or null
* delays: copied unchanged
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import scratch_path
from tarmac.functions.cleaning import (
    clean_phone,
    day_first_timestamp,
    feedback_score,
    lenient_double,
    strict_double,
    strict_iso_date,
    strict_long,
)
from tarmac.plans.extract import (
    delay_extract_rows,
    flight_extract_rows,
    new_booking_rows,
    operation_extract_rows,
)
from tarmac.schemas import BOOKING_FIELDS, FEEDBACK_COLUMNS, FLIGHT_FIELDS, OPERATION_FIELDS
from tarmac.sources.sinks import append_table
from tarmac.sources.tables import read_table

FLIGHT_TEXT_FIELDS = FLIGHT_FIELDS[:6]


def type_flights(flight_ext: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flights: times and duration parsed, text fields unchanged.

    ``keep`` names extra landing columns (such as received_at) to carry along.
    """
    return flight_ext.select(
        "feed_file",
        "line_no",
        *keep,
        *FLIGHT_TEXT_FIELDS,
        day_first_timestamp("scheduled_departure").alias("scheduled_departure"),
        day_first_timestamp("scheduled_arrival").alias("scheduled_arrival"),
        lenient_double("travel_duration_hours").alias("travel_duration_hours"),
    )


def type_bookings(passengers_ext: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bookings; ``keep`` names extra columns to carry along.

    dob becomes a date ('' gives null); total_fare_amount is renamed
    total_fare and becomes a double; reward_points a bigint; luggage_weight a
    double. Any untypeable value fails the job. The eight feedback labels are
    scored 1-4 by exact match, anything else null.
    """
    out = []
    for c in BOOKING_FIELDS:
        if c == "dob":
            out.append(strict_iso_date(c, "birth date").alias("dob"))
        elif c == "total_fare_amount":
            out.append(strict_double(c, "fare").alias("total_fare"))
        elif c == "reward_points":
            out.append(strict_long(c, "reward points").alias("reward_points"))
        elif c == "luggage_weight":
            out.append(strict_double(c, "luggage weight").alias("luggage_weight"))
        elif c in FEEDBACK_COLUMNS:
            out.append(feedback_score(c).alias(c))
        else:
            out.append(F.col(c))
    return passengers_ext.select("feed_file", "line_no", "received_at", *keep, *out)


def clean_operations(operations_ext: DataFrame) -> DataFrame:
    """Operations with the operator contact cleaned; all else unchanged."""
    cols = [clean_phone(c).alias(c) if c == "operator_contact" else F.col(c) for c in OPERATION_FIELDS]
    return operations_ext.select("feed_file", "line_no", *cols)


def copy_delays(delay_ext: DataFrame) -> DataFrame:
    return delay_ext.select("delay_code", "description")


def _land(spark: SparkSession, rows: DataFrame, target_dir: str | None, name: str) -> DataFrame:
    path = target_dir or scratch_path(spark, name)
    append_table(rows, path)
    return spark.read.parquet(path)


def transform_flights(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Type the landed flight records and append them to the typed flight table."""
    rows = type_flights(flight_extract_rows(read_table(spark, tables_dir, "flight_feed")))
    return _land(spark, rows, target_dir, "flight_sfm")


def transform_passengers(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Type the landed bookings and append them to the typed passenger table."""
    rows = type_bookings(new_booking_rows(read_table(spark, tables_dir, "booking_feed")))
    return _land(spark, rows, target_dir, "passengers_sfm")


def transform_operations(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the operator contacts and append to the typed operations table."""
    rows = clean_operations(operation_extract_rows(read_table(spark, tables_dir, "operation_lines")))
    return _land(spark, rows, target_dir, "operations_sfm")


def transform_delays(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy the landed delay reasons into the typed delay table."""
    rows = copy_delays(delay_extract_rows(read_table(spark, tables_dir, "delay_reasons")))
    return _land(spark, rows, target_dir, "delay_sfm")


def _layer_sql(fragment_names: tuple[str, ...], body: str) -> str:
    from tarmac.plans import layers_sql

    return layers_sql.with_layers(*[getattr(layers_sql, n) for n in fragment_names]) + "\n" + body


# Reference SQL (DuckDB) for the transform jobs, used by the tests.
TRANSFORM_FLIGHTS_SQL = _layer_sql(("FLIGHT_LAYERS",), "SELECT * FROM flights")
TRANSFORM_PASSENGERS_SQL = _layer_sql(("BOOKING_LAYERS",), "SELECT * FROM bookings")
TRANSFORM_OPERATIONS_SQL = _layer_sql(("OPERATION_LAYERS",), "SELECT * FROM operations")
TRANSFORM_DELAYS_SQL = "SELECT delay_code, description FROM delay_reasons"
