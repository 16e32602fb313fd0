"""Land delivered CSV files: flights, bookings, ground operations and delay reasons.

Each job reads the files under a folder and appends to the extract table at
``target_dir`` (without one, to a new table). The rules are those of the
extract layer: short flight, operation and delay records and long booking
records fail the job, which then writes nothing; short booking records are
skipped; a booking is added only if its name, birth date and flight are not
yet landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import scratch_path
from tarmac.plans.extract import fail_if, flight_extract_rows, new_booking_rows, operation_field_rows
from tarmac.schemas import BOOKING_FIELDS, DELAY_FIELDS, FLIGHT_FIELDS, RECORD_KEY
from tarmac.sources.csv_files import csv_feed, read_csv_records
from tarmac.sources.sinks import append_table, read_table_or_none


def _land(spark: SparkSession, rows: DataFrame, target_dir: str) -> DataFrame:
    append_table(rows, target_dir)
    return spark.read.parquet(target_dir)


def land_flight_files(spark: SparkSession, files_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append every flight record of the delivered files."""
    feed = csv_feed(read_csv_records(spark, files_dir), FLIGHT_FIELDS)
    return _land(spark, flight_extract_rows(feed), target_dir or scratch_path(spark, "flight_ext"))


def land_booking_files(spark: SparkSession, files_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append the bookings of the delivered files that are not yet landed; landing files again adds nothing.

    Files count in the order of their arrival, then of their names; of several records of one booking the first is added.
    """
    path = target_dir or scratch_path(spark, "passengers_ext")
    feed = csv_feed(read_csv_records(spark, files_dir), BOOKING_FIELDS)
    rows = new_booking_rows(feed, read_table_or_none(spark, path), whole=True)
    return _land(spark, rows.select(*RECORD_KEY, "received_at", F.lit(len(BOOKING_FIELDS)).alias("n_fields"), *BOOKING_FIELDS), path)


def land_operation_files(spark: SparkSession, files_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append the first seven fields of every operation record; empty records are skipped."""
    records = read_csv_records(spark, files_dir).where("n_fields > 0")
    return _land(spark, operation_field_rows(records), target_dir or scratch_path(spark, "operations_ext"))


def land_delay_files(spark: SparkSession, files_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append code and description of every delay reason, exactly as written."""
    short = fail_if(F.col("n_fields") < len(DELAY_FIELDS), F.concat(F.lit("delay record with fewer than two fields: "), F.col("line_no").cast("string")))
    rows = csv_feed(read_csv_records(spark, files_dir).where(short), DELAY_FIELDS)
    return _land(spark, rows.select("line_no", *DELAY_FIELDS), target_dir or scratch_path(spark, "delay_ext"))
