"""Extract layer: land feed records as raw text.

* flights: every record, first nine fields, failing on a short record
* passengers: insert-if-absent by (first_name, last_name, dob, flight_id);
  short records skipped, long records fail, the first record per key wins
* operations: CSV record text parsed into seven fields
* delays: the delay list copied as is
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import scratch_path
from tarmac.operators.dedup import first_per_key
from tarmac.operators.packing import pack_texts, unpack_texts
from tarmac.schemas import (
    BOOKING_FIELDS,
    BOOKING_KEY,
    DELAY_FIELDS,
    FLIGHT_FIELDS,
    INGEST_ORDER,
    OPERATION_FIELDS,
    RECORD_KEY,
)
from tarmac.sources.csv_text import record_fields
from tarmac.sources.sinks import append_table, read_table_or_none
from tarmac.sources.tables import distinct_records, read_table

FLIGHT_EXTRACT_COLUMNS = RECORD_KEY + FLIGHT_FIELDS
BOOKING_EXTRACT_COLUMNS = RECORD_KEY + ["received_at"] + BOOKING_FIELDS
OPERATION_EXTRACT_COLUMNS = RECORD_KEY + OPERATION_FIELDS


def fail_if(condition: Column, message: Column | str) -> Column:
    """A filter predicate that is always true but fails the job where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(F.lit(True))


def flight_extract_rows(flight_feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flight extract rows: one per record, first nine fields as text.

    A record with fewer than nine fields fails the job. ``keep`` names extra
    landing columns (such as received_at) to carry along.
    """
    records = distinct_records(flight_feed)
    short = F.col("n_fields") < len(FLIGHT_FIELDS)
    message = F.concat(
        F.lit("flight record with fewer than nine fields: "),
        F.col("feed_file"), F.lit(":"), F.col("line_no").cast("string"),
    )
    return records.where(fail_if(short, message)).select(*RECORD_KEY, *keep, *FLIGHT_FIELDS)


def landable_bookings(booking_feed: DataFrame) -> DataFrame:
    """Full-width booking records, as landed; short ones are skipped, long ones fail."""
    width = len(BOOKING_FIELDS)
    message = F.concat(
        F.lit("booking record with more than 22 fields: "),
        F.col("feed_file"), F.lit(":"), F.col("line_no").cast("string"),
    )
    # One predicate, so that no filter beside the check lets Spark drop it.
    n = F.col("n_fields")
    full_width = F.when(n > width, F.raise_error(message).cast("boolean")).otherwise(n == width)
    return booking_feed.where(full_width).select(*BOOKING_EXTRACT_COLUMNS)


def new_booking_rows(booking_feed: DataFrame, target: DataFrame | None = None, whole: bool = False) -> DataFrame:
    """Booking records to add to the passenger extract table.

    Within the input the first record per booking key in ingest order
    (received_at, feed_file, line_no) wins; keys already in ``target`` add
    nothing, so loading the same input twice adds no row. Callers that need
    ``whole`` rows have them shuffled in less room; without it, columns that
    a caller doesn't read are not shuffled at all.
    """
    records = landable_bookings(booking_feed)
    if whole:
        texts = [c for c in BOOKING_FIELDS if c not in BOOKING_KEY]
        return unpack_texts(_first_bookings(pack_texts(records, texts), target), texts, BOOKING_EXTRACT_COLUMNS)
    return _first_bookings(records, target)


def _first_bookings(records: DataFrame, target: DataFrame | None) -> DataFrame:
    """The first record of each booking key that is not in ``target``."""
    if target is None:
        return first_per_key(records, BOOKING_KEY, INGEST_ORDER)
    # A landed key comes before any record that has it, so one pass drops repeats and known bookings alike.
    known = target.select(*BOOKING_KEY, F.lit(False).alias("_new"))
    both = records.withColumn("_new", F.lit(True)).unionByName(known, allowMissingColumns=True)
    return first_per_key(both, BOOKING_KEY, ["_new", *INGEST_ORDER]).where("_new").drop("_new")


def operation_extract_rows(operation_lines: DataFrame) -> DataFrame:
    """Operations extract rows: CSV text split into the seven fields.

    Header lines (line 1) and empty records are skipped; more than seven
    fields keep the first seven; fewer than seven fail the job.
    """
    records = distinct_records(operation_lines).where((F.col("line_no") != 1) & (F.col("record") != ""))
    return operation_field_rows(records.select(*RECORD_KEY, record_fields("record").alias("fields")))


def operation_field_rows(records: DataFrame) -> DataFrame:
    """The seven operation fields of records given as arrays (``fields``); a shorter record fails the job."""
    message = F.concat(
        F.lit("operation record with fewer than seven fields: "),
        F.col("feed_file"), F.lit(":"), F.col("line_no").cast("string"),
    )
    # The check stands inside the value, so a record is split once for both. It leaves out skipped records by itself,
    # because Spark may work out a value before it applies an earlier filter.
    short = F.size("fields").between(1, len(OPERATION_FIELDS) - 1) & (F.col("line_no") != 1)
    full = F.when(short, F.raise_error(message).cast("array<string>")).otherwise(F.col("fields"))
    return records.select(*RECORD_KEY, full.alias("f")).select(
        *RECORD_KEY, *[F.get("f", F.lit(i)).alias(name) for i, name in enumerate(OPERATION_FIELDS)])


def delay_extract_rows(delay_reasons: DataFrame) -> DataFrame:
    """The delay reason list, copied exactly (no trimming or dedup)."""
    return delay_reasons.select(*DELAY_FIELDS)


def _land(spark: SparkSession, rows: DataFrame, target_dir: str | None, name: str) -> DataFrame:
    path = target_dir or scratch_path(spark, name)
    append_table(rows, path)
    return spark.read.parquet(path)


def extract_flights(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land every flights-file record into the flight extract table."""
    rows = flight_extract_rows(read_table(spark, tables_dir, "flight_feed"))
    return _land(spark, rows, target_dir, "flight_ext")


def extract_passengers(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land new booking records into the passenger extract table (insert if absent)."""
    path = target_dir or scratch_path(spark, "passengers_ext")
    existing = read_table_or_none(spark, path)
    rows = new_booking_rows(read_table(spark, tables_dir, "booking_feed"), existing, whole=True)
    append_table(rows, path)
    return spark.read.parquet(path)


def extract_operations(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Parse and land the airport-operations records."""
    rows = operation_extract_rows(read_table(spark, tables_dir, "operation_lines"))
    return _land(spark, rows, target_dir, "operations_ext")


def extract_delays(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land the delay reason list."""
    rows = delay_extract_rows(read_table(spark, tables_dir, "delay_reasons"))
    return _land(spark, rows, target_dir, "delay_ext")


def _layer_sql(fragment_names: tuple[str, ...], body: str) -> str:
    from tarmac.plans import layers_sql

    return layers_sql.with_layers(*[getattr(layers_sql, n) for n in fragment_names]) + "\n" + body


# Reference SQL (DuckDB) for the extract jobs, used by the tests.
EXTRACT_FLIGHTS_SQL = _layer_sql(("FLIGHT_LAYERS",), "SELECT * FROM flight_ext")
EXTRACT_PASSENGERS_SQL = _layer_sql(("BOOKING_LAYERS",), "SELECT * FROM passengers_ext")
EXTRACT_OPERATIONS_SQL = _layer_sql(("OPERATION_LAYERS",), "SELECT * FROM operations_ext")
EXTRACT_DELAYS_SQL = "SELECT delay_code, description FROM delay_reasons"
