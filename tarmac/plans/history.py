"""What was known about every departure at any past moment.

A history has one row per departure and period in which neither status nor
delay code changes. Files may be applied late: an older record can split a
period or join two, so periods can't be worked out from periods alone. The
narrow records behind them are kept, and each batch works out anew only the
departures that it mentions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.cleaning import strip
from tarmac.operators.dedup import null_safe_match
from tarmac.plans.extract import flight_extract_rows
from tarmac.plans.transform import type_flights
from tarmac.schemas import RECORD_KEY
from tarmac.sources.sinks import append_table, read_table_or_none
from tarmac.sources.snapshots import SnapshotTable

DEPARTURE = ["flight_id", "scheduled_departure"]


def status_records(flight_feed: DataFrame) -> DataFrame:
    """What each record with a readable departure says about it; '' and null differ."""
    flights = type_flights(flight_extract_rows(flight_feed, keep=("received_at",)), keep=("received_at",))
    said = [F.upper(strip(c)).alias(c) for c in ("status", "delay_code")]
    return flights.dropna(subset=["scheduled_departure"]).select(*DEPARTURE, "received_at", *RECORD_KEY, *said)


def status_periods(records: DataFrame) -> DataFrame:
    """The unbroken periods of every departure; of records that arrive together the last one counts."""
    last = F.max(F.struct(*RECORD_KEY, "status", "delay_code")).alias("last")
    known = records.groupBy(*DEPARTURE, "received_at").agg(last).select(*DEPARTURE, F.col("received_at").alias("valid_from"), "last.status", "last.delay_code")
    # A departure has a record for each time that it was sent, so its window is small.
    by = Window.partitionBy(*DEPARTURE).orderBy("valid_from")
    same = F.lag("status").over(by).eqNullSafe(F.col("status")) & F.lag("delay_code").over(by).eqNullSafe(F.col("delay_code"))
    changes = known.withColumn("begins", (F.row_number().over(by) == 1) | ~same).where("begins")
    return changes.select(*DEPARTURE, "valid_from", F.lead("valid_from").over(by).alias("valid_to"), "status", "delay_code")


class StatusHistory:
    """The history table under ``root`` with the records that it rests on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.records_dir = spark, f"{root.rstrip('/')}/records"
        self.periods = SnapshotTable(spark, f"{root.rstrip('/')}/periods")

    def apply(self, flight_feed: DataFrame) -> DataFrame:
        """Take in a batch of flight records, of whatever age; records applied before change nothing."""
        append_table(status_records(flight_feed), self.records_dir)
        touched = status_records(flight_feed).select(*DEPARTURE).distinct()
        records = read_table_or_none(self.spark, self.records_dir)
        renewed = status_periods(records.join(touched, null_safe_match(records, touched, DEPARTURE), "left_semi"))
        before = self.periods.current()
        if before is not None:
            renewed = renewed.unionByName(before.join(touched, null_safe_match(before, touched, DEPARTURE), "left_anti"))
        self.periods.commit(renewed)
        return self.periods.current()


# Reference SQL (DuckDB): the last record of each moment, and the moments at which what it says changes.
FLIGHT_STATUS_HISTORY_SQL = r"""
WITH typed AS (
  SELECT DISTINCT feed_file, line_no, received_at, flight_id,
         CASE WHEN regexp_matches(scheduled_departure, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
              THEN try_strptime(scheduled_departure, '%d-%m-%Y %H:%M') END AS scheduled_departure,
         upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
         upper(regexp_replace(delay_code, '^\s+|\s+$', '', 'g')) AS delay_code
  FROM flight_feed),
known AS (
  SELECT * FROM typed WHERE scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id, scheduled_departure, received_at ORDER BY feed_file DESC, line_no DESC) = 1),
changes AS (
  SELECT * FROM known
  WINDOW w AS (PARTITION BY flight_id, scheduled_departure ORDER BY received_at)
  QUALIFY row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status OR lag(delay_code) OVER w IS DISTINCT FROM delay_code)
SELECT flight_id, scheduled_departure, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY flight_id, scheduled_departure ORDER BY received_at) AS valid_to, status, delay_code
FROM changes"""
