"""The streaming jobs: booking ingest, flight status, counts, alerts and delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.config import materialize
from tarmac.functions.cleaning import feedback_score, normalized_label, strip
from tarmac.plans.extract import new_booking_rows, operation_extract_rows
from tarmac.plans.flights import STATUS_COLUMNS, merge_status, status_updates
from tarmac.schemas import RECORD_KEY
from tarmac.sources.snapshots import SnapshotTable
from tarmac.streaming.epochs import EpochAppendTable
from tarmac.streaming.sources import feed_stream, run_available

LANDED_BOOKING_COLUMNS = ["feed_file", "line_no", "received_at", "first_name", "last_name", "dob", "flight_id",
                          "travel_class", "total_fare_amount", "reward_points"]

# Lateness allowed behind the event-time watermark of the flight stream.
DELAY_WATERMARK = "2 days"


def _start(stream: DataFrame, fn, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Booking ingest ---------------------------------------------------------

def booking_ingest(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land booking files as they arrive with the insert-if-absent rule.

    Each micro-batch lands its new bookings against the target as committed
    by earlier batches; records with more than 22 fields fail the stream.
    """
    target = EpochAppendTable(spark, target_dir)

    def land(batch: DataFrame, epoch: int) -> None:
        target.commit(new_booking_rows(batch, target.before(epoch), whole=True), epoch)

    stream = feed_stream(spark, source_dir, "booking_feed", max_files_per_trigger)
    return _start(stream, land, checkpoint)


def landed_bookings(spark: SparkSession, target_dir: str) -> DataFrame:
    return EpochAppendTable(spark, target_dir).read().select(*LANDED_BOOKING_COLUMNS)


# Departure status -------------------------------------------------------

def flight_status_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge each batch of flight records into the departure status table."""
    table = SnapshotTable(spark, target_dir)

    def merge(batch: DataFrame, epoch: int) -> None:
        table.commit(merge_status(table.current(before=epoch), status_updates(batch)), version=epoch)

    stream = feed_stream(spark, source_dir, "flight_feed", max_files_per_trigger).dropDuplicates(RECORD_KEY)
    return _start(stream, merge, checkpoint)


def departure_status(spark: SparkSession, target_dir: str) -> DataFrame:
    return SnapshotTable(spark, target_dir).current().select(*STATUS_COLUMNS)


# Hourly status counts ---------------------------------------------------

def _upsert_counts(table: SnapshotTable, updates: DataFrame, key: list[str], epoch: int) -> None:
    """Replace the stored rows of the keys present in ``updates`` (running totals)."""
    current = table.current(before=epoch)
    if current is None:
        merged = updates
    else:
        same = reduce(lambda a, b: a & b, [current[k].eqNullSafe(updates[k]) for k in key])
        merged = current.join(updates.select(*key), same, "left_anti").unionByName(updates)
    table.commit(merged, version=epoch)


def flight_status_counts_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Records per clock hour of arrival and status, updated as records arrive."""
    table = SnapshotTable(spark, target_dir)
    records = feed_stream(spark, source_dir, "flight_feed", max_files_per_trigger).dropDuplicates(RECORD_KEY)
    counts = records.groupBy(
        F.window("received_at", "1 hour").start.alias("window_start"),
        normalized_label("status").alias("status"),
    ).agg(F.count(F.lit(1)).alias("records"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, epoch: _upsert_counts(table, batch, ["window_start", "status"], epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def status_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    return SnapshotTable(spark, target_dir).current().select("window_start", "status", "records")


# Operations per airport -------------------------------------------------

def operations_per_airport_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running operations and distinct operation ids per airport.

    The records and ids counted so far are kept as tables, so a batch meets them in a join on disk, and what has been
    seen need not fit into the memory of the executors.
    """
    counted = EpochAppendTable(spark, f"{target_dir}/records")
    known_ids = EpochAppendTable(spark, f"{target_dir}/operation_ids")
    totals = SnapshotTable(spark, f"{target_dir}/totals")
    pair = ["airport_code", "operation_id"]

    def count(batch: DataFrame, epoch: int) -> None:
        rows = operation_extract_rows(batch).select(*RECORD_KEY, strip("airport_code").alias("airport_code"), "operation_id")
        before = counted.before(epoch)
        if before is not None:
            # Only a file that comes again can bring a record again.
            again = before.join(batch.select("feed_file").distinct(), "feed_file", "left_semi")
            rows = rows.join(again, RECORD_KEY, "left_anti")
        rows = materialize(rows, "new-operations")
        counted.commit(rows.select(*RECORD_KEY), epoch)

        ids = rows.select(*pair, F.lit(False).alias("known"))
        seen = known_ids.before(epoch)
        if seen is not None:
            ids = ids.unionByName(seen.select(*pair, F.lit(True).alias("known")))
        ids = materialize(ids.groupBy(*pair).agg(F.max("known").alias("known")).where(~F.col("known")).select(*pair), "new-ids")
        known_ids.commit(ids, epoch)

        none = F.lit(0).cast("long")
        counts = rows.select("airport_code", F.lit(1).cast("long").alias("operations"), none.alias("operation_ids")).unionByName(
            ids.select("airport_code", none.alias("operations"), F.lit(1).cast("long").alias("operation_ids")))
        current = totals.current(before=epoch)
        if current is not None:
            counts = current.unionByName(counts)
        totals.commit(counts.groupBy("airport_code").agg(*[F.sum(c).alias(c) for c in ("operations", "operation_ids")]), version=epoch)

    return _start(feed_stream(spark, source_dir, "operation_lines", max_files_per_trigger), count, checkpoint)


def operations_per_airport(spark: SparkSession, target_dir: str) -> DataFrame:
    return SnapshotTable(spark, f"{target_dir}/totals").current().select("airport_code", "operations", "operation_ids")


# Feedback alerts --------------------------------------------------------

# An alert needs at least this many records in a (flight, day) group...
ALERT_MIN_RECORDS = 20
# ...and a mean overall score below this.
ALERT_MAX_MEAN = 2.0


def feedback_alerts_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Group bookings by (flight, day received); emit an alert when a group first qualifies.

    The running group totals are kept as a snapshot table; each batch's
    newly qualifying groups are appended to the alert log.
    """
    groups = SnapshotTable(spark, f"{target_dir}/groups")
    alerts = EpochAppendTable(spark, f"{target_dir}/alerts")
    records = feed_stream(spark, source_dir, "booking_feed", max_files_per_trigger).where(
        F.col("n_fields") == 22).dropDuplicates(RECORD_KEY)
    overall = feedback_score("overall_experience_feedback")
    totals = records.groupBy("flight_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(overall).alias("answered"),
        F.sum(overall).alias("_sum"),
    )

    def update(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("flight_id", "day", "records", "answered",
                            (F.col("_sum") / F.col("answered")).alias("avg_overall"))
        qualifies = (F.col("records") >= ALERT_MIN_RECORDS) & (F.col("avg_overall") < ALERT_MAX_MEAN)
        fresh = rows.where(qualifies)
        fired = alerts.before(epoch)
        if fired is not None:
            same = fresh["flight_id"].eqNullSafe(fired["flight_id"]) & (fresh["day"] == fired["day"])
            fresh = fresh.join(fired.select("flight_id", "day"), same, "left_anti")
        alerts.commit(fresh, epoch)
        _upsert_counts(groups, rows, ["flight_id", "day"], epoch)

    return (
        totals.writeStream.outputMode("update").foreachBatch(update)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def current_alerts(spark: SparkSession, target_dir: str) -> DataFrame:
    """Groups that qualify on everything read so far."""
    g = SnapshotTable(spark, f"{target_dir}/groups").current()
    return g.where((F.col("records") >= ALERT_MIN_RECORDS) & (F.col("avg_overall") < ALERT_MAX_MEAN)).select(
        "flight_id", "day", "records", "answered", "avg_overall"
    )


# Watermarked daily delays -----------------------------------------------

def daily_delays_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Daily departures and delays, dropping records behind their file's event-time watermark.

    A file's watermark is two days before the latest departure seen in all
    earlier files (in (received_at, feed_file) order). Within a batch the
    per-file watermarks come from a running maximum over the batch's files,
    seeded with the maximum carried over from earlier batches, so the result
    does not depend on how files are grouped into batches. Dropped records
    are counted per day as a side output.
    """
    totals = SnapshotTable(spark, f"{target_dir}/days")
    high = SnapshotTable(spark, f"{target_dir}/high_water")
    late_records = EpochAppendTable(spark, f"{target_dir}/late_records")

    def update(batch: DataFrame, epoch: int) -> None:
        from tarmac.plans.extract import flight_extract_rows
        from tarmac.plans.transform import type_flights

        typed = type_flights(flight_extract_rows(batch, keep=("received_at",)), keep=("received_at",)).where(
            F.col("scheduled_departure").isNotNull())
        prior = high.current(before=epoch)
        carried = prior.first()["max_departure"] if prior is not None else None
        per_file = typed.groupBy("feed_file").agg(
            F.min("received_at").alias("file_received"), F.max("scheduled_departure").alias("file_max"))
        earlier = Window.orderBy("file_received", "feed_file").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.max("file_max").over(earlier)
        if carried is not None:
            seen = F.greatest(seen, F.lit(carried).cast("timestamp_ntz"))
        # The window runs over one row per file of this batch.
        marks = per_file.select("feed_file", (seen - F.expr(f"INTERVAL {DELAY_WATERMARK}")).alias("watermark"))
        rows = typed.join(marks, "feed_file", "left")
        late = F.col("watermark").isNotNull() & (F.col("scheduled_departure") < F.col("watermark"))
        late_records.commit(rows.where(late).select(
            "feed_file", "line_no", "received_at", "flight_id", "scheduled_departure", "status", "watermark"), epoch)
        day_counts = rows.groupBy(F.to_date("scheduled_departure").alias("day")).agg(
            F.sum(F.when(~late, 1).otherwise(0)).cast("long").alias("departures"),
            F.sum(F.when(~late & (normalized_label("status") == "delayed"), 1).otherwise(0)).cast("long").alias("delayed"),
            F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("dropped"),
        )
        current = totals.current(before=epoch)
        if current is not None:
            day_counts = current.unionByName(day_counts).groupBy("day").agg(
                *[F.sum(c).cast("long").alias(c) for c in ("departures", "delayed", "dropped")])
        totals.commit(day_counts, version=epoch)
        batch_max = typed.agg(F.max("scheduled_departure").alias("m")).first()["m"]
        new_max = max([v for v in (carried, batch_max) if v is not None], default=None)
        high.commit(spark.createDataFrame([(new_max,)], "max_departure timestamp_ntz"), version=epoch)

    stream = feed_stream(spark, source_dir, "flight_feed", max_files_per_trigger).dropDuplicates(RECORD_KEY)
    return _start(stream, update, checkpoint)


def daily_delays(spark: SparkSession, target_dir: str) -> DataFrame:
    return SnapshotTable(spark, f"{target_dir}/days").current().select("day", "departures", "delayed", "dropped")


def dropped_late_records(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The side output: every record dropped behind its file's watermark."""
    table = EpochAppendTable(spark, f"{target_dir}/late_records")
    return table.read() if table.epochs() else None


__all__ = [
    "booking_ingest", "landed_bookings", "flight_status_stream", "departure_status",
    "flight_status_counts_stream", "status_counts", "operations_per_airport_stream",
    "operations_per_airport", "feedback_alerts_stream", "current_alerts", "daily_delays_stream",
    "daily_delays", "run_available",
]
