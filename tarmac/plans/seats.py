"""Seats by arrival: every booking gets one seat, first come first served.

A booking takes the earliest departure of its flight that is still to leave
when it arrives and has a free seat in its cabin. Line up all seats of a
flight's cabin in order of departure. Then the i-th booking takes the seat
behind the one before it, or the first seat of the next departure to leave,
whichever is later: seats left empty by a departure are gone for all later
bookings too. So its seat is i plus the largest value of "first seat open to
booking k, less k" over all bookings k up to i, a running maximum, which
needs no loop over bookings and spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import materialize
from tarmac.functions.cleaning import cabin_capacity
from tarmac.operators.numbering import ordered_row_number
from tarmac.plans.layers import FeedLayers
from tarmac.schemas import INGEST_ORDER, RECORD_KEY

CABIN = ["flight_id", "travel_class"]
# Bookings of a cabin whose running maximum one task works out.
STRETCH = 100_000


def running_max(rows: DataFrame, value: str, group: list[str], number: str, out: str) -> DataFrame:
    """Add the largest ``value`` so far within ``group``, whose rows ``number`` counts from 1 in order."""
    rows = rows.withColumn("_stretch", F.floor(F.col(number) / STRETCH))
    earlier = Window.partitionBy(*group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*group, "_stretch").agg(F.max(value).alias("_most")).select(*group, "_stretch", F.max("_most").over(earlier).alias("_before"))
    here = Window.partitionBy(*group, "_stretch").orderBy(number).rowsBetween(Window.unboundedPreceding, 0)
    most = rows.withColumn("_here", F.max(value).over(here)).join(before, [*group, "_stretch"])
    return most.withColumn(out, F.greatest("_here", "_before")).drop("_stretch", "_here", "_before")


def assign_seats(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``scheduled_departure``, the departure on which each booking has its seat, or null.

    ``bookings`` have the record key, flight_id, travel_class and received_at; ``flights`` flight_id and scheduled_departure.
    """
    columns = bookings.columns
    departures = flights.select("flight_id", F.col("scheduled_departure").alias("time")).dropna().distinct()
    arrivals = bookings.select("flight_id", F.col("received_at").alias("time")).dropna().distinct()
    both = departures.withColumn("leaves", F.lit(1)).unionByName(arrivals.withColumn("leaves", F.lit(0)))
    # One row per departure and per file with bookings of the flight.
    so_far = Window.partitionBy("flight_id").orderBy("time", F.desc("leaves")).rowsBetween(Window.unboundedPreceding, 0)
    both = materialize(both.withColumn("left", F.sum("leaves").over(so_far)), "departures-and-arrivals")

    gone = both.where("leaves = 0").select("flight_id", F.col("time").alias("received_at"), "left")
    seats = bookings.withColumn("capacity", cabin_capacity("travel_class"))
    able = seats.where("capacity is not null").join(gone, ["flight_id", "received_at"])
    able = ordered_row_number(able, CABIN, INGEST_ORDER, out="number")
    able = able.withColumn("ahead", F.col("capacity") * F.col("left") + 1 - F.col("number"))
    seat = running_max(able, "ahead", CABIN, "number", "most")
    placed = seat.select(*RECORD_KEY, "flight_id", F.expr("(number + most - 1) div capacity + 1").alias("left"))
    leaving = both.where("leaves = 1").select("flight_id", "left", F.col("time").alias("scheduled_departure"))
    found = placed.join(leaving, ["flight_id", "left"]).select(*RECORD_KEY, "scheduled_departure")
    return bookings.join(found, RECORD_KEY, "left").select(*columns, "scheduled_departure")


def seats_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed booking with the departure on which it has a seat."""
    layers = FeedLayers(spark, tables_dir)
    bookings = materialize(layers.passengers_ext.select(*RECORD_KEY, *CABIN, "received_at"), "bookings-to-seat")
    return assign_seats(bookings, layers.flights)
