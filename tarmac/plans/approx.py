"""Approximate dashboards and sampling over the full booking history.

Sketch-based aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles) keep a fixed-size state per group and merge map-side, so they
scale to any number of bookings per airline or class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.feedback import bookings_by_route, flight_airlines
from tarmac.plans.layers import FeedLayers

# Relative standard deviation of the distinct-traveller sketch: 1% gives
# estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_travellers(spark: SparkSession, tables_dir: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct travellers (name and birth date) per airline."""
    layers = FeedLayers(spark, tables_dir)
    people = layers.bookings.where(F.col("dob").isNotNull()).select("flight_id", "first_name", "last_name", "dob")
    joined = people.join(flight_airlines(layers.flights), "flight_id", "inner")
    traveller = F.struct("first_name", "last_name", "dob")
    return joined.groupBy("airline").agg(F.approx_count_distinct(traveller, rsd).alias("travellers"))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact bookings and approximate median, 90th and 99th percentile fare per travel class."""
    b = FeedLayers(spark, tables_dir).bookings
    q = F.percentile_approx("total_fare", [0.5, 0.9, 0.99], accuracy)
    return b.groupBy("travel_class").agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q")).select(
        "travel_class", "bookings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_routes(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Routes holding at least ``min_share`` of all route bookings, with their counts.

    Route counts come from a partial (map-side) aggregation whose state is
    one counter per route, so the counts are exact at no extra cost; the
    routes at or above the share threshold are the heavy hitters.
    """
    per_route = bookings_by_route(FeedLayers(spark, tables_dir)).groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("bookings")
    )
    total = per_route.agg(F.sum("bookings")).first()[0] or 0
    return per_route.where(F.col("bookings") >= F.lit(total * min_share)).select(
        "source", "destination", "bookings")


def stratified_booking_sample(spark: SparkSession, tables_dir: str, seed: int = 42,
                              fraction: float = 0.01) -> DataFrame:
    """Each booking kept independently with probability ``fraction`` (same chance in every class).

    The draw is a hash of the booking's record key and the seed, so the same
    seed and input give the same sample however the data is partitioned.
    """
    b = FeedLayers(spark, tables_dir).bookings
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "feed_file", "line_no"), 11) / F.lit(float(2 ** 53))
    return b.where(u < fraction).select("first_name", "last_name", "dob", "flight_id", "travel_class", "total_fare")


# Reference SQL (DuckDB) for the heavy-hitter routes, used by the tests.
def _top_routes_sql() -> str:
    from tarmac.plans.feedback import _ROUTES_CTE, _sql

    return _sql(_ROUTES_CTE + """
SELECT source, destination, bookings FROM route_rows
WHERE bookings >= (SELECT sum(bookings) FROM route_rows) * 0.01""", True)


APPROX_TOP_ROUTES_SQL = _top_routes_sql()
