"""Flight operations reports over the typed flights and the flight dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import iso_weekday
from tarmac.functions.cleaning import normalized_code, normalized_label, strip
from tarmac.plans.dimensions import flight_dimension
from tarmac.plans.extract import flight_extract_rows
from tarmac.plans.layers import FeedLayers
from tarmac.plans.layers_sql import DELAY_LAYERS, FLIGHT_LAYERS, OPERATION_LAYERS, with_layers
from tarmac.plans.transform import type_flights

STATUS_ORDER = ["received_at", "feed_file", "line_no"]


def _counted(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def on_time_counts(flights: DataFrame) -> DataFrame:
    """Departures, on-time, delayed and cancelled per airline and month."""
    s = normalized_label("status")
    rows = flights.where(F.col("scheduled_departure").isNotNull()).select(
        normalized_label("airline").alias("airline"),
        F.trunc(F.to_date("scheduled_departure"), "month").alias("month"),
        s.alias("_s"),
    )
    return rows.groupBy("airline", "month").agg(
        F.count(F.lit(1)).alias("departures"),
        _counted(F.col("_s") == "on time").alias("on_time"),
        _counted(F.col("_s") == "delayed").alias("delayed"),
        _counted(F.col("_s") == "cancelled").alias("cancelled"),
    ).withColumn("delayed_share", F.col("delayed") / F.col("departures"))


def on_time_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, delays and cancellations per airline and month, with the delayed share."""
    return on_time_counts(FeedLayers(spark, tables_dir).flights)


def airline_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines ranked within each month by on-time share (ties share a rank)."""
    perf = on_time_counts(FeedLayers(spark, tables_dir).flights).select(
        "month", "airline", (F.col("on_time") / F.col("departures")).alias("on_time_share")
    )
    # The window runs over the (month, airline) aggregate, a few rows per month.
    w = Window.partitionBy("month").orderBy(F.col("on_time_share").desc())
    return perf.withColumn("rank", F.rank().over(w).cast("int"))


def delay_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight dimension rows per (delay code, description), nulls grouped together."""
    layers = FeedLayers(spark, tables_dir)
    dim = flight_dimension(layers.flights, layers.delays, F.lit(None).cast("timestamp"))
    return dim.groupBy("delay_code_txt", "description_txt").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("flight_id_txt").alias("flights")
    )


def route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: departures, flights, mean duration, first and last departure."""
    f = FeedLayers(spark, tables_dir).flights
    d = F.col("travel_duration_hours")
    finite = F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d)
    return f.groupBy(
        normalized_code("source_airport_code").alias("source"),
        normalized_code("destination_airport_code").alias("destination"),
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("flight_id").alias("flights"),
        F.avg(finite).alias("avg_duration"),
        F.min("scheduled_departure").alias("first_departure"),
        F.max("scheduled_departure").alias("last_departure"),
    )


def airport_movements(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and day (null times add nothing)."""
    deps = flights.where(F.col("scheduled_departure").isNotNull()).select(
        normalized_code("source_airport_code").alias("airport"),
        F.to_date("scheduled_departure").alias("day"),
        F.lit(1).alias("_dep"), F.lit(0).alias("_arr"),
    )
    arrs = flights.where(F.col("scheduled_arrival").isNotNull()).select(
        normalized_code("destination_airport_code").alias("airport"),
        F.to_date("scheduled_arrival").alias("day"),
        F.lit(0).alias("_dep"), F.lit(1).alias("_arr"),
    )
    return deps.unionByName(arrs).groupBy("airport", "day").agg(
        F.sum("_dep").cast("long").alias("departures"),
        F.sum("_arr").cast("long").alias("arrivals"),
    ).withColumn("movements", F.col("departures") + F.col("arrivals"))


def airport_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per airport per day."""
    return airport_movements(FeedLayers(spark, tables_dir).flights)


def busiest_airports(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The airports with the most movements over the whole period, ranked 1..top."""
    daily = airport_movements(FeedLayers(spark, tables_dir).flights)
    per_airport = daily.groupBy("airport").agg(
        F.sum("departures").cast("long").alias("departures"),
        F.sum("arrivals").cast("long").alias("arrivals"),
        F.sum("movements").cast("long").alias("movements"),
        F.count(F.lit(1)).alias("active_days"),
    )
    order = [F.col("movements").desc(), F.col("airport").asc_nulls_last()]
    best = per_airport.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "airport", "departures", "arrivals", "movements", "active_days")


def weekday_delay_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of departures delayed on each ISO weekday."""
    f = FeedLayers(spark, tables_dir).flights.where(F.col("scheduled_departure").isNotNull())
    return f.groupBy(iso_weekday(F.to_date("scheduled_departure")).alias("iso_weekday")).agg(
        F.count(F.lit(1)).alias("departures"),
        _counted(normalized_label("status") == "delayed").alias("delayed"),
    ).withColumn("delayed_share", F.col("delayed") / F.col("departures"))


def status_updates(flight_feed: DataFrame) -> DataFrame:
    """Typed flight records with a departure time, as status updates of that departure."""
    typed = type_flights(flight_extract_rows(flight_feed, keep=("received_at",)), keep=("received_at",))
    return typed.where(F.col("scheduled_departure").isNotNull()).select(
        "flight_id", "scheduled_departure", "received_at", "feed_file", "line_no",
        strip("status").alias("status"), strip("delay_code").alias("delay_code"),
    )


DEPARTURE = ["flight_id", "scheduled_departure"]
STATUS_COLUMNS = ["flight_id", "scheduled_departure", "status", "delay_code", "received_at", "feed_file", "versions"]


def latest_status(updates: DataFrame) -> DataFrame:
    """One row per departure: the latest update in (received_at, feed_file, line_no) and a version count.

    A hash aggregate with map-side partial aggregation, so a departure with
    very many updates is reduced before the shuffle.
    """
    latest = F.max(F.struct(*[F.col(c) for c in STATUS_ORDER], "status", "delay_code")).alias("_w")
    return updates.groupBy(*DEPARTURE).agg(latest, F.count(F.lit(1)).alias("versions")).select(
        *DEPARTURE, "_w.status", "_w.delay_code", "_w.received_at", "_w.feed_file", "_w.line_no",
        F.col("versions").cast("long"),
    )


def merge_status(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge a batch of status updates into the departure status table.

    New departures are inserted; a departure already present takes the
    batch's latest update when it is not older than the stored one, and its
    version count grows by the batch's updates. Batches must arrive in
    arrival order; within a batch the order of records does not matter.
    """
    batch = latest_status(updates)
    if current is None:
        return batch
    # Grouping, unlike a join, also brings departures without a flight id together.
    latest = F.max(F.struct(*STATUS_ORDER, "status", "delay_code")).alias("_w")
    merged = current.unionByName(batch).groupBy(*DEPARTURE).agg(latest, F.sum("versions").alias("versions"))
    return merged.select(*DEPARTURE, "_w.status", "_w.delay_code", "_w.received_at", "_w.feed_file", "_w.line_no", "versions")


def flight_status_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Current status per departure, merged into a departure status table."""
    from tarmac.sources.snapshots import SnapshotTable

    table = SnapshotTable(spark, target_dir, "departure_status")
    merged = merge_status(table.current(), status_updates(FeedLayers(spark, tables_dir).flight_feed))
    table.commit(merged)
    return table.current().select(*STATUS_COLUMNS)


def flights_without_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight numbers in the flight feed that no ground operation refers to."""
    layers = FeedLayers(spark, tables_dir)
    per_flight = layers.flights.where(F.col("flight_id").isNotNull()).groupBy(
        strip("flight_id").alias("flight_id")).agg(F.count(F.lit(1)).alias("departures"))
    referenced = layers.operations.select(strip("flight_id").alias("flight_id")).distinct()
    return per_flight.join(referenced, "flight_id", "left_anti")


def operations_without_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ground operations whose flight id is empty or unknown to the flight feed."""
    layers = FeedLayers(spark, tables_dir)
    known = layers.flights.select(strip("flight_id").alias("_fid")).distinct()
    # An empty id becomes null, which matches no flight.
    ops = layers.operations.withColumn("_fid", F.nullif(strip("flight_id"), F.lit("")))
    return ops.join(known, "_fid", "left_anti").select(
        "feed_file", "line_no", "operation_id", "flight_id", "airport_code"
    )


# Reference SQL (DuckDB) for the flight reports, used by the tests.
_S = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"


def _sql(body: str, *extra: str) -> str:
    return with_layers(FLIGHT_LAYERS, *extra) + "\n" + body


_ON_TIME_CTE = f"""
, perf AS (
  SELECT lower({_S.format('airline')}) AS airline,
         CAST(date_trunc('month', scheduled_departure) AS DATE) AS month, count(*) AS departures,
         count(*) FILTER (WHERE lower({_S.format('status')}) = 'on time') AS on_time,
         count(*) FILTER (WHERE lower({_S.format('status')}) = 'delayed') AS delayed,
         count(*) FILTER (WHERE lower({_S.format('status')}) = 'cancelled') AS cancelled
  FROM flights WHERE scheduled_departure IS NOT NULL GROUP BY 1, 2
)"""

ON_TIME_PERFORMANCE_SQL = _sql(_ON_TIME_CTE + "\nSELECT *, delayed / departures AS delayed_share FROM perf")

AIRLINE_MONTHLY_RANK_SQL = _sql(_ON_TIME_CTE + """
SELECT month, airline, on_time / departures AS on_time_share,
       CAST(rank() OVER (PARTITION BY month ORDER BY on_time / departures DESC) AS INTEGER) AS rank
FROM perf""")

DELAY_REASON_BREAKDOWN_SQL = _sql("""
, dim AS (
  SELECT nullif(f.flight_id, '') AS flight_id_txt, nullif(f.delay_code, '') AS delay_code_txt,
         nullif(d.description, '') AS description_txt
  FROM flights f LEFT JOIN delays d ON f.delay_code IS NOT DISTINCT FROM d.delay_code
)
SELECT delay_code_txt, description_txt, count(*) AS rows, count(DISTINCT flight_id_txt) AS flights
FROM dim GROUP BY delay_code_txt, description_txt""", DELAY_LAYERS)

ROUTE_SUMMARY_SQL = _sql(f"""
SELECT upper({_S.format('source_airport_code')}) AS source,
       upper({_S.format('destination_airport_code')}) AS destination,
       count(*) AS departures, count(DISTINCT flight_id) AS flights,
       avg(CASE WHEN isfinite(travel_duration_hours) THEN travel_duration_hours END) AS avg_duration,
       min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure
FROM flights GROUP BY 1, 2""")

_TRAFFIC_CTE = f"""
, moves AS (
  SELECT upper({_S.format('source_airport_code')}) AS airport, CAST(scheduled_departure AS DATE) AS day,
         1 AS dep, 0 AS arr FROM flights WHERE scheduled_departure IS NOT NULL
  UNION ALL
  SELECT upper({_S.format('destination_airport_code')}), CAST(scheduled_arrival AS DATE), 0, 1
  FROM flights WHERE scheduled_arrival IS NOT NULL
),
daily AS (
  SELECT airport, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
         CAST(sum(dep) + sum(arr) AS BIGINT) AS movements
  FROM moves GROUP BY airport, day
)"""

AIRPORT_TRAFFIC_DAILY_SQL = _sql(_TRAFFIC_CTE + "\nSELECT * FROM daily")

BUSIEST_AIRPORTS_SQL = _sql(_TRAFFIC_CTE + """,
per_airport AS (
  SELECT airport, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
         CAST(sum(movements) AS BIGINT) AS movements, count(*) AS active_days
  FROM daily GROUP BY airport
)
SELECT CAST(row_number() OVER (ORDER BY movements DESC, airport ASC NULLS LAST) AS INTEGER) AS rank, *
FROM per_airport ORDER BY movements DESC, airport ASC NULLS LAST LIMIT 10""")

WEEKDAY_DELAY_RATE_SQL = _sql(f"""
SELECT CAST(isodow(scheduled_departure) AS INTEGER) AS iso_weekday, count(*) AS departures,
       count(*) FILTER (WHERE lower({_S.format('status')}) = 'delayed') AS delayed,
       count(*) FILTER (WHERE lower({_S.format('status')}) = 'delayed') / count(*) AS delayed_share
FROM flights WHERE scheduled_departure IS NOT NULL GROUP BY 1""")

FLIGHT_STATUS_UPSERT_SQL = _sql(f"""
, updates AS (
  SELECT f.flight_id, f.scheduled_departure, r.received_at, f.feed_file, f.line_no,
         {_S.format('f.status')} AS status, {_S.format('f.delay_code')} AS delay_code
  FROM flights f JOIN (SELECT DISTINCT feed_file, line_no, received_at FROM flight_feed) r
    ON f.feed_file = r.feed_file AND f.line_no = r.line_no
  WHERE f.scheduled_departure IS NOT NULL
)
SELECT flight_id, scheduled_departure, w.status, w.delay_code, w.received_at, w.feed_file, versions
FROM (
  SELECT flight_id, scheduled_departure,
         arg_max({{'status': status, 'delay_code': delay_code, 'received_at': received_at, 'feed_file': feed_file}},
                 (received_at, feed_file, line_no)) AS w,
         count(*) AS versions
  FROM updates GROUP BY flight_id, scheduled_departure
)""")

FLIGHTS_WITHOUT_OPERATIONS_SQL = _sql(f"""
SELECT {_S.format('flight_id')} AS flight_id, count(*) AS departures FROM flights
WHERE {_S.format('flight_id')} NOT IN (SELECT {_S.format('flight_id')} FROM operations)
GROUP BY 1""", OPERATION_LAYERS)

OPERATIONS_WITHOUT_FLIGHT_SQL = _sql(f"""
SELECT feed_file, line_no, operation_id, flight_id, airport_code FROM operations o
WHERE flight_id = '' OR NOT EXISTS (
  SELECT 1 FROM flights f WHERE {_S.format('f.flight_id')} = {_S.format('o.flight_id')})""", OPERATION_LAYERS)
