"""Airport ground-operations reports over the typed operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.cleaning import has_non_ascii_digit, operation_timestamp, strip
from tarmac.operators.nearest import nearest_mark
from tarmac.operators.numbering import ordered_row_number
from tarmac.plans.layers import FeedLayers
from tarmac.plans.layers_sql import FLIGHT_LAYERS, OPERATION_LAYERS, with_layers


def _counted(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def timed_operations(operations: DataFrame) -> DataFrame:
    """Operations whose time reads in one of the feed's four layouts, with that time."""
    return operations.withColumn("op_time", operation_timestamp("operation_time")).where(
        F.col("op_time").isNotNull()
    )


def airport_operations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations and distinct flights per airport, day and operation type."""
    ops = timed_operations(FeedLayers(spark, tables_dir).operations)
    return ops.groupBy(
        strip("airport_code").alias("airport_code"),
        F.to_date("op_time").alias("day"),
        F.lower(strip("operation_type")).alias("operation_type"),
    ).agg(
        F.count(F.lit(1)).alias("operations"),
        F.countDistinct(F.when(F.col("flight_id") != "", F.col("flight_id"))).alias("flights"),
    )


def movements(flights: DataFrame) -> DataFrame:
    """Scheduled departures and arrivals, one per flight, airport and time; a departure stands for an arrival at its time."""
    kind = lambda name, airport, time: F.struct(F.lit(name).alias("movement"), strip(airport).alias("airport"), F.col(time).alias("time"))
    both = F.array(kind("departure", "source_airport_code", "scheduled_departure"), kind("arrival", "destination_airport_code", "scheduled_arrival"))
    rows = flights.select(strip("flight_id").alias("flight"), F.explode(both).alias("m")).select("flight", "m.*")
    return rows.where("flight != '' and airport != '' and time is not null").groupBy("flight", "airport", "time").agg(F.max("movement").alias("movement"))


def operation_departure_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ground operation with the movement of its flight at its airport that is nearest in time."""
    layers = FeedLayers(spark, tables_dir)
    ops = layers.operations.select(
        "feed_file", "line_no", "operation_id", strip("flight_id").alias("flight"), strip("airport_code").alias("airport"),
        operation_timestamp("operation_time").alias("time"))
    placed = F.coalesce(F.expr("flight != '' and airport != '' and time is not null"), F.lit(False))
    served = nearest_mark(ops.where(placed), movements(layers.flights), ["flight", "airport"], "time", "movement")
    rest = ops.where(~placed).select("*", F.lit(None).cast("string").alias("movement"), F.lit(None).cast("timestamp_ntz").alias("mark_time"))
    seconds = F.timestamp_diff("SECOND", F.col("mark_time"), F.col("time"))
    return served.unionByName(rest).select(
        "feed_file", "line_no", "operation_id", "movement", F.col("mark_time").alias("scheduled_time"), seconds.alias("seconds_from_schedule"))


def operator_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations, airports, flights and contactable operations per operator name."""
    ops = FeedLayers(spark, tables_dir).operations
    return ops.groupBy("operator_name").agg(
        F.count(F.lit(1)).alias("operations"),
        F.countDistinct(strip("airport_code")).alias("airports"),
        F.countDistinct(F.when(F.col("flight_id") != "", F.col("flight_id"))).alias("flights"),
        F.count("operator_contact").alias("with_contact"),
    )


def operator_contact_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of operations per airport with a usable cleaned operator phone number."""
    ops = FeedLayers(spark, tables_dir).operations
    usable = F.col("operator_contact").isNotNull()
    return ops.groupBy(strip("airport_code").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("operations"),
        _counted(usable).alias("usable"),
        _counted(~usable).alias("unusable"),
        _counted(usable & has_non_ascii_digit("operator_contact")).alias("non_ascii"),
    ).select(
        "airport_code", "operations", "usable", "unusable",
        (F.col("usable") / F.col("operations")).alias("usable_share"), "non_ascii",
    )


def operation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole minutes between consecutive operations of a flight at an airport.

    Instead of a ``lag`` window (which would put a busy flight's operations
    in one task), operations are numbered with the range-partitioned
    ``ordered_row_number`` and each one is joined to number - 1 of its group;
    the join key includes the number, so no join key is hot.
    """
    ops = timed_operations(FeedLayers(spark, tables_dir).operations).where(F.col("flight_id") != "")
    grouped = ops.select(
        "feed_file", "line_no", "operation_id", "op_time",
        strip("flight_id").alias("flight_id"), strip("airport_code").alias("airport_code"),
    )
    numbered = ordered_row_number(
        grouped, ["flight_id", "airport_code"], ["op_time", "operation_id", "feed_file", "line_no"], out="seq"
    )
    prev = numbered.select(
        F.col("flight_id").alias("_pf"), F.col("airport_code").alias("_pa"), (F.col("seq") + 1).alias("_ps"),
        F.col("operation_id").alias("previous_operation_id"), F.col("op_time").alias("_pt"),
    )
    cond = (
        numbered["flight_id"].eqNullSafe(prev["_pf"])
        & numbered["airport_code"].eqNullSafe(prev["_pa"])
        & (numbered["seq"] == prev["_ps"])
    )
    gap = F.floor((F.unix_micros(F.col("op_time").cast("timestamp")) - F.unix_micros(F.col("_pt").cast("timestamp")))
                  / F.lit(60_000_000)).cast("long")
    return numbered.join(prev, cond, "inner").select(
        "feed_file", "line_no", "operation_id", "flight_id", "airport_code", "previous_operation_id",
        gap.alias("gap_minutes"),
    )


# Reference SQL (DuckDB) for the operations reports, used by the tests.
_S = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"

_OP_TIME = r"""
CASE
  WHEN regexp_matches(trim(operation_time), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
    THEN try_strptime(trim(operation_time), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_matches(trim(operation_time), '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
    THEN try_strptime(trim(operation_time), '%d-%m-%Y %H:%M')
  WHEN regexp_matches(trim(operation_time), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
    THEN try_strptime(trim(operation_time), '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_matches(trim(operation_time), '^\d{2}/\d{2}/\d{4} \d{2}:\d{2} (AM|PM)$')
    THEN try_strptime(trim(operation_time), '%m/%d/%Y %I:%M %p')
END"""


def _sql(body: str) -> str:
    return with_layers(OPERATION_LAYERS) + f""",
timed AS (SELECT * FROM (SELECT *, {_OP_TIME} AS op_time FROM operations) WHERE op_time IS NOT NULL)
""" + body


AIRPORT_OPERATIONS_DAILY_SQL = _sql(f"""
SELECT {_S.format('airport_code')} AS airport_code, CAST(op_time AS DATE) AS day,
       lower({_S.format('operation_type')}) AS operation_type, count(*) AS operations,
       count(DISTINCT nullif(flight_id, '')) AS flights
FROM timed GROUP BY 1, 2, 3""")

OPERATOR_WORKLOAD_SQL = _sql(f"""
SELECT operator_name, count(*) AS operations, count(DISTINCT {_S.format('airport_code')}) AS airports,
       count(DISTINCT nullif(flight_id, '')) AS flights, count(operator_contact) AS with_contact
FROM operations GROUP BY operator_name""")

OPERATOR_CONTACT_QUALITY_SQL = _sql(f"""
SELECT {_S.format('airport_code')} AS airport_code, count(*) AS operations,
       count(operator_contact) AS usable, count(*) - count(operator_contact) AS unusable,
       count(operator_contact) / count(*) AS usable_share,
       count(*) FILTER (WHERE regexp_matches(operator_contact, '[^0-9+]')) AS non_ascii
FROM operations GROUP BY 1""")

OPERATION_GAPS_SQL = _sql(f"""
, seq AS (
  SELECT feed_file, line_no, operation_id, op_time, {_S.format('flight_id')} AS fid,
         {_S.format('airport_code')} AS apt,
         lag(operation_id) OVER w AS previous_operation_id, lag(op_time) OVER w AS prev_time
  FROM timed WHERE flight_id <> ''
  WINDOW w AS (PARTITION BY {_S.format('flight_id')}, {_S.format('airport_code')}
               ORDER BY op_time, operation_id, feed_file, line_no)
)
SELECT feed_file, line_no, operation_id, fid AS flight_id, apt AS airport_code, previous_operation_id,
       CAST(floor(epoch(op_time - prev_time) / 60) AS BIGINT) AS gap_minutes
FROM seq WHERE prev_time IS NOT NULL""")

# Every movement of the operation's flight at its airport, and the nearest of them.
OPERATION_DEPARTURE_MATCH_SQL = with_layers(OPERATION_LAYERS, FLIGHT_LAYERS) + f""",
ops AS (SELECT feed_file, line_no, operation_id, {_S.format('flight_id')} AS fid, {_S.format('airport_code')} AS apt, {_OP_TIME} AS t FROM operations),
moves AS (
  SELECT {_S.format('flight_id')} AS fid, {_S.format('source_airport_code')} AS apt, scheduled_departure AS at, 'departure' AS movement FROM flights
  UNION ALL SELECT {_S.format('flight_id')}, {_S.format('destination_airport_code')}, scheduled_arrival, 'arrival' FROM flights)
SELECT o.feed_file, o.line_no, o.operation_id, m.movement, m.at AS scheduled_time,
       CAST(epoch(o.t) - epoch(m.at) AS BIGINT) AS seconds_from_schedule
FROM ops o LEFT JOIN moves m ON o.fid = m.fid AND o.apt = m.apt AND o.fid <> '' AND o.apt <> '' AND m.at IS NOT NULL AND o.t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.feed_file, o.line_no ORDER BY abs(epoch(o.t) - epoch(m.at)), m.at, m.movement DESC) = 1"""
