"""Passenger feedback reports over the typed bookings (and typed flights).

Bookings relate to flights only through the flight number: a booking counts
under every airline or route that its flight number flies in the flight feed.
Those flight-number maps are aggregates of the flight feed, broadcast after a
size check, so the hot flight number never concentrates in one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.cleaning import normalized_code, normalized_label
from tarmac.plans.layers import FeedLayers
from tarmac.plans.layers_sql import BOOKING_LAYERS, FLIGHT_LAYERS, with_layers
from tarmac.schemas import FEEDBACK_COLUMNS, INGEST_ORDER

QUESTIONS = [c[: -len("_feedback")] for c in FEEDBACK_COLUMNS]


def flight_airlines(flights: DataFrame) -> DataFrame:
    """Distinct (flight_id, airline) with airline trimmed and lower-cased."""
    return flights.select("flight_id", normalized_label("airline").alias("airline")).distinct()


def flight_routes(flights: DataFrame) -> DataFrame:
    """Distinct (flight_id, source, destination) with codes trimmed and upper-cased."""
    return flights.select(
        "flight_id",
        normalized_code("source_airport_code").alias("source"),
        normalized_code("destination_airport_code").alias("destination"),
    ).distinct()


def bookings_by_route(layers: FeedLayers) -> DataFrame:
    """Each booking once under each route its flight number flies."""
    return layers.bookings.join(flight_routes(layers.flights), "flight_id", "inner")


def feedback_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and the mean of each feedback score per travel class as written."""
    b = FeedLayers(spark, tables_dir).bookings
    names = ["avg_service_quality", "avg_cleanliness", "avg_timeliness", "avg_overall_experience",
             "avg_meal", "avg_gate_location", "avg_other_services", "avg_before_boarding"]
    return b.groupBy("travel_class").agg(
        F.count(F.lit(1)).alias("bookings"),
        *[F.avg(c).alias(n) for c, n in zip(FEEDBACK_COLUMNS, names)],
    )


def feedback_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines ranked by mean overall experience of their bookings."""
    layers = FeedLayers(spark, tables_dir)
    joined = layers.bookings.join(flight_airlines(layers.flights), "flight_id", "inner")
    per_airline = joined.groupBy("airline").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("overall_experience_feedback").alias("avg_overall"),
        F.avg("timeliness_feedback").alias("avg_timeliness"),
        F.avg("service_quality_feedback").alias("avg_service_quality"),
        F.avg("cleanliness_feedback").alias("avg_cleanliness"),
    )
    # One row per airline: the ranking window runs over the small aggregate.
    return per_airline.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("avg_overall").desc_nulls_last())).cast("int")
    )


def route_bookings(layers: FeedLayers) -> DataFrame:
    """Per route: bookings, flights with bookings, mean overall and timeliness."""
    return bookings_by_route(layers).groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("flight_id").alias("flights"),
        F.avg("overall_experience_feedback").alias("avg_overall"),
        F.avg("timeliness_feedback").alias("avg_timeliness"),
    )


def feedback_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean overall experience and timeliness per route."""
    return route_bookings(FeedLayers(spark, tables_dir))


def top_routes_by_passengers(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The routes with the most bookings, ranked 1..top."""
    routes = route_bookings(FeedLayers(spark, tables_dir)).select("source", "destination", "bookings")
    order = [F.col("bookings").desc(), F.col("source").asc_nulls_last(), F.col("destination").asc_nulls_last()]
    best = routes.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "source", "destination", "bookings"
    )


def delay_impact_on_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings' timeliness and overall scores by the delay-rate band of their flight number."""
    layers = FeedLayers(spark, tables_dir)
    rates = layers.flights.groupBy("flight_id").agg(
        F.avg(F.when(normalized_label("status") == "delayed", 1.0).otherwise(0.0)).alias("delay_rate")
    ).select("flight_id", (F.floor(F.col("delay_rate") * 10) / 10).cast("double").alias("band"))
    joined = layers.bookings.join(rates, "flight_id", "inner")
    return joined.groupBy("band").agg(
        F.countDistinct("flight_id").alias("flights"),
        F.count(F.lit(1)).alias("bookings"),
        F.avg("timeliness_feedback").alias("avg_timeliness"),
        F.avg("overall_experience_feedback").alias("avg_overall"),
    )


def feedback_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each score (1-4 or missing) for each of the eight questions."""
    b = FeedLayers(spark, tables_dir).bookings
    pairs = ", ".join(f"'{q}', `{c}`" for q, c in zip(QUESTIONS, FEEDBACK_COLUMNS))
    long = b.select(F.expr(f"stack({len(QUESTIONS)}, {pairs}) as (question, score)"))
    counted = long.groupBy("question", "score").agg(F.count(F.lit(1)).alias("bookings"))
    grid = spark.createDataFrame(
        [(q, s) for q in QUESTIONS for s in (1, 2, 3, 4, None)], "question string, score int"
    )
    cond = (grid["question"] == counted["question"]) & grid["score"].eqNullSafe(counted["score"])
    filled = grid.join(F.broadcast(counted), cond, "left").select(
        grid["question"], grid["score"], F.coalesce(counted["bookings"], F.lit(0)).alias("bookings")
    )
    # Every question's five counts add up to all bookings; the window runs
    # over the 40-row grid.
    total = F.sum("bookings").over(Window.partitionBy("question"))
    return filled.select("question", "score", "bookings", F.try_divide("bookings", total).alias("share"))


def _answered_and_mean(cols: list[str]):
    answered = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in cols])
    return answered.cast("int"), F.when(answered > 0, total / answered)


def booking_experience_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking with the count and mean of its answered feedback scores."""
    b = FeedLayers(spark, tables_dir).bookings
    answered, mean = _answered_and_mean(FEEDBACK_COLUMNS)
    return b.select("first_name", "last_name", "dob", "flight_id",
                    answered.alias("answered"), mean.cast("double").alias("experience_index"))


def unhappy_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings whose overall experience was Poor, with how many answers were Poor."""
    b = FeedLayers(spark, tables_dir).bookings
    poor = reduce(lambda a, c: a + F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)), FEEDBACK_COLUMNS, F.lit(0))
    return b.where(F.col("overall_experience_feedback") == 1).select(
        "first_name", "last_name", "dob", "flight_id", "travel_class", "total_fare",
        poor.cast("int").alias("poor_answers"),
    )


def meal_preference_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meal feedback per meal preference: answered, mean and share of Poor."""
    b = FeedLayers(spark, tables_dir).bookings
    return b.groupBy("meal_preference").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count("meal_feedback").alias("answered"),
        F.avg("meal_feedback").alias("avg_meal"),
        F.sum(F.when(F.col("meal_feedback") == 1, 1).otherwise(0)).alias("_poor"),
    ).select(
        "meal_preference", "bookings", "answered", "avg_meal",
        F.when(F.col("answered") > 0, F.col("_poor") / F.col("answered")).alias("poor_share"),
    )


def passenger_type_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean overall experience and fare per passenger type and age group."""
    b = FeedLayers(spark, tables_dir).bookings
    return b.groupBy("passenger_type", "age_group").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("overall_experience_feedback").alias("avg_overall"),
        F.avg("total_fare").alias("avg_fare"),
    )


def luggage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, weights and other-services feedback per luggage status."""
    b = FeedLayers(spark, tables_dir).bookings
    return b.groupBy("luggage_status").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("luggage_weight").alias("total_weight"),
        F.avg("luggage_weight").alias("avg_weight"),
        F.max("luggage_weight").alias("max_weight"),
        F.sum(F.when(F.col("luggage_weight") == 0, 1).otherwise(0)).cast("long").alias("weightless"),
        F.avg("other_services_feedback").alias("avg_other_services"),
    )


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment method within each travel class."""
    b = FeedLayers(spark, tables_dir).bookings
    per_pair = b.groupBy("travel_class", "payment_method").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("total_fare").alias("total_fare")
    )
    per_class = b.groupBy("travel_class").agg(F.count(F.lit(1)).alias("_class_rows"))
    joined = per_pair.join(per_class, per_pair["travel_class"].eqNullSafe(per_class["travel_class"]), "inner")
    return joined.select(
        per_pair["travel_class"], "payment_method", "bookings",
        (F.col("bookings") / F.col("_class_rows")).alias("share"), "total_fare",
    )


def _people(layers: FeedLayers) -> DataFrame:
    return layers.bookings.where(F.col("dob").isNotNull())


def repeat_travellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People (name and birth date) with two or more bookings: flights, spend, points."""
    per_person = _people(FeedLayers(spark, tables_dir)).groupBy("first_name", "last_name", "dob").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("flight_id").alias("flights"),
        F.sum("total_fare").alias("total_fare"),
        F.min("reward_points").alias("min_points"),
        F.max("reward_points").alias("max_points"),
    )
    return per_person.where(F.col("bookings") >= 2)


def reward_points_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose bookings carry two or more distinct reward point values."""
    per_person = _people(FeedLayers(spark, tables_dir)).groupBy("first_name", "last_name", "dob").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("reward_points").alias("point_values"),
        F.min("reward_points").alias("min_points"),
        F.max("reward_points").alias("max_points"),
    )
    return per_person.where(F.col("point_values") >= 2)


def duplicate_booking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking keys delivered in two or more full-width records, and how the copies differ."""
    layers = FeedLayers(spark, tables_dir)
    records = layers.booking_feed.where(F.col("n_fields") == 22).dropDuplicates(["feed_file", "line_no"])
    key = ["first_name", "last_name", "dob", "flight_id"]
    first = F.min(F.struct(*[F.col(c) for c in INGEST_ORDER]))
    return records.groupBy(*key).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("feed_file").alias("files"),
        F.countDistinct("total_fare_amount").alias("distinct_fares"),
        first.alias("_first"),
    ).where(F.col("records") >= 2).select(
        *key, "records", "files", "distinct_fares",
        F.col("_first.feed_file").alias("first_file"), F.col("_first.line_no").alias("first_line_no"),
    )


def late_arriving_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking file: bookings, those received after the flight's last departure, and unknown."""
    layers = FeedLayers(spark, tables_dir)
    last = layers.flights.groupBy("flight_id").agg(F.max("scheduled_departure").alias("_last"))
    ext = layers.passengers_ext.select("feed_file", "received_at", "flight_id")
    joined = ext.join(last, "flight_id", "left")
    return joined.groupBy("feed_file").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.when(F.col("received_at") > F.col("_last"), 1).otherwise(0)).cast("long").alias("late"),
        F.sum(F.when(F.col("_last").isNull(), 1).otherwise(0)).cast("long").alias("unknown"),
    )


# Reference SQL (DuckDB) for the feedback reports, used by the tests.
def _sql(body: str, flights: bool = False) -> str:
    parts = (FLIGHT_LAYERS, BOOKING_LAYERS) if flights else (BOOKING_LAYERS,)
    return with_layers(*parts) + "\n" + body


_ROUTES_CTE = r""",
routes AS (
  SELECT DISTINCT flight_id, upper(regexp_replace(source_airport_code, '^\s+|\s+$', '', 'g')) AS source,
         upper(regexp_replace(destination_airport_code, '^\s+|\s+$', '', 'g')) AS destination FROM flights
),
route_rows AS (
  SELECT r.source, r.destination, count(*) AS bookings, count(DISTINCT b.flight_id) AS flights,
         avg(b.overall_experience_feedback) AS avg_overall, avg(b.timeliness_feedback) AS avg_timeliness
  FROM bookings b JOIN routes r ON b.flight_id = r.flight_id GROUP BY r.source, r.destination
)"""

FEEDBACK_BY_CLASS_SQL = _sql("""
SELECT travel_class, count(*) AS bookings, avg(service_quality_feedback) AS avg_service_quality,
       avg(cleanliness_feedback) AS avg_cleanliness, avg(timeliness_feedback) AS avg_timeliness,
       avg(overall_experience_feedback) AS avg_overall_experience, avg(meal_feedback) AS avg_meal,
       avg(gate_location_feedback) AS avg_gate_location, avg(other_services_feedback) AS avg_other_services,
       avg(before_boarding_services_feedback) AS avg_before_boarding
FROM bookings GROUP BY travel_class""")

FEEDBACK_BY_AIRLINE_SQL = _sql(r"""
, airlines AS (SELECT DISTINCT flight_id, lower(regexp_replace(airline, '^\s+|\s+$', '', 'g')) AS airline FROM flights),
per_airline AS (
  SELECT a.airline, count(*) AS bookings, avg(b.overall_experience_feedback) AS avg_overall,
         avg(b.timeliness_feedback) AS avg_timeliness, avg(b.service_quality_feedback) AS avg_service_quality,
         avg(b.cleanliness_feedback) AS avg_cleanliness
  FROM bookings b JOIN airlines a ON b.flight_id = a.flight_id GROUP BY a.airline
)
SELECT *, CAST(rank() OVER (ORDER BY avg_overall DESC NULLS LAST) AS INTEGER) AS rank FROM per_airline""", True)

FEEDBACK_BY_ROUTE_SQL = _sql(_ROUTES_CTE + "\nSELECT * FROM route_rows", True)

TOP_ROUTES_BY_PASSENGERS_SQL = _sql(_ROUTES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, source ASC NULLS LAST, destination ASC NULLS LAST) AS INTEGER) AS rank,
       source, destination, bookings
FROM route_rows ORDER BY bookings DESC, source ASC NULLS LAST, destination ASC NULLS LAST LIMIT 10""", True)

DELAY_IMPACT_ON_FEEDBACK_SQL = _sql(r"""
, rates AS (
  SELECT flight_id, floor(avg(CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'delayed' THEN 1.0 ELSE 0.0 END) * 10) / 10 AS band
  FROM flights GROUP BY flight_id
)
SELECT CAST(r.band AS DOUBLE) AS band, count(DISTINCT b.flight_id) AS flights, count(*) AS bookings,
       avg(b.timeliness_feedback) AS avg_timeliness, avg(b.overall_experience_feedback) AS avg_overall
FROM bookings b JOIN rates r ON b.flight_id = r.flight_id GROUP BY r.band""", True)

_UNPIVOT = " UNION ALL ".join(
    f"SELECT '{q}' AS question, {c} AS score FROM bookings" for q, c in zip(QUESTIONS, FEEDBACK_COLUMNS)
)
_GRID = " UNION ALL ".join(
    f"SELECT '{q}' AS question, CAST({s} AS INTEGER) AS score" for q in QUESTIONS
    for s in ("1", "2", "3", "4", "NULL")
)
FEEDBACK_SCORE_DISTRIBUTION_SQL = _sql(f"""
, long AS ({_UNPIVOT}),
counted AS (SELECT question, score, count(*) AS n FROM long GROUP BY question, score),
grid AS ({_GRID})
SELECT g.question, g.score, coalesce(c.n, 0) AS bookings,
       coalesce(c.n, 0) / (SELECT count(*) FROM bookings) AS share
FROM grid g LEFT JOIN counted c ON g.question = c.question AND g.score IS NOT DISTINCT FROM c.score""")

_ANSWERED = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in FEEDBACK_COLUMNS)
_TOTAL = " + ".join(f"coalesce({c}, 0)" for c in FEEDBACK_COLUMNS)
BOOKING_EXPERIENCE_INDEX_SQL = _sql(f"""
SELECT first_name, last_name, dob, flight_id, CAST({_ANSWERED} AS INTEGER) AS answered,
       CASE WHEN {_ANSWERED} > 0 THEN ({_TOTAL}) / ({_ANSWERED}) END AS experience_index
FROM bookings""")

_POOR = " + ".join(f"coalesce(CAST({c} = 1 AS INTEGER), 0)" for c in FEEDBACK_COLUMNS)
UNHAPPY_PASSENGERS_SQL = _sql(f"""
SELECT first_name, last_name, dob, flight_id, travel_class, total_fare, CAST({_POOR} AS INTEGER) AS poor_answers
FROM bookings WHERE overall_experience_feedback = 1""")

MEAL_PREFERENCE_SATISFACTION_SQL = _sql("""
SELECT meal_preference, count(*) AS bookings, count(meal_feedback) AS answered, avg(meal_feedback) AS avg_meal,
       CASE WHEN count(meal_feedback) > 0
            THEN count(*) FILTER (WHERE meal_feedback = 1) / count(meal_feedback) END AS poor_share
FROM bookings GROUP BY meal_preference""")

PASSENGER_TYPE_EXPERIENCE_SQL = _sql("""
SELECT passenger_type, age_group, count(*) AS bookings, avg(overall_experience_feedback) AS avg_overall,
       avg(total_fare) AS avg_fare
FROM bookings GROUP BY passenger_type, age_group""")

LUGGAGE_SUMMARY_SQL = _sql("""
SELECT luggage_status, count(*) AS bookings, sum(luggage_weight) AS total_weight, avg(luggage_weight) AS avg_weight,
       max(luggage_weight) AS max_weight, count(*) FILTER (WHERE luggage_weight = 0) AS weightless,
       avg(other_services_feedback) AS avg_other_services
FROM bookings GROUP BY luggage_status""")

PAYMENT_METHOD_MIX_SQL = _sql("""
SELECT travel_class, payment_method, count(*) AS bookings,
       count(*) / sum(count(*)) OVER (PARTITION BY travel_class) AS share, sum(total_fare) AS total_fare
FROM bookings GROUP BY travel_class, payment_method""")

REPEAT_TRAVELLERS_SQL = _sql("""
SELECT first_name, last_name, dob, count(*) AS bookings, count(DISTINCT flight_id) AS flights,
       sum(total_fare) AS total_fare, min(reward_points) AS min_points, max(reward_points) AS max_points
FROM bookings WHERE dob IS NOT NULL GROUP BY first_name, last_name, dob HAVING count(*) >= 2""")

REWARD_POINTS_CHANGES_SQL = _sql("""
SELECT first_name, last_name, dob, count(*) AS bookings, count(DISTINCT reward_points) AS point_values,
       min(reward_points) AS min_points, max(reward_points) AS max_points
FROM bookings WHERE dob IS NOT NULL GROUP BY first_name, last_name, dob
HAVING count(DISTINCT reward_points) >= 2""")

DUPLICATE_BOOKING_REPORT_SQL = """
WITH records AS (SELECT DISTINCT * FROM booking_feed WHERE n_fields = 22)
SELECT first_name, last_name, dob, flight_id, count(*) AS records, count(DISTINCT feed_file) AS files,
       count(DISTINCT total_fare_amount) AS distinct_fares,
       arg_min(feed_file, (received_at, feed_file, line_no)) AS first_file,
       arg_min(line_no, (received_at, feed_file, line_no)) AS first_line_no
FROM records GROUP BY first_name, last_name, dob, flight_id HAVING count(*) >= 2"""

LATE_ARRIVING_BOOKINGS_SQL = _sql("""
, last_dep AS (SELECT flight_id, max(scheduled_departure) AS last_departure FROM flights GROUP BY flight_id)
SELECT p.feed_file, min(p.received_at) AS received_at, count(*) AS bookings,
       count(*) FILTER (WHERE p.received_at > l.last_departure) AS late,
       count(*) FILTER (WHERE l.last_departure IS NULL) AS unknown
FROM passengers_ext p LEFT JOIN last_dep l ON p.flight_id = l.flight_id GROUP BY p.feed_file""", True)
