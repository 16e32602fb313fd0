"""Reference SQL (DuckDB dialect) for the extract and typed layers.

These CTE definitions restate the layer rules independently of the Spark
code, over tables registered under their feed names. Query modules append
their own CTEs and final SELECT to build the reference SQL that the tests
compare each Spark query with.
"""

from __future__ import annotations

# Flight extract and typed flights.
FLIGHT_LAYERS = r"""
flight_ext AS (
  SELECT DISTINCT feed_file, line_no, flight_id, airline, source_airport_code,
         destination_airport_code, status, delay_code, scheduled_departure,
         scheduled_arrival, travel_duration_hours
  FROM flight_feed
),
flights AS (
  SELECT feed_file, line_no, flight_id, airline, source_airport_code,
         destination_airport_code, status, delay_code,
         CASE WHEN regexp_matches(scheduled_departure, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
              THEN try_strptime(scheduled_departure, '%d-%m-%Y %H:%M') END AS scheduled_departure,
         CASE WHEN regexp_matches(scheduled_arrival, '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}$')
              THEN try_strptime(scheduled_arrival, '%d-%m-%Y %H:%M') END AS scheduled_arrival,
         CASE WHEN regexp_matches(travel_duration_hours, '[0-9.]\s*[dDfF]\s*$') THEN NULL
              WHEN isnan(try_cast(travel_duration_hours AS DOUBLE)) THEN NULL
              ELSE try_cast(travel_duration_hours AS DOUBLE) END AS travel_duration_hours
  FROM flight_ext
)"""

# Passenger extract (first record per booking key) and typed bookings.
BOOKING_LAYERS = r"""
passengers_ext AS (
  SELECT * EXCLUDE (n_fields) FROM (SELECT DISTINCT * FROM booking_feed) r
  WHERE n_fields = 22
  QUALIFY row_number() OVER (PARTITION BY first_name, last_name, dob, flight_id
                             ORDER BY received_at, feed_file, line_no) = 1
),
bookings AS (
  SELECT feed_file, line_no, received_at, first_name, last_name, gender,
         CASE WHEN dob = '' THEN NULL ELSE CAST(strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
         age_group, passenger_type, flight_id, payment_method, travel_class, meal_preference,
         CAST(trim(total_fare_amount) AS DOUBLE) AS total_fare,
         CAST(trim(reward_points) AS BIGINT) AS reward_points,
         CAST(CASE service_quality_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS service_quality_feedback,
         CAST(CASE cleanliness_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS cleanliness_feedback,
         CAST(CASE timeliness_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS timeliness_feedback,
         CAST(CASE overall_experience_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS overall_experience_feedback,
         luggage_status,
         CAST(trim(luggage_weight) AS DOUBLE) AS luggage_weight,
         CAST(CASE meal_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS meal_feedback,
         CAST(CASE gate_location_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS gate_location_feedback,
         CAST(CASE other_services_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS other_services_feedback,
         CAST(CASE before_boarding_services_feedback WHEN 'Poor' THEN 1 WHEN 'Average' THEN 2 WHEN 'Good' THEN 3 WHEN 'Excellent' THEN 4 END AS INTEGER) AS before_boarding_services_feedback
  FROM passengers_ext
)"""

# Operations extract (CSV text split into fields) and cleaned operations.
OPERATION_LAYERS = r"""
op_records AS (
  SELECT DISTINCT feed_file, line_no, record FROM operation_lines
  WHERE line_no <> 1 AND trim(record) <> ''
),
op_split AS (
  SELECT feed_file, line_no,
         list_transform(
           regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN starts_with(x, '"') AND length(x) >= 2 AND ends_with(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM op_records
),
operations_ext AS (
  SELECT feed_file, line_no, f[1] AS operation_id, f[2] AS airport_code, f[3] AS operation_type,
         f[4] AS flight_id, f[5] AS operation_time, f[6] AS operator_name, f[7] AS operator_contact
  FROM op_split
),
operations AS (
  SELECT feed_file, line_no, operation_id, airport_code, operation_type, flight_id,
         operation_time, operator_name,
         CASE WHEN length(regexp_replace(split_part(operator_contact, 'x', 1), '\P{Nd}', '', 'g')) > 0
              THEN '+' || regexp_replace(split_part(operator_contact, 'x', 1), '\P{Nd}', '', 'g')
         END AS operator_contact
  FROM operations_ext
)"""

DELAY_LAYERS = r"""
delays AS (SELECT delay_code, description FROM delay_reasons)"""


def with_layers(*fragments: str) -> str:
    """``WITH`` clause made of the given CTE fragments (add more after a comma)."""
    return "WITH " + ",".join(f.strip("\n") for f in fragments)
