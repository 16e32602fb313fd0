"""Column lists, warehouse names and the fixed business constants of the feeds."""

from __future__ import annotations

# Landing metadata carried by every feed record: the delivered file, the
# record's line in it (header is line 1), when the file landed and how many
# fields the record had.
RECORD_KEY = ["feed_file", "line_no"]
INGEST_ORDER = ["received_at", "feed_file", "line_no"]

# Fields of one flights-file record, in file order.
FLIGHT_FIELDS = [
    "flight_id",
    "airline",
    "source_airport_code",
    "destination_airport_code",
    "status",
    "delay_code",
    "scheduled_departure",
    "scheduled_arrival",
    "travel_duration_hours",
]

# Fields of one passengers-file record (one booking), in file order.
BOOKING_FIELDS = [
    "first_name",
    "last_name",
    "gender",
    "dob",
    "age_group",
    "passenger_type",
    "flight_id",
    "payment_method",
    "travel_class",
    "meal_preference",
    "total_fare_amount",
    "reward_points",
    "service_quality_feedback",
    "cleanliness_feedback",
    "timeliness_feedback",
    "overall_experience_feedback",
    "luggage_status",
    "luggage_weight",
    "meal_feedback",
    "gate_location_feedback",
    "other_services_feedback",
    "before_boarding_services_feedback",
]

# Fields of one airport-operations record, in file order.
OPERATION_FIELDS = [
    "operation_id",
    "airport_code",
    "operation_type",
    "flight_id",
    "operation_time",
    "operator_name",
    "operator_contact",
]

DELAY_FIELDS = ["delay_code", "description"]

# A booking is identified on landing by the passenger's name, birth date and
# the flight booked, compared as exact text.
BOOKING_KEY = ["first_name", "last_name", "dob", "flight_id"]

# The eight feedback questions of a booking, in the order the typed layer
# stores them.
FEEDBACK_COLUMNS = [
    "service_quality_feedback",
    "cleanliness_feedback",
    "timeliness_feedback",
    "overall_experience_feedback",
    "meal_feedback",
    "gate_location_feedback",
    "other_services_feedback",
    "before_boarding_services_feedback",
]

# Feedback labels and the scores they encode (exact text match only).
FEEDBACK_SCORES = {"Poor": 1, "Average": 2, "Good": 3, "Excellent": 4}

# Seats per cabin on one departure, by travel class as written (exact text).
CABIN_CAPACITY = {"Economy": 200, "First Class": 120, "Business": 80}

# Constant source labels stamped on dimension rows.
OPERATIONS_SOURCE_LABEL = "Operations_data"
PASSENGERS_SOURCE_LABEL = "Passengers_data"
FLIGHTS_SOURCE_LABEL = "flight_data, delay_reasons_data"

# Load number stamped on every warehouse row.
LOAD_NUMBER = 1

# Warehouse column names of the fact tables, paired with the typed booking
# column each one takes (note the singular "other_service" in the fact).
FACT_BOOKING_COLUMNS = [
    ("passenger_type", "passenger_type_txt"),
    ("luggage_status", "luggage_status_txt"),
    ("travel_class", "travel_class_txt"),
    ("meal_preference", "meal_preference_txt"),
    ("service_quality_feedback", "service_quality_feedback_nbr"),
    ("cleanliness_feedback", "cleanliness_feedback_nbr"),
    ("timeliness_feedback", "timeliness_feedback_nbr"),
    ("overall_experience_feedback", "overall_experience_feedback_nbr"),
    ("meal_feedback", "meal_feedback_nbr"),
    ("gate_location_feedback", "gate_location_feedback_nbr"),
    ("other_services_feedback", "other_service_feedback_nbr"),
    ("before_boarding_services_feedback", "before_boarding_services_feedback_nbr"),
    ("payment_method", "payment_method_txt"),
    ("total_fare", "total_fare_amount"),
    ("luggage_weight", "luggage_weight"),
]

# Operations dimension: warehouse name and the typed operations column it copies.
DIM_OPERATIONS_COLUMNS = [
    ("operation_id", "operation_id_txt"),
    ("flight_id", "flight_id_txt"),
    ("airport_code", "airport_code_txt"),
    ("operation_type", "operation_type_txt"),
    ("operation_time", "operation_time"),
    ("operator_contact", "operator_contact_txt"),
    ("operator_name", "operator_name_txt"),
]

# Flight dimension: warehouse name and the typed column it copies.
DIM_FLIGHT_COLUMNS = [
    ("flight_id", "flight_id_txt"),
    ("airline", "airline_txt"),
    ("source_airport_code", "source_airport_code_txt"),
    ("destination_airport_code", "destination_airport_code_txt"),
    ("status", "status_txt"),
    ("delay_code", "delay_code_txt"),
    ("description", "description_txt"),
    ("scheduled_departure", "scheduled_departure"),
    ("scheduled_arrival", "scheduled_arrival"),
    ("travel_duration_hours", "travel_duration_hours_dc"),
]

# Column types of the landed feed tables (used to read them as streams).
FLIGHT_FEED_SCHEMA = (
    "feed_file string, line_no bigint, received_at timestamp_ntz, n_fields int, "
    + ", ".join(f"{c} string" for c in FLIGHT_FIELDS)
)
BOOKING_FEED_SCHEMA = (
    "feed_file string, line_no bigint, received_at timestamp_ntz, n_fields int, "
    + ", ".join(f"{c} string" for c in BOOKING_FIELDS)
)
OPERATION_LINES_SCHEMA = "feed_file string, line_no bigint, received_at timestamp_ntz, record string"
