import pytest

from tarmac.plans import flights, operations
from tests.oracle import assert_same_rows

CASES = [
    (flights.on_time_performance, flights.ON_TIME_PERFORMANCE_SQL),
    (flights.airline_monthly_rank, flights.AIRLINE_MONTHLY_RANK_SQL),
    (flights.delay_reason_breakdown, flights.DELAY_REASON_BREAKDOWN_SQL),
    (flights.route_summary, flights.ROUTE_SUMMARY_SQL),
    (flights.airport_traffic_daily, flights.AIRPORT_TRAFFIC_DAILY_SQL),
    (flights.busiest_airports, flights.BUSIEST_AIRPORTS_SQL),
    (flights.weekday_delay_rate, flights.WEEKDAY_DELAY_RATE_SQL),
    (flights.flight_status_upsert, flights.FLIGHT_STATUS_UPSERT_SQL),
    (flights.flights_without_operations, flights.FLIGHTS_WITHOUT_OPERATIONS_SQL),
    (flights.operations_without_flight, flights.OPERATIONS_WITHOUT_FLIGHT_SQL),
    (operations.airport_operations_daily, operations.AIRPORT_OPERATIONS_DAILY_SQL),
    (operations.operator_workload, operations.OPERATOR_WORKLOAD_SQL),
    (operations.operator_contact_quality, operations.OPERATOR_CONTACT_QUALITY_SQL),
    (operations.operation_gaps, operations.OPERATION_GAPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, medium_dir, fn, sql):
    assert_same_rows(fn(spark, medium_dir), medium_dir, sql)
