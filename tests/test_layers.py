import pytest

from tarmac.plans import extract, transform
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "fn,sql",
    [
        (extract.extract_flights, extract.EXTRACT_FLIGHTS_SQL),
        (extract.extract_passengers, extract.EXTRACT_PASSENGERS_SQL),
        (extract.extract_operations, extract.EXTRACT_OPERATIONS_SQL),
        (extract.extract_delays, extract.EXTRACT_DELAYS_SQL),
        (transform.transform_flights, transform.TRANSFORM_FLIGHTS_SQL),
        (transform.transform_passengers, transform.TRANSFORM_PASSENGERS_SQL),
        (transform.transform_operations, transform.TRANSFORM_OPERATIONS_SQL),
        (transform.transform_delays, transform.TRANSFORM_DELAYS_SQL),
    ],
)
def test_layer_matches_sql(spark, medium_dir, scratch, fn, sql):
    df = fn(spark, medium_dir, target_dir=scratch + "/t")
    assert_same_rows(df, medium_dir, sql)


def test_passenger_landing_is_idempotent(spark, small_dir, scratch):
    target = scratch + "/passengers_ext"
    first = extract.extract_passengers(spark, small_dir, target_dir=target).count()
    second = extract.extract_passengers(spark, small_dir, target_dir=target).count()
    assert first == second
