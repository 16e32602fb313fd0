import pytest

from tarmac.plans import feedback
from tests.oracle import assert_same_rows

CASES = [
    (feedback.feedback_by_class, feedback.FEEDBACK_BY_CLASS_SQL),
    (feedback.feedback_by_airline, feedback.FEEDBACK_BY_AIRLINE_SQL),
    (feedback.feedback_by_route, feedback.FEEDBACK_BY_ROUTE_SQL),
    (feedback.top_routes_by_passengers, feedback.TOP_ROUTES_BY_PASSENGERS_SQL),
    (feedback.delay_impact_on_feedback, feedback.DELAY_IMPACT_ON_FEEDBACK_SQL),
    (feedback.feedback_score_distribution, feedback.FEEDBACK_SCORE_DISTRIBUTION_SQL),
    (feedback.booking_experience_index, feedback.BOOKING_EXPERIENCE_INDEX_SQL),
    (feedback.unhappy_passengers, feedback.UNHAPPY_PASSENGERS_SQL),
    (feedback.meal_preference_satisfaction, feedback.MEAL_PREFERENCE_SATISFACTION_SQL),
    (feedback.passenger_type_experience, feedback.PASSENGER_TYPE_EXPERIENCE_SQL),
    (feedback.luggage_summary, feedback.LUGGAGE_SUMMARY_SQL),
    (feedback.payment_method_mix, feedback.PAYMENT_METHOD_MIX_SQL),
    (feedback.repeat_travellers, feedback.REPEAT_TRAVELLERS_SQL),
    (feedback.reward_points_changes, feedback.REWARD_POINTS_CHANGES_SQL),
    (feedback.duplicate_booking_report, feedback.DUPLICATE_BOOKING_REPORT_SQL),
    (feedback.late_arriving_bookings, feedback.LATE_ARRIVING_BOOKINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feedback_report_matches_sql(spark, medium_dir, fn, sql):
    assert_same_rows(fn(spark, medium_dir), medium_dir, sql)


def test_score_shares_sum_to_one(spark, small_dir):
    rows = feedback.feedback_score_distribution(spark, small_dir).collect()
    assert len(rows) == 40
    for q in feedback.QUESTIONS:
        assert abs(sum(r.share for r in rows if r.question == q) - 1.0) < 1e-9
