import math

from pyspark.sql import functions as F

from tarmac.plans import approx, network
from tarmac.plans.feedback import flight_airlines
from tarmac.plans.layers import FeedLayers
from tests.oracle import assert_same_rows


def test_distinct_travellers_within_bound(spark, medium_dir):
    layers = FeedLayers(spark, medium_dir)
    exact = (
        layers.bookings.where(F.col("dob").isNotNull())
        .join(flight_airlines(layers.flights), "flight_id")
        .groupBy("airline").agg(F.countDistinct("first_name", "last_name", "dob").alias("n"))
    )
    got = {r.airline: r.travellers for r in approx.approx_distinct_travellers(spark, medium_dir).collect()}
    want = {r.airline: r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= max(0.05 * n, 10)


def test_fare_quantiles_within_rank_error(spark, medium_dir):
    fares = {}
    for r in FeedLayers(spark, medium_dir).bookings.select("travel_class", "total_fare").collect():
        fares.setdefault(r.travel_class, []).append(r.total_fare)
    for r in approx.approx_fare_quantiles(spark, medium_dir).collect():
        values = sorted(fares[r.travel_class])
        n = len(values)
        assert r.bookings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_top_routes_match_sql(spark, medium_dir):
    assert_same_rows(approx.approx_top_routes(spark, medium_dir), medium_dir, approx.APPROX_TOP_ROUTES_SQL)


def test_sample_is_one_percent_per_class_and_repeatable(spark, medium_dir):
    sample = approx.stratified_booking_sample(spark, medium_dir, seed=7)
    again = approx.stratified_booking_sample(spark, medium_dir, seed=7)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    per_class = {r.travel_class: r["count"] for r in FeedLayers(spark, medium_dir).bookings.groupBy("travel_class").count().collect()}
    kept = {r.travel_class: r["count"] for r in sample.groupBy("travel_class").count().collect()}
    for cls, n in per_class.items():
        assert abs(kept.get(cls, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_network_queries_match_sql(spark, medium_dir):
    assert_same_rows(network.airport_components(spark, medium_dir), medium_dir, network.AIRPORT_COMPONENTS_SQL)
    assert_same_rows(network.route_hops_from_hub(spark, medium_dir), medium_dir, network.ROUTE_HOPS_FROM_HUB_SQL)


def test_components_on_made_up_graph(spark):
    from tarmac.operators.graph import connected_components, hops_from

    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "e"), ("f", "f")], "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "v string")
    labels = {r.v: r.label for r in connected_components(vertices, edges).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}
    hops = {r.v: r.hops for r in hops_from(vertices.where("v = 'c'"), edges).collect()}
    assert hops == {"c": 0, "b": 1}
