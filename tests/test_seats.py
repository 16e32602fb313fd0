"""Seats by arrival equal a plain loop over the bookings."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tarmac.plans import seats
from tarmac.plans.layers import FeedLayers
from tarmac.schemas import CABIN_CAPACITY


def seated_in_turn(bookings, departures):
    taken, flights, out = Counter(), defaultdict(list), {}
    for flight, time in sorted(departures):
        flights[flight].append(time)
    for received, file, line, flight, cabin in sorted(bookings, key=lambda b: b[:3]):
        free = (t for t in flights[flight] if t > received and taken[flight, t, cabin] < CABIN_CAPACITY.get(cabin, 0))
        out[file, line] = time = next(free, None)
        taken[flight, time, cabin] += 1
    return out


@pytest.mark.parametrize("stretch", [7, 100_000])
def test_crowded_flights(spark, monkeypatch, stretch):
    """Made-up bookings, more than the cabins hold, that arrive before, between and after the departures."""
    monkeypatch.setattr(seats, "STRETCH", stretch)
    draw, start = random.Random(7), datetime(2024, 1, 1)
    departures = {(draw.choice(["F1", "F2", None]), start + timedelta(days=draw.randrange(12))) for _ in range(14)}
    received = [start + timedelta(days=draw.randrange(-2, 13)) for _ in range(30)]
    bookings = [(received[f], f"f{f}", n, draw.choice(["F1", "F1", "F1", "F2", "F3"]), draw.choice(["Business", "Business", "First Class", "Premium"]))
                for f in range(30) for n in range(50)]
    found = seats.assign_seats(
        spark.createDataFrame(bookings, "received_at timestamp_ntz, feed_file string, line_no long, flight_id string, travel_class string"),
        spark.createDataFrame([*departures, *departures], "flight_id string, scheduled_departure timestamp_ntz")).collect()
    expected = seated_in_turn(bookings, {d for d in departures if d[0]})
    assert {(r.feed_file, r.line_no): r.scheduled_departure for r in found} == expected and len(found) == len(bookings)
    assert len(set(expected.values())) > 5 and None in expected.values()


def test_seats_of_all_bookings(spark, medium_dir):
    layers = FeedLayers(spark, medium_dir)
    bookings = [tuple(r) for r in layers.passengers_ext.select("received_at", "feed_file", "line_no", "flight_id", "travel_class").collect()]
    departures = {tuple(r) for r in layers.flights.select("flight_id", "scheduled_departure").dropna().collect()}
    found = seats.seats_by_arrival(spark, medium_dir).collect()
    assert {(r.feed_file, r.line_no): r.scheduled_departure for r in found} == seated_in_turn(bookings, departures)
