"""Persons, their spellings, and operations tied to the nearest movement."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from tarmac.operators.nearest import nearest_mark
from tarmac.plans.layers import FeedLayers
from tarmac.plans.operations import OPERATION_DEPARTURE_MATCH_SQL, operation_departure_match
from tarmac.plans.people import PASSENGER_DIMENSION_DEDUP_SQL, match_passenger_spellings, new_persons, passenger_dimension_dedup, similar_names
from tests.oracle import assert_same_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_spellings_equal_all_pairs_compared(spark, medium_dir):
    bookings = FeedLayers(spark, medium_dir).bookings.dropna(subset=["first_name", "last_name", "dob"])
    persons = Counter((r.dob, r.first_name, r.last_name) for r in bookings.select("dob", "first_name", "last_name").collect())
    by_date, expected = defaultdict(list), set()
    for dob, *name in sorted(persons):
        by_date[dob].append(tuple(name))
    assert max(map(len, by_date.values())) > 50  # a placeholder date that many share
    for dob, names in by_date.items():
        for a, b in combinations(sorted(names, key=lambda n: [x.encode() for x in n]), 2):
            plain = [[x.strip().lower() for x in n] for n in (a, b)]
            if sum(abs(len(x) - len(y)) for x, y in zip(*plain)) > 1:
                continue
            distance = sum(edits(x, y) for x, y in zip(*plain))
            if distance <= 1:
                expected.add((dob, *a, *b, distance, persons[dob, *a], persons[dob, *b]))
    found = match_passenger_spellings(spark, medium_dir).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20


def test_names_one_edit_apart_meet(spark):
    names = ["", "a", "ab", "ba", "abc", "abd", "xabc", "é", "e", "aa"]
    forms = spark.createDataFrame([(1, n, m) for n in names for m in ("q", "qq")], "dob int, first string, last string")
    found = {(r.first_a, r.last_a, r.first_b, r.last_b) for r in similar_names(forms).collect()}
    people = sorted(((n, m) for n in names for m in ("q", "qq")), key=lambda p: [x.encode() for x in p])
    assert found == {(*a, *b) for a, b in combinations(people, 2) if edits(a[0], b[0]) + edits(a[1], b[1]) == 1}


def test_every_person_has_one_row_and_keeps_the_key(spark, medium_dir, scratch):
    first = passenger_dimension_dedup(spark, medium_dir, target_dir=f"{scratch}/people")
    assert_same_rows(first, medium_dir, PASSENGER_DIMENSION_DEDUP_SQL)
    before = {tuple(r) for r in first.collect()}
    assert {tuple(r) for r in passenger_dimension_dedup(spark, medium_dir, target_dir=f"{scratch}/people").collect()} == before


def test_missing_names_and_dates_match_each_other(spark):
    schema = "first_name string, last_name string, dob date, received_at timestamp, feed_file string, line_no long, gender string, reward_points long"
    rows = [("A", None, None, None, "f", n, "X", n) for n in (3, 2)] + [("A", "", None, None, "f", 4, "F", 1)]
    found = new_persons(spark.createDataFrame(rows, schema), None).collect()
    assert {(r.last_name, r.gender, r.reward_points) for r in found} == {("", "F", 1), (None, "X", 2)} and len(found) == 2
    known = spark.createDataFrame([("A", None, None)], "first_name_txt string, last_name_txt string, dob date")
    assert [r.last_name for r in new_persons(spark.createDataFrame(rows, schema), known).collect()] == [""]


def test_operations_match_their_nearest_movement(spark, medium_dir):
    assert_same_rows(operation_departure_match(spark, medium_dir), medium_dir, OPERATION_DEPARTURE_MATCH_SQL)


def test_nearest_marks_are_found_across_slices(spark):
    """One key holds most rows, so it fills several slices, some of them without any mark."""
    draw, start = random.Random(3), datetime(2024, 1, 1)
    at = lambda: start + timedelta(minutes=draw.randrange(5000))
    events = [(i, draw.choice("aaaaaabc"), at()) for i in range(600)] + [(1000 + i, "a", start + timedelta(days=30, minutes=i)) for i in range(300)]
    marks = {(k, t): str(n) for n, (k, t) in enumerate({(draw.choice("aaab"), at()) for _ in range(25)})}
    found = nearest_mark(
        spark.createDataFrame(events, "id int, k string, t timestamp_ntz"),
        spark.createDataFrame([(*k, m) for k, m in marks.items()], "k string, t timestamp_ntz, m string"), ["k"], "t", "m").collect()
    expected = {}
    for i, key, time in events:
        near = sorted((abs(time - t), t, m) for (k, t), m in marks.items() if k == key)
        expected[i] = near[0][1:] if near else (None, None)
    assert {r.id: (r.mark_time, r.m) for r in found} == expected and len(found) == len(events)
