"""Status periods with files applied in any order, and birth dates in unknown formats (all rows are made up for the tests)."""

import random
from datetime import date, datetime

from tarmac.plans.birth_dates import infer_birth_dates
from tarmac.plans.history import StatusHistory
from tarmac.schemas import FLIGHT_FIELDS

FEED = "feed_file string, line_no long, received_at timestamp_ntz, n_fields int, " + ", ".join(f"{c} string" for c in FLIGHT_FIELDS)


def test_history_is_the_same_whatever_the_order_of_files(spark, scratch):
    said = [(1, "on time", ""), (2, "Delayed ", "d1"), (3, "DELAYED", "D1"), (4, "On Time", ""), (5, "on time", None), (6, "ON TIME", None)]
    file = lambda day, status, code: (f"f{day}", 1, datetime(2024, 1, day), 9, None, "", "A", "B", status, code, "05-03-2024 10:00", "", "")
    expected = [(1, 2, "ON TIME", ""), (2, 4, "DELAYED", "D1"), (4, 5, "ON TIME", ""), (5, None, "ON TIME", None)]
    for seed in range(2):
        order = random.Random(seed).sample(said, len(said))
        history = StatusHistory(spark, f"{scratch}/{seed}")
        for start in (0, 2, 4, 4):  # the last batch is applied twice
            found = history.apply(spark.createDataFrame([file(*s) for s in order[start : start + 2]], FEED))
        assert sorted(((r.valid_from.day, r.valid_to and r.valid_to.day, r.status, r.delay_code) for r in found.collect()), key=lambda r: r[0]) == expected


def test_one_telling_date_gives_away_the_format_of_its_file(spark):
    files = {
        "day": ["05-04-1990", "31-01-2000", "", None], "month": ["05-04-1990", "01-31-2000"], "both": ["05-04-1990", "01-01-2000"],
        "year": ["1990-04-05"], "none": ["31-01-2000", "01-31-2000"], "odd": ["5-4-1990"], "empty": ["", None], "break": ["1990-04-05\n"]}
    rows = [(f, i, text) for f, texts in files.items() for i, text in enumerate(texts)]
    found = {(r.feed_file, r.line_no): (r.date_format, r.dob) for r in infer_birth_dates(spark.createDataFrame(rows, "feed_file string, line_no long, dob string")).collect()}
    assert {f: found[f, 0][0] for f in files} == {
        "day": "day_first", "month": "month_first", "both": "ambiguous", "year": "year_first", "none": "none", "odd": "none", "empty": "ambiguous", "break": "none"}
    assert [found["day", i][1] for i in range(4)] == [date(1990, 4, 5), date(2000, 1, 31), None, None]
    assert found["month", 0][1] == date(1990, 5, 4) and found["both", 0][1] is None
