"""Texts that travel as one come back as they were; the rows are made up for the test."""

from tarmac.operators.packing import pack_texts, unpack_texts
from tarmac.plans.extract import new_booking_rows
from tarmac.schemas import BOOKING_FIELDS

ODD = ["", None, "a", " a,b ", "\x1e", "\x1f", "\x1e1", "\x1e2\x1f", "\x1f\x1e", "\n", "é"]


def test_texts_come_back_as_they_were(spark):
    rows = [(i, a, b, a) for i, (a, b) in enumerate((a, b) for a in ODD for b in ODD)]
    df = spark.createDataFrame(rows, "i int, a string, b string, c string")
    packed = pack_texts(df, ["a", "b", "c"])
    assert packed.columns == ["i", "_texts"]
    assert sorted(tuple(r) for r in unpack_texts(packed, ["a", "b", "c"], df.columns).collect()) == rows


def test_whole_bookings_land_like_others(spark):
    schema = "feed_file string, line_no long, received_at timestamp_ntz, n_fields int, " + ", ".join(f"{c} string" for c in BOOKING_FIELDS)
    texts = [[ODD[(i + j) % len(ODD)] for j in range(len(BOOKING_FIELDS))] for i in range(30)]
    feed = spark.createDataFrame([("f", i, None, 22, *t) for i, t in enumerate(texts)], schema)
    plain, whole = (new_booking_rows(feed, whole=w) for w in (False, True))
    assert whole.schema == plain.schema or whole.dtypes == plain.dtypes
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, plain.collect()))
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert "_texts" in plan
