"""Operators on small made-up frames: first-per-key, insert-if-absent, numbering, lookups."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.dedup import first_per_key, insert_if_absent
from tarmac.operators.numbering import ordered_row_number, running_totals


def test_first_record_per_key_wins(spark):
    rows = [("F1", "L1", "a", 1, 10.0), ("F1", "L1", "a", 2, 20.0), ("F1", "L1", "b", 0, 30.0),
            ("", "", "a", 5, 1.0), ("", "", "a", 4, 2.0), (None, "L2", "c", 9, 3.0), (None, "L2", "c", 8, 4.0)]
    df = spark.createDataFrame(rows, "first string, last string, flight string, seq int, fare double")
    got = sorted(map(tuple, first_per_key(df, ["first", "last", "flight"], ["seq"]).collect()), key=repr)
    assert got == sorted([("F1", "L1", "a", 1, 10.0), ("F1", "L1", "b", 0, 30.0), ("", "", "a", 4, 2.0),
                          (None, "L2", "c", 8, 4.0)], key=repr)


def test_insert_if_absent_matches_exact_text(spark):
    new = spark.createDataFrame([("A", 1), ("a", 2), ("A ", 3), ("", 4), (None, 5)], "k string, v int")
    target = spark.createDataFrame([("A",), ("",), (None,)], "k string")
    got = sorted(r.v for r in insert_if_absent(new, target, ["k"]).collect())
    assert got == [2, 3]


def test_ordered_row_number_equals_window_on_hot_group(spark):
    random.seed(3)
    rows = [("hot" if i % 3 else random.choice(["a", "b", None]), random.randint(0, 9), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = ordered_row_number(df, ["g"], ["v", "id"], num_slices=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")).cast("long"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    dense = ordered_row_number(df, [], ["id"], out="k", num_slices=5)
    assert sorted(r.k for r in dense.collect()) == list(range(1, 2001))


def test_arrival_numbering_equals_a_global_sort(spark):
    import datetime as dt

    from tarmac.operators.numbering import arrival_row_number

    random.seed(5)
    rows = []
    for f in range(6):
        lines = random.sample(range(2, 400), 60 if f else 250)
        rows += [(dt.datetime(2024, 1, 1 + f % 3), f"file{f}", line) for line in lines]
    df = spark.createDataFrame(rows, "received_at timestamp_ntz, feed_file string, line_no long")
    got = arrival_row_number(df, ["received_at", "feed_file"], "line_no", out="k", chunk_lines=37)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("received_at", "feed_file", "line_no")).cast("long"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_totals_equal_plain_counting(spark):
    rng = random.Random(5)
    rows = [(rng.choice("xxxy"), rng.choice("abc"), i, rng.randint(0, 4), rng.randint(0, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, first string, id int, n long, m long").repartition(5)
    found = {r.id: (r.n_upto, r.m_upto) for r in running_totals(df, ["g"], ["first", "id"], {"n": "n_upto", "m": "m_upto"}).collect()}
    for g, first, i, _, _ in rows:
        upto = [r for r in rows if r[0] == g and (r[1], r[2]) <= (first, i)]
        assert found[i] == (sum(r[3] for r in upto), sum(r[4] for r in upto))
    assert len(found) == len(rows)
