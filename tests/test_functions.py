"""Column expressions on small made-up values, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import cleaning
from tarmac.sources.csv_text import record_fields


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_day_first_timestamps(spark):
    cases = {
        "05-03-2024 14:30": dt.datetime(2024, 3, 5, 14, 30),
        "5-3-2024 4:5": dt.datetime(2024, 3, 5, 4, 5),
        "31-02-2024 10:00": None,
        "2024-03-05 14:30": None,
        "05-03-2024 14:30:00": None,
        "05-03-2024 24:00": None,
        "": None,
        None: None,
    }
    rows = one_column(spark, list(cases)).select("v", cleaning.day_first_timestamp("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_lenient_durations(spark):
    cases = {"2.5": 2.5, "1e1": 10.0, "": None, "abc": None, "NaN": None, "2d": None, "1,5": None,
             "n/a": None, "3f": None}
    rows = one_column(spark, list(cases)).select("v", cleaning.lenient_double("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == cases
    inf = one_column(spark, ["inf"]).select(cleaning.lenient_double("v").alias("d")).first().d
    assert inf == float("inf")


def test_feedback_scores_exact_match(spark):
    cases = {"Poor": 1, "Average": 2, "Good": 3, "Excellent": 4, "good": None, " Poor": None, "": None,
             "N/A": None}
    rows = one_column(spark, list(cases)).select("v", cleaning.feedback_score("v").alias("s")).collect()
    assert {r.v: r.s for r in rows} == cases


def test_phone_cleaning(spark):
    # Made-up phone numbers in the styles operators write them.
    cases = {
        "(555) 123-4567x890": "+5551234567",
        "001-555-123-4567": "+0015551234567",
        "+1-555.123.4567": "+15551234567",
        "555-1234 X12": "+555123412",
        "555-1234 ext. 9": "+5551234",
        "fax 555": None,
        "x123": None,
        "n/a": None,
        "NULL": None,
        "   ": None,
        None: None,
        "５５５-１２３４": "+５５５１２３４",
    }
    rows = one_column(spark, list(cases)).select("v", cleaning.clean_phone("v").alias("p")).collect()
    assert {r.v: r.p for r in rows} == cases


def test_operation_time_layouts(spark):
    cases = {
        "2024-03-05 14:30:00": dt.datetime(2024, 3, 5, 14, 30),
        "05-03-2024 14:30": dt.datetime(2024, 3, 5, 14, 30),
        "2024-03-05T14:30:00Z": dt.datetime(2024, 3, 5, 14, 30),
        "03/05/2024 02:30 PM": dt.datetime(2024, 3, 5, 14, 30),
        "03/05/2024 12:05 AM": dt.datetime(2024, 3, 5, 0, 5),
        " 2024-03-05 14:30:00 ": dt.datetime(2024, 3, 5, 14, 30),
        "TBD": None,
        "": None,
        "2024-02-30 10:00:00": None,
        "03/05/2024 13:30 PM": None,
    }
    rows = one_column(spark, list(cases)).select("v", cleaning.operation_timestamp("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_strict_casts_fail_the_job(spark):
    ok = one_column(spark, [" 12 ", "7"]).select(cleaning.strict_long("v", "points").alias("n")).collect()
    assert [r.n for r in ok] == [12, 7]
    for bad in ["12.0", "", None]:
        with pytest.raises(Exception, match="untypeable points"):
            one_column(spark, [bad]).select(cleaning.strict_long("v", "points")).collect()
    with pytest.raises(Exception, match="untypeable birth date"):
        one_column(spark, ["05-04-1990"]).select(cleaning.strict_iso_date("v")).collect()
    dates = one_column(spark, ["1990-03-05", ""]).select(cleaning.strict_iso_date("v").alias("d")).collect()
    assert [r.d for r in dates] == [dt.date(1990, 3, 5), None]


def test_capacity_bucket_boundaries(spark):
    rows = [("Economy", 200), ("Economy", 201), ("First Class", 120), ("First Class", 121), ("Business", 80),
            ("Business", 81), ("Premium Economy", 1)]
    df = spark.createDataFrame(rows, "cls string, rn int")
    got = df.select(
        "cls", "rn", cleaning.capacity_bucket("rn", cleaning.cabin_capacity("cls")).alias("b")
    ).collect()
    assert [r.b for r in got] == [1, 2, 1, 2, 1, 2, None]


def test_csv_record_split(spark):
    records = ['"x""y","p,q", z ,a,b,c,d,e', 'a,,"",d,e,f,g', 'OP1,AP1,T,FL1,t,"Padre, U\nlmi",555', "", '""', 'a,"b" c,d']
    df = spark.createDataFrame([(r,) for r in records], "r string")
    assert [r.f for r in df.select(record_fields("r").alias("f")).collect()] == [
        ['x"y', "p,q", " z ", "a", "b", "c", "d", "e"], ["a", "", "", "d", "e", "f", "g"],
        ["OP1", "AP1", "T", "FL1", "t", "Padre, U\nlmi", "555"], [], [""], ["a", "b c", "d"]]


def test_strip_and_normalize(spark):
    df = one_column(spark, ["  ap001\t", "Delayed ", None])
    got = df.select(cleaning.normalized_code("v").alias("c"), cleaning.normalized_label("v").alias("l")).collect()
    assert [(r.c, r.l) for r in got] == [("AP001", "ap001"), ("DELAYED", "delayed"), (None, None)]
    assert df.where(F.col("v").isNull()).count() == 1
