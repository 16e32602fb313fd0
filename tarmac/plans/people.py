"""Passengers as persons: one dimension row each, and spellings that probably mean one person.

A passenger is known only by name and birth date. The person dimension has
one row for each such person, so that a fact joined to it keeps one row per
booking; its keys last over all loads. Names of one person are often written
in several ways; those that differ in no more than one letter are paired.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import materialize, scratch_path
from tarmac.functions.cleaning import strip
from tarmac.operators.dedup import null_safe_match
from tarmac.plans.dimensions import number_passengers, passenger_rows
from tarmac.plans.layers import FeedLayers
from tarmac.schemas import INGEST_ORDER
from tarmac.sources.sinks import append_table, read_table_or_none

PERSON = ["first_name", "last_name", "dob"]


def new_persons(bookings: DataFrame, known: DataFrame | None) -> DataFrame:
    """The first booking of every person who is not in the dimension ``known``; null names and dates match null."""
    first = F.min(F.struct(*INGEST_ORDER, "gender", "reward_points")).alias("first")
    persons = bookings.groupBy(*PERSON).agg(first).select(*PERSON, "first.*")
    if known is None:
        return persons
    there = known.select(F.col("first_name_txt").alias("first_name"), F.col("last_name_txt").alias("last_name"), "dob")
    return persons.join(there, null_safe_match(persons, there, PERSON), "left_anti")


def passenger_dimension_dedup(spark: SparkSession, tables_dir: str, load_time: datetime | str | None = None,
                              target_dir: str | None = None) -> DataFrame:
    """Append the persons that the person dimension lacks; known persons keep their keys."""
    layers = FeedLayers(spark, tables_dir)
    path = target_dir or scratch_path(spark, "dim_person")
    known = read_table_or_none(spark, path)
    last = 0 if known is None else known.agg(F.max("passenger_sk")).first()[0] or 0
    # Written first: a booking with any untypeable value must fail the load, also in columns not used here.
    persons = materialize(new_persons(materialize(layers.bookings, "typed-bookings"), known), "new-persons")
    append_table(passenger_rows(number_passengers(persons, last), layers.load_time(load_time, layers.booking_feed)), path)
    return spark.read.parquet(path)


def _with_one_letter_less(name: str) -> Column:
    """The name itself and every way to leave out one of its letters."""
    c = F.col(name)
    without = lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1))
    return F.transform(F.sequence(F.lit(0), F.length(c)), without)


def similar_names(forms: DataFrame) -> DataFrame:
    """Pairs of distinct (dob, first, last) with equal dob, one name equal and the other one edit apart.

    Names one edit apart become equal when the right letter is left out of one or both. So forms meet at the names
    with a letter less, and a birth date that very many persons share never means comparing them all.
    """
    meeting = F.array_union(
        F.transform(_with_one_letter_less("first"), lambda v: F.xxhash64("dob", F.lit("first"), v, "last")),
        F.transform(_with_one_letter_less("last"), lambda v: F.xxhash64("dob", F.lit("last"), "first", v)))
    # A form stands for itself by a number until two have met, for each comes with a row per letter.
    numbered = materialize(forms.select("dob", "first", "last", F.monotonically_increasing_id().alias("form")), "name-forms")
    at = numbered.select("form", F.explode(meeting).alias("at"))
    met = at.withColumnRenamed("form", "form_a").join(at.withColumnRenamed("form", "form_b"), "at").where("form_a < form_b")
    side = lambda s: numbered.select(*[F.col(c).alias(f"{c}_{s}") for c in ("form", "dob", "first", "last")])
    found = met.select("form_a", "form_b").distinct().join(side("a"), "form_a").join(side("b"), "form_b")
    edits = F.levenshtein("first_a", "first_b") + F.levenshtein("last_a", "last_b")
    found = found.where((F.col("dob_a") == F.col("dob_b")) & (edits == 1))
    name = lambda s: F.struct(F.col(f"first_{s}").alias("first"), F.col(f"last_{s}").alias("last"))
    pairs = found.select(F.col("dob_a").alias("dob"), F.least(name("a"), name("b")).alias("a"), F.greatest(name("a"), name("b")).alias("b"))
    return pairs.select("dob", *[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("first", "last")])


def match_passenger_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of persons with one birth date whose names differ in case, outer spaces or a single letter."""
    bookings = FeedLayers(spark, tables_dir).bookings.dropna(subset=PERSON)
    persons = bookings.groupBy(*PERSON).agg(F.count(F.lit(1)).alias("bookings"))
    plain = lambda name: F.lower(strip(name))
    persons = materialize(persons.withColumns({"first": plain("first_name"), "last": plain("last_name")}), "persons")

    forms = persons.select("dob", "first", "last").distinct()
    same = forms.select("dob", *[F.col(c).alias(f"{c}_{s}") for s in "ab" for c in ("first", "last")], F.lit(0).alias("distance"))
    near = similar_names(forms).withColumn("distance", F.lit(1))
    side = lambda s: persons.select("dob", *[F.col(c).alias(f"{c}_{s}") for c in ("first", "last", "first_name", "last_name", "bookings")])
    pairs = same.unionByName(near).join(side("a"), ["dob", "first_a", "last_a"]).join(side("b"), ["dob", "first_b", "last_b"])
    name = lambda s: F.struct(f"first_name_{s}", f"last_name_{s}")
    # Spellings of one form meet in both orders, those of two forms in one.
    pairs = pairs.where((F.col("distance") == 1) | (name("a") < name("b")))
    columns = ["first_name", "last_name", "bookings"]
    in_order = lambda c, s, other: F.when(name("a") < name("b"), F.col(f"{c}_{s}")).otherwise(F.col(f"{c}_{other}")).alias(f"{c}_{s}")
    a, b = ([in_order(c, s, o) for c in columns] for s, o in ("ab", "ba"))
    return pairs.select("dob", *a[:2], *b[:2], "distance", a[2], b[2])


def _person_dimension_sql() -> str:
    from tarmac.plans.layers_sql import BOOKING_LAYERS, with_layers

    return with_layers(BOOKING_LAYERS) + """,
persons AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY first_name, last_name, dob ORDER BY received_at, feed_file, line_no) = 1)
SELECT row_number() OVER (ORDER BY received_at, feed_file, line_no) AS passenger_sk,
       first_name AS first_name_txt, last_name AS last_name_txt, gender AS gender_txt, dob, reward_points,
       CAST(1 AS INTEGER) AS etl_load_nbr,
       (SELECT CAST(max(received_at) AS TIMESTAMP) FROM booking_feed) AS etl_loaded_date,
       'Passengers_data' AS filename_txt
FROM persons"""


# Reference SQL (DuckDB): the first booking of each person, numbered in order of arrival.
PASSENGER_DIMENSION_DEDUP_SQL = _person_dimension_sql()
