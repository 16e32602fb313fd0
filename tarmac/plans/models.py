"""Models over the typed layers, trained with Spark MLlib.

Training and scoring are distributed: feature columns are built with
DataFrame expressions and MLlib estimators aggregate sufficient statistics
across partitions (normal equations for least squares, gradients for
logistic regression, centroid sums for k-means).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import materialize
from tarmac.functions.calendar import iso_weekday
from tarmac.functions.cleaning import normalized_code, normalized_label
from tarmac.plans.layers import FeedLayers
from tarmac.schemas import FEEDBACK_COLUMNS

OTHER_SCORES = [c for c in FEEDBACK_COLUMNS if c != "overall_experience_feedback"]
BOOKING_KEY_OUT = ["first_name", "last_name", "dob", "flight_id"]

# Departures on or after this day are held out when learning delays.
DELAY_HOLDOUT_START = "2024-11-01"

# Departures at the overall delay rate that a flight's own record is mixed with.
RATE_WEIGHT = 20.0

# Number of booking segments found by k-means.
SEGMENTS = 4

# Bookings that one task clusters. Scores take little room in a file, so a split of a large file holds many more.
ROWS_PER_TASK = 200_000


def _category(c) -> F.Column:
    """Category text with a prefix, so '' and null become names MLlib accepts."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("="), F.coalesce(col.cast("string"), F.lit("<null>")))


def _categorical(names: list[str]) -> list:
    stages = []
    for n in names:
        stages.append(StringIndexer(inputCol=n, outputCol=f"{n}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{n}_idx", outputCol=f"{n}_vec", handleInvalid="keep"))
    return stages


def feedback_driver_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares weights of the seven other scores on overall experience, with R squared."""
    b = FeedLayers(spark, tables_dir).bookings.dropna(subset=FEEDBACK_COLUMNS)
    data = VectorAssembler(inputCols=OTHER_SCORES, outputCol="features").transform(
        b.select(*FEEDBACK_COLUMNS)
    ).select("features", F.col("overall_experience_feedback").cast("double").alias("label"))
    data = materialize(data, "model-input")
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, standardization=False,
                             fitIntercept=True).fit(data)
    names = ["intercept"] + [c[: -len("_feedback")] for c in OTHER_SCORES] + ["r2"]
    values = [float(model.intercept)] + [float(w) for w in model.coefficients] + [float(model.summary.r2)]
    return spark.createDataFrame(list(zip(names, values)), "term string, coefficient double")


def _score_features(df: DataFrame, scores: list[str]) -> DataFrame:
    """Scores with missing answers as 0 plus a missing-answer indicator each."""
    cols = []
    for c in scores:
        cols.append(F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"{c}_v"))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_na"))
    return df.select("*", *cols)


def predict_overall_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted overall experience (1-4) for held-out bookings (line_no divisible by 5)."""
    b = FeedLayers(spark, tables_dir).bookings.where(F.col("overall_experience_feedback").isNotNull())
    cats = ["travel_class", "passenger_type", "age_group"]
    b = _score_features(b, OTHER_SCORES).withColumn(
        "label", (F.col("overall_experience_feedback") - 1).cast("double")
    ).withColumns({c: _category(c) for c in cats})
    numeric = [f"{c}_v" for c in OTHER_SCORES] + [f"{c}_na" for c in OTHER_SCORES]
    pipeline = Pipeline(stages=_categorical(cats) + [
        VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in cats], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=100, regParam=0.0),
    ])
    held = F.col("line_no") % 5 == 0
    # Iterative training reads its input once per iteration: keep it.
    b = materialize(b.select(*BOOKING_KEY_OUT, "overall_experience_feedback", "line_no", "label", *cats, *numeric), "model-input")
    model = pipeline.fit(b.where(~held))
    scored = model.transform(b.where(held))
    return scored.select(
        *BOOKING_KEY_OUT,
        F.col("overall_experience_feedback").cast("int").alias("actual"),
        (F.col("prediction") + 1).cast("int").alias("predicted"),
    )


def predict_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each held-out departure (from November 2024 on) is delayed."""
    f = FeedLayers(spark, tables_dir).flights.where(F.col("scheduled_departure").isNotNull())
    dep = F.col("scheduled_departure")
    data = f.select(
        "feed_file", "line_no",
        F.coalesce(normalized_label("status") == "delayed", F.lit(False)).cast("int").alias("label"),
        _category("flight_id").alias("flight_id"),
        _category(normalized_label("airline")).alias("airline"),
        _category(F.concat_ws(">", normalized_code("source_airport_code"),
                              normalized_code("destination_airport_code"))).alias("route"),
        _category(F.hour(dep)).alias("hour"),
        _category(iso_weekday(F.to_date(dep))).alias("weekday"),
        F.coalesce(F.col("travel_duration_hours"), F.lit(0.0)).alias("duration"),
        (dep >= F.lit(DELAY_HOLDOUT_START).cast("timestamp_ntz")).alias("_held"),
    ).withColumn("duration", F.when(F.abs(F.col("duration")) == float("inf"), 0.0).otherwise(F.col("duration")))
    data = materialize(data, "model-input")
    # A flight number's own delay rate stands for it: one number, however many flights there are. A training
    # row leaves itself out, and flights with few departures lean on the overall rate.
    past = data.where(~F.col("_held"))
    overall = past.agg(F.avg("label")).first()[0] or 0.0
    history = past.groupBy("flight_id").agg(F.sum("label").alias("_late"), F.count(F.lit(1)).alias("_n"))
    own = F.when(F.col("_held"), 0).otherwise(1)
    late, n = (F.coalesce(c, F.lit(0)) - own * x for c, x in ((F.col("_late"), F.col("label")), (F.col("_n"), F.lit(1))))
    rate = (late + RATE_WEIGHT * overall) / (n + RATE_WEIGHT)
    data = data.join(history, "flight_id", "left").withColumn("flight_rate", rate).drop("_late", "_n")
    cats = ["airline", "route", "hour", "weekday"]
    pipeline = Pipeline(stages=_categorical(cats) + [
        VectorAssembler(inputCols=[f"{c}_vec" for c in cats] + ["duration", "flight_rate"], outputCol="features"),
        LogisticRegression(labelCol="label", maxIter=100, regParam=0.01),
    ])
    # Iterative training reads its input once per iteration: keep it.
    data = materialize(data, "model-input")
    model = pipeline.fit(data.where(~F.col("_held")).withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data.where(F.col("_held")).withColumn("label", F.col("label").cast("double")))
    return scored.select(
        "feed_file", "line_no", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_delay"),
    )


def passenger_segments(spark: SparkSession, tables_dir: str, k: int = SEGMENTS, seed: int = 7) -> DataFrame:
    """Bookings clustered into ``k`` segments by their eight feedback scores (k-means).

    A missing answer is filled with that question's mean score, so every
    booking gets a segment. Each row carries its segment's mean scores so a
    reader can see what the segment stands for.
    """
    b = FeedLayers(spark, tables_dir).bookings.select(*BOOKING_KEY_OUT, *FEEDBACK_COLUMNS)
    b = materialize(b, "model-input")
    means = b.agg(F.count(F.lit(1)).alias("bookings"), *[F.avg(c).alias(c) for c in FEEDBACK_COLUMNS]).first().asDict()
    filled = b.select(*BOOKING_KEY_OUT, *[
        F.coalesce(F.col(c).cast("double"), F.lit(float(means[c] or 0.0))).alias(c) for c in FEEDBACK_COLUMNS
    ])
    features = VectorAssembler(inputCols=FEEDBACK_COLUMNS, outputCol="features").transform(filled)
    points, tasks = features.select("features"), means["bookings"] // ROWS_PER_TASK + 1
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(
        points.repartition(tasks) if tasks > 1 else points)
    assigned = model.transform(features).select(*BOOKING_KEY_OUT, *FEEDBACK_COLUMNS, F.col("segment").cast("int"))
    profile = assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_bookings"),
        F.avg(F.expr(" + ".join(FEEDBACK_COLUMNS)) / len(FEEDBACK_COLUMNS)).alias("segment_mean_score"),
    )
    return assigned.join(F.broadcast(profile), "segment").select(
        *BOOKING_KEY_OUT, "segment", "segment_bookings", "segment_mean_score",
    )
