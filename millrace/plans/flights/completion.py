"""Predict whether a flight booking will be completed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import is_in_dates
from millrace.plans.flights.insights import FLIGHTS
from millrace.session import materialize
from millrace.sources.tables import count_rows_per_delivery

LABEL = "booking_complete"
NUMERIC_FEATURES = [
    "num_passengers",
    "purchase_lead",
    "length_of_stay",
    "wants_extra_baggage",
    "flight_duration",
]
CATEGORICAL_FEATURES = ["sales_channel", "flight_day", "route", "booking_origin"]

# Features are hashed into a fixed number of buckets, so the model doesn't grow with the data.
NUM_HASH_FEATURES = 1 << 13

# L2 penalty weight, in training rows. It limits overfitting on rare routes and weakens as the
# training set grows.
REGULARIZATION_ROWS = 20


def predict_completion(train_df: DataFrame, bookings: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add its ``probability`` to ``bookings``."""
    train_stats = train_df.agg(
        F.count("*").alias("rows"),
        F.sum(LABEL).alias("completed"),
        *(
            F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in NUMERIC_FEATURES
        ),
    ).first()
    if train_stats["completed"] in (None, 0, train_stats["rows"]):
        smoothed_rate = ((train_stats["completed"] or 0) + 1) / (
            train_stats["rows"] + 2
        )
        return bookings.withColumn("probability", F.lit(smoothed_rate))

    regression = LogisticRegression(
        labelCol=LABEL,
        regParam=REGULARIZATION_ROWS / train_stats["rows"],
        standardization=False,
        maxIter=15,
        tol=1e-4,
    )
    scored = regression.fit(_features(train_df, train_stats)).transform(
        _features(bookings, train_stats)
    )
    return scored.select(
        *bookings.columns, vector_to_array("probability")[1].alias("probability")
    )


def _features(bookings: DataFrame, train_stats: Row) -> DataFrame:
    """Hash the numeric and categorical columns into a feature vector.

    Numeric columns are standardized with ``train_stats``, and missing values are mean-imputed.
    """
    scaled = {}
    for name in NUMERIC_FEATURES:
        mean, stddev = train_stats[name]
        z_score = (F.col(name) - (mean or 0.0)) / (stddev or 1.0)
        scaled[f"{name}_scaled"] = F.coalesce(F.nanvl(z_score, F.lit(0.0)), F.lit(0.0))
    input_cols = [*scaled, *CATEGORICAL_FEATURES]
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=input_cols, outputCol="features"
    )
    return hasher.transform(bookings.withColumns(scaled))


def booking_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the completion probability of the latest day's flight bookings.

    A logistic regression is trained on all earlier days, so that at-risk bookings can be followed
    up. Returns the latest day's bookings with the predicted probability and the actual label, which
    is held out from training.
    """
    bookings = materialize(
        FLIGHTS.read(spark, data_dir).filter(F.col(LABEL).isin(0, 1))
    )
    is_latest = is_in_dates(
        "file_date", sorted(count_rows_per_delivery(bookings, "file_date"))[-1:]
    )
    scored = predict_completion(bookings.filter(~is_latest), bookings.filter(is_latest))
    return scored.select("record_id", LABEL, "probability")
