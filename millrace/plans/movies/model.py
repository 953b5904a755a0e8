"""Baseline rating predictor: global mean plus movie bias plus user bias.

The biases are ridge estimates found by alternating between movies and users (Koren, "Factorization
Meets the Neighborhood", 2008). Each step is a join and an aggregation, so both stay distributed.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.nulls import all_not_null
from millrace.session import materialize
from millrace.sources.tables import read_table

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0

# L2 regularization strength, equivalent to adding this many zero-residual ratings to each bias.
SHRINKAGE = 3


@dataclass(frozen=True)
class RatingModel:
    """The global mean rating and the fitted per-movie and per-user biases."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``. Movies and users not seen in training have zero bias."""
        joined = pairs.join(self.movies, "movie_id", "left").join(
            self.users, "user_id", "left"
        )
        prediction = self.mean + F.zeroifnull("movie_bias") + F.zeroifnull("user_bias")
        clamped = F.least(
            F.greatest(prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
        return joined.select(*pairs.columns, clamped.alias("predicted_rating"))


def fit_rating_model(ratings: DataFrame, num_iterations: int = 2) -> RatingModel:
    """Fit movie and user biases from the ``user_id``, ``movie_id`` and ``rating`` columns."""
    global_mean = ratings.agg(F.avg("rating")).first()[0]
    if global_mean is None:
        global_mean = (LOWEST_RATING + HIGHEST_RATING) / 2

    def fit_biases(entity: str, fixed_biases: DataFrame | None) -> DataFrame:
        df = ratings
        residual = F.col("rating") - global_mean
        if fixed_biases is not None:
            join_key, bias_column = fixed_biases.columns
            df = ratings.join(fixed_biases, join_key)
            residual = residual - F.col(bias_column)
        regularized_bias = (F.sum(residual) / (F.count("*") + SHRINKAGE)).alias(
            f"{entity}_bias"
        )
        return materialize(df.groupBy(f"{entity}_id").agg(regularized_bias))

    user_biases = None
    for _ in range(num_iterations):
        movie_biases = fit_biases("movie", user_biases)
        user_biases = fit_biases("user", movie_biases)
    return RatingModel(global_mean, movie_biases, user_biases)


def movie_rating_model(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Train on ratings before ``cutoff`` (UTC) and predict the ratings at or after it.

    Returns each user-movie pair in the test set with its mean actual rating and the prediction.
    """
    ratings = read_table(spark, data_dir, "movie_ratings")
    ratings = ratings.filter(all_not_null(*ratings.columns))
    is_before_cutoff = F.col("rated_at") < int(cutoff.replace(tzinfo=UTC).timestamp())
    test_pairs = ratings.filter(~is_before_cutoff).groupBy("user_id", "movie_id")
    model = fit_rating_model(ratings.filter(is_before_cutoff))
    return model.predict(test_pairs.agg(F.avg("rating").alias("actual_rating")))
