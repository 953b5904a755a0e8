"""Rating and tagging activity and coverage gaps. Reports are written as sorted CSV files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import first_matching_label
from millrace.functions.times import epoch_seconds_to_date
from millrace.operators.joins import salted_join
from millrace.session import materialize, run_concurrently
from millrace.sinks.exports import export_sorted, write_report
from millrace.sources.tables import read_table, read_tables
from millrace.workspace import Workspace


def _write_reports_by_value(
    df: DataFrame,
    workspace: Workspace,
    column: str,
    report_names: dict[str, str],
    order: list,
    files: int = 1,
) -> DataFrame:
    """Materialize ``df`` and write one report for each ``column`` value in ``report_names``."""
    df, write = materialize(df), partial(export_sorted, order=order, files=files)
    write_tasks = (
        partial(write, df.filter(F.col(column) == value), workspace.output(name))
        for value, name in report_names.items()
    )
    run_concurrently(df.sparkSession, *write_tasks)
    return df


def ratings_by_period(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the rating count and average rating per year and per month.

    Writes a yearly and a monthly report, latest period first, and returns both. Periods are in UTC,
    and ratings without a date are grouped under a null period.
    """
    rating_date = epoch_seconds_to_date(F.col("rated_at"))
    ratings = read_table(spark, data_dir, "movie_ratings")
    by_month = ratings.groupBy(F.trunc(rating_date, "month").alias("first"))
    totals = by_month.agg(
        F.count("rating").alias("ratings"), F.sum("rating").alias("points")
    )
    month = F.regexp_replace(F.col("first").cast("string"), r"-\d\d\z", "")
    year = F.regexp_replace(month, r"-\d\d\z", "")
    grains = F.stack(F.lit(2), F.lit("year"), year, F.lit("month"), month).alias(
        "grain", "period"
    )
    periods = (
        totals.select(grains, "ratings", "points")
        .groupBy("grain", "period")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.try_divide(F.sum("points"), F.sum("ratings")).alias("avg_rating"),
        )
    )
    report_names = {"year": "ratings_by_year", "month": "ratings_by_month"}
    workspace = workspace or Workspace.fresh(spark)
    return _write_reports_by_value(
        periods, workspace, "grain", report_names, [F.desc("period")]
    )


def rating_distribution(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the count and percentage of ratings in the low, medium and high buckets.

    The last bucket is the default, so it also includes values between 2 and 2.3.
    """
    workspace = workspace or Workspace.fresh(spark)
    rating = F.col("rating")
    buckets = {"0.0-2.0": rating.between(0, 2), "2.5-4.0": rating.between(2.3, 4)}
    ratings = read_table(spark, data_dir, "movie_ratings").filter(rating.isNotNull())
    counts = ratings.groupBy(
        first_matching_label(buckets, ">4").alias("rating_bucket")
    ).agg(F.count("*").alias("counts"))
    percentage = 100 * F.col("counts") / F.sum("counts").over(Window.partitionBy())
    report = counts.withColumn("percentage", percentage)
    return write_report(
        report, workspace.output("rating_distribution"), ["rating_bucket"]
    )


def movie_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    files: int = 1,
) -> DataFrame:
    """Find catalog movies that have ratings or tags, but not both.

    Writes one report per gap type, sorted by title, for editors to review. ``files`` sets the
    number of output files per report.
    """
    movies, ratings, tags = read_tables(
        spark, data_dir, "movies", "movie_ratings", "movie_tags"
    )
    events = ratings.select("movie_id", F.lit(True).alias("rated")).union(
        tags.select("movie_id", F.lit(False))
    )
    gap_type = first_matching_label(
        {
            "rated_not_tagged": F.bool_and("rated"),
            "tagged_not_rated": ~F.bool_or("rated"),
        }
    )
    gaps = (
        events.groupBy("movie_id").agg(gap_type.alias("gap")).filter("gap IS NOT NULL")
    )
    movie_gaps = movies.select("movie_id", "title").join(gaps, "movie_id")
    report_names = {
        name: f"movies_{name}" for name in ("rated_not_tagged", "tagged_not_rated")
    }
    workspace = workspace or Workspace.fresh(spark)
    return _write_reports_by_value(
        movie_gaps, workspace, "gap", report_names, ["title", "movie_id"], files
    )


def rating_tag_activity(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the average number of tags and ratings per movie and per user.

    Returns one row, which also indicates which of the two tag averages is higher. All averages
    except ``tags_per_user`` are rounded to two decimal places.
    """
    workspace = workspace or Workspace.fresh(spark)
    ratings, tags = read_tables(spark, data_dir, "movie_ratings", "movie_tags")

    def avg_count_per_key(value_column: str, key_column: str) -> Column:
        return F.try_divide(F.count(value_column), F.count_distinct(key_column))

    tag_metrics = tags.agg(
        F.round(avg_count_per_key("tag", "movie_id"), 2).alias("tags_per_movie"),
        avg_count_per_key("tag", "user_id").alias("tags_per_user"),
    )
    conditions = {
        "tags_per_user is higher": F.col("tags_per_user") > F.col("tags_per_movie")
    }
    comparison = first_matching_label(conditions, "tags_per_movie is higher")
    rating_metrics = ratings.agg(
        F.round(avg_count_per_key("rating", "user_id"), 2).alias("ratings_per_user"),
        F.round(avg_count_per_key("rating", "movie_id"), 2).alias("ratings_per_movie"),
    )

    def write_metrics(metrics: DataFrame, name: str) -> DataFrame:
        return write_report(metrics, workspace.output(name), metrics.columns)

    tag_report, rating_report = run_concurrently(
        spark,
        partial(
            write_metrics,
            tag_metrics.withColumn("comparison", comparison),
            "tag_activity",
        ),
        partial(write_metrics, rating_metrics, "rating_activity"),
    )
    rating_subquery = (
        rating_report.select(F.struct("*")).scalar().alias("rating_report")
    )
    return tag_report.select("*", rating_subquery).select(
        *tag_report.columns, "rating_report.*"
    )


def taggers_of_unrated_movies(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    files: int = 1,
) -> DataFrame:
    """Find users who tagged a movie that nobody has rated.

    These users can be prompted for a first rating. Tags with a null movie ID also qualify.
    ``files`` sets the number of output files.
    """
    workspace = workspace or Workspace.fresh(spark)
    ratings, tags = read_tables(spark, data_dir, "movie_ratings", "movie_tags")
    tagged = tags.filter("user_id IS NOT NULL").select("user_id", "movie_id")
    unrated = salted_join(
        tagged, ratings.select("movie_id").distinct(), ["movie_id"], "left_anti"
    )
    taggers = unrated.select("user_id").distinct()
    return write_report(
        taggers, workspace.output("taggers_of_unrated_movies"), ["user_id"], files
    )


def viewers_sharing_a_movie(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Find other users who rated a movie that the target user rated, and count the shared movies.

    ``user_id`` defaults to the user with the fewest rated movies among those with at least three.
    """
    pairs = (
        read_table(spark, data_dir, "movie_ratings")
        .select("user_id", "movie_id")
        .dropna()
    )
    if user_id is None:
        counts = pairs.groupBy("user_id").agg(
            F.count_distinct("movie_id").alias("movies")
        )
        target_user = counts.filter("movies >= 3").orderBy("movies", "user_id").first()
        user_id = target_user.user_id if target_user else None
    is_target_user = F.col("user_id") == F.lit(user_id)
    target_movies = pairs.filter(is_target_user).select("movie_id").distinct()
    shared = salted_join(
        pairs.filter(~is_target_user), target_movies, ["movie_id"], "left_semi"
    )
    return shared.groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("shared_movies")
    )
