"""Movie rankings. Ties share a rank and are all listed. Reports are written as sorted CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ranking import max_rows_per_group, top_dense_ranks
from millrace.session import materialize, get_shuffle_partitions
from millrace.sinks.exports import write_report
from millrace.sources.tables import read_tables
from millrace.workspace import Workspace

TOP_RANKS = 10
TASKS_PER_RANK = 64

# A movie needs more than this many raters for its average rating to be considered reliable.
FEW_RATERS = 30


def compute_rating_totals(ratings: DataFrame) -> DataFrame:
    """Return the distinct rater count, rating count and rating sum per movie ID, including null."""
    return ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("raters"),
        F.count("rating").alias("counts"),
        F.sum("rating").alias("points"),
    )


def _publish_report(
    df: DataFrame, workspace: Workspace | None, name: str, *order: str
) -> DataFrame:
    return write_report(
        df, (workspace or Workspace.fresh(df.sparkSession)).output(name), order
    )


def most_rated_movies(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rank movies by number of distinct raters.

    The report includes all movies in the top ten dense ranks. Movies missing from the catalog have
    a null title.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "movie_ratings")
    rater_counts = materialize(
        compute_rating_totals(ratings).select("movie_id", "raters")
    )
    top_movies = top_dense_ranks(rater_counts, "raters", TOP_RANKS).join(
        movies, "movie_id", "left"
    )
    report = top_movies.select("movie_id", "title", "raters", "rank")
    return _publish_report(report, workspace, "most_rated_movies", "rank", "movie_id")


def best_rated_movies(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Rank movies by average rating.

    Only movies with more than 30 raters are eligible, as smaller samples are unreliable. The report
    includes all movies in the top ten dense ranks, so ties can produce more than ten rows.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "movie_ratings")
    eligible = compute_rating_totals(ratings).filter(F.col("raters") > FEW_RATERS)
    means = materialize(
        eligible.select("movie_id", F.try_divide("points", "counts").alias("mean"))
    )
    top_movies = top_dense_ranks(means, "mean", TOP_RANKS).join(
        movies, "movie_id", "left"
    )
    report = top_movies.select(
        "movie_id", "title", F.round("mean", 9).alias("avg_rating"), "rank"
    )
    return _publish_report(report, workspace, "best_rated_movies", "rank", "movie_id")


def untagged_movie_rankings(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Join the best-rated and most-rated untagged titles on rank, for the top ten dense ranks.

    Only movies with more than 30 raters are eligible, and they are aggregated by title. Ties
    produce the Cartesian product of both rankings' titles within a rank.
    """
    movies, ratings, tags = read_tables(
        spark, data_dir, "movies", "movie_ratings", "movie_tags"
    )
    eligible = compute_rating_totals(ratings).filter(F.col("raters") > FEW_RATERS)
    untagged = eligible.join(
        tags.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    title_stats = (
        untagged.join(movies, "movie_id")
        .groupBy("title")
        .agg(
            F.try_divide(F.sum("points"), F.sum("counts")).alias("mean"),
            F.sum("counts").alias("counts"),
        )
    )
    title_stats = materialize(title_stats)
    best_rated = top_dense_ranks(title_stats, "mean", TOP_RANKS).select(
        "rank",
        F.col("title").alias("best_title"),
        F.round("mean", 4).alias("avg_rating"),
    )
    most_rated = top_dense_ranks(title_stats, "counts", TOP_RANKS).select(
        "rank", F.col("title").alias("most_rated_title"), "counts"
    )
    # Salt one side and replicate the other to spread each rank's join across multiple tasks.
    salted = best_rated.withColumn(
        "share", F.pmod(F.hash("best_title"), TASKS_PER_RANK)
    )
    replicated = most_rated.withColumn(
        "share", F.explode(F.lit(list(range(TASKS_PER_RANK))))
    )
    repartitioned = salted.repartition(get_shuffle_partitions(spark), "rank", "share")
    pairs = repartitioned.join(replicated, ["rank", "share"]).drop("share")
    order = ["rank", "best_title", "most_rated_title"]
    return _publish_report(pairs, workspace, "untagged_movie_rankings", *order)


def top_genres_per_rating(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Find the most frequent genre combination for each rating value, including ties.

    The ``genres`` string is treated as a single value, and is null for movies missing from the
    catalog.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "movie_ratings")
    counts = (
        ratings.groupBy("movie_id", "rating")
        .count()
        .join(movies, "movie_id", "left")
        .groupBy("rating", "genres")
        .agg(F.sum("count").alias("counts"))
    )
    top_genres = max_rows_per_group(counts, ["rating"], "counts")
    return _publish_report(
        top_genres, workspace, "top_genres_per_rating", "rating", "genres"
    )


def top_tags_per_genres(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Find the most frequent tag for each genre combination, including ties.

    Each untagged movie counts once toward the null tag, so null can rank first for sparsely tagged
    genres.
    """
    movies, tags = read_tables(spark, data_dir, "movies", "movie_tags")
    counts = (
        movies.join(tags.groupBy("movie_id", "tag").count(), "movie_id")
        .select("genres", "tag", "count")
        .union(
            _get_untagged_movies(movies, tags).select("genres", F.lit(None), F.lit(1))
        )
        .groupBy("genres", "tag")
        .agg(F.sum("count").alias("counts"))
    )
    top_tags = max_rows_per_group(counts, ["genres"], "counts")
    return _publish_report(top_tags, workspace, "top_tags_per_genres", "genres", "tag")


def _get_untagged_movies(movies: DataFrame, tags: DataFrame) -> DataFrame:
    # Handled separately: in a left join, Spark can't split skewed partitions on the tags side.
    return movies.join(tags.select("movie_id").distinct(), "movie_id", "left_anti")
