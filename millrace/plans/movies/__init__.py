"""Movie rating and tag reports, and a rating prediction model.

Users rate and tag the movies in a catalog. Reports are exported as CSV for the catalog's editors.
"""

from millrace.plans.movies.activity import (
    movie_coverage_gaps,
    rating_distribution,
    rating_tag_activity,
    ratings_by_period,
    taggers_of_unrated_movies,
    viewers_sharing_a_movie,
)
from millrace.plans.movies.model import movie_rating_model
from millrace.plans.movies.rankings import (
    best_rated_movies,
    most_rated_movies,
    top_genres_per_rating,
    top_tags_per_genres,
    untagged_movie_rankings,
)

__all__ = [
    "best_rated_movies",
    "most_rated_movies",
    "movie_coverage_gaps",
    "movie_rating_model",
    "rating_distribution",
    "rating_tag_activity",
    "ratings_by_period",
    "taggers_of_unrated_movies",
    "top_genres_per_rating",
    "top_tags_per_genres",
    "untagged_movie_rankings",
    "viewers_sharing_a_movie",
]
