WITH tags AS (
    SELECT
        count(tag) AS n,
        nullif(count(DISTINCT movie_id), 0) AS movies,
        nullif(count(DISTINCT user_id), 0) AS users
    FROM movie_tags
),
ratings AS (
    SELECT
        count(rating) AS n,
        nullif(count(DISTINCT movie_id), 0) AS movies,
        nullif(count(DISTINCT user_id), 0) AS users
    FROM movie_ratings
)
SELECT
    (200 * t.n + t.movies) // (2 * t.movies) / 100 AS tags_per_movie,
    t.n / t.users AS tags_per_user,
    if(
        tags_per_user > tags_per_movie, 'tags_per_user is higher', 'tags_per_movie is higher'
    ) AS comparison,
    (200 * r.n + r.users) // (2 * r.users) / 100 AS ratings_per_user,
    (200 * r.n + r.movies) // (2 * r.movies) / 100 AS ratings_per_movie
FROM tags t POSITIONAL
JOIN ratings r
