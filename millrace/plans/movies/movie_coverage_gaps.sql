SELECT movie_id, title, 'tagged_not_rated' AS gap
FROM movies
SEMI JOIN movie_tags USING (movie_id)
ANTI JOIN movie_ratings USING (movie_id)
UNION ALL
SELECT movie_id, title, 'rated_not_tagged'
FROM movies
SEMI JOIN movie_ratings USING (movie_id)
ANTI JOIN movie_tags USING (movie_id)
