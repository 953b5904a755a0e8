SELECT DISTINCT user_id
FROM movie_tags
ANTI JOIN movie_ratings USING (movie_id)
WHERE user_id IS NOT NULL
