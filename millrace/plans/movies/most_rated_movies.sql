SELECT
    movie_id, title,
    count(DISTINCT user_id) AS raters,
    dense_rank() OVER (ORDER BY raters DESC)::INT AS rank
FROM movie_ratings
LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
QUALIFY rank <= 10
