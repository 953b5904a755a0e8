SELECT
    movie_id, title,
    round(avg(rating), 9) AS avg_rating,
    dense_rank() OVER (ORDER BY avg(rating) DESC NULLS LAST)::INT AS rank
FROM movie_ratings
LEFT JOIN movies USING (movie_id)
GROUP BY movie_id, title
HAVING count(DISTINCT user_id) > 30
QUALIFY rank <= 10
