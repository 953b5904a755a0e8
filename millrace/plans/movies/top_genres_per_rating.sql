SELECT rating, genres, count(*) AS counts
FROM movie_ratings
LEFT JOIN movies USING (movie_id)
GROUP BY rating, genres
QUALIFY counts = max(counts) OVER (PARTITION BY rating)
