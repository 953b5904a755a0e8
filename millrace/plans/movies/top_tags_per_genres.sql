SELECT genres, tag, count(*) AS counts
FROM movies
LEFT JOIN movie_tags USING (movie_id)
GROUP BY genres, tag
QUALIFY counts = max(counts) OVER (PARTITION BY genres)
