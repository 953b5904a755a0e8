WITH titles AS (
    SELECT
        title,
        avg(rating) AS mean,
        count(rating) AS counts,
        dense_rank() OVER (ORDER BY mean DESC NULLS LAST)::INT AS avg_rank,
        dense_rank() OVER (ORDER BY counts DESC) AS count_rank
    FROM movies
    JOIN movie_ratings USING (movie_id)
    ANTI JOIN movie_tags USING (movie_id)
    WHERE movie_id IN (
        SELECT movie_id
        FROM movie_ratings
        GROUP BY 1
        HAVING count(DISTINCT user_id) > 30
    )
    GROUP BY title
)
SELECT
    best.avg_rank AS rank,
    best.title AS best_title,
    best.mean::VARCHAR::DECIMAL(18, 4)::DOUBLE AS avg_rating,
    most.title AS most_rated_title,
    most.counts
FROM titles best
JOIN titles most ON best.avg_rank = most.count_rank
WHERE best.avg_rank <= 10
