WITH pairs AS (
    SELECT DISTINCT user_id, movie_id
    FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
),
chosen AS (
    SELECT user_id
    FROM pairs
    GROUP BY user_id
    HAVING count(*) >= 3
    ORDER BY count(*), user_id
    LIMIT 1
)
SELECT user_id, count(*) AS shared_movies
FROM pairs
WHERE user_id <> (FROM chosen)
    AND movie_id = ANY (SELECT movie_id FROM pairs WHERE user_id = (FROM chosen))
GROUP BY user_id
