SELECT
    CASE
        WHEN rating BETWEEN 0 AND 2 THEN '0.0-2.0'
        WHEN rating::DOUBLE BETWEEN 2.3 AND 4 THEN '2.5-4.0'
        ELSE '>4'
    END AS rating_bucket,
    count(*) AS counts,
    100 * count(*) / sum(count(*)) OVER () AS percentage
FROM movie_ratings
WHERE rating IS NOT NULL
GROUP BY 1
