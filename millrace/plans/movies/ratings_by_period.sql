SELECT
    grain,
    left(strftime(make_timestamp(rated_at * 1000000), '%Y-%m'), width) AS period,
    count(rating) AS ratings,
    avg(rating) AS avg_rating
FROM (SELECT *, unnest(['year', 'month']) AS grain, unnest([4, 7]) AS width FROM movie_ratings)
GROUP BY ALL
