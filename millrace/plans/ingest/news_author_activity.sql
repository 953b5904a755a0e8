SELECT
    author,
    count(*) AS article_count,
    max(published_at) AS latest_article_date,
    count(DISTINCT source.name) AS distinct_sources
FROM {{NEWS}}
WHERE author IS NOT NULL
GROUP BY author
