SELECT
    source.name AS news_source,
    count(*) AS article_count,
    min(published_at) AS earliest_article_date,
    max(published_at) AS latest_article_date
FROM {{NEWS}}
GROUP BY ALL
