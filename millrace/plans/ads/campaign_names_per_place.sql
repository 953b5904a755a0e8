SELECT
    place_id,
    count(*) AS events,
    count(DISTINCT campaign_name) AS campaign_count,
    string_agg(DISTINCT campaign_name, '<->' ORDER BY campaign_name DESC) AS campaign_names
FROM ad_events
GROUP BY place_id
HAVING campaign_count > 1
