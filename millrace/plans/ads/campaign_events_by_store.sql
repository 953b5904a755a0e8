SELECT
    campaign_id,
    event_time::DATE AS event_date,
    coalesce(hour(event_time), 0)::INT AS event_hour,
    store_name,
    count(*) FILTER (event_type = 'impression') AS impression,
    count(*) FILTER (event_type = 'click') AS click,
    count(*) FILTER (event_type = 'video ad') AS video_ad
FROM ad_events
JOIN (
    SELECT store_name, unnest(list_distinct(place_ids)) AS place_id
    FROM {{STORES}}
) USING (place_id)
GROUP BY ALL
