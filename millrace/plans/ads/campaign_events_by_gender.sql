SELECT
    campaign_id,
    event_time::DATE AS event_date,
    coalesce(hour(event_time), 0)::INT AS event_hour,
    gender,
    count(*) FILTER (event_type = 'impression') AS impression,
    count(*) FILTER (event_type = 'click') AS click,
    count(*) FILTER (event_type = 'video ad') AS video_ad
FROM ad_events
JOIN {{USERS}} USING (user_id)
GROUP BY ALL
