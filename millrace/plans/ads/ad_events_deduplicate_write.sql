SELECT
    event_time::DATE AS event_date,
    campaign_id,
    sum(copies)::BIGINT AS rows_in,
    count(*) AS rows_stored,
    rows_in - rows_stored AS repeats_removed
FROM (SELECT *, count(*) AS copies FROM ad_events GROUP BY ALL)
GROUP BY 1, 2
