SELECT
    topic,
    arrived_at::DATE AS arrival_date,
    count(*) AS messages,
    count(*) AS distinct_messages,
    min(arrived_at) AS first_arrival,
    max(arrived_at) AS last_arrival
FROM topic_messages
GROUP BY ALL
