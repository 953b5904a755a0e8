SELECT
    topic,
    arrived_at::DATE AS arrival_date,
    count(*) AS messages,
    sum(coalesce(octet_length(avro_payload), strlen(payload), 0))::BIGINT AS payload_bytes,
    max(arrived_at) AS last_arrival
FROM topic_messages
GROUP BY ALL
