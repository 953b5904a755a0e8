SELECT
    user_id,
    time_bucket(INTERVAL 3 MINUTES, "timestamp") AS window_start,
    window_start + INTERVAL 3 MINUTES AS window_end,
    sum(amount)::BIGINT AS total_amount
FROM {{SPEND}}
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
