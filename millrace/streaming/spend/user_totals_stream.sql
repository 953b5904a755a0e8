SELECT user_id, sum(amount)::BIGINT AS total_amount
FROM {{SPEND}}
GROUP BY user_id
