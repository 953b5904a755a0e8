WITH steps AS MATERIALIZED {{waiting_states}}
SELECT
    message_id AS order_message_id,
    order_id, order_date, created_at, customer_id,
    amount AS order_amount,
    arrived_at AS waiting_since,
    arrived_at + INTERVAL 15 MINUTES AS lapsed_at
FROM {{ORDERS}}
WHERE message_id IN (SELECT waiting FROM steps EXCEPT SELECT steps.order_message_id FROM steps)
    AND arrived_at + INTERVAL 15 MINUTES < (
        SELECT max(arrived_at) FROM topic_messages WHERE topic IN ('orders', 'payments')
    )
