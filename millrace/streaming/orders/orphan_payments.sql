SELECT
    message_id AS payment_message_id,
    arrived_at, order_id, payment_id, payment_date,
    amount AS payment_amount
FROM {{PAYMENTS}}
WHERE order_id IS NOT NULL
    AND message_id NOT IN (
        SELECT s.payment_message_id FROM {{waiting_states}} s WHERE order_message_id IS NOT NULL
    )
