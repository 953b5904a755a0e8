SELECT
    payment_message_id, s.order_id, order_date, o.created_at, customer_id,
    o.amount AS order_amount,
    payment_id, payment_date,
    p.amount AS payment_amount
FROM {{waiting_states}} s
JOIN {{ORDERS}} o ON o.message_id = order_message_id
JOIN {{PAYMENTS}} p ON p.message_id = payment_message_id
