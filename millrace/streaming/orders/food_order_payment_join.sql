SELECT
    o.message_id AS order_message_id,
    p.message_id AS payment_message_id,
    order_id, customer_id, order_total,
    len(order_items)::INT AS item_count,
    order_time, payment_id, payment_amount, payment_method, payment_time
FROM {{FOOD_ORDERS}} o
JOIN {{FOOD_PAYMENTS}} p USING (order_id)
WHERE o.arrived_at <= order_time + INTERVAL 24 HOURS
    AND p.arrived_at <= payment_time + INTERVAL 24 HOURS
    AND payment_time BETWEEN order_time - INTERVAL 24 HOURS AND order_time + INTERVAL 24 HOURS
