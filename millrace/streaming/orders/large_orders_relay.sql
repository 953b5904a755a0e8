SELECT message_id, order_id, order_status, total_price
FROM {{ORDER_EVENTS}}
WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND total_price > 100
