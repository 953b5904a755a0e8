SELECT message_id, order_type AS type_of_order, customer_id, total_price AS total_amount, order_id
FROM {{ORDER_EVENTS}}
WHERE order_type LIKE 'PURCHASE%' AND total_price > 100
