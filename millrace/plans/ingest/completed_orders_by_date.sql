SELECT record_id, file_date AS run_date, order_id, product, quantity, order_status, order_date
FROM {{DAILY_ORDERS}}
WHERE order_status = 'Completed'
