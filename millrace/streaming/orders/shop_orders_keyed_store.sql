WITH valid AS (
    SELECT
        * REPLACE (
            replace(order_id, '-', '') AS order_id, replace(customer_id, '-', '') AS customer_id
        )
    FROM {{SHOP_ORDERS}}
    WHERE regexp_full_match(replace(COLUMNS('^(order|customer)_id$'), '-', ''), '[0-9a-fA-F]{32}')
        AND order_purchase_timestamp IS NOT NULL
        AND COLUMNS('^order_.*_(timestamp|at|date)$') IS NOT DISTINCT FROM strftime(
            try_cast(COLUMNS('^order_.*_(timestamp|at|date)$') AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'
        )
)
SELECT
    try_cast(customer_id AS UUID)::VARCHAR AS customer_id,
    try_cast(order_id AS UUID)::VARCHAR AS order_id,
    try_cast(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
    order_status,
    try_cast(COLUMNS('^order_.*_(at|date)$') AS TIMESTAMP),
    hour(try_cast(order_purchase_timestamp AS TIMESTAMP))::INT AS order_hour,
    dayname(try_cast(order_purchase_timestamp AS TIMESTAMP)) AS order_day_of_week
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY lower(customer_id), lower(order_id), order_purchase_timestamp
    ORDER BY arrived_at DESC, message_id DESC
) = 1
