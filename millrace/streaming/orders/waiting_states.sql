-- Steps through each order id's messages one by one, carrying the order that waits.
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, message_id) AS step
    FROM (
        SELECT order_id, message_id, arrived_at, true AS is_order
        FROM {{ORDERS}}
        UNION ALL
        SELECT order_id, message_id, arrived_at, false
        FROM {{PAYMENTS}}
    )
    WHERE order_id IS NOT NULL
),
states AS (
    SELECT DISTINCT
        order_id,
        0::BIGINT AS step,
        NULL::BIGINT AS waiting,
        NULL::TIMESTAMP AS deadline,
        NULL::BIGINT AS order_message_id,
        NULL::BIGINT AS payment_message_id
    FROM events
    UNION ALL
    SELECT
        e.order_id, e.step,
        CASE WHEN is_order THEN if(arrived_at <= deadline, waiting, message_id) END,
        CASE
            WHEN is_order THEN if(
                arrived_at <= deadline, deadline, arrived_at + INTERVAL 15 MINUTES
            )
        END,
        CASE WHEN NOT is_order AND arrived_at <= deadline THEN waiting END,
        message_id
    FROM states s
    JOIN events e ON e.order_id = s.order_id AND e.step = s.step + 1
)
FROM states
