SELECT
    product.product_id, product.product_name, product.quantity,
    product."timestamp" AS product_time
FROM {{INVENTORY}}
WHERE event_type IN ('product_added', 'product_removed') AND product.product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product.product_id ORDER BY arrived_at DESC, message_id DESC
) = 1
    AND event_type = 'product_added'
